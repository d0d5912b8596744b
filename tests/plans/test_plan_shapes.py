"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans import model as loan_model
from tabflow.plans.loans import queries as loans
from tabflow.plans.passengers import queries as passengers
from tabflow.plans.regional import queries as regional
from tabflow.plans.regional.feeds import CASES, FeedReader
from tabflow.sources.batches import split_by_arrival_time
from tabflow.sources.tables import LOAN_HISTORY, LOAN_REQUESTS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (regional.clean_reports, 0),
        (regional.state_scoreboard, 1),
        (regional.state_positivity_asof, 2),
        (regional.state_case_forecast, 2),
        (loans.align_loan_file_columns, 1),
        (loans.loan_request_features, 1),
        (loans.loan_training_job, 0),
        (passengers.passenger_request_features, 1),
    ],
)
def test_plan_avoids_expensive_operators_and_limits_shuffles(
    spark, data_dir, plan_of, query, most_shuffles
):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert count_shuffles(plan) <= most_shuffles


def test_latest_metrics_use_hash_aggregation_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(regional.state_scoreboard(spark, data_dir))
    assert "partial_max_by" in plan
    assert not re.search("Sort|resident_cases|negative_samples|received_at", plan)


def test_dates_are_parsed_once_per_feed(spark, data_dir, plan_of):
    assert (
        plan_of(regional.state_scoreboard(spark, data_dir)).count("regexp_replace") == 3
    )


def test_top_ten_limit_is_applied_before_shuffle_by_date(spark, data_dir, plan_of):
    assert "10, Partial" in plan_of(regional.top_active_states_by_day(spark, data_dir))


def test_batch_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    reader = FeedReader(spark, data_dir)
    cleaned_df = reader.clean(
        CASES, split_by_arrival_time(reader.raw(CASES), "received_at")[1].rows
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(received_at", plan_of(cleaned_df))


def test_state_alias_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(FeedReader(spark, data_dir).of_state(CASES, "Kestrany"))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(state_name,.*Kestrany", plan)


def test_request_deduplication_uses_hash_aggregation(spark, data_dir, plan_of):
    plan = plan_of(
        deduplicate_requests(LOAN_REQUESTS.read(spark, data_dir), "profession")
    )
    assert "HashAggregate" in plan and "Sort" not in plan


def test_exact_split_avoids_shuffle(spark, data_dir, plan_of):
    plan = plan_of(loan_model.split_history(LOAN_HISTORY.read(spark, data_dir)))
    assert not re.search("Exchange|Window|Join", plan)
