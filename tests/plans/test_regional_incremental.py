from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tabflow.plans.regional import duckdb_sql, incremental
from tabflow.plans.regional.feeds import TESTING, VACCINATION, FeedReader
from tabflow.plans.regional.reports import union_feed_metrics
from tabflow.sources.batches import Batch
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.faults import stopped_before_publishing


def load_with_restart_rebatch_and_replay(load, table, reader):
    with stopped_before_publishing(after=1):
        load(table, reader, batches=2)
    load(table, reader, batches=3)
    load(table, reader, batches=3)
    assert len(table.finished_batches()) == 4


def test_clean_case_reports_are_loaded_exactly_once(spark, odd_dir, output):
    table = AppendOnlyTable(spark, output)
    reader = FeedReader(spark, odd_dir)
    load_with_restart_rebatch_and_replay(incremental.load_cases, table, reader)
    assert_matches_sql(
        table.read().drop("received_at"), odd_dir, duckdb_sql.CLEAN_CASE_REPORTS
    )


def test_testing_report_versions_are_counted_exactly_once(spark, odd_dir, output):
    table = UpsertTable(spark, output)
    reader = FeedReader(spark, odd_dir)
    load_with_restart_rebatch_and_replay(incremental.load_testing, table, reader)
    assert_matches_sql(
        incremental.current_testing(table), odd_dir, duckdb_sql.CURRENT_TESTING
    )


def test_summary_merges_overlapping_out_of_order_batches(spark, odd_dir, output):
    table = UpsertTable(spark, output)
    reader = FeedReader(spark, odd_dir)
    metrics_df = union_feed_metrics(
        reader.reports(TESTING), reader.reports(VACCINATION)
    )
    for condition in ("report_date > '2024-02-01'", "report_date < '2024-03-01'"):
        incremental.merge_latest_metrics(
            table, Batch(condition, metrics_df.filter(condition))
        )
    summary_df = incremental.current_figures(table)
    assert_matches_sql(summary_df, odd_dir, duckdb_sql.LATEST_FIGURES_WITH_DATES)


def test_lagging_feed_is_loaded_without_data_loss(spark, tmp_path, output):
    testing_report = dict(state_name="North", report_date="1-3-2024", total_samples=9.0)
    vaccination_report = dict(
        state_name="North", updated_on="1-3-2024", total_doses=4.0
    )
    feeds_dir = made_up.create_data_dir(
        tmp_path / "feeds", testing_reports=[testing_report] * 3
    )
    table = UpsertTable(spark, output)
    incremental.load_figures(table, FeedReader(spark, feeds_dir), batches=1)
    late_reports = made_up.make_arrow_table("vaccination_reports", [vaccination_report])
    made_up.append_table_file(feeds_dir, "vaccination_reports", late_reports)
    incremental.load_figures(table, FeedReader(spark, feeds_dir), batches=1)
    assert_rows_equal(
        incremental.current_figures(table).select("samples", "doses"), [(9, 4)]
    )


@pytest.mark.parametrize(
    ("feed", "stored_as", "load", "read"),
    [
        ("case_reports", AppendOnlyTable, incremental.load_cases, AppendOnlyTable.read),
        (
            "testing_reports",
            UpsertTable,
            incremental.load_testing,
            incremental.current_testing,
        ),
        (
            "testing_reports",
            UpsertTable,
            incremental.load_figures,
            incremental.current_figures,
        ),
    ],
)
def test_late_rows_and_timestamp_ties_are_processed_exactly_once(
    spark, tmp_path, feed, stored_as, load, read
):
    def make_report(day, total, hour):
        received_at = made_up.START_TIME + timedelta(hours=hour)
        fields = dict(
            confirmed=total, total_samples=float(total), received_at=received_at
        )
        return dict(state_name="North", report_date=f"{day}-3-2024", **fields)

    def load_and_collect(table_name):
        table = stored_as(spark, str(tmp_path / table_name))
        load(table, FeedReader(spark, feeds_dir), batches=1)
        return collect_sorted_rows(read(table))

    first_report = make_report(1, 10, 5)
    tied_report = make_report(2, 20, 5)
    late_report = make_report(1, 7, 0)
    last_report = make_report(3, 30, 1)
    feeds_dir = made_up.create_data_dir(tmp_path / "feeds", **{feed: [first_report]})
    initial_rows = load_and_collect("resumed")
    made_up.append_table_file(
        feeds_dir,
        feed,
        made_up.make_arrow_table(feed, [tied_report, late_report], first_id=2),
    )
    assert initial_rows != load_and_collect("resumed") == load_and_collect("at once")

    rewritten_reports = made_up.make_arrow_table(
        feed, [tied_report, late_report, last_report], first_id=2
    )
    pq.write_table(rewritten_reports, f"{feeds_dir}/{feed}.parquet/part-1.parquet")
    assert load_and_collect("resumed") == load_and_collect("at once again")
