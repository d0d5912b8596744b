"""Compare each stream with its batch result after out-of-order input and a mid-run failure."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabflow.operators import lookup
from tabflow.plans.loans import duckdb_sql as loans_sql
from tabflow.plans.loans import queries as loan_queries
from tabflow.plans.passengers import duckdb_sql as passengers_sql
from tabflow.plans.passengers import queries as passenger_queries
from tabflow.sources.stored_tables import AppendOnlyTable
from tabflow.sources.tables import LOAN_REQUESTS
from tabflow.streaming import duckdb_sql as streams_sql
from tabflow.streaming import loans, passengers, regional
from tabflow.streaming.runner import deduplicate_stream, start_stream
from tests.support import made_up
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.faults import stopped_before_publishing

# Tables whose rows can be redelivered without being double-counted.
REDELIVERED_TABLES = ("csv_files", "loan_requests", "passenger_requests")


@pytest.fixture
def run_with_a_stop(spark, odd_dir, tmp_path, output):
    def run(start_query, *streamed_tables):
        input_dir, late_rows = str(tmp_path / "inbox"), {}
        for name in made_up.TABLES:
            rows = pq.read_table(f"{odd_dir}/{name}.parquet")
            if name in streamed_tables:
                midpoint = len(rows) // 2
                late_rows[name], rows = (
                    rows if name in REDELIVERED_TABLES else rows[:midpoint]
                ), rows[midpoint:]
            made_up.append_table_file(input_dir, name, rows)
        start_query(spark, input_dir, output).awaitTermination()
        for name, rows in late_rows.items():
            made_up.append_table_file(input_dir, name, rows)
        with stopped_before_publishing():
            start_query(spark, input_dir, output).awaitTermination()
        start_query(spark, input_dir, output).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("follow", "read", "streamed", "sql"),
    [
        (
            regional.follow_feed_files,
            regional.read_loaded_days,
            ["csv_files"],
            streams_sql.LOADED_DAYS,
        ),
        (
            regional.follow_state_summary,
            regional.read_state_summary,
            ["testing_reports", "vaccination_reports"],
            streams_sql.CURRENT_METRICS,
        ),
        (
            regional.follow_national_totals,
            regional.read_national_totals,
            ["case_reports"],
            streams_sql.REPORTED_DAILY_TOTALS,
        ),
        (
            regional.follow_positivity,
            regional.read_positivity,
            ["case_reports", "testing_reports"],
            streams_sql.SAME_DAY_POSITIVITY,
        ),
        (
            loans.follow_rejections,
            loans.read_rejections,
            ["loan_requests"],
            streams_sql.HOURLY_REJECTIONS,
        ),
        (
            loans.follow_location_risk,
            loans.read_location_risk,
            ["loan_history"],
            streams_sql.CURRENT_LOCATION_RISK,
        ),
    ],
    ids=["files", "summary", "totals", "positivity", "rejections", "risk"],
)
def test_stream_matches_batch_result_after_restart(
    spark, odd_dir, output, run_with_a_stop, follow, read, streamed, sql
):
    run_with_a_stop(follow, *streamed)
    assert_matches_sql(read(spark, output), odd_dir, sql)


def test_loan_applications_are_processed_exactly_once(
    spark, odd_dir, output, run_with_a_stop
):
    model_dir = loan_queries.save_final_model(spark, odd_dir)
    run_with_a_stop(
        partial(loans.follow_applications, model_dir=model_dir), "loan_requests"
    )
    results_df = loans.read_scoring_results(spark, output)
    validation_df = results_df.selectExpr(
        "request_id", "violations", "p_default IS NOT NULL AS is_valid"
    )
    assert_matches_sql(validation_df, odd_dir, loans_sql.REQUEST_VIOLATIONS)


def test_passenger_requests_are_scored_or_quarantined_exactly_once(
    spark, odd_dir, output, run_with_a_stop
):
    model_dir = passenger_queries.save_final_model(spark, odd_dir)
    run_with_a_stop(
        partial(passengers.follow_requests, model_dir=model_dir), "passenger_requests"
    )
    scores_df, invalid_df = (
        AppendOnlyTable(spark, f"{output}/{name}").read()
        for name in ("scores", "invalid")
    )
    validation_df = scores_df.join(invalid_df, "request_id", "full").selectExpr(
        "request_id",
        "coalesce(violations, '') AS violations",
        "p_survive IS NOT NULL AS is_valid",
    )
    assert_matches_sql(validation_df, odd_dir, passengers_sql.REQUEST_VIOLATIONS)


def test_batch_written_before_failure_is_not_duplicated_on_restart(
    spark, tmp_path, output
):
    table = AppendOnlyTable(spark, f"{output}/ids")

    def append_then_fail(batch, batch_df):
        table.append(batch, batch_df)
        raise InterruptedError("stopped on purpose")

    def ingest_requests(request_ids, write_batch):
        rows = made_up.make_arrow_table(
            "loan_requests", [dict(request_id=request_id) for request_id in request_ids]
        )
        made_up.append_table_file(tmp_path, "loan_requests", rows)
        stream_df = LOAN_REQUESTS.stream(spark, str(tmp_path)).select("request_id")
        start_stream(
            deduplicate_stream(stream_df, "request_id"), output, write_batch
        ).awaitTermination()

    with pytest.raises(Exception, match="stopped on purpose"):
        ingest_requests([1] * 30_000 + [2], append_then_fail)
    ingest_requests([2, 3], table.append)
    assert_rows_equal(table.read(), [(1,), (2,), (3,)])
    assert any(Path(output).glob("progress/state/**/*.changelog"))


def test_running_stream_picks_up_new_files_when_aliases_exceed_broadcast_threshold(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(lookup, "INLINE_ENTRIES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    aliases = [dict(alias_name="Nation", canonical_name="All States/UTs")]
    reports = [
        dict(state_name=name, report_date="1/3/2024")
        for name in ("Nation", "North", None)
    ]
    input_dir = made_up.create_data_dir(
        tmp_path / "inbox", state_aliases=aliases, case_reports=reports
    )
    query = regional.follow_national_totals(
        spark, input_dir, output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        made_up.append_table_file(
            input_dir,
            "case_reports",
            made_up.make_arrow_table("case_reports", reports, 4),
        )
        # Wait twice: a trigger that listed the directory just before the file arrived can end the first wait.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        regional.read_national_totals(spark, output).select("reports"), [(4,)]
    )
