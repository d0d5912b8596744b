"""Entry points that publish regional outputs. Each job publishes atomically."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.dates import month_label
from tabflow.operators.lookup import Lookup
from tabflow.operators.screening import kept, get_rejected_rows
from tabflow.plans.regional import feed_files, reports
from tabflow.plans.regional.audits import enforce_strict_rules
from tabflow.plans.regional.feeds import (
    CASES,
    FEEDS,
    TESTING,
    VACCINATION,
    Feed,
    FeedReader,
    fill_missing_counters,
)
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release, publish, publish_with_rejects
from tabflow.sources.uploads import FEED_FOLDERS, write_records

# Feeds with strict validation rules; the case feed has none.
STRICT_FEEDS = (TESTING, VACCINATION)

# Maps column names to CSV headers for the case series export.
_EXPORT_HEADERS = {
    "state_name": "State",
    "sort_position": "Position",
    "report_month": "report_month",
    "report_date": "Date",
    "confirmed": "Confirmed",
    "cured": "Cured",
    "active": "Active",
}


def _filter_by_dataset(
    files_df: DataFrame, datasets: Collection[str] = FEED_FOLDERS
) -> DataFrame:
    return files_df.filter(F.col("dataset").isin(*datasets))


def _write_report(
    release: Release,
    cases: DataFrame,
    vaccination: DataFrame,
    get_state_cases: Callable[[str | None], DataFrame],
    list_states: Callable[[], DataFrame],
    build_summary: Callable[[], DataFrame],
) -> DataFrame:
    """Compute and write the report sections concurrently, and return the written metrics."""

    def write_series() -> DataFrame:
        states_df = release.write("states", list_states())
        return release.write(
            "state_series", reports.get_default_state_series(get_state_cases, states_df)
        )

    sections = run_concurrently(
        release.spark,
        lambda: release.write(
            "national_totals", reports.compute_national_totals(cases, vaccination)
        ),
        write_series,
        lambda: release.write("latest_summary", build_summary()),
    )
    return reports.unpivot_report_sections(*sections)


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    state: str = reports.PREFERRED_STATE,
    strict: bool = False,
) -> DataFrame:
    """Publish national totals, the state list, one state's series and the latest summary.

    The series covers ``state``, falling back to the first state if it has no case reports. Invalid
    rows are published with a rejection reason, or fail the whole feed if ``strict`` is set.
    Returns the published metrics.
    """
    reader = FeedReader(spark, input_dir)
    validated_feeds = {feed: reader.screened(feed) for feed in FEEDS}
    if strict:
        for feed in STRICT_FEEDS:
            enforce_strict_rules(reader.raw(feed), feed)
    cases, testing, vaccination = (kept(validated_feeds[feed]) for feed in FEEDS)
    get_state_cases = partial(reader.of_state, CASES)
    list_states = partial(reports.state_list, reader.state_names(CASES), state)
    latest_df = reports.get_latest_metrics(
        reports.union_feed_metrics(testing, vaccination)
    )
    build_summary = partial(reports.rank_by_samples, latest_df)
    rejected_tables = {
        f"rejected_{feed.name}": get_rejected_rows(validated_feeds[feed])
        for feed in STRICT_FEEDS
    }
    with publish(spark, output_dir) as release:
        metrics_df, _ = run_concurrently(
            spark,
            lambda: _write_report(
                release, cases, vaccination, get_state_cases, list_states, build_summary
            ),
            lambda: release.write_all(**rejected_tables),
        )
    return metrics_df


def run_report_on_files(
    files_df: DataFrame,
    aliases: Lookup,
    output_dir: str,
    state: str = reports.PREFERRED_STATE,
) -> DataFrame:
    """Publish the same report as :func:`run_report` directly from the feeds' CSV files."""
    parse = partial(feed_files.screen_feed_files, aliases=aliases, fill_missing=False)
    with publish(files_df.sparkSession, output_dir) as release:
        records_df = write_records(
            release, "reports", _filter_by_dataset(files_df), parse, "dataset"
        )
        dataset = F.col("dataset")
        row_id = F.struct("file_id", "line_number")
        cases = records_df.filter(dataset == CASES.name).withColumn("row_id", row_id)
        return _write_report(
            release,
            cases,
            records_df.filter(dataset == VACCINATION.name),
            lambda state_name: cases.filter(F.col("state_name") == state_name),
            partial(reports.state_list, cases, state),
            partial(
                feed_files.summarise_records, records_df.filter(dataset != CASES.name)
            ),
        )


def clean_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    feed: Feed,
    strict: bool = False,
) -> DataFrame:
    """Publish one feed as the ``reports`` and ``rejected`` tables, and return ``reports``."""
    reader = FeedReader(spark, input_dir)
    if strict and feed in STRICT_FEEDS:
        enforce_strict_rules(reader.raw(feed), feed)

    def write_reports(release: Release, df: DataFrame) -> DataFrame:
        return release.write(
            "reports", fill_missing_counters(df, feed).drop("received_at")
        )

    return publish_with_rejects(reader.screened(feed), output_dir, write_reports)


def ingest_files(files_df: DataFrame, aliases: Lookup, output_dir: str) -> DataFrame:
    """Publish the cleaned records from all feed files, partitioned by dataset."""
    parse = partial(feed_files.screen_feed_files, aliases=aliases)
    with publish(files_df.sparkSession, output_dir) as release:
        return write_records(
            release, "reports", _filter_by_dataset(files_df), parse, "dataset"
        )


def ingest_counters(files_df: DataFrame, aliases: Lookup, output_dir: str) -> DataFrame:
    """Publish cleaned records with every counter in their headers; return the unpivoted counters."""
    parse = partial(feed_files.screen_all_counters, aliases=aliases)
    with publish(files_df.sparkSession, output_dir) as release:
        records_df = write_records(
            release, "reports", _filter_by_dataset(files_df), parse, "dataset"
        )
    return feed_files.unpivot_counters(records_df)


def summarise_files(files_df: DataFrame, aliases: Lookup, output_dir: str) -> DataFrame:
    """Publish each state's latest metrics directly from the testing and vaccination files."""
    metric_files_df = _filter_by_dataset(files_df, (TESTING.name, VACCINATION.name))
    parse = partial(feed_files.screen_feed_files, aliases=aliases, fill_missing=False)
    with publish(files_df.sparkSession, output_dir) as release:
        records_df = write_records(release, "reports", metric_files_df, parse)
        return release.write("latest_summary", feed_files.summarise_records(records_df))


def export_series(series_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish case series as CSV files partitioned by month, and return the rows read back."""
    with_month_df = series_df.withColumn(
        "report_month", month_label(F.col("report_date"))
    )
    export_df = with_month_df.select(*_EXPORT_HEADERS).toDF(*_EXPORT_HEADERS.values())
    with publish(series_df.sparkSession, output_dir) as release:
        return release.write_csv("series", export_df, "report_month").toDF(
            *_EXPORT_HEADERS
        )
