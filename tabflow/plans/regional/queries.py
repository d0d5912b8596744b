"""Regional queries over a data directory. Writes go to the session's shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.screening import kept
from tabflow.plans.regional import audits, forecast, incremental, jobs, reports, trends
from tabflow.plans.regional.feeds import (
    CASES,
    FEEDS,
    TESTING,
    UNASSIGNED,
    VACCINATION,
    FeedReader,
    union_feeds,
)
from tabflow.session import make_scratch_path
from tabflow.sources.releases import publish_table
from tabflow.sources.stored_tables import UpsertTable
from tabflow.sources.tables import CSV_FILES


def _read_metrics(reader: FeedReader) -> DataFrame:
    return reports.union_feed_metrics(
        reader.reports(TESTING), reader.reports(VACCINATION)
    )


def regional_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report: national totals, one state's series and latest metrics per state."""
    return jobs.run_report(spark, data_dir, make_scratch_path(spark, "regional-report"))


def regional_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report directly from the uploaded CSV files."""
    files_df = CSV_FILES.read(spark, data_dir)
    aliases = FeedReader(spark, data_dir).aliases
    return jobs.run_report_on_files(
        files_df, aliases, make_scratch_path(spark, "regional-report")
    )


def state_summary_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's latest samples, doses and people vaccinated from the uploaded files."""
    files_df = CSV_FILES.read(spark, data_dir)
    aliases = FeedReader(spark, data_dir).aliases
    return jobs.summarise_files(
        files_df, aliases, make_scratch_path(spark, "file-summary")
    )


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files for all three feeds into one cleaned table."""
    files_df = CSV_FILES.read(spark, data_dir)
    aliases = FeedReader(spark, data_dir).aliases
    return jobs.ingest_files(
        files_df, aliases, make_scratch_path(spark, "feed-files")
    ).drop("line_number")


def clean_feed_file_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every counter from the uploaded feed files, regardless of header name."""
    files_df = CSV_FILES.read(spark, data_dir)
    aliases = FeedReader(spark, data_dir).aliases
    return jobs.ingest_counters(
        files_df, aliases, make_scratch_path(spark, "feed-counters")
    )


def clean_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the case feed: parse dates, normalise state names and cast counters to integers.

    Undated rows are retained.
    """
    return jobs.clean_feed(
        spark, data_dir, make_scratch_path(spark, "clean-cases"), CASES
    )


def clean_testing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the testing feed, removing rows with missing or malformed dates or fractional counts."""
    return jobs.clean_feed(
        spark, data_dir, make_scratch_path(spark, "clean-testing"), TESTING
    )


def clean_vaccination_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vaccination feed, removing undated rows, national rollups and fractional counts."""
    return jobs.clean_feed(
        spark, data_dir, make_scratch_path(spark, "clean-vaccination"), VACCINATION
    )


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all three feeds, each with its own date rule, and union them into one table."""
    reader = FeedReader(spark, data_dir)
    return union_feeds({feed: reader.cleaned(feed) for feed in FEEDS}).drop(
        "received_at"
    )


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national totals. Missing case counters total 0; missing doses or dates show ``N/A``."""
    optional_columns = [*CASES.counters, VACCINATION.date_column, *VACCINATION.counters]
    reader = FeedReader(spark, data_dir, optional_columns)
    return reports.compute_national_totals(
        reader.reports(CASES), reader.reports(VACCINATION)
    )


def latest_case_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case reports for the feed's latest date, with their share of confirmed cases."""
    return reports.get_latest_day_reports(FeedReader(spark, data_dir).cleaned(CASES))


def state_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's time series of confirmed, cured and active cases for charting."""
    return reports.build_case_series(FeedReader(spark, data_dir).cleaned(CASES))


def state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case series for the default state."""
    reader = FeedReader(spark, data_dir)
    states_df = reports.state_list(reader.state_names(CASES))
    return reports.get_default_state_series(
        lambda state: reader.of_state(CASES, state), states_df
    )


def state_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states available for a report, in order, with the default flagged."""
    return reports.state_list(FeedReader(spark, data_dir).state_names(CASES))


def latest_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's latest non-null samples, doses and people vaccinated.

    States are ranked by samples descending.
    """
    latest_df = reports.get_latest_metrics(_read_metrics(FeedReader(spark, data_dir)))
    output_dir = make_scratch_path(spark, "state-summary")
    return publish_table(
        reports.rank_by_samples(latest_df), output_dir, "latest_summary"
    )


def state_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest metrics, with active cases, fatality rate and positivity."""
    reader = FeedReader(spark, data_dir)
    return reports.build_scoreboard(reader.reports(CASES), _read_metrics(reader))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all case series as CSV files partitioned by month, and read them back."""
    return jobs.export_series(
        state_case_series(spark, data_dir), make_scratch_path(spark, "series-csv")
    )


def testing_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert testing reports in batches and return the current row per state and day."""
    table = UpsertTable(spark, make_scratch_path(spark, "current-testing"))
    incremental.load_testing(table, FeedReader(spark, data_dir))
    return incremental.current_testing(table)


def latest_state_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest metrics and their dates, upserted in two batches per feed."""
    table = UpsertTable(spark, make_scratch_path(spark, "current-figures"))
    incremental.load_figures(table, FeedReader(spark, data_dir), batches=2)
    return incremental.current_figures(table)


def national_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily national totals, as reported and with non-reporting states forward-filled."""
    return trends.compute_national_daily_totals(
        FeedReader(spark, data_dir).cleaned(CASES)
    )


def state_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's new cases per report date, with a seven-day rolling average."""
    return trends.compute_daily_growth(FeedReader(spark, data_dir).reports(CASES))


def state_positivity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily positivity rate, using the latest testing total as of that day."""
    reader = FeedReader(spark, data_dir)
    return trends.compute_positivity_as_of(
        reader.reports(CASES), reader.reports(TESTING)
    )


def state_summary_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish month-end snapshots of each state's latest metrics, partitioned by month."""
    snapshots_df = trends.build_month_end_snapshots(
        _read_metrics(FeedReader(spark, data_dir))
    )
    output_dir = make_scratch_path(spark, "month-ends")
    return publish_table(
        snapshots_df.hint("rebalance", "month_end"),
        output_dir,
        "summaries",
        "month_end",
    )


def top_active_states_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by active cases for each report date."""
    return trends.rank_states_by_active_cases(
        FeedReader(spark, data_dir).cleaned(CASES)
    )


def state_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast low, expected and high case totals for two weeks after each state's last report."""
    return forecast.forecast_cases(
        trends.aggregate_daily_confirmed(FeedReader(spark, data_dir).reports(CASES))
    )


def state_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast using each state's last two weeks as the holdout set."""
    return forecast.backtest(
        trends.aggregate_daily_confirmed(FeedReader(spark, data_dir).reports(CASES))
    )


def strict_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict validation on the testing and vaccination feeds, reporting the first violation."""
    testing_result, vaccination_result = (
        audits.check_strict_rules(feed.table.read(spark, data_dir), feed)
        for feed in jobs.STRICT_FEEDS
    )
    return testing_result.unionByName(vaccination_result)


def feed_cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept, dropped and rejected during cleaning, by feed and reason."""
    reader = FeedReader(spark, data_dir)
    return union_feeds(
        {
            feed: audits.count_cleaning_outcomes(
                reader.raw(feed), reader.screened(feed)
            )
            for feed in FEEDS
        }
    )


def vaccination_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's daily national dose rollups against the sum across states."""
    with_rollups_df = FeedReader(spark, data_dir).screened(
        VACCINATION, removed=[UNASSIGNED]
    )
    return audits.reconcile_rollups(kept(with_rollups_df))


def feed_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states with missing days, duplicate reports or stale data in each feed."""
    reader = FeedReader(spark, data_dir)
    return audits.find_reporting_gaps({feed: reader.reports(feed) for feed in FEEDS})


def state_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw state name is normalised, with suggested aliases for misspellings."""
    reader = FeedReader(spark, data_dir)
    return audits.audit_state_names(map(reader.raw, FEEDS), reader.aliases)
