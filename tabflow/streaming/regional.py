"""Streaming jobs for the regional feeds. Each ``follow_`` job has a matching ``read_`` function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.lookup import Lookup
from tabflow.operators.screening import kept, get_rejected_rows
from tabflow.plans.regional.feed_files import screen_feed_files
from tabflow.plans.regional.feeds import (
    CASES,
    TESTING,
    VACCINATION,
    FeedReader,
    fill_missing_counters,
)
from tabflow.plans.regional.reports import (
    METRICS,
    union_feed_metrics,
    get_latest_metrics,
)
from tabflow.plans.regional.trends import (
    STATE_DAY_KEY,
    aggregate_daily_cases_and_samples,
)
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable
from tabflow.sources.tables import CSV_FILES
from tabflow.sources.uploads import FEED_FOLDERS
from tabflow.streaming.runner import deduplicate_stream, start_stream, start_upserts


def follow_feed_files(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Parse and validate feed files into the ``records`` table, skipping duplicate uploads.

    Uploads are deduplicated on a digest of their dataset, name and text, which keeps the contents
    out of the shuffle and state store. New uploads are then read from the source and parsed once.
    """
    aliases = FeedReader(spark, input_dir).aliases
    table = AppendOnlyTable(spark, f"{output_dir}/records")

    def write_batch(batch_id: int, new_files_df: DataFrame) -> None:
        file_id = F.col("file_id")
        in_range = file_id.between(
            *new_files_df.agg(F.min(file_id), F.max(file_id)).first()
        )
        lookup = Lookup.of(
            new_files_df.select(file_id.cast("string"), F.lit(True).alias("wanted"))
        )
        candidates_df = CSV_FILES.read(spark, input_dir).filter(in_range)
        uploads_df = lookup.attach(
            candidates_df, file_id.cast("string"), "wanted"
        ).filter("wanted")
        table.append(batch_id, screen_feed_files(uploads_df, aliases))

    digest = F.unhex(
        F.sha2(F.to_json(F.struct("dataset", "file_name", "csv_text")), 256)
    )
    files_df = CSV_FILES.stream(spark, input_dir).filter(
        F.col("dataset").isin(*FEED_FOLDERS)
    )
    digests_df = deduplicate_stream(
        files_df.select("file_id", digest.alias("digest")), "digest"
    )
    return start_stream(digests_df, output_dir, write_batch, every)


def read_rejected_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rejected records with their source file and rejection reason."""
    return get_rejected_rows(AppendOnlyTable(spark, f"{output_dir}/records").read())


def read_loaded_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the uploads, records and states loaded for each dataset and date."""
    records_df = AppendOnlyTable(spark, f"{output_dir}/records").read()
    valid_df = kept(records_df).dropna(subset=["report_date"])
    return valid_df.groupBy("dataset", "report_date").agg(
        F.count_distinct("file_id").alias("uploads"),
        F.count("*").alias("reports"),
        F.count_distinct("state_name").alias("states"),
    )


def follow_state_summary(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each state's latest metrics. Late-arriving rows never overwrite newer values."""
    feeds = FeedReader(spark, input_dir)
    latest_df = get_latest_metrics(
        union_feed_metrics(feeds.stream(TESTING), feeds.stream(VACCINATION))
    )
    summary_df = latest_df.fillna(0, list(METRICS))
    return start_upserts(summary_df, output_dir, "summary", ["state_name"], every)


def read_state_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each state's latest counts of samples, doses and people vaccinated."""
    return UpsertTable(spark, f"{output_dir}/summary").read()


def follow_national_totals(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert case and death totals per date. Late-arriving rows count toward their report date."""
    cases_df = fill_missing_counters(FeedReader(spark, input_dir).stream(CASES), CASES)
    totals_df = (
        cases_df.dropna(subset=["report_date"])
        .groupBy("report_date")
        .agg(
            F.count("*").alias("reports"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
        )
    )
    return start_upserts(totals_df, output_dir, "totals", ["report_date"], every)


def read_national_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the totals per date, flagging the most recent date with ``is_latest``."""
    totals_df = UpsertTable(spark, f"{output_dir}/totals").read()
    latest_date = totals_df.agg(F.max("report_date")).scalar()
    return totals_df.withColumn("is_latest", F.col("report_date") == latest_date)


def follow_positivity(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the positivity rate per state and day, however late the cases or tests arrive."""
    feeds = FeedReader(spark, input_dir)
    daily_df = aggregate_daily_cases_and_samples(
        feeds.stream(CASES), feeds.stream(TESTING)
    ).dropna()
    positivity_df = daily_df.withColumn(
        "positivity", F.try_divide("confirmed", "samples")
    )
    return start_upserts(positivity_df, output_dir, "pairs", STATE_DAY_KEY, every)


def read_positivity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return confirmed cases, samples and their ratio for each state and day that has both."""
    return UpsertTable(spark, f"{output_dir}/pairs").read()
