"""Streaming jobs for loans and applications. Each ``follow_`` job has a ``read_`` function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.plans.loans.features import VALIDATION_RULES, LoanEncoder
from tabflow.plans.loans.model import LoanModel, with_display
from tabflow.plans.loans.places import LOCATION_KEY, compute_location_risk
from tabflow.sources.releases import get_current_release
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable
from tabflow.sources.tables import LOAN_HISTORY, LOAN_REQUESTS, PROFESSION_GROUPS
from tabflow.streaming.runner import deduplicate_stream, start_stream, start_upserts

_HOUR_KEYS = ["submit_date", "submit_hour"]


def follow_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and score each application once, using the latest model as of stream startup."""
    model = LoanModel.load(get_current_release(spark, model_dir))
    table = AppendOnlyTable(spark, f"{output_dir}/answers")

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        results_df = with_display(model.answer(batch_df))
        table.append(
            batch_id,
            results_df.select("request_id", "violations", "p_default", "risk_label"),
        )

    requests_df = deduplicate_stream(
        LOAN_REQUESTS.stream(spark, input_dir), "request_id"
    )
    return start_stream(requests_df, output_dir, write_batch, every)


def read_scoring_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each application's rule violations, or its score if it is valid."""
    return AppendOnlyTable(spark, f"{output_dir}/answers").read()


def follow_rejections(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain application counts and per-rule violation counts by submission hour."""
    history_df = LOAN_HISTORY.read(spark, input_dir)
    groups_df = PROFESSION_GROUPS.read(spark, input_dir)
    encoder = LoanEncoder.learn(history_df, groups_df)
    table = UpsertTable(spark, f"{output_dir}/rejections")

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("requests", *VALIDATION_RULES)]
        return existing_df.unionByName(new_df).groupBy(*_HOUR_KEYS).agg(*sums)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        validated_df = encoder.check(batch_df).select(
            F.col("submitted_at").cast("date").alias("submit_date"),
            F.hour("submitted_at").alias("submit_hour"),
            F.split("violations", ",").alias("broken"),
        )
        violation_counts = [
            F.count_if(F.array_contains("broken", rule)).alias(rule)
            for rule in VALIDATION_RULES
        ]
        counts_df = validated_df.groupBy(*_HOUR_KEYS).agg(
            F.count("*").alias("requests"), *violation_counts
        )
        table.merge(batch_id, counts_df, merge_counts)

    requests_df = deduplicate_stream(
        LOAN_REQUESTS.stream(spark, input_dir), "request_id"
    )
    return start_stream(requests_df, output_dir, write_batch, every)


def read_rejections(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rejection count and rate for each submission hour and violated rule."""
    counts_df = UpsertTable(spark, f"{output_dir}/rejections").read()
    rejection_rate = F.try_divide("rejected", "requests").alias("rejected_share")
    return (
        counts_df.unpivot([*_HOUR_KEYS, "requests"], None, "column_name", "rejected")
        .filter("rejected > 0")
        .select(*_HOUR_KEYS, "column_name", "rejected", "requests", rejection_rate)
    )


def follow_location_risk(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert state and city default rates as settled loans arrive."""
    risk_df = compute_location_risk(LOAN_HISTORY.stream(spark, input_dir))
    return start_upserts(risk_df, output_dir, "location_risk", LOCATION_KEY, every)


def read_location_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the default rate and risk zone for each state and city."""
    return UpsertTable(spark, f"{output_dir}/location_risk").read()
