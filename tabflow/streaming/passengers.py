"""Streaming survival scoring for passenger requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.plans.passengers.features import LABEL
from tabflow.plans.passengers.model import SurvivalModel, labelled
from tabflow.session import run_concurrently
from tabflow.sources.releases import get_current_release
from tabflow.sources.stored_tables import AppendOnlyTable
from tabflow.sources.tables import PASSENGER_REQUESTS
from tabflow.streaming.runner import deduplicate_stream, start_stream


def follow_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ``scores``, and also write invalid requests to ``invalid``."""
    model = SurvivalModel.load(get_current_release(spark, model_dir))

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        results_df = model.answer(batch_df)
        scores_df = results_df.select(
            "request_id", "submitted_at", "passenger_id", "p_survive"
        )
        invalid_df = results_df.filter("NOT is_valid").select(
            *batch_df.columns, "violations"
        )
        run_concurrently(
            spark,
            lambda: AppendOnlyTable(spark, f"{output_dir}/scores").append(
                batch_id, scores_df
            ),
            lambda: AppendOnlyTable(spark, f"{output_dir}/invalid").append(
                batch_id, invalid_df
            ),
        )

    requests_df = deduplicate_stream(
        PASSENGER_REQUESTS.stream(spark, input_dir), "request_id"
    )
    return start_stream(requests_df, output_dir, write_batch, every)


def read_daily_quality(passengers_df: DataFrame, output_dir: str) -> DataFrame:
    """Return each submission date's mean probability and the Brier score of its labelled requests.

    Labels are joined at read time, so late-arriving labels are included. Scores are pre-aggregated
    by date and passenger to avoid join skew from hot keys and null IDs.
    """
    p_survive = F.col("p_survive")
    label = F.col(LABEL)
    passenger_totals_df = (
        AppendOnlyTable(passengers_df.sparkSession, f"{output_dir}/scores")
        .read()
        .groupBy(
            F.col("submitted_at").cast("date").alias("submit_date"), "passenger_id"
        )
        .agg(
            F.count("*").alias("requests"),
            F.count(p_survive).alias("scored"),
            F.sum(p_survive).alias("probability"),
            F.sum((1 - p_survive) ** 2).alias("error_if_1"),
            F.sum(p_survive**2).alias("error_if_0"),
        )
    )
    labels_df = (
        labelled(passengers_df).filter("passenger_id > 0").select("passenger_id", LABEL)
    )
    squared_error = F.when(label == 1, F.col("error_if_1")).when(
        label == 0, F.col("error_if_0")
    )
    labelled_count = F.sum(F.when(label.isNotNull(), F.col("scored")).otherwise(0))
    return (
        passenger_totals_df.join(labels_df, "passenger_id", "left")
        .groupBy("submit_date")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("scored").alias("scored"),
            F.try_divide(F.sum("probability"), F.sum("scored")).alias(
                "mean_probability"
            ),
            labelled_count.alias("labelled"),
            F.try_divide(F.sum(squared_error), labelled_count).alias("brier_score"),
        )
    )
