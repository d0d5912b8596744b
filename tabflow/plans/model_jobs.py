"""Training and scoring job steps shared by all classifiers."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.validation import deduplicate_requests
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release, find_latest_release, publish
from tabflow.sources.storage import StoragePath
from tabflow.sources.tables import Table

logger = logging.getLogger(__name__)


def write_split(
    release: Release, source_df: DataFrame, split_df: DataFrame
) -> DataFrame:
    """Write the labelled train/test split, then record and log counts of unusable rows.

    The ``has_gap`` column is counted during the write; counting ``source_df`` reads no columns.
    """
    observation = Observation()
    observed_df = split_df.observe(
        observation, F.count("*").alias("rows"), F.count_if("has_gap").alias("gaps")
    )
    written_df, total_count = run_concurrently(
        release.spark,
        lambda: release.write("split", observed_df.drop("has_gap")),
        source_df.count,
    )
    labelled_count = observation.get["rows"]
    incomplete_count = observation.get["gaps"]
    counts = {
        "rows": total_count,
        "without_label": total_count - labelled_count,
        "without_feature": incomplete_count,
    }
    logger.info(
        "of %d rows, %d lack a label and %d more lack a feature", *counts.values()
    )
    release.facts["row_counts"] = counts
    return written_df


def get_provenance(spark: SparkSession, seed: int, *paths: str) -> dict[str, Any]:
    """Return the seed and input fingerprints that are saved with a trained model."""
    return {
        "seed": seed,
        "inputs": [StoragePath(spark, path).fingerprint() for path in paths],
    }


def is_trained(spark: SparkSession, model_dir: str, seed: int, *paths: str) -> bool:
    """Check whether the latest published model matches the seed and current input fingerprints."""
    release = find_latest_release(spark, model_dir)
    if release is None or not all(StoragePath(spark, path).exists() for path in paths):
        return False
    return release.facts.get("trained_from") == get_provenance(spark, seed, *paths)


def _get_submitted_columns(request_table: Table) -> list[str]:
    return [
        *(name for name in request_table.types if name != "request_id"),
        "violations",
    ]


def publish_validation(
    validated: DataFrame, request_table: Table, output_dir: str
) -> DataFrame:
    """Publish the ``valid`` and ``invalid`` tables, and return each request's validation result."""
    deduplicated = deduplicate_requests(
        validated, *_get_submitted_columns(request_table), "is_valid"
    )
    routed = deduplicated.withColumn(
        "table", F.when(F.col("is_valid"), "valid").otherwise("invalid")
    )
    columns_by_table = {"valid": deduplicated.columns, "invalid": deduplicated.columns}
    with publish(validated.sparkSession, output_dir) as release:
        valid, invalid = release.write_split(routed, columns_by_table)
    return valid.unionByName(invalid).select("request_id", "violations", "is_valid")


def publish_scores(
    predictions: DataFrame,
    request_table: Table,
    probability_column: str,
    add_display_columns: Callable[[DataFrame], DataFrame],
    output_dir: str,
    model_release: Release,
) -> DataFrame:
    """Publish one ``scores`` row per request, plus the ``invalid`` requests and their violations.

    The requests are read once. ``add_display_columns`` is applied after the shuffle.
    """
    submitted_columns = _get_submitted_columns(request_table)
    invalid_only_columns = (
        F.when(~F.col("is_valid"), F.col(name)).alias(name)
        for name in submitted_columns
    )
    scores = add_display_columns(
        deduplicate_requests(
            predictions,
            "is_valid",
            probability_column,
            "predicted",
            *invalid_only_columns
        )
    )
    target_tables = F.when(F.col("is_valid"), F.lit(["scores"])).otherwise(
        F.lit(["scores", "invalid"])
    )
    columns_by_table = {
        "scores": scores.drop(*submitted_columns).columns,
        "invalid": ["request_id", *submitted_columns, "is_valid"],
    }
    with publish(predictions.sparkSession, output_dir) as release:
        release.facts["model"] = model_release.path()
        return release.write_split(
            scores.withColumn("table", F.explode(target_tables)), columns_by_table
        )[0]


def union_history_and_requests(
    split_scores: DataFrame, request_scores: DataFrame
) -> DataFrame:
    """Union the training and scoring outputs, tagging each row with its ``row_source``."""
    key_column, label_column, split_column, *score_columns = split_scores.columns
    history = split_scores.withColumnRenamed(key_column, "row_key").withColumn(
        "row_source", F.lit("history")
    )
    requests = request_scores.selectExpr(
        "'request' AS row_source", "request_id AS row_key", "*"
    )
    combined = history.unionByName(requests, allowMissingColumns=True)
    return combined.select(
        "row_source", "row_key", label_column, split_column, "is_valid", *score_columns
    )
