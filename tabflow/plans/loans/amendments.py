"""Upserting new and amended loans into the history and updating the stored location rates.

``changes_df`` always has one row per loan, as returned by ``files.get_latest_changes``. The join
key ``loan_id`` is unique, so the joins cannot be skewed. They all keep the history on the left, so
Spark need not shuffle it when the changes are small enough to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.plans.loans.places import LOCATION_KEY, count_loans_by_location, with_risk


def apply_changes(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the changes into the history. A change replaces the whole row, including with nulls."""
    unchanged_df = history_df.join(changes_df, "loan_id", "left_anti")
    return unchanged_df.unionByName(changes_df.select(*history_df.columns))


def apply_changes_with_kind(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Like :func:`apply_changes`, but add ``change_kind``: inserted, updated or unchanged."""
    values = F.struct(*(column for column in history_df.columns if column != "loan_id"))
    old, new = F.col("old"), F.col("new")
    incoming_df = changes_df.select("loan_id", values.alias("new"))
    joined_df = history_df.select("loan_id", values.alias("old")).join(
        incoming_df, "loan_id", "left"
    )
    kind = F.when(new.isNull() | (new == old), "unchanged").otherwise("updated")
    existing_df = joined_df.select(
        "loan_id", F.coalesce(new, old).alias("new"), kind.alias("change_kind")
    )
    matched_ids_df = history_df.select("loan_id").join(
        changes_df, "loan_id", "left_semi"
    )
    inserted_df = incoming_df.join(matched_ids_df, "loan_id", "left_anti").select(
        "*", F.lit("inserted")
    )
    return existing_df.union(inserted_df).select("loan_id", "new.*", "change_kind")


def update_risk_rates(
    risk_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Update location rates by retracting the loans in ``before_df`` and adding ``after_df``.

    A location left with no loans is retained for this update only, with a null rate and zone.
    """
    retractions_df = before_df.withColumn("sign", F.lit(-1))
    deltas_df = retractions_df.unionByName(
        after_df.select(*before_df.columns).withColumn("sign", F.lit(1))
    )
    stored_df = risk_df.filter("loans > 0").select(
        *LOCATION_KEY, "loans", "defaults", "risk_zone"
    )
    counts_df = (
        stored_df.unionByName(
            count_loans_by_location(deltas_df, F.col("sign")), allowMissingColumns=True
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("defaults").alias("defaults"),
            F.max("risk_zone").alias("old_zone"),
        )
    )
    zone_changed = ~F.col("risk_zone").eqNullSafe(F.col("old_zone"))
    metric_cols = ["loans", "defaults", "risk_rate", "risk_zone", "old_zone"]
    return with_risk(counts_df).select(
        *LOCATION_KEY, *metric_cols, zone_changed.alias("zone_changed")
    )
