"""Latest values of time series, using map-side aggregation to reduce hot keys before shuffling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_DATE_RANK = -(2**31)
_TIEBREAKS_PER_DAY = Decimal(2**64)


def recency_rank(date: Column, tiebreaker: Column) -> Column:
    """Return a rank that is higher for later dates and, within a date, for a lower ``tiebreaker``.

    Null dates rank lowest. Encoding the rank as a decimal instead of a struct lets Spark use hash
    aggregation rather than sort aggregation.
    """
    epoch_day = F.coalesce(F.unix_date(date), F.lit(_NULL_DATE_RANK)).cast(
        "decimal(10,0)"
    )
    return epoch_day * F.lit(_TIEBREAKS_PER_DAY) - tiebreaker


def latest_non_null(value_col: str, rank: Column) -> Column:
    """Return an aggregate for the highest-ranked non-null value, or null if there is none."""
    return F.max_by(value_col, F.when(F.col(value_col).isNotNull(), rank)).alias(
        value_col
    )


def latest_non_null_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], rank: Column
) -> DataFrame:
    """Return the latest non-null value of each column per key.

    Columns are aggregated independently, so a row may mix dates. Rows with a null key are dropped.
    """
    ranked = df.dropna(subset=list(keys)).withColumn("_rank", rank)
    return ranked.groupBy(*keys).agg(
        *(latest_non_null(c, F.col("_rank")) for c in value_cols)
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key in ``order_by`` order, preserving nulls."""
    value_cols = [column for column in df.columns if column not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Return all rows with the table's latest date, or no rows if every date is null."""
    return df.filter(F.col(date_col) == df.agg(F.max(date_col)).scalar())
