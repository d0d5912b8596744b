"""Quarantining invalid rows instead of failing the job or silently dropping them.

A *screened* DataFrame has two extra columns: ``reason``, which is null for valid rows, and
``source``, the original input row. One set of rules thus yields both the valid and rejected rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "reason"
SOURCE_COLUMN = "source"


def start_screening(
    df: DataFrame, source_cols: Sequence[str], reason: Column | None = None
) -> DataFrame:
    """Add the screening columns, capturing ``source_cols`` for the rejected-row output."""
    return df.withColumns(
        {
            REASON_COLUMN: F.lit(reason).cast("string"),
            SOURCE_COLUMN: F.struct(*source_cols),
        }
    )


def reject_rows(screened_df: DataFrame, *reasons: Column) -> DataFrame:
    """Mark rows as rejected if any of ``reasons`` is non-null. Only the first reason is kept."""
    return screened_df.withColumn(REASON_COLUMN, F.coalesce(REASON_COLUMN, *reasons))


def filter_valid_rows(screened_df: DataFrame, condition: Column) -> DataFrame:
    """Drop valid rows that fail ``condition`` without rejecting them. Keep all rejected rows."""
    return screened_df.filter(condition | F.col(REASON_COLUMN).isNotNull())


def finish_screening(screened_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and the screening columns, setting ``source`` to null for valid rows."""
    source = F.when(F.col(REASON_COLUMN).isNotNull(), F.col(SOURCE_COLUMN))
    return screened_df.select(*columns, REASON_COLUMN, source.alias(SOURCE_COLUMN))


def kept(screened_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the screening columns."""
    return screened_df.filter(F.col(REASON_COLUMN).isNull()).drop(
        REASON_COLUMN, SOURCE_COLUMN
    )


def get_rejected_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values and rejection reason.

    Few rows are expected, so they are rebalanced to avoid writing one small file per task.
    """
    rejected_df = screened_df.filter(F.col(REASON_COLUMN).isNotNull())
    return rejected_df.select(f"{SOURCE_COLUMN}.*", REASON_COLUMN).hint("rebalance")
