"""Distributed row numbering that avoids moving a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.lookup import Lookup
from tabflow.session import checkpoint

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: str | None = None,
    name: str = "sort_position",
) -> DataFrame:
    """Number rows from 1 in the given order, globally or ``within`` a column's non-null groups.

    ``row_number()`` sorts each group in a single task. Here, range partitioning balances the rows
    regardless of group size; each partition numbers its own rows, and only per-partition counts
    are accumulated. The ordering must have no ties, so that numbering is deterministic across
    task retries. The checkpoint fixes the partitioning for the two reads that follow.
    """
    sorted_df = df.orderBy(within, *order_by) if within else df.orderBy(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "_stretch", F.shiftright("_slot", _ROW_INDEX_BITS)
    )
    with_offsets_df = (
        _add_group_offsets(indexed_df, within)
        if within
        else _add_global_offsets(indexed_df)
    )
    return with_offsets_df.select(
        *df.columns, (F.col("_slot") + F.col("_shift") + 1).alias(name)
    )


def _add_global_offsets(indexed_df: DataFrame) -> DataFrame:
    """Add the offset from row ID to global position, using one count per shuffle partition."""
    counts = dict(indexed_df.groupBy("_stretch").count().collect())
    sizes = [
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    ]
    rows_before = ",".join(map(str, accumulate(sizes, initial=0)))
    offsets = F.split(F.lit(rows_before), ",").cast("array<bigint>")
    offset = F.get(offsets, F.col("_stretch").cast("int"))
    return indexed_df.withColumn(
        "_shift", offset - F.shiftleft("_stretch", _ROW_INDEX_BITS)
    )


def _add_group_offsets(indexed_df: DataFrame, group_col: str) -> DataFrame:
    """Add the offset from row ID to position within the group.

    The window processes only one row per group and partition.
    """
    cumulative_window = Window.partitionBy(group_col).orderBy("_stretch")
    rows_before = F.sum("_rows").over(cumulative_window) - F.col("_rows")
    join_key = F.concat_ws("/", "_stretch", group_col)
    offsets_df = (
        indexed_df.groupBy(group_col, "_stretch")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first"))
        .select(join_key.alias("run"), (rows_before - F.col("_first")).alias("shift"))
    )
    return Lookup.of_many(offsets_df).attach(indexed_df, join_key, "_shift")


def rank_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with their ``sort_position`` in code-point order."""
    return add_row_numbers(df.select(column).dropna().distinct(), [column])
