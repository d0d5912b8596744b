"""Helpers for reshaping columns and filtering by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.errors import InputError


def quoted(name: str) -> str:
    """Quote a column name for use in SQL. The name may contain spaces, dots or slashes."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.col(quoted(name))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, so a date that is parsed and
    then filtered on gets parsed two or three times. A single-row generator acts as an optimiser
    barrier without breaking whole-stage code generation.
    """
    barrier = F.explode_outer(F.array(F.struct(*columns))).alias("_computed")
    computed = rows.withColumns(columns).select("*", barrier)
    return computed.selectExpr(
        f"* EXCEPT (_computed, {', '.join(columns)})", "_computed.*"
    )


def align_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, filling missing columns with 0 and preserving existing nulls."""
    existing_cols = set(rows.columns)
    zero = F.lit(0).cast("bigint")
    return rows.select(
        *(named(c) if c in existing_cols else zero.alias(c) for c in columns)
    )


def append_columns(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Full outer join two DataFrames on a key that is unique in each."""
    common_cols = {c.lower() for c in left.columns} & {c.lower() for c in right.columns}
    if common_cols != {join_key.lower()}:
        raise InputError(
            f"the tables must share only {join_key}, but share {sorted(common_cols)}"
        )
    return left.join(right, join_key, "full")


def is_not_in(value: Column, excluded: Collection[str]) -> Column:
    """Test that a value is not in ``excluded``. Unlike ``NOT IN``, this is true for null."""
    return ~value.isin(*excluded).eqNullSafe(True)


def exclude_values(
    rows: DataFrame, column: str, excluded: Collection[str]
) -> DataFrame:
    """Filter out rows whose ``column`` value is in ``excluded``, keeping nulls."""
    return rows.filter(is_not_in(named(column), excluded))


def sum_or_zero(rows: DataFrame, column: str) -> Column:
    """Return a sum aggregate that is 0 if the column is missing or has no non-null values."""
    values = named(column) if column in rows.columns else F.lit(0)
    return F.coalesce(F.sum(values), F.lit(0)).alias(column)
