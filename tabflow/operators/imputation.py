"""Missing-value imputation using group medians and column modes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.operators.columns import named
from tabflow.operators.lookup import Lookup
from tabflow.operators.ranking import add_row_numbers

# Maximum number of distinct (group, value) pairs for computing medians in memory.
MEDIAN_DISTINCT_VALUES = 100_000

# The rank error of an approximate median is at most the group size divided by this value.
_SKETCH_ACCURACY = 1_000


def _grouped_values(rows: DataFrame, group: Column, value: Column) -> DataFrame:
    return rows.select(group.alias("group"), value.alias("value")).dropna(
        subset=["group"]
    )


def group_medians(rows: DataFrame, group: Column, value: Column) -> DataFrame:
    """Compute the exact ``median`` per non-null ``group``, or null if all its values are null.

    For an even count, the two middle values are averaged. High-cardinality columns use a
    distributed sort instead of in-memory value counts.
    """
    values = _grouped_values(rows, group, value)
    counts = (
        values.groupBy("group", "value")
        .count()
        .limit(MEDIAN_DISTINCT_VALUES + 1)
        .toArrow()
    )
    if len(counts) <= MEDIAN_DISTINCT_VALUES:
        median = F.percentile("value", 0.5, frequency=F.col("count")).alias("median")
        return (
            rows.sparkSession.createDataFrame(counts)
            .coalesce(1)
            .groupBy("group")
            .agg(median)
        )

    group_sizes = Lookup.of(values.groupBy("group").agg(F.count("value").alias("size")))
    # No tiebreaker is needed because tied rows are identical in both columns.
    ranked = add_row_numbers(values.dropna(), ["value"], within="group", name="place")
    is_middle = (2 * F.col("place") - F.col("size")).between(0, 2)
    middle_rows = group_sizes.attach(ranked, F.col("group"), "size").filter(is_middle)
    medians = middle_rows.groupBy("group").agg(F.avg("value").alias("median"))
    return group_sizes.table.select("group").join(medians, "group", "left")


def approx_group_medians(rows: DataFrame, group: Column, value: Column) -> DataFrame:
    """Approximate :func:`group_medians` in one pass, using a mergeable sketch of bounded size."""
    median = F.percentile_approx("value", 0.5, _SKETCH_ACCURACY).alias("median")
    return _grouped_values(rows, group, value).groupBy("group").agg(median)


def fill_by_group(
    rows: DataFrame, column: str, group: Column, fill_values: Lookup
) -> DataFrame:
    """Impute a column's nulls with per-group values, and flag the imputed rows in ``filled``.

    Non-null values are preserved, including in rows that have no group.
    """
    value, fill = F.col(column), F.col("_fill")
    output_cols = {
        column: F.coalesce(value, fill),
        "filled": value.isNull() & fill.isNotNull(),
    }
    return (
        fill_values.attach(rows, group, "_fill").withColumns(output_cols).drop("_fill")
    )


def fill_with_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column's nulls with its mode, choosing the smallest value on a tie.

    Adds ``filled_columns``, a comma-separated list of the columns imputed in each row. All columns
    are counted in one pass regardless of type or cardinality, and only the modes are collected.
    Raises :class:`InputError` if the input is non-empty and a column is entirely null.
    """
    aliases = [f"value_{i}" for i in range(len(columns))]
    values = rows.select(*map(named, columns)).toDF(*aliases)
    counts = values.groupingSets([[alias] for alias in aliases], *aliases).count()
    ranks = {
        c: F.when(F.col(c).isNotNull(), F.struct(-F.col("count"), c)) for c in aliases
    }
    num_groups, *modes = counts.agg(
        F.count("*"), *(F.min_by(c, ranks[c]) for c in aliases)
    ).first()
    all_null_cols = [column for column, mode in zip(columns, modes) if mode is None]
    if num_groups and all_null_cols:
        raise InputError(f"cannot fill {' or '.join(all_null_cols)}: no value is known")
    imputed_cols = {
        column: F.coalesce(named(column), F.lit(mode).cast(field.dataType))
        for column, mode, field in zip(columns, modes, values.schema)
    }
    imputed_names = F.concat_ws(
        ",", *(F.when(named(column).isNull(), column) for column in columns)
    )
    return rows.withColumns({**imputed_cols, "filled_columns": imputed_names})
