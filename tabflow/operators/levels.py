"""Index the levels of categorical columns of any cardinality."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabflow.operators.literals import create_literal_df
from tabflow.operators.lookup import Lookup
from tabflow.operators.ranking import add_row_numbers
from tabflow.session import checkpoint

# Up to this many levels are collected and indexed on the driver; more require a distributed sort.
FETCHED_LEVELS = 500


def stack_categories(
    rows: DataFrame, fields: Mapping[str, Column], *passthrough_cols: str | Column
) -> DataFrame:
    """Unpivot non-null values to (``field``, ``category``) rows, so one pass covers all fields."""
    pairs = [
        F.struct(F.lit(field).alias("field"), value.alias("category"))
        for field, value in fields.items()
    ]
    stacked = rows.select(F.inline(F.array(*pairs)), *passthrough_cols)
    return stacked.filter(F.col("category").isNotNull())


@dataclass(frozen=True)
class Levels:
    """The distinct levels of a categorical string field.

    ``places`` maps each level to its zero-based index in code-point order. ``mode`` is the most
    frequent level (the smallest on a tie) and ``mode_count`` is its frequency. Both are None if
    there are no levels.
    """

    places: Lookup
    size: int
    mode: str | None
    mode_count: int | None

    @property
    def flag_count(self) -> int:
        """Number of dummy variables: one per level, excluding the first."""
        return max(self.size - 1, 0)

    def flags(self, place: Column) -> Column:
        """Dummy-encode a level index as a 0/1 array. The first level and null give all zeros."""
        zeros = F.array_repeat(F.lit(0), self.flag_count)
        one_hot = F.array_insert(zeros, F.coalesce(place.cast("int"), F.lit(0)) + 1, 1)
        return F.slice(one_hot, 2, self.flag_count)


def learn_levels(rows: DataFrame, fields: Mapping[str, Column]) -> dict[str, Levels]:
    """Compute the non-null levels of each field in a single pass."""
    counts = stack_categories(rows, fields).groupBy("field", "category").count()
    return levels_from_counts(counts, fields)


def levels_from_counts(counts: DataFrame, fields: Iterable[str]) -> dict[str, Levels]:
    """Build each field's levels from a DataFrame of ``field``, ``category`` and ``count``."""
    head = counts.limit(FETCHED_LEVELS + 1).collect()
    if len(head) <= FETCHED_LEVELS:
        return {
            field: _low_cardinality_levels(
                counts, [r for r in head if r.field == field]
            )
            for field in fields
        }
    counts = checkpoint(counts)
    return {
        field: _high_cardinality_levels(counts.filter(F.col("field") == field))
        for field in fields
    }


def _low_cardinality_levels(counts: DataFrame, collected_rows: list[Row]) -> Levels:
    frequencies = {row.category: row["count"] for row in collected_rows}
    indices = [(level, index) for index, level in enumerate(sorted(frequencies))]
    index_df = create_literal_df(
        counts.sparkSession, indices, "category string, place bigint"
    )
    mode = min(
        frequencies, key=lambda level: (-frequencies[level], level), default=None
    )
    return Levels(
        Lookup.of_fetched(index_df, indices), len(indices), mode, frequencies.get(mode)
    )


def _high_cardinality_levels(counts: DataFrame) -> Levels:
    ranked = add_row_numbers(counts, ["category"])
    index_df = ranked.select("category", (F.col("sort_position") - 1).alias("place"))
    mode = F.min_by("category", F.struct(-F.col("count"), "category"))
    return Levels(
        Lookup.of_many(index_df),
        *counts.agg(F.count("*"), mode, F.max("count")).first()
    )
