"""Column expressions for recoding and encoding categorical values."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def encode_codes(category: Column, codes: Mapping[str, Any], default: Any) -> Column:
    """Map a category to its code, or to ``default`` (a literal or column) if unmapped or null."""
    matches = [F.when(category == name, code) for name, code in codes.items()]
    return F.coalesce(*matches, F.lit(default))


def canonicalize(category: Column, replacements: Mapping[str, str]) -> Column:
    """Replace whole values by exact match. Replacements are not chained."""
    return encode_codes(category, replacements, default=category)


def collapse_categories(
    category: Column, levels: Collection[str], label: str
) -> Column:
    """Replace every value in ``levels`` with a single label."""
    return F.when(category.isin(*levels), label).otherwise(category)


def one_hot(
    category: Column, levels: Sequence[str], baseline: str | None = None
) -> dict[str, Column]:
    """Return a 0/1 indicator column per level, dropping the baseline (by default the first level).

    The baseline, unknown values and nulls all encode as zeros, so a row's encoding does not
    depend on the other rows in its batch.
    """
    encoded_levels = (
        levels[1:]
        if baseline is None
        else [name for name in levels if name != baseline]
    )
    return {level: flag(category == level) for level in encoded_levels}


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if out of range.

    The first bin also includes its lower edge.
    """
    if len(edges) != len(labels) + 1 or sorted(set(edges)) != list(edges):
        raise ValueError("edges must rise strictly and number one more than the labels")
    binned = F.when(value < edges[0], None)
    for upper_edge, label in zip(edges[1:], labels):
        binned = binned.when(value <= upper_edge, label)
    return binned
