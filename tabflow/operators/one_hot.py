"""One-hot encoding into named columns, with category levels fixed at fit time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabflow.functions.categories import flag
from tabflow.operators.columns import named
from tabflow.operators.levels import stack_categories
from tabflow.operators.literals import create_literal_df
from tabflow.sources.releases import Release


class OneHotColumn(NamedTuple):
    """The flag column for one level. ``stored_name`` differs from ``name`` only on a collision."""

    source: str
    level: str
    name: str
    stored_name: str


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes categorical columns as one-hot flag columns.

    The levels become part of the output schema, so Spark's planner holds all of them. Models do
    not need these columns: see ``levels.Levels``, which stores the levels in a table.
    """

    flags: Sequence[OneHotColumn]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        prefixes: Mapping[str, str],
        left_out: Mapping[str, str] | None = None,
    ) -> "OneHotEncoder":
        """Fit one ``prefix_level`` flag per non-null level of each column, in code-point order.

        The first level is dropped as the baseline, unless ``left_out`` specifies another for that
        column. Spark cannot store names that differ only in case, so the later one gets a suffix
        such as ``~2``.
        """
        string_cols = {column: named(column).cast("string") for column in prefixes}
        distinct_levels = sorted(stack_categories(df, string_cols).distinct().collect())
        flags = []
        used_names = {column.lower() for column in df.columns}
        for column, prefix in prefixes.items():
            levels = [level for field, level in distinct_levels if field == column]
            baseline = (left_out or {}).get(column, min(levels, default=None))
            for level in (level for level in levels if level != baseline):
                name = f"{prefix}_{level}"
                candidates = chain([name], (f"{name}~{suffix}" for suffix in count(2)))
                stored_name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
                used_names.add(stored_name.lower())
                flags.append(OneHotColumn(column, level, name, stored_name))
        return cls(flags)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the flag columns. Nulls, unseen levels and the baseline level encode as all zeros."""
        flag_cols = (
            flag(named(spec.source).cast("string") == spec.level).alias(
                spec.stored_name
            )
            for spec in self.flags
        )
        return df.select("*", *flag_cols)

    def save(self, release: Release) -> None:
        """Write the encoder to a release as the ``flag_columns`` table."""
        records = [(index, *spec) for index, spec in enumerate(self.flags)]
        schema = (
            "place int, source string, level string, name string, stored_name string"
        )
        release.write("flag_columns", create_literal_df(release.spark, records, schema))

    @classmethod
    def load(cls, release: Release) -> "OneHotEncoder":
        """Load an encoder written to a release by :meth:`save`."""
        return cls(
            [
                OneHotColumn(*row[1:])
                for row in sorted(release.read("flag_columns").collect())
            ]
        )
