"""Logistic model scoring with native column expressions, for both batch and streaming data."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.scores import predicted_class, probability
from tabflow.operators.columns import named, quoted

INTERCEPT = "intercept"

# A sum of hundreds of terms nests too deeply for Spark to analyse, so terms are summed in chunks.
_TERMS_PER_SUM = 32


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with an intercept, one weight per feature column, and one-hot flag weights.

    ``flag_weights`` maps each level-index column to its weights, starting at index 1. Weights are
    looked up by index, so the scoring cost does not depend on the number of levels.
    """

    intercept: float
    weights: Mapping[str, float]
    flag_weights: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @property
    def terms(self) -> dict[str, float]:
        """The intercept followed by the feature weights."""
        return {INTERCEPT: self.intercept, **self.weights}

    @property
    def norm(self) -> float:
        """The L2 norm of the weights, excluding the intercept."""
        return math.hypot(*self.weights.values(), *chain(*self.flag_weights.values()))

    def margin(self) -> Column:
        """Return the log odds of class 1, or null if any dense feature is null."""
        dense_margin = _build_margin(
            self.weights, [_to_double_literal(weight) for weight in self.terms.values()]
        )
        return sum(
            (get_flag_weight(*category) for category in self.flag_weights.items()),
            dense_margin,
        )

    def score(
        self, df: DataFrame, output_col: str, only: Column | bool = True
    ) -> DataFrame:
        """Add ``margin``, the probability as ``output_col``, and ``predicted``.

        All three are null for rows that do not satisfy ``only``.
        """
        return _with_scores(df, F.when(F.lit(only), self.margin()), output_col)

    def decide(self, df: DataFrame, output_col: str) -> DataFrame:
        """Like :meth:`score`, but predict class 1 for any positive margin, however small."""
        return self.score(df, output_col).withColumn(
            "predicted", (F.col("margin") > 0).cast("int")
        )


def score_by_segment(
    df: DataFrame,
    output_col: str,
    features: Sequence[str],
    models: Sequence[LogisticModel],
    segment_col: str,
) -> DataFrame:
    """Like ``LogisticModel.score``, with ``segment_col`` holding each row's 1-based model index.

    Each model's weights apply to ``features`` in order. Weights are looked up per row, because one
    expression per model would generate a method too large for the JVM to compile.
    """
    weights_by_term = zip(
        *(map(_to_double_literal, model.terms.values()) for model in models),
        strict=True,
    )
    term_exprs = [
        f"element_at(array({', '.join(weights)}), {quoted(segment_col)})"
        for weights in weights_by_term
    ]
    return _with_scores(df, _build_margin(features, term_exprs), output_col)


def get_flag_weight(index_col: str, weights: Sequence[float]) -> Column:
    """Look up the flag weight by 1-based level index; 0 for the baseline level and for null."""
    weight_array = F.split(F.lit(",".join(map(repr, [0.0, *weights]))), ",").cast(
        "array<double>"
    )
    return F.get(weight_array, F.coalesce(named(index_col).cast("int"), F.lit(0)))


def _to_double_literal(number: float) -> str:
    return f"{float(number)!r}D"


def _build_margin(features: Iterable[str], term_exprs: Sequence[str]) -> Column:
    """Build the margin from SQL expressions for the intercept and each feature weight."""
    intercept, *weights = term_exprs
    products = (
        f"{quoted(name)} * {w}" for name, w in zip(features, weights, strict=True)
    )
    summands = [intercept, *products]
    chunk_starts = range(0, len(summands), _TERMS_PER_SUM)
    return reduce(
        add,
        (F.expr(" + ".join(summands[i : i + _TERMS_PER_SUM])) for i in chunk_starts),
    )


def _with_scores(df: DataFrame, margin: Column, output_col: str) -> DataFrame:
    return (
        df.withColumn("margin", margin)
        .withColumn(output_col, probability(F.col("margin")))
        .withColumn("predicted", predicted_class(F.col(output_col)))
    )
