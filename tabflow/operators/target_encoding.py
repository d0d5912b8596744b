"""Target encoding: replacing each category with the mean of a binary label.

Rates are not smoothed, and a training row's own label contributes to its rate. This target leakage
makes training scores optimistic for rare categories, so evaluate models on held-out rows.

When a category has no rate, one of two fallbacks applies. Training rows use the mean label of the
rows with a non-null category. All other rows use the unweighted mean of the category rates, or
``DEFAULT_RATE`` if there are no rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.levels import stack_categories
from tabflow.operators.lookup import Lookup, estimate_lookup_bytes
from tabflow.session import checkpoint

DEFAULT_RATE = 0.125


@dataclass(frozen=True)
class RateSummary:
    """Fallback rates and estimated lookup size for one field."""

    row_mean: float | None = None
    category_mean: float = DEFAULT_RATE
    size_bytes: int = 0

    def score(self, counts: Column) -> Column:
        """Compute a category's score from a struct of its training ``rows`` and ``positives``."""
        return F.coalesce(
            F.try_divide(counts.positives, counts.rows), F.lit(self.category_mean)
        )

    def fallback(self, training: Column) -> Column:
        """Return the fallback score for a row whose category has no rate."""
        return F.when(training, self.row_mean).otherwise(self.category_mean)


def count_labels_by_category(
    df: DataFrame, fields: Mapping[str, str], label: str, weight: Column | int = 1
) -> DataFrame:
    """Count ``rows`` and ``positives`` per (``field``, ``category``).

    ``fields`` maps field names to columns. Each row is counted ``weight`` times: 0 only registers
    its category, and -1 retracts a previously counted row.
    """
    category_cols = {field: F.col(column) for field, column in fields.items()}
    stacked_df = stack_categories(
        df, category_cols, label, F.lit(weight).alias("weight")
    )
    return stacked_df.groupBy("field", "category").agg(
        F.sum("weight").alias("rows"),
        F.sum(F.col("weight") * F.col(label)).alias("positives"),
    )


def _summarise_rates(
    counts_df: DataFrame, keys: Sequence[str]
) -> dict[tuple, RateSummary]:
    # Decimal sums are order-independent, so a mean on a bin edge cannot drift across it.
    exact_rate = F.try_divide("positives", "rows").cast("decimal(24,22)")
    summary_df = counts_df.groupBy(*keys).agg(
        F.try_divide(F.sum("positives"), F.sum("rows")),
        F.coalesce(F.avg(exact_rate).cast("double"), F.lit(DEFAULT_RATE)),
        estimate_lookup_bytes(F.col("category")),
    )
    return {
        row[: len(keys)]: RateSummary(*row[len(keys) :]) for row in summary_df.collect()
    }


@dataclass(frozen=True)
class TargetEncoder:
    """A fitted target encoder. Counts stay distributed, as cardinality can grow with the data."""

    fields: Mapping[str, str]
    counts: DataFrame
    summaries: Mapping[str, RateSummary]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        fields: Mapping[str, str],
        label: str,
        training: Column | bool = True,
    ) -> "TargetEncoder":
        """Fit rates on the ``training`` rows. Other rows only register their categories as known."""
        counts_df = count_labels_by_category(
            df, fields, label, F.lit(training).cast("int")
        )
        return cls.from_counts(checkpoint(counts_df), fields)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, fields: Mapping[str, str]
    ) -> "TargetEncoder":
        """Build an encoder from a stored result of :func:`count_labels_by_category`."""
        summaries_by_key = _summarise_rates(counts_df, ["field"])
        return cls(
            fields,
            counts_df,
            {field: summaries_by_key.get((field,), RateSummary()) for field in fields},
        )

    def encode(self, df: DataFrame, training: Column | bool = False) -> DataFrame:
        """Add ``<field>_score`` and ``<field>_known`` for every field."""
        for field, column in self.fields.items():
            summary = self.summaries[field]
            rate = summary.score(F.struct("rows", "positives"))
            rates_df = self.counts.filter(F.col("field") == field).select(
                "category", rate
            )
            score_col = f"{field}_score"
            df = Lookup(rates_df, summary.size_bytes).attach(
                df, F.col(column), score_col
            )
            df = df.withColumns(
                {
                    f"{field}_known": F.col(score_col).isNotNull(),
                    score_col: F.coalesce(score_col, summary.fallback(F.lit(training))),
                }
            )
        return df


def encode_per_fold(
    df: DataFrame, fields: Mapping[str, str], label: str, num_folds: int
) -> DataFrame:
    """Add ``<field>_scores``, whose k-th entry is the row's score when ``fold`` k is held out.

    Folds are numbered from 1. All folds share one aggregation and one join per field.
    """
    category_cols = {field: F.col(column) for field, column in fields.items()}
    folds = range(1, num_folds + 1)
    fold_col = F.col("fold")
    out_of_fold_counts = [
        F.struct(
            F.lit(fold).alias("fold"),
            F.count_if(fold_col != fold).alias("rows"),
            F.count_if((fold_col != fold) & (F.col(label) == 1)).alias("positives"),
        )
        for fold in folds
    ]
    counts_df = checkpoint(
        stack_categories(df, category_cols, label, fold_col)
        .groupBy("field", "category")
        .agg(F.array(*out_of_fold_counts).alias("folds"))
    )
    summaries_by_key = _summarise_rates(
        counts_df.select("field", "category", F.inline("folds")), ["field", "fold"]
    )
    for field, category_col in category_cols.items():
        summaries = [
            summaries_by_key.get((field, fold), RateSummary()) for fold in folds
        ]
        scores = [
            summary.score(F.col("folds")[index])
            for index, summary in enumerate(summaries)
        ]
        rates_df = counts_df.filter(F.col("field") == field).select(
            "category", F.array(*scores)
        )
        fallbacks = [
            summary.fallback(fold_col != fold)
            for fold, summary in zip(folds, summaries)
        ]
        scores_col = f"{field}_scores"
        df = Lookup(rates_df, summaries[0].size_bytes).attach(
            df, category_col, scores_col
        )
        df = df.withColumn(scores_col, F.coalesce(scores_col, F.array(*fallbacks)))
    return df
