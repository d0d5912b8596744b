"""Evaluation metrics for binary classifiers.

Inputs have the ``margin``, probability and ``predicted`` columns from ``LogisticModel.score``.
Unscored rows are ignored, and a metric with no values to average is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.scores import log_loss
from tabflow.operators.ranking import add_row_numbers

# Each class is summarised by this many quantiles, with relative error ``1 / _SKETCH_ACCURACY``.
_AUC_QUANTILES = 200
_SKETCH_ACCURACY = 2_000


def accuracy(label: str) -> Column:
    """Return an aggregate for the fraction of scored rows that are predicted correctly."""
    return F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("accuracy")


def mean_log_loss(label: str) -> Column:
    """Return an aggregate for the mean negative log-likelihood of the true label."""
    return F.avg(log_loss(F.col("margin"), F.col(label))).alias("log_loss")


def classification_report(
    scored: DataFrame, key: str, label: str, score: str
) -> DataFrame:
    """Return one row with row counts, confusion counts, ``accuracy``, ``log_loss`` and ``auc``.

    The AUC is exact. It is computed from the rank sum of the positives (Mann-Whitney U), using
    average ranks for ties, which avoids a pairwise comparison of rows.
    """
    order_by = [F.col(score).asc_nulls_last(), key]
    ranked = add_row_numbers(
        scored.select(key, label, score, "margin", "predicted"), order_by
    )
    score_groups = ranked.groupBy(score, "predicted").agg(
        F.count("*").alias("rows"),
        F.sum(label).alias("positives"),
        ((F.min("sort_position") + F.max("sort_position")) / 2).alias("rank"),
        F.sum(log_loss(F.col("margin"), F.col(label))).alias("loss"),
    )
    row_count = F.col("rows")
    positives = F.col("positives")
    predicted = F.col("predicted")

    def sum_if(value: Column, condition: Column | bool = True) -> Column:
        return F.coalesce(F.sum(F.when(F.lit(condition), value)), F.lit(0))

    counts = score_groups.agg(
        sum_if(row_count).alias("rows"),
        sum_if(positives).alias("positives"),
        sum_if(row_count, predicted.isNotNull()).alias("scored_rows"),
        sum_if(positives, predicted == 1).alias("true_positives"),
        sum_if(row_count - positives, predicted == 1).alias("false_positives"),
        sum_if(row_count - positives, predicted == 0).alias("true_negatives"),
        sum_if(positives, predicted == 0).alias("false_negatives"),
        sum_if(positives * F.col("rank"), predicted.isNotNull()).alias("rank_sum"),
        F.sum("loss").alias("loss"),
    )
    num_correct = F.col("true_positives") + F.col("true_negatives")
    num_positives = (F.col("true_positives") + F.col("false_negatives")).cast("double")
    u_statistic = F.col("rank_sum") - num_positives * (num_positives + 1) / 2
    metrics = {
        "accuracy": F.try_divide(num_correct, "scored_rows"),
        "log_loss": F.try_divide("loss", "scored_rows"),
        "auc": F.try_divide(
            u_statistic, num_positives * (F.col("scored_rows") - num_positives)
        ),
    }
    return counts.withColumns(metrics).drop("rank_sum", "loss")


def approx_auc(label: str, score: str) -> Column:
    """Return an aggregate that estimates the AUC to within 0.006, or null if a class is missing.

    Each class's score distribution is approximated by evenly spaced quantiles, with error at most
    ``1 / (2 * _AUC_QUANTILES) + 1 / _SKETCH_ACCURACY``. The AUC error is at most twice that.
    """
    fractions = (f"{(i + 0.5) / _AUC_QUANTILES}D" for i in range(_AUC_QUANTILES))
    midpoints = F.expr(f"array({', '.join(fractions)})")
    by_class = (F.when(F.col(label) == value, F.col(score)) for value in (0, 1))
    negatives, positives = (
        F.percentile_approx(s, midpoints, _SKETCH_ACCURACY) for s in by_class
    )

    def add_concordance(total: Column, positive: Column) -> Column:
        return F.aggregate(
            negatives, total, lambda acc, x: acc + F.signum(positive - x)
        )

    net_concordance = F.aggregate(positives, F.lit(0.0), add_concordance)
    return (0.5 + net_concordance / (2 * _AUC_QUANTILES**2)).alias("auc")


def threshold_sweep(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Compute metrics at each threshold from 1% to 99%, using one histogram of at most 101 bins."""
    rounded = F.rint(F.col(score) * 100)
    max_threshold_exceeded = F.when(F.col(score) > rounded / 100, rounded).otherwise(
        rounded - 1
    )
    histogram = (
        scored.groupBy(max_threshold_exceeded.alias("passed"))
        .agg(F.count(score).alias("rows"), F.sum(label).alias("positives"))
        .filter("rows > 0")
        .agg(F.collect_list(F.struct("passed", "rows", "positives")).alias("bins"))
    )
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(99))).alias("cutoff_percent")
    bins = F.col("bins")
    bins_above = F.filter(bins, lambda x: x.passed >= F.col("cutoff_percent"))

    def sum_array(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    flagged = F.col("flagged")
    true_positives = F.col("caught")
    positives = sum_array(bins.positives)
    return (
        histogram.select(bins, thresholds)
        .withColumns(
            {
                "flagged": sum_array(bins_above.rows),
                "caught": sum_array(bins_above.positives),
            }
        )
        .withColumns(
            {
                "hit_rate": F.try_divide(true_positives, flagged),
                "recall": F.try_divide(true_positives, positives),
                "false_alarm_rate": F.try_divide(
                    flagged - true_positives, sum_array(bins.rows) - positives
                ),
            }
        )
        .drop("bins")
    )


def calibration_deciles(
    scored: DataFrame, key: str, label: str, score: str
) -> DataFrame:
    """Return the mean probability and observed rate per score decile, breaking ties by key."""
    order_by = [F.col(score).asc_nulls_last(), key]
    ranked = add_row_numbers(scored.select(key, label, score), order_by).dropna(
        subset=[score]
    )
    decile = F.expr(
        f"CAST(1 + 10 * (sort_position - 1) DIV {max(ranked.count(), 1)} AS INT)"
    )
    # Clamp the mean: floating-point error in summing equal scores can push it outside their range.
    mean = F.least(F.greatest(F.avg(score), F.min(score)), F.max(score))
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("members"),
        mean.alias("mean_probability"),
        F.sum(label).alias("positives"),
        F.avg(label).alias("observed_rate"),
    )
