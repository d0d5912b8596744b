"""Convert logistic regression margins to probabilities, predicted classes and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def probability(margin: Column) -> Column:
    """Return the probability of class 1. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_class(class_probability: Column) -> Column:
    """Return 1 if the probability is strictly above 0.5, else 0. Nulls are preserved."""
    return (class_probability > 0.5).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the true label, numerically stable for any margin."""
    signed_margin = margin * (1 - 2 * label)
    return F.greatest(signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(signed_margin)))
