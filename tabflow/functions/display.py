"""Column expressions for formatting values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def format_thousands(total: Column) -> Column:
    """Format an integer as ``1,234,567``, or ``N/A`` for null."""
    return F.coalesce(F.format_number(total, 0), F.lit(NOT_AVAILABLE))


def format_percent(share: Column) -> Column:
    """Format a fraction as ``12.30%`` using half-even rounding. Nulls are preserved."""
    return F.concat(F.format_number(share * 100, 2), F.lit("%"))


def label_outcome(predicted: Column, positive: str, negative: str) -> Column:
    """Map a predicted class to its display label. Nulls are preserved."""
    return F.when(predicted == 1, positive).when(predicted == 0, negative)
