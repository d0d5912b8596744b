"""Validation of form submissions against named rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``violations``, the comma-separated names of the violated rules, and ``is_valid``.

    Each rule is a SQL predicate that valid rows satisfy. A null result counts as a violation.
    """
    violations = [
        F.when(F.expr(f"({predicate}) IS NOT TRUE"), name)
        for name, predicate in rules.items()
    ]
    validated_df = df.withColumn("violations", F.concat_ws(",", *violations))
    return validated_df.withColumn("is_valid", F.col("violations") == "")


def deduplicate_requests(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``request_id`` and the given columns, deduplicating redelivered requests.

    Redeliveries are exact duplicates, so a partial hash aggregate collapses them before the
    shuffle. Deduplicating late means that only the required rows and columns are shuffled.
    """
    return df.select("request_id", *columns).distinct()
