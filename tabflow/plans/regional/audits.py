"""Data quality checks for the regional feeds."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.errors import FeedValidationError
from tabflow.functions.dates import is_blank, parse_date_dashed
from tabflow.functions.numbers import is_missing, to_count
from tabflow.operators.columns import compute_once
from tabflow.operators.lookup import Lookup
from tabflow.operators.screening import REASON_COLUMN
from tabflow.plans.regional.feeds import (
    NATIONAL_ROLLUP,
    PSEUDO_STATES,
    DateRule,
    Feed,
    union_feeds,
)
from tabflow.session import checkpoint


def check_strict_rules(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Report missing values, violations and the first invalid row for each strict-rule column."""
    # Replace each column with a flag: true if invalid, false if valid, null if missing.
    violation_flags: dict[str, Column] = {}
    if feed.date_rule is DateRule.STRICT:
        date_text = F.col(feed.date_column)
        violation_flags[feed.date_column] = F.when(
            ~is_blank(date_text), F.isnull("date")
        )
        raw_df = compute_once(raw_df, date=parse_date_dashed(date_text))
    for name in feed.counters:
        if feed.table.types[name] == "double":
            violation_flags[name] = F.when(
                ~is_missing(F.col(name)), to_count(F.col(name)).isNull()
            )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("missing_values"),
            F.count_if(name).alias("violations"),
            F.min(F.when(F.col(name), F.col("row_id"))).alias("first_row_id"),
        )
        for name in violation_flags
    ]
    summary = raw_df.withColumns(violation_flags).agg(
        F.array(*column_stats).alias("findings")
    )
    return summary.select(
        F.lit(feed.name).alias("feed"),
        F.inline("findings"),
        (F.array_max("findings.violations") == 0).alias("feed_passes"),
    )


def enforce_strict_rules(raw_df: DataFrame, feed: Feed) -> None:
    """Raise :class:`FeedValidationError` if any row violates a strict rule."""
    errors = [
        f"{row.column_name} is malformed in {row.violations} rows, first in row "
        f"{row.first_row_id}"
        for row in check_strict_rules(raw_df, feed).filter("violations > 0").collect()
    ]
    if errors:
        raise FeedValidationError(
            f"the {feed.name} feed is refused: {'; '.join(errors)}"
        )


def count_cleaning_outcomes(raw_df: DataFrame, screened_df: DataFrame) -> DataFrame:
    """Count a feed's rows by outcome: ``kept``, ``dropped`` or the rejection reason.

    The dropped count (rows with a pseudo-state or without a required date) is the raw count
    minus the kept and rejected rows, so the outcomes always sum to the raw row count.
    """
    outcomes = screened_df.groupBy(
        F.coalesce(REASON_COLUMN, F.lit("kept")).alias("outcome")
    ).count()
    signed_counts = outcomes.selectExpr(
        "stack(2, outcome, count, 'dropped', -count) AS (outcome, count)"
    )
    raw_count = raw_df.selectExpr("'dropped'", "count(*)")
    totals = (
        signed_counts.union(raw_count)
        .groupBy("outcome")
        .agg(F.sum("count").alias("reports"))
    )
    return totals.filter("reports > 0")


def reconcile_rollups(vaccination_with_rollups: DataFrame) -> DataFrame:
    """Reconcile the feed's daily national dose totals with the sum of its state rows."""
    is_rollup = F.col("state_name").eqNullSafe(NATIONAL_ROLLUP)
    doses = F.col("total_doses")
    return (
        vaccination_with_rollups.groupBy("report_date")
        .agg(
            F.sum(F.when(is_rollup, doses)).alias("rollup_doses"),
            F.sum(F.when(~is_rollup, doses)).alias("state_doses"),
            F.count_if(~is_rollup).alias("state_rows"),
        )
        .withColumn("difference", F.col("state_doses") - F.col("rollup_doses"))
        .withColumn("relative_difference", F.try_divide("difference", "rollup_doses"))
    )


def find_reporting_gaps(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute days reported, days with duplicates, longest gap and lag per feed and state."""
    state_window = Window.partitionBy("feed", "state_name").orderBy("report_date")
    gap_days = F.datediff("report_date", F.lag("report_date").over(state_window)) - 1
    state_stats = checkpoint(
        union_feeds(feeds)
        .dropna(subset=["state_name", "report_date"])
        .groupBy("feed", "state_name", "report_date")
        .agg(F.count("*").alias("reports"))
        .withColumn("skipped", F.coalesce(gap_days, F.lit(0)))
        .groupBy("feed", "state_name")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("days_reported"),
            F.count_if(F.col("reports") > 1).alias("repeated_days"),
            F.max("skipped").alias("longest_gap"),
        )
    )
    last_day = F.unix_date("last_date")
    latest_day_by_feed = Lookup.of(
        state_stats.groupBy("feed").agg(F.max(last_day).alias("day"))
    )
    with_latest_day = latest_day_by_feed.attach(state_stats, F.col("feed"), "newest")
    return with_latest_day.withColumn("days_behind", F.col("newest") - last_day).drop(
        "newest"
    )


def audit_state_names(raw_feeds: Iterable[DataFrame], aliases: Lookup) -> DataFrame:
    """Report how each raw state name is cleaned and suggest aliases for unmapped variants.

    Names are grouped if they differ only in case or in leading and trailing spaces and
    asterisks. The most frequent name in each group is treated as canonical.
    """
    names = reduce(
        lambda a, b: a.union(b), (feed.select("state_name") for feed in raw_feeds)
    )
    raw_name = F.col("raw_name")
    clean_name = F.col("clean_name")
    name_counts = (
        names.dropna()
        .groupBy(F.col("state_name").alias("raw_name"))
        .agg(F.count("*").alias("reports"))
        .withColumns(
            {"clean_name": raw_name, "look": F.lower(F.btrim(raw_name, F.lit(" *")))}
        )
    )
    spellings = aliases.replace(name_counts, "clean_name")
    most_frequent_name = F.min_by(
        clean_name, F.struct(-F.col("reports"), raw_name)
    ).alias("leader")
    treatment = (
        F.when(clean_name.isin(*PSEUDO_STATES), "removed")
        .when(clean_name != raw_name, "renamed")
        .otherwise("kept")
    )
    is_unmapped_variant = (treatment == "kept") & (F.col("leader") != clean_name)
    return spellings.join(
        spellings.groupBy("look").agg(most_frequent_name), "look"
    ).select(
        raw_name,
        "reports",
        clean_name,
        treatment.alias("treatment"),
        F.when(is_unmapped_variant, F.col("leader")).alias("suggested_name"),
    )
