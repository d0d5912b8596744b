"""Clean the three feeds without a shuffle: dates first, then state names, then counters.

Reports are not deduplicated, because a resend is indistinguishable from a report by another
office in the same state.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.dates import is_blank, parse_date
from tabflow.functions.numbers import coerce_text_to_long, is_broken_count, to_count
from tabflow.operators.columns import compute_once, exclude_values, is_not_in
from tabflow.operators.lookup import Lookup
from tabflow.operators.screening import (
    filter_valid_rows,
    kept,
    reject_rows,
    start_screening,
    finish_screening,
)
from tabflow.sources import tables

# Pseudo-states: cases not yet assigned to a state, and the feed's national rollup.
UNASSIGNED = "Unassigned"
NATIONAL_ROLLUP = "All States/UTs"
PSEUDO_STATES = (UNASSIGNED, NATIONAL_ROLLUP)


class DateRule(Enum):
    """Policy for parsing dates and handling rows without a valid date."""

    LENIENT = "any known form; undated rows stay"
    LENIENT_REQUIRED = "any known form; undated rows are dropped"
    STRICT = "d-m-yyyy; blank rows are dropped and malformed ones rejected"


@dataclass(frozen=True)
class Feed:
    """A feed's source table and cleaning configuration."""

    name: str
    table: tables.Table
    date_column: str
    date_rule: DateRule
    counters: tuple[str, ...]


CASES = Feed(
    "cases",
    tables.CASE_REPORTS,
    "report_date",
    DateRule.LENIENT,
    ("resident_cases", "visitor_cases", "cured", "deaths", "confirmed"),
)
TESTING = Feed(
    "testing",
    tables.TESTING_REPORTS,
    "report_date",
    DateRule.STRICT,
    ("total_samples", "negative_samples", "positive_samples"),
)
VACCINATION = Feed(
    "vaccination",
    tables.VACCINATION_REPORTS,
    "updated_on",
    DateRule.LENIENT_REQUIRED,
    ("total_doses", "site_count", "total_individuals"),
)
FEEDS = (CASES, TESTING, VACCINATION)


def parse_report_dates(screened_df: DataFrame, rule: Column) -> DataFrame:
    """Parse ``date_text`` into ``report_date`` using a :class:`DateRule` that may vary by row."""
    date_text = F.col("date_text")
    is_strict = rule == DateRule.STRICT.name
    has_date = F.col("report_date").isNotNull()
    rejection_reason = F.when(
        is_strict & ~has_date & ~is_blank(date_text), "date is not a real d-m-yyyy date"
    )
    validated = reject_rows(
        compute_once(screened_df, report_date=parse_date(date_text, is_strict)),
        rejection_reason,
    )
    return filter_valid_rows(validated, (rule == DateRule.LENIENT.name) | has_date)


def normalise_state_names(
    screened_df: DataFrame, aliases: Lookup, removed: Collection[str] = PSEUDO_STATES
) -> DataFrame:
    """Map ``state_name`` aliases to canonical names, then drop pseudo-states. Nulls are kept."""
    normalised = aliases.replace(screened_df, "state_name")
    return filter_valid_rows(normalised, is_not_in(F.col("state_name"), removed))


def screen_feed(
    raw_df: DataFrame,
    feed: Feed,
    aliases: Lookup,
    removed: Collection[str] = PSEUDO_STATES,
) -> DataFrame:
    """Clean and validate a batch or streaming feed, leaving missing counters null.

    String counters are truncated to integers, and unparseable values become 0. Rows with a
    fractional floating-point counter are rejected, because it means the report itself is wrong.
    """
    dtypes = dict(raw_df.dtypes)
    counters, rejection_reasons = [], []
    for name in (name for name in feed.counters if name in dtypes):
        value = F.col(name)
        if dtypes[name] == "string":
            value = coerce_text_to_long(value)
        elif dtypes[name] == "double":
            rejection_reasons.append(
                F.when(is_broken_count(value), f"{name} is not a whole number")
            )
            value = to_count(value)
        counters.append(value.alias(name))
    date_text = (
        F.col(feed.date_column)
        if feed.date_column in dtypes
        else F.lit(None).cast("string")
    )
    screened_df = start_screening(raw_df, raw_df.columns).withColumn(
        "date_text", date_text
    )
    screened_df = normalise_state_names(
        parse_report_dates(screened_df, F.lit(feed.date_rule.name)), aliases, removed
    )
    return finish_screening(
        reject_rows(screened_df, *rejection_reasons),
        "row_id",
        "report_date",
        "state_name",
        *counters,
        "received_at",
    )


def fill_missing_counters(reports: DataFrame, feed: Feed) -> DataFrame:
    """Fill null counters with 0. Suitable for sums, but not for latest non-null aggregations."""
    return reports.fillna(0, list(feed.counters))


def union_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union feeds by column name, adding a ``feed`` column. Columns a feed lacks are null."""
    tagged_dfs = [
        df.select(F.lit(feed.name).alias("feed"), "*") for feed, df in feeds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


class FeedReader:
    """Read the feeds in a data directory at any stage of cleaning.

    Each feed's files are listed once, so derived DataFrames see a consistent snapshot even as
    new files arrive. The ``optional`` columns may be absent from a feed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._optional = optional
        self._raw: dict[Feed, DataFrame] = {}
        self.aliases = Lookup.of(tables.STATE_ALIASES.read(spark, data_dir))

    def raw(self, feed: Feed) -> DataFrame:
        """Return the raw feed after validating its schema."""
        if feed not in self._raw:
            self._raw[feed] = feed.table.read(
                self._spark, self._data_dir, self._optional
            )
        return self._raw[feed]

    def screened(
        self, feed: Feed, removed: Collection[str] = PSEUDO_STATES
    ) -> DataFrame:
        """Return the feed's valid and rejected rows."""
        return screen_feed(self.raw(feed), feed, self.aliases, removed)

    def reports(self, feed: Feed) -> DataFrame:
        """Return the valid rows, leaving missing counters null."""
        return kept(self.screened(feed))

    def clean(self, feed: Feed, raw_df: DataFrame) -> DataFrame:
        """Apply the same cleaning as :meth:`reports` to a subset of the feed's raw rows."""
        return kept(screen_feed(raw_df, feed, self.aliases))

    def of_state(self, feed: Feed, state: str | None) -> DataFrame:
        """Return a state's :meth:`reports`, collecting its aliases first for predicate pushdown."""
        aliases = self.aliases.table
        alias_rows = aliases.filter(aliases[1] == state).select(aliases[0]).collect()
        state_df = self.raw(feed).filter(
            F.col("state_name").isin(state, *(row[0] for row in alias_rows))
        )
        return self.clean(feed, state_df).filter(F.col("state_name") == state)

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return the valid rows with missing counters filled with 0."""
        return fill_missing_counters(self.reports(feed), feed)

    def state_names(self, feed: Feed) -> DataFrame:
        """Return each row's canonical state, excluding pseudo-states. Skips dates and counters."""
        normalised = self.aliases.replace(
            self.raw(feed).select("row_id", "state_name"), "state_name"
        )
        return exclude_values(normalised, "state_name", PSEUDO_STATES)

    def stream(self, feed: Feed) -> DataFrame:
        """Return the same rows as :meth:`reports` as a streaming DataFrame."""
        return self.clean(feed, feed.table.stream(self._spark, self._data_dir))
