"""Recipes for parsing, validating, imputing, deriving and formatting individual columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import dates, display, numbers
from tabflow.operators.imputation import fill_with_modes
from tabflow.plans.loans.places import LABEL, filter_labelled
from tabflow.plans.passengers import titles
from tabflow.plans.passengers.cohorts import impute_ages
from tabflow.plans.passengers.features import validate_requests, with_derived_columns
from tabflow.plans.regional.feeds import CASES, FeedReader
from tabflow.plans.regional.reports import active_cases
from tabflow.sources.tables import (
    CASE_REPORTS,
    LOAN_HISTORY,
    PASSENGERS,
    TESTING_REPORTS,
)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each passenger against the request rules and list any violations."""
    validated = validate_requests(PASSENGERS.read(spark, data_dir))
    return validated.select("passenger_id", "violations", "is_valid")


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical state name for each case report."""
    feed_reader = FeedReader(spark, data_dir)
    state_names = feed_reader.raw(CASES).selectExpr(
        "row_id", "state_name AS raw_name", "state_name"
    )
    return feed_reader.aliases.replace(state_names, "state_name")


def coerce_text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw resident case count and its parsed integer value, defaulting to 0."""
    case_count = F.coalesce(
        numbers.coerce_text_to_long(F.col("resident_cases")), F.lit(0)
    )
    raw_counts = CASE_REPORTS.read(spark, data_dir).select("row_id", "resident_cases")
    return raw_counts.withColumn("cases", case_count)


def fill_zero_as_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sample totals to integers, using 0 if missing. Flag invalid counts without failing."""
    samples = F.col("total_samples")
    is_invalid = numbers.is_broken_count(samples)
    sample_count = F.when(~is_invalid, numbers.fill_zero_as_long(samples)).alias(
        "samples"
    )
    return TESTING_REPORTS.read(spark, data_dir).select(
        "row_id", sample_count, is_invalid.alias("broken")
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the exact median by sex and passenger class."""
    return impute_ages(PASSENGERS.read(spark, data_dir)).select(
        "passenger_id", "age", "filled"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing embarkation ports with the mode."""
    imputed = fill_with_modes(PASSENGERS.read(spark, data_dir), ["embarked"])
    return imputed.select("passenger_id", "embarked")


def parse_date_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse case report dates as day-first and return the raw and parsed values."""
    parsed_date = dates.parse_date_dayfirst(F.col("report_date")).alias("parsed")
    return CASE_REPORTS.read(spark, data_dir).select(
        "row_id", "report_date", parsed_date
    )


def parse_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse testing report dates strictly. Flag malformed dates without failing."""
    raw_date = F.col("report_date")
    is_malformed = (
        ~dates.is_blank(raw_date) & dates.parse_date_dashed(raw_date).isNull()
    )
    parsed_date = F.when(~is_malformed, dates.parse_date_strict(raw_date)).alias(
        "parsed"
    )
    reports = TESTING_REPORTS.read(spark, data_dir)
    return reports.select(
        "row_id", raw_date, parsed_date, is_malformed.alias("malformed")
    )


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from each passenger's name."""
    title = titles.extract_title(F.col("full_name")).alias("title")
    return PASSENGERS.read(spark, data_dir).select("passenger_id", title)


def derive_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active cases for each raw report, or null if any input count is missing."""
    return CASE_REPORTS.read(spark, data_dir).select(
        "row_id", active_cases().alias("active")
    )


def derive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's family size and fare per person."""
    features = with_derived_columns(PASSENGERS.read(spark, data_dir))
    return features.select("passenger_id", "family_size", "fare_per_person")


def format_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's confirmed total with thousands separators."""
    formatted = display.format_thousands(F.col("confirmed")).alias("confirmed_text")
    return CASE_REPORTS.read(spark, data_dir).select("row_id", formatted)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each state's default rate as a percentage."""
    loans = filter_labelled(LOAN_HISTORY.read(spark, data_dir)).dropna(
        subset=["state_name"]
    )
    return loans.groupBy("state_name").agg(
        display.format_percent(F.avg(LABEL)).alias("rate_text")
    )
