"""Recipes for selecting, filtering, joining, aggregating, sorting and publishing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.dates import parse_date_dayfirst
from tabflow.operators import columns, latest, ranking
from tabflow.operators.lookup import Lookup
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.features import NUMERIC_FEATURES
from tabflow.plans.loans.places import LABEL, filter_labelled
from tabflow.plans.regional import reports
from tabflow.plans.regional.feeds import CASES, TESTING, VACCINATION, FeedReader
from tabflow.session import make_scratch_path
from tabflow.sources import tables
from tabflow.sources.releases import publish


def _get_latest_per_state(feed_reports: DataFrame, *metrics: str) -> DataFrame:
    rank = reports.report_rank()
    return latest.latest_non_null_per_key(feed_reports, ["state_name"], metrics, rank)


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated loan applications as a typed batch for scoring."""
    requests = tables.LOAN_REQUESTS.read(spark, data_dir).drop("submitted_at")
    return deduplicate_requests(requests, *requests.columns[1:])


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's latest case metrics as CSV and read them back."""
    case_metrics = _get_latest_per_state(
        FeedReader(spark, data_dir).reports(CASES), "confirmed", "cured", "deaths"
    )
    with publish(spark, make_scratch_path(spark, "case-figures")) as release:
        return release.write_csv("figures", case_metrics)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each loan's ID, numeric features and label, pruning other columns from the scan."""
    return tables.LOAN_HISTORY.read(spark, data_dir).select(
        "loan_id", *NUMERIC_FEATURES, LABEL
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns that could identify a passenger."""
    return tables.PASSENGERS.read(spark, data_dir).drop("full_name", "ticket", "cabin")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw vaccination feed's columns to their report column names."""
    renames = dict(
        updated_on="report_date", total_doses="doses", total_individuals="individuals"
    )
    raw_df = tables.VACCINATION_REPORTS.read(spark, data_dir).replace(
        float("nan"), None
    )
    return raw_df.select("row_id", "state_name", *renames).withColumnsRenamed(renames)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter loans to the preferred state. The predicate is pushed down to the Parquet scan."""
    history = tables.LOAN_HISTORY.read(spark, data_dir)
    return history.filter(F.col("state_name") == reports.PREFERRED_STATE)


def exclude_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude national roll-ups from the vaccination feed, keeping rows with a null state."""
    return FeedReader(spark, data_dir).state_names(VACCINATION)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop vaccination rows with a missing or invalid date."""
    parsed_date = parse_date_dayfirst(F.col("updated_on"))
    parsed_df = columns.compute_once(
        tables.VACCINATION_REPORTS.read(spark, data_dir), report_date=parsed_date
    )
    return parsed_df.dropna(subset=["report_date"]).select(
        "row_id", "report_date", "state_name"
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align applications to the loan history's numeric schema, filling the missing label with 0."""
    requests = deduplicate_requests(
        tables.LOAN_REQUESTS.read(spark, data_dir), *NUMERIC_FEATURES
    )
    return columns.align_columns(requests, ["request_id", LABEL, *NUMERIC_FEATURES])


def full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the latest positive sample counts and vaccination site counts on state."""
    feed_reader = FeedReader(spark, data_dir)
    positives = _get_latest_per_state(feed_reader.reports(TESTING), "positive_samples")
    return positives.join(
        _get_latest_per_state(feed_reader.reports(VACCINATION), "site_count"),
        "state_name",
        "full",
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its city's default rate. Cities not in the history get null."""
    rate_lookup = Lookup.of(group_target_mean(spark, data_dir))
    enriched = rate_lookup.attach(
        tables.LOAN_REQUESTS.read(spark, data_dir), F.col("city_name"), "rate"
    )
    return deduplicate_requests(enriched, "city_name", "rate")


def append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each passenger's outcome to the count of distinct requests for that passenger."""
    outcomes = tables.PASSENGERS.read(spark, data_dir).select(
        "passenger_id", "survived"
    )
    requests = tables.PASSENGER_REQUESTS.read(spark, data_dir).filter(
        "passenger_id > 0"
    )
    request_counts = requests.groupBy("passenger_id").agg(
        F.count_distinct("request_id").alias("requests")
    )
    return columns.append_columns(outcomes, request_counts, "passenger_id")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccination reports for the feed's latest date."""
    cleaned = FeedReader(spark, data_dir).cleaned(VACCINATION).drop("received_at")
    return latest.latest_snapshot(cleaned, "report_date")


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the testing feed, comparing dates rather than strings."""
    return (
        FeedReader(spark, data_dir)
        .reports(TESTING)
        .agg(F.max("report_date").alias("latest"))
    )


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the case metrics. A metric with no values sums to 0."""
    cases = FeedReader(spark, data_dir, optional=CASES.counters).reports(CASES)
    return cases.agg(*(columns.sum_or_zero(cases, name) for name in CASES.counters))


def group_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan default rate per city."""
    loans = filter_labelled(tables.LOAN_HISTORY.read(spark, data_dir)).dropna(
        subset=["city_name"]
    )
    return loans.groupBy("city_name").agg(F.avg(LABEL).alias("rate"))


def latest_non_null_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each vaccination metric per state."""
    return _get_latest_per_state(
        FeedReader(spark, data_dir).reports(VACCINATION), *VACCINATION.counters
    )


def distinct_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct borrower professions with their sort positions."""
    return ranking.rank_distinct_values(
        tables.LOAN_HISTORY.read(spark, data_dir), "profession"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to loans by descending income, with nulls last."""
    incomes = tables.LOAN_HISTORY.read(spark, data_dir).select("loan_id", "income")
    return ranking.add_row_numbers(incomes, [F.desc_nulls_last("income"), "loan_id"])
