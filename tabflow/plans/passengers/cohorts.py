"""Descriptive statistics for passengers and their requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.numbers import finite, is_binary_label
from tabflow.operators.columns import append_columns
from tabflow.operators.imputation import (
    approx_group_medians,
    fill_by_group,
    group_medians,
)
from tabflow.operators.lookup import Lookup
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.passengers.features import LABEL, age_group, with_derived_columns
from tabflow.plans.passengers.model import labelled
from tabflow.plans.passengers.titles import extract_title, group_title

NO_TITLE = "(none)"


def impute_ages(passengers: DataFrame, exact: bool = True) -> DataFrame:
    """Impute missing ages with the median by sex and class, and flag them in ``filled``."""
    cleaned = passengers.withColumn("age", finite(F.col("age")))
    compute_medians = group_medians if exact else approx_group_medians
    medians = Lookup.of(compute_medians(cleaned, age_group(), F.col("age")))
    return fill_by_group(cleaned, "age", age_group(), medians)


def summarise_titles(passengers: DataFrame) -> DataFrame:
    """Return the model category, passenger counts and survival rate for each raw title."""
    raw_title = F.coalesce(extract_title(F.col("full_name")), F.lit(NO_TITLE))
    outcome = F.when(is_binary_label(F.col(LABEL)), F.col(LABEL))
    return (
        passengers.withColumn("raw_title", raw_title)
        .groupBy("raw_title")
        .agg(
            group_title(F.col("raw_title")).alias("title"),
            F.count("*").alias("holders"),
            F.count(outcome).alias("labelled"),
            F.avg(outcome).alias("survival_rate"),
        )
    )


def compute_cohort_rates(passengers: DataFrame) -> DataFrame:
    """Compute survival rate, median age and mean fare per person by class, sex and ``is_alone``."""
    group_columns = ["pclass", "sex_code", "is_alone"]
    cohort_key = F.concat_ws("/", *group_columns)
    members = labelled(with_derived_columns(impute_ages(passengers))).dropna(
        subset=["pclass"]
    )
    rates = members.groupBy(*group_columns).agg(
        F.count("*").alias("members"),
        F.sum(LABEL).alias("survivors"),
        F.avg(LABEL).alias("survival_rate"),
        F.count_if("filled").alias("filled_ages"),
        F.avg("fare_per_person").alias("mean_fare_per_person"),
    )
    medians = group_medians(members, cohort_key, F.col("age")).toDF(
        "cohort", "median_age"
    )
    metric_columns = ["members", "survivors", "survival_rate", "filled_ages"]
    return rates.join(medians, cohort_key == F.col("cohort")).select(
        *group_columns, *metric_columns, "median_age", "mean_fare_per_person"
    )


def join_requests_with_outcomes(
    passengers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Full outer join each passenger's latest request with their outcome.

    Requests are aggregated to one row per passenger ID first, so hot keys cannot skew
    the join. Requests with a passenger ID below 1 identify no passenger and are dropped.
    """
    detail_columns = ["pclass", "sex", "embarked"]
    identified_requests = requests.filter(F.col("passenger_id") > 0)
    latest_request = F.max_by(
        F.struct("request_id", *detail_columns), F.struct("submitted_at", "request_id")
    )
    request_summary = (
        deduplicate_requests(
            identified_requests, "passenger_id", "submitted_at", *detail_columns
        )
        .groupBy("passenger_id")
        .agg(F.count("*").alias("requests"), latest_request.alias("newest"))
    )
    outcomes = passengers.select("passenger_id", LABEL, F.lit(True).alias("listed"))
    found_in = (
        F.when(F.isnull("requests"), "passengers")
        .when(F.isnull("listed"), "requests")
        .otherwise("both")
    )
    return (
        append_columns(outcomes, request_summary, "passenger_id")
        .select(
            "passenger_id", found_in.alias("found_in"), "requests", "newest.*", LABEL
        )
        .fillna(0, ["requests"])
    )
