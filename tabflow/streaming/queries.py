"""Run each stream over all available input, writing to the session's shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.plans.loans import queries as loan_queries
from tabflow.plans.passengers import queries as passenger_queries
from tabflow.session import make_scratch_path
from tabflow.sources.tables import PASSENGERS
from tabflow.streaming import loans, passengers, regional


def stream_feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the deduplicated feed uploads by dataset and report date."""
    output_dir = make_scratch_path(spark, "feed-file-stream")
    regional.follow_feed_files(spark, data_dir, output_dir).awaitTermination()
    return regional.read_loaded_days(spark, output_dir)


def stream_latest_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest testing and vaccination metrics for each state."""
    output_dir = make_scratch_path(spark, "state-summary-stream")
    regional.follow_state_summary(spark, data_dir, output_dir).awaitTermination()
    return regional.read_state_summary(spark, output_dir)


def stream_national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national case and death totals per report date, including late-arriving reports."""
    output_dir = make_scratch_path(spark, "national-totals-stream")
    regional.follow_national_totals(spark, data_dir, output_dir).awaitTermination()
    return regional.read_national_totals(spark, output_dir)


def stream_cases_with_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positivity rate for each state and date in both the case and testing feeds."""
    output_dir = make_scratch_path(spark, "positivity-stream")
    regional.follow_positivity(spark, data_dir, output_dir).awaitTermination()
    return regional.read_positivity(spark, output_dir)


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the final loan model, then use it to produce one scoring result per application."""
    model_dir = loan_queries.save_final_model(spark, data_dir)
    output_dir = make_scratch_path(spark, "application-stream")
    loans.follow_applications(spark, data_dir, output_dir, model_dir).awaitTermination()
    return loans.read_scoring_results(spark, output_dir)


def stream_request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly application rejection counts and rates by validation rule."""
    output_dir = make_scratch_path(spark, "rejection-stream")
    loans.follow_rejections(spark, data_dir, output_dir).awaitTermination()
    return loans.read_rejections(spark, output_dir)


def stream_location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and risk zone for each state and city."""
    output_dir = make_scratch_path(spark, "location-risk-stream")
    loans.follow_location_risk(spark, data_dir, output_dir).awaitTermination()
    return loans.read_location_risk(spark, output_dir)


def stream_survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passenger requests and return daily prediction quality against the known labels."""
    model_dir = passenger_queries.save_final_model(spark, data_dir)
    output_dir = make_scratch_path(spark, "passenger-request-stream")
    passengers.follow_requests(
        spark, data_dir, output_dir, model_dir
    ).awaitTermination()
    return passengers.read_daily_quality(PASSENGERS.read(spark, data_dir), output_dir)
