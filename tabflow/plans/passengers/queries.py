"""Passenger queries over a data directory. Outputs are written to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.evaluation import calibration_deciles, classification_report
from tabflow.operators.splitting import is_train, stable_split
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans import model_jobs
from tabflow.plans.passengers import cohorts, flag_tables, jobs, model
from tabflow.plans.passengers.features import (
    FEATURE_COLUMNS,
    LABEL,
    PassengerEncoder,
    validate_requests,
)
from tabflow.plans.passengers.model import SurvivalModel, labelled
from tabflow.session import make_scratch_path
from tabflow.sources.releases import publish, publish_table
from tabflow.sources.tables import CSV_FILES, PASSENGER_REQUESTS, PASSENGERS


def save_final_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the model on all labelled passengers, save it to a new directory and return the path."""
    model_dir = make_scratch_path(spark, "survival-model")
    jobs.publish_final_model(PASSENGERS.read(spark, data_dir), model_dir)
    return model_dir


def survival_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: encode, split, fit, evaluate accuracy, then validate and score requests."""
    paths = PASSENGERS.path(data_dir), PASSENGER_REQUESTS.path(data_dir)
    return jobs.run_scoring(spark, *paths, make_scratch_path(spark, "survival-job"))


def survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests as a dry run, without publishing any output."""
    fitted_model, _ = model.train_on_split(PASSENGERS.read(spark, data_dir))
    predictions = model.with_display_columns(
        fitted_model.answer(PASSENGER_REQUESTS.read(spark, data_dir))
    )
    return deduplicate_requests(
        predictions.filter("is_valid"), "predicted", "outcome", "p_survive"
    )


def survival_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training set, then score the training and test sets."""
    model_dir = make_scratch_path(spark, "survival-model")
    return jobs.run_training(spark, PASSENGERS.path(data_dir), model_dir)


def ingest_passenger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest labelled and unlabelled passenger files into a single typed table."""
    output_dir = make_scratch_path(spark, "passenger-files")
    return jobs.ingest_files(CSV_FILES.read(spark, data_dir), output_dir)


def score_passenger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled passenger files and publish the predictions as CSV."""
    model_dir = save_final_model(spark, data_dir)
    uploads = CSV_FILES.read(spark, data_dir)
    return jobs.score_files(uploads, model_dir, make_scratch_path(spark, "list-scores"))


def validate_passenger_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the form's allowed ranges and values."""
    validated = validate_requests(PASSENGER_REQUESTS.read(spark, data_dir))
    output_dir = make_scratch_path(spark, "passenger-checks")
    return model_jobs.publish_validation(validated, PASSENGER_REQUESTS, output_dir)


def passenger_encoder_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the encoder state: median ages, most frequent port, port and title levels."""
    encoder = PassengerEncoder.learn(PASSENGERS.read(spark, data_dir))
    with publish(spark, make_scratch_path(spark, "passenger-encoder")) as release:
        return encoder.save(release)


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and derive family, title and fare features for each passenger."""
    output_dir = make_scratch_path(spark, "passenger-features")
    return jobs.publish_features(PASSENGERS.read(spark, data_dir), output_dir)


def passenger_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests with the training feature schema, without fitting on request data."""
    encoder = PassengerEncoder.learn(PASSENGERS.read(spark, data_dir))
    return deduplicate_requests(
        encoder.encode(PASSENGER_REQUESTS.read(spark, data_dir)), *FEATURE_COLUMNS
    )


def fitted_one_hot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish passengers and requests with the same one-hot columns and return the active flags."""
    history_dir, request_dir = (
        make_scratch_path(spark, name) for name in ("flags", "request-flags")
    )
    history_flags = flag_tables.publish_history(
        PASSENGERS.read(spark, data_dir), history_dir
    )
    requests = PASSENGER_REQUESTS.read(spark, data_dir)
    request_flags = flag_tables.publish_requests(requests, history_dir, request_dir)
    return flag_tables.summarise_active_flags(history_flags, "history").union(
        flag_tables.summarise_active_flags(request_flags, "request")
    )


def survival_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all labelled passengers, save it and return its weights."""
    model_dir = make_scratch_path(spark, "survival-model")
    final_model = jobs.publish_final_model(PASSENGERS.read(spark, data_dir), model_dir)
    return final_model.weight_table(spark)


def survival_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with a job that reads only the requests and the saved model."""
    model_dir = save_final_model(spark, data_dir)
    output_dir = make_scratch_path(spark, "survival-scores")
    scores = jobs.score_requests(
        PASSENGER_REQUESTS.read(spark, data_dir), model_dir, output_dir
    )
    return scores.filter("is_valid").select("request_id", "p_survive", "predicted")


def survival_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, log loss and AUC on the 20% holdout set."""
    fitted_model, split = model.train_on_split(PASSENGERS.read(spark, data_dir))
    holdout = fitted_model.score(split.filter(~is_train()))
    report = classification_report(holdout, "passenger_id", LABEL, "p_survive")
    return report.withColumnsRenamed(
        {"rows": "test_rows", "positives": "test_survivors"}
    )


def survival_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final model's predicted probabilities with observed survival by decile."""
    passengers = PASSENGERS.read(spark, data_dir)
    scored = SurvivalModel.train(passengers).score(labelled(passengers))
    deciles = calibration_deciles(scored, "passenger_id", LABEL, "p_survive")
    return deciles.withColumnRenamed("positives", "survivors")


def survival_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit at five regularisation strengths. The published table also reports convergence."""
    regularisation_path = model.fit_regularisation_path(
        PASSENGERS.read(spark, data_dir)
    )
    published = publish_table(
        regularisation_path, make_scratch_path(spark, "penalty-path"), "fits"
    )
    return published.drop("iterations", "converged")


def survival_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survival, age and fare per person by class, sex and whether travelling alone."""
    return cohorts.compute_cohort_rates(PASSENGERS.read(spark, data_dir))


def passenger_title_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the titles in passenger names with their category and survival rate."""
    return cohorts.summarise_titles(PASSENGERS.read(spark, data_dir))


def attach_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each passenger's latest request to their known outcome."""
    requests = PASSENGER_REQUESTS.read(spark, data_dir)
    return cohorts.join_requests_with_outcomes(
        PASSENGERS.read(spark, data_dir), requests
    )


def approx_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the approximate median for the same sex and class."""
    imputed = cohorts.impute_ages(PASSENGERS.read(spark, data_dir), exact=False)
    return imputed.select("passenger_id", "age", "filled")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label class roughly 80/20. Row assignments stay stable as the table grows."""
    split = stable_split(labelled(PASSENGERS.read(spark, data_dir)), "passenger_id")
    return split.select("passenger_id", LABEL, "side")
