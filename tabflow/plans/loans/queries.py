"""Loan queries over a data directory. Outputs go to the session's shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.evaluation import classification_report, threshold_sweep
from tabflow.operators.imputation import fill_with_modes
from tabflow.operators.literals import create_literal_df
from tabflow.operators.target_encoding import TargetEncoder
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans import model_jobs
from tabflow.plans.loans import (
    applicants,
    diagnostics,
    files,
    jobs,
    model,
    places,
    portfolio,
)
from tabflow.plans.loans.features import FEATURES, LoanEncoder
from tabflow.plans.loans.model import LoanModel
from tabflow.plans.loans.places import LABEL, LOCATION_COLUMNS, filter_labelled
from tabflow.session import make_scratch_path
from tabflow.sources.batches import split_by_arrival_time
from tabflow.sources.releases import get_current_release, publish_table
from tabflow.sources.stored_tables import UpsertTable
from tabflow.sources.tables import (
    CSV_FILES,
    LOAN_HISTORY,
    LOAN_REQUESTS,
    PROFESSION_GROUPS,
)


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the loan history and profession groups tables."""
    return LOAN_HISTORY.read(spark, data_dir), PROFESSION_GROUPS.read(spark, data_dir)


def save_final_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the model on all labelled loans, save it to a new directory and return the path."""
    model_dir = make_scratch_path(spark, "loan-model")
    jobs.publish_final_model(*read_training_tables(spark, data_dir), model_dir)
    return model_dir


def loan_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: split, target-encode, fit, then validate and score applications."""
    paths = [
        table.path(data_dir)
        for table in (LOAN_HISTORY, LOAN_REQUESTS, PROFESSION_GROUPS)
    ]
    return jobs.run_scoring(spark, *paths, make_scratch_path(spark, "loan-job"))


def loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid applications as a dry run, without publishing the results."""
    trained_model, _ = model.train_on_split(*read_training_tables(spark, data_dir))
    predictions = model.with_display(
        trained_model.answer(LOAN_REQUESTS.read(spark, data_dir))
    )
    return deduplicate_requests(
        predictions.filter("is_valid"), "predicted", "risk_label", "p_default", "p_safe"
    )


def loan_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training set, and return the scored training and test sets."""
    paths = [table.path(data_dir) for table in (LOAN_HISTORY, PROFESSION_GROUPS)]
    return jobs.run_training(spark, *paths, make_scratch_path(spark, "loan-model"))


def ingest_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded loan files into one typed table, regardless of their column order."""
    return jobs.ingest_files(
        CSV_FILES.read(spark, data_dir), make_scratch_path(spark, "loan-files")
    )


def align_loan_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align uploaded loans to the model's numeric column order, filling missing columns with 0."""
    return files.align_numeric_columns(CSV_FILES.read(spark, data_dir))


def validate_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each application against the form's ranges and allowed values."""
    encoder = LoanEncoder.learn(*read_training_tables(spark, data_dir))
    validated = encoder.check(LOAN_REQUESTS.read(spark, data_dir))
    return model_jobs.publish_validation(
        validated, LOAN_REQUESTS, make_scratch_path(spark, "loan-checks")
    )


def loan_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing applicant attributes in the loan history with each column's mode."""
    impute_columns = [
        "marital",
        "house",
        "car",
        "profession",
        "city_name",
        "state_name",
    ]
    impute_columns += ["job_years", "house_years"]
    return fill_with_modes(
        LOAN_HISTORY.read(spark, data_dir).select("loan_id", *impute_columns),
        impute_columns,
    )


def loan_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an exact 80/20 stratified split of the labelled loans, partitioned by ``side``."""
    split = model.split_history(LOAN_HISTORY.read(spark, data_dir))
    published = publish_table(
        split, make_scratch_path(spark, "loan-split"), "loans", "side"
    )
    return published.select("loan_id", LABEL, "side")


def loan_location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and risk zone for each state and city."""
    history = LOAN_HISTORY.read(spark, data_dir)
    return jobs.publish_location_risk(
        history, make_scratch_path(spark, "location-risk")
    )


def loan_form_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered state and city options for the application form."""
    return places.get_form_choices(LOAN_HISTORY.read(spark, data_dir))


def loan_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw state and city target encodings and fallback flags for loans and applications."""
    history = filter_labelled(LOAN_HISTORY.read(spark, data_dir))
    encoder = TargetEncoder.learn(history, LOCATION_COLUMNS, LABEL)
    score_columns = []
    for location_type in LOCATION_COLUMNS:
        score_columns += [
            f"{location_type}_score",
            (~F.col(f"{location_type}_known")).alias(f"{location_type}_fallback"),
        ]
    loans = encoder.encode(history, training=True).select(
        F.col("loan_id").alias("row_key"), *score_columns
    )
    requests = deduplicate_requests(
        encoder.encode(LOAN_REQUESTS.read(spark, data_dir)), *score_columns
    )
    return loans.select(F.lit("history").alias("row_source"), "*").union(
        requests.select(F.lit("request"), "*")
    )


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's 19 training features for the labelled loans."""
    output_dir = make_scratch_path(spark, "loan-features")
    return jobs.publish_features(*read_training_tables(spark, data_dir), output_dir)


def loan_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode applications to match the training feature schema, using historical default rates."""
    encoder = LoanEncoder.learn(*read_training_tables(spark, data_dir))
    return deduplicate_requests(
        encoder.encode(LOAN_REQUESTS.read(spark, data_dir)), *FEATURES
    )


def loan_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all labelled loans, save it and return its weights."""
    model_dir = make_scratch_path(spark, "loan-model")
    final_model = jobs.publish_final_model(
        *read_training_tables(spark, data_dir), model_dir
    )
    return final_model.fit.weight_table(spark)


def loan_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid applications in a run that reads only the applications and the saved model."""
    model_dir = save_final_model(spark, data_dir)
    requests = LOAN_REQUESTS.read(spark, data_dir)
    scores = jobs.score_requests(
        requests, model_dir, make_scratch_path(spark, "loan-scores")
    )
    return scores.filter("is_valid").select("request_id", "p_default", "predicted")


def score_with_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application with the predefined scorecard weights."""
    return model.score_by_weights(LOAN_REQUESTS.read(spark, data_dir), model.SCORECARD)


def loan_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded amendments and new loans into the history by loan ID."""
    history = LOAN_HISTORY.read(spark, data_dir)
    uploads = CSV_FILES.read(spark, data_dir)
    return jobs.upsert_history(
        history, uploads, make_scratch_path(spark, "merged-history")
    )


def loan_location_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored location default rates from the uploads and flag risk zone changes."""
    history = LOAN_HISTORY.read(spark, data_dir)
    risk_dir = make_scratch_path(spark, "location-risk")
    jobs.publish_location_risk(history, risk_dir)
    return jobs.refresh_location_risk(
        history, CSV_FILES.read(spark, data_dir), risk_dir
    )


def loan_model_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save model versions before and after applying the uploads, and compare their weights."""
    history, groups = read_training_tables(spark, data_dir)
    model_dir = make_scratch_path(spark, "loan-model")
    old_fit = jobs.publish_final_model(history, groups, model_dir).fit
    new_fit = jobs.retrain(
        history, CSV_FILES.read(spark, data_dir), groups, model_dir
    ).fit
    old_weights = old_fit.model.terms
    new_weights = new_fit.model.terms
    return create_literal_df(
        spark,
        [
            (term, old_weights[term], new_weights[term], old_fit.rows, new_fit.rows)
            for term in old_weights
        ],
        "term string, old_weight double, new_weight double, old_rows bigint, new_rows bigint",
    )


def _store_applicant_scores(
    spark: SparkSession, data_dir: str, model_dir: str
) -> UpsertTable:
    release = get_current_release(spark, model_dir)
    final_model = LoanModel.load(release)
    table = UpsertTable(spark, make_scratch_path(spark, "applicants"))
    for batch in split_by_arrival_time(
        LOAN_REQUESTS.read(spark, data_dir), "submitted_at"
    ):
        applicants.upsert_applicant_scores(table, batch, final_model, release.version)
    return table


def applicant_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert risk scores in batches using one saved model, keeping the latest per applicant."""
    model_dir = save_final_model(spark, data_dir)
    return applicants.get_current_scores(
        _store_applicant_scores(spark, data_dir, model_dir)
    )


def applicant_rescore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored applicant scores before and after retraining, and flag changed decisions."""
    model_dir = save_final_model(spark, data_dir)
    table = _store_applicant_scores(spark, data_dir, model_dir)
    history, groups = read_training_tables(spark, data_dir)
    jobs.retrain(history, CSV_FILES.read(spark, data_dir), groups, model_dir)
    return applicants.rescore(table, LOAN_REQUESTS.read(spark, data_dir), model_dir)


def loan_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, log loss and AUC on the 20% holdout set."""
    holdout = model.score_holdout(*read_training_tables(spark, data_dir))
    report = classification_report(holdout, "loan_id", LABEL, "p_default")
    return report.withColumnsRenamed(
        {"rows": "test_rows", "positives": "test_defaults"}
    )


def loan_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout loans and defaults flagged at each probability threshold."""
    holdout = model.score_holdout(*read_training_tables(spark, data_dir))
    return threshold_sweep(holdout, LABEL, "p_default")


def loan_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled loan's out-of-fold score from five-fold cross-validation."""
    output_dir = make_scratch_path(spark, "cross-validation")
    release = jobs.cross_validate(*read_training_tables(spark, data_dir), output_dir)
    return release.read("scores").select("loan_id", LABEL, "fold", "p_default")


def loan_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss per cross-validation fold to show their variability."""
    output_dir = make_scratch_path(spark, "cross-validation")
    return jobs.cross_validate(*read_training_tables(spark, data_dir), output_dir).read(
        "fold_metrics"
    )


def loan_models_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fit of each state's model with the national model on that state's loans."""
    output_dir = make_scratch_path(spark, "state-models")
    models = jobs.publish_state_models(
        *read_training_tables(spark, data_dir), output_dir
    )
    return models.drop("weights", "converged")


def loan_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk factors for each valid application."""
    final_model = LoanModel.train(*read_training_tables(spark, data_dir))
    return diagnostics.get_top_risk_factors(
        LOAN_REQUESTS.read(spark, data_dir), final_model
    )


def approx_loan_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final model's AUC, overall and by profession group."""
    history, groups = read_training_tables(spark, data_dir)
    return diagnostics.compute_auc_by_profession(
        history, groups, LoanModel.train(history, groups)
    )


def loan_segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by profession group, housing and state risk zone, with all subtotals."""
    return portfolio.compute_segment_default_rates(
        *read_training_tables(spark, data_dir)
    )


def loan_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between current applications and the loan history."""
    history, groups = read_training_tables(spark, data_dir)
    encoder = LoanEncoder.learn(history, groups)
    return portfolio.compute_feature_drift(
        history, LOAN_REQUESTS.read(spark, data_dir), encoder
    )


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income percentiles by state and default status."""
    return portfolio.estimate_income_quantiles(LOAN_HISTORY.read(spark, data_dir))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applicants and cities in each state's applications."""
    return portfolio.estimate_distinct_applicants(LOAN_REQUESTS.read(spark, data_dir))
