"""Recipes for splitting data and fitting, scoring and saving baselines on raw numeric features."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import evaluation, splitting
from tabflow.operators.logistic import Fit, ModelSpec, fit_logistic
from tabflow.plans.loans import places
from tabflow.plans.loans.features import NUMERIC_FEATURES
from tabflow.plans.loans.model import PENALTY, SCORECARD, score_by_weights, with_display
from tabflow.plans.passengers.features import LABEL, with_derived_columns
from tabflow.plans.passengers.model import labelled
from tabflow.session import make_scratch_path
from tabflow.sources.releases import get_current_release, publish
from tabflow.sources.tables import LOAN_HISTORY, LOAN_REQUESTS, PASSENGERS


def _fit_loan_baseline(spark: SparkSession, data_dir: str) -> Fit:
    loans = places.filter_labelled(LOAN_HISTORY.read(spark, data_dir))
    return fit_logistic(loans, places.LABEL, ModelSpec(NUMERIC_FEATURES, PENALTY))


def _score_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_display(
        SCORECARD.decide(LOAN_HISTORY.read(spark, data_dir), "p_default")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled passengers exactly 80/20, stratified by label."""
    passengers = labelled(PASSENGERS.read(spark, data_dir)).select(
        "passenger_id", LABEL
    )
    return splitting.stratified_split(passengers, "passenger_id", LABEL)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit survival model weights on class, sex, age and fare, with an unpenalised intercept."""
    train_df = with_derived_columns(labelled(PASSENGERS.read(spark, data_dir)))
    spec = ModelSpec(["pclass", "sex_code", "age", "fare"])
    return fit_logistic(train_df, LABEL, spec).weight_table(spark)


def logistic_fit_penalized_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit loan default model weights on the five numeric features, with a penalised intercept."""
    return _fit_loan_baseline(spark, data_dir).weight_table(spark)


def model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the baseline loan model, then score every application."""
    model_dir = make_scratch_path(spark, "baseline-model")
    with publish(spark, model_dir) as release:
        release.facts["fit"] = _fit_loan_baseline(spark, data_dir).to_json()
    loaded_fit = Fit.from_json(get_current_release(spark, model_dir).fact("fit"))
    return score_by_weights(LOAN_REQUESTS.read(spark, data_dir), loaded_fit.model)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-weight scorecard's class probabilities for each historical loan."""
    return _score_loan_history(spark, data_dir).select("loan_id", "p_default", "p_safe")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-weight scorecard's margin and predicted class for each historical loan."""
    return _score_loan_history(spark, data_dir).select("loan_id", "margin", "predicted")


def label_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-weight scorecard's risk label for each historical loan."""
    return _score_loan_history(spark, data_dir).select("loan_id", "risk_label")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed-weight scorecard's accuracy on labelled loans."""
    return places.filter_labelled(_score_loan_history(spark, data_dir)).agg(
        evaluation.accuracy(places.LABEL)
    )
