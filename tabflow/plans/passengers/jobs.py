"""Entry points that atomically publish passenger tables, models and scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.display import format_percent
from tabflow.operators.evaluation import accuracy
from tabflow.operators.splitting import DEFAULT_SEED, is_train
from tabflow.plans import model_jobs
from tabflow.plans.passengers.features import FEATURE_COLUMNS, LABEL, PassengerEncoder
from tabflow.plans.passengers.files import (
    filter_passenger_files,
    screen_passenger_files,
)
from tabflow.plans.passengers.model import (
    SurvivalModel,
    train_on_split,
    with_display_columns,
)
from tabflow.session import run_concurrently
from tabflow.sources.releases import get_current_release, publish
from tabflow.sources.tables import PASSENGER_REQUESTS, PASSENGERS
from tabflow.sources.uploads import load_validated_table, write_records


def run_training(
    spark: SparkSession, passengers_path: str, model_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on a stratified 80% split and publish the model with its holdout accuracy.

    Accepts Parquet or CSV input. Publishes and returns the scored training and test sets.
    """
    with publish(spark, model_dir) as release:
        passengers = load_validated_table(release, PASSENGERS, passengers_path)
        release.facts["trained_from"] = model_jobs.get_provenance(
            spark, seed, passengers_path
        )
        model, split = train_on_split(passengers, seed)
        scored = model.score(split).select(
            "passenger_id", LABEL, "side", "p_survive", "predicted"
        )
        flagged = scored.withColumn("has_gap", F.isnull("p_survive"))
        split_scores, _ = run_concurrently(
            spark,
            lambda: model_jobs.write_split(release, passengers, flagged),
            lambda: model.save(release),
        )
        (release.facts["test_accuracy"],) = (
            split_scores.filter(~is_train()).agg(accuracy(LABEL)).first()
        )
    return split_scores


def score_requests(requests: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Validate and score requests with the current saved model, without reading training data.

    Each row includes the model's holdout accuracy, which is null if there was no holdout set.
    """
    model_release = get_current_release(requests.sparkSession, model_dir)
    test_accuracy = F.lit(model_release.facts.get("test_accuracy")).cast("double")
    accuracy_columns = {
        "test_accuracy": test_accuracy,
        "accuracy_text": format_percent(test_accuracy),
    }
    return model_jobs.publish_scores(
        SurvivalModel.load(model_release).answer(requests),
        PASSENGER_REQUESTS,
        "p_survive",
        lambda scores: with_display_columns(scores).withColumns(accuracy_columns),
        output_dir,
        model_release,
    )


def run_scoring(
    spark: SparkSession,
    passengers_path: str,
    requests_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and score, writing to ``<output_dir>/model`` and ``<output_dir>/scores``.

    A rerun reuses the published model if the seed and passenger data are unchanged.
    """
    requests = PASSENGER_REQUESTS.load(spark, requests_path)
    model_dir = f"{output_dir}/model"
    if not model_jobs.is_trained(spark, model_dir, seed, passengers_path):
        run_training(spark, passengers_path, model_dir, seed)
    return score_requests(requests, model_dir, f"{output_dir}/scores")


def run_review(
    spark: SparkSession,
    passengers_path: str,
    requests_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like :func:`run_scoring`, but always retrain and also return the passenger scores."""
    requests = PASSENGER_REQUESTS.load(spark, requests_path)
    model_dir = f"{output_dir}/model"
    split_scores = run_training(spark, passengers_path, model_dir, seed)
    request_scores = score_requests(requests, model_dir, f"{output_dir}/scores")
    return model_jobs.union_history_and_requests(split_scores, request_scores)


def publish_final_model(passengers: DataFrame, model_dir: str) -> SurvivalModel:
    """Fit on all labelled passengers and publish the model as the next version."""
    model = SurvivalModel.train(passengers)
    with publish(passengers.sparkSession, model_dir) as release:
        model.save(release)
    return model


def publish_features(passengers: DataFrame, output_dir: str) -> DataFrame:
    """Publish all passenger features with the encoder, which maps one-hot flags to levels."""
    spark = passengers.sparkSession
    encoder = PassengerEncoder.learn(passengers)
    features = encoder.encode(passengers).select(
        "passenger_id", LABEL, *FEATURE_COLUMNS
    )
    with publish(spark, output_dir) as release:
        written_df, _ = run_concurrently(
            spark,
            lambda: release.write("features", features),
            lambda: encoder.save(release),
        )
    return written_df


def ingest_files(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Publish typed records from all passenger files, plus rejected records with their reasons."""
    passenger_files = filter_passenger_files(uploads)
    with publish(uploads.sparkSession, output_dir) as release:
        return write_records(
            release, "passengers", passenger_files, screen_passenger_files
        )


def score_files(uploads: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score unlabelled passenger files and publish the predictions as CSV.

    Request validation rules do not apply to files; missing ages and ports are imputed instead.
    """
    model = SurvivalModel.load(get_current_release(uploads.sparkSession, model_dir))
    parse = partial(screen_passenger_files, only_unlabelled=True)
    with publish(uploads.sparkSession, output_dir) as release:
        passengers = write_records(
            release, "passengers", filter_passenger_files(uploads), parse
        )
        scores = model.score(passengers).select(
            "file_id", "passenger_id", "p_survive", "predicted"
        )
        return release.write_csv("predictions", scores)
