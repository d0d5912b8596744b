"""Entry points that publish loan tables, models and scores. Each release is published atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.logistic import Fit
from tabflow.operators.scoring import INTERCEPT
from tabflow.operators.splitting import DEFAULT_SEED, is_train
from tabflow.plans import model_jobs
from tabflow.plans.loans import amendments, diagnostics, files
from tabflow.plans.loans.features import FEATURES, NUMERIC_FEATURES, LoanEncoder
from tabflow.plans.loans.model import LoanModel, split_history, with_display
from tabflow.plans.loans.places import LABEL, filter_labelled, compute_location_risk
from tabflow.session import run_concurrently
from tabflow.sources.releases import (
    Release,
    get_current_release,
    publish,
    publish_table,
)
from tabflow.sources.tables import LOAN_HISTORY, LOAN_REQUESTS, PROFESSION_GROUPS
from tabflow.sources.uploads import load_validated_table, write_records

_DISPLAY_COLUMNS = (
    "p_default",
    "p_safe",
    "predicted",
    "risk_label",
    "default_text",
    "safe_text",
)


def run_training(
    spark: SparkSession,
    history_path: str,
    groups_path: str,
    model_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on a stratified 80% of the history and publish the model with the split assignments.

    The history can be Parquet or CSV. Returns scores for both the training and holdout sets.
    """
    groups = PROFESSION_GROUPS.load(spark, groups_path)
    with publish(spark, model_dir) as release:
        history = load_validated_table(release, LOAN_HISTORY, history_path)
        provenance = model_jobs.get_provenance(spark, seed, history_path, groups_path)
        split = split_history(history, seed)
        has_null_feature = F.array_contains(
            F.array(*map(F.isnull, NUMERIC_FEATURES)), True
        ).alias("has_gap")
        split_assignments = split.select("loan_id", LABEL, "side", has_null_feature)
        model, _ = run_concurrently(
            spark,
            lambda: LoanModel.train(split, groups, is_train()),
            lambda: model_jobs.write_split(release, history, split_assignments),
        )
        model.save(release)
        release.facts["trained_from"] = provenance
    scored = model.score_history(split, is_train())
    return scored.select("loan_id", LABEL, "side", "p_default", "predicted")


def score_requests(
    requests: DataFrame,
    model_dir: str,
    output_dir: str,
    location_risk: DataFrame | None = None,
) -> DataFrame:
    """Validate and score applications with the current saved model; the history is not read.

    If provided, the stored lookups in ``location_risk`` override the model's own rates.
    """
    model_release = get_current_release(requests.sparkSession, model_dir)
    model = LoanModel.load(model_release)
    if location_risk is not None:
        model = model.with_location_risk(location_risk)
    scores = model_jobs.publish_scores(
        model.answer(requests),
        LOAN_REQUESTS,
        "p_default",
        with_display,
        output_dir,
        model_release,
    )
    return scores.select("request_id", "is_valid", *_DISPLAY_COLUMNS)


def run_scoring(
    spark: SparkSession,
    history_path: str,
    requests_path: str,
    groups_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and score, publishing to ``<output_dir>/model`` and ``<output_dir>/scores``.

    A rerun reuses the model if training completed with the same seed and inputs.
    """
    requests = LOAN_REQUESTS.load(spark, requests_path)
    model_dir = f"{output_dir}/model"
    if not model_jobs.is_trained(spark, model_dir, seed, history_path, groups_path):
        run_training(spark, history_path, groups_path, model_dir, seed)
    return score_requests(requests, model_dir, f"{output_dir}/scores")


def run_review(
    spark: SparkSession,
    history_path: str,
    requests_path: str,
    groups_path: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like :func:`run_scoring`, but always train, and return both history and request scores."""
    requests = LOAN_REQUESTS.load(spark, requests_path)
    model_dir = f"{output_dir}/model"
    history_scores = run_training(spark, history_path, groups_path, model_dir, seed)
    request_scores = score_requests(requests, model_dir, f"{output_dir}/scores")
    return model_jobs.union_history_and_requests(history_scores, request_scores)


def publish_final_model(
    history: DataFrame, groups: DataFrame, model_dir: str
) -> LoanModel:
    """Fit on all labelled loans and publish the model as the next version."""
    model = LoanModel.train(history, groups)
    with publish(history.sparkSession, model_dir) as release:
        model.save(release)
    return model


def publish_features(
    history: DataFrame, groups: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the labelled loans' features together with the rates they were encoded with."""
    spark = history.sparkSession
    encoder = LoanEncoder.learn(history, groups)
    features = encoder.encode(filter_labelled(history), training=True).select(
        "loan_id", LABEL, *FEATURES
    )
    with publish(spark, output_dir) as release:
        published_features, _ = run_concurrently(
            spark,
            lambda: release.write("features", features),
            lambda: encoder.save(release),
        )
    return published_features


def cross_validate(
    history: DataFrame, groups: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> Release:
    """Publish every labelled loan's out-of-fold ``scores`` and the ``fold_metrics``."""
    with publish(history.sparkSession, output_dir) as release:
        scores = release.write(
            "scores", diagnostics.score_out_of_fold(history, groups, seed=seed)
        )
        release.write("fold_metrics", diagnostics.compute_fold_metrics(scores))
    return release


def publish_state_models(
    history: DataFrame, groups: DataFrame, output_dir: str
) -> DataFrame:
    """Publish per-state model weights alongside the national model, whose encoder they share."""
    national_model = LoanModel.train(history, groups)
    with publish(history.sparkSession, output_dir) as release:
        release.facts["terms"] = [INTERCEPT, *FEATURES]
        state_models, _ = run_concurrently(
            release.spark,
            lambda: release.write(
                "state_models", diagnostics.fit_state_models(history, national_model)
            ),
            lambda: national_model.save(release),
        )
    return state_models


def ingest_files(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Publish typed records from all loan files, plus rejected records with file and reason."""
    with publish(uploads.sparkSession, output_dir) as release:
        return write_records(
            release, "loans", files.filter_loan_files(uploads), files.screen_loan_files
        )


def _write_changes(uploads: DataFrame, release: Release) -> DataFrame:
    """Write the latest change per loan and the rejected records and files. Returns the changes.

    Materializing the changes gives Spark size statistics for planning the joins.
    """
    records = write_records(
        release, "records", files.filter_loan_files(uploads), files.screen_changes
    )
    rejected_files = files.refused_files(release.read("rejected"))
    changes, _ = release.write_all(
        changes=files.get_latest_changes(records), refused_files=rejected_files
    )
    return changes


def upsert_history(
    history: DataFrame, uploads: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the history with the uploaded changes upserted; the input is not modified."""
    with publish(history.sparkSession, output_dir) as release:
        changes = _write_changes(uploads, release)
        return release.write(
            "loan_history", amendments.apply_changes_with_kind(history, changes)
        )


def retrain(
    history: DataFrame, uploads: DataFrame, groups: DataFrame, model_dir: str
) -> LoanModel:
    """Refit rates and weights with the uploaded changes, warm-starting from the current weights.

    The new version becomes current only if the fit converges; the previous one is not modified.
    """
    spark = history.sparkSession
    previous_fit = Fit.from_json(get_current_release(spark, model_dir).fact("fit"))
    with publish(spark, model_dir) as release:
        merged = amendments.apply_changes(history, _write_changes(uploads, release))
        model = LoanModel.train(merged, groups, start=previous_fit.model)
        model.save(release)
    return model


def publish_location_risk(history: DataFrame, risk_dir: str) -> DataFrame:
    """Publish the state and city risk lookups, partitioned by ``place_kind``."""
    return publish_table(
        compute_location_risk(history), risk_dir, "location_risk", "place_kind"
    )


def refresh_location_risk(
    history: DataFrame, uploads: DataFrame, risk_dir: str
) -> DataFrame:
    """Incrementally update the published lookups from uploaded changes, without a full recompute.

    ``history`` is the table the lookups were originally built from. Each release records all
    applied changes in its ``included`` table, so replayed uploads are not double-counted.
    """
    previous_release = get_current_release(history.sparkSession, risk_dir)
    with publish(history.sparkSession, risk_dir) as release:
        changes = cumulative_changes = _write_changes(uploads, release)
        if "included" in previous_release.tables:
            previous_changes = previous_release.read("included")
            history = amendments.apply_changes(history, previous_changes)
            cumulative_changes = files.get_latest_changes(
                previous_changes.unionByName(changes)
            )
        old_rows = history.join(changes, "loan_id", "left_semi")
        new_rows = release.write("included", cumulative_changes).join(
            changes, "loan_id", "left_semi"
        )
        location_risk = amendments.update_risk_rates(
            previous_release.read("location_risk"), old_rows, new_rows
        )
        return release.write("location_risk", location_risk, "place_kind")
