"""Maintain the current risk score for each applicant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.scores import predicted_class
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.model import LoanModel
from tabflow.sources.batches import Batch
from tabflow.sources.releases import get_current_release
from tabflow.sources.stored_tables import UpsertTable

_APPLICATION_COLUMNS = ("applicant_id", "submitted_at", "request_id")


def _store(
    table: UpsertTable, batch_name: str, scores: DataFrame, model_version: str
) -> None:
    columns = [*_APPLICATION_COLUMNS, "p_default", "old_p_default"]
    updates = scores.select(*columns, F.lit(model_version).alias("model_version"))
    table.upsert(
        batch_name,
        updates,
        keys=_APPLICATION_COLUMNS[:1],
        order_by=_APPLICATION_COLUMNS[1:],
    )


def upsert_applicant_scores(
    table: UpsertTable, batch: Batch, model: LoanModel, model_version: str
) -> None:
    """Score a batch of applications and upsert the latest valid one for each applicant.

    Applications are ordered by submission time, so late, overlapping and replayed batches are safe.
    """
    valid_scores = model.answer(batch.rows.dropna(subset=["applicant_id"])).filter(
        "is_valid"
    )
    initial_scores = valid_scores.withColumn(
        "old_p_default", F.lit(None).cast("double")
    )
    _store(table, batch.name, initial_scores, model_version)


def get_current_scores(table: UpsertTable) -> DataFrame:
    """Return each applicant's latest valid request and its probability of default."""
    return table.read().select("applicant_id", "request_id", "p_default")


def rescore(table: UpsertTable, requests: DataFrame, model_dir: str) -> DataFrame:
    """Rescore all stored requests with the current saved model and report decision changes.

    Requests are not revalidated, so a location that no longer has a rate uses the fallback. New
    scores are written as one batch named after the model: an interrupted run leaves the old scores
    in place, and reruns are idempotent. Fails if a stored request is missing from ``requests``.
    """
    release = get_current_release(table.spark, model_dir)
    model = LoanModel.load(release)
    scored = deduplicate_requests(
        model.fit.model.score(model.encoder.encode(requests), "new"), "new"
    )
    missing_request_error = F.raise_error(
        F.format_string("request %d is stored but not given", "request_id")
    )
    score_columns = {
        "old_p_default": F.col("p_default"),
        "p_default": F.coalesce("new", missing_request_error),
    }
    rescored = (
        table.read().join(scored, "request_id", "left").withColumns(score_columns)
    )
    _store(table, f"rescored with {release.path()}", rescored, release.version)

    class_delta = predicted_class(F.col("p_default")) - predicted_class(
        F.col("old_p_default")
    )
    decision_change = (
        F.when(class_delta > 0, "to high risk")
        .when(class_delta < 0, "to low risk")
        .otherwise("none")
    )
    return table.read().select(
        "applicant_id",
        "request_id",
        "old_p_default",
        F.col("p_default").alias("new_p_default"),
        decision_change.alias("decision_change"),
    )
