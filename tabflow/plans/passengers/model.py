"""Logistic regression classifier for passenger survival."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.display import format_percent, label_outcome
from tabflow.functions.numbers import is_binary_label
from tabflow.operators.literals import create_literal_df
from tabflow.operators.logistic import (
    Fit,
    L2Penalty,
    ModelSpec,
    fit_logistic,
    fit_logistic_models,
)
from tabflow.operators.scoring import get_flag_weight
from tabflow.operators.splitting import DEFAULT_SEED, is_train, stratified_split
from tabflow.plans.passengers.features import (
    LABEL,
    SCALAR_FEATURES,
    PassengerEncoder,
    validate_requests,
)
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release

# Display labels for the predicted classes.
SURVIVED = "Survived"
DID_NOT_SURVIVE = "Did Not Survive"


def labelled(passengers: DataFrame) -> DataFrame:
    """Filter to passengers with a valid label: 1 (survived) or 0 (did not survive)."""
    return passengers.filter(is_binary_label(F.col(LABEL)))


def _build_model_spec(encoder: PassengerEncoder, c: float = 1.0) -> ModelSpec:
    return ModelSpec(
        SCALAR_FEATURES, L2Penalty(c, on_intercept=False), categories=encoder.categories
    )


@dataclass(frozen=True)
class SurvivalModel:
    """A feature encoder and the logistic regression fitted on its output."""

    encoder: PassengerEncoder
    fit: Fit

    @classmethod
    def train(
        cls, passengers: DataFrame, encoder: PassengerEncoder | None = None
    ) -> "SurvivalModel":
        """Train on labelled passengers. If no encoder is given, fit one on all passengers."""
        encoder = encoder or PassengerEncoder.learn(passengers)
        train_df = encoder.encode(labelled(passengers))
        return cls(encoder, fit_logistic(train_df, LABEL, _build_model_spec(encoder)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_survive`` and ``predicted``; both are null if a feature is null after imputation."""
        return self.fit.model.score(self.encoder.encode(df), "p_survive")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Validate requests and score the valid ones, preserving the submitted field values."""
        validated = validate_requests(requests)
        encoded = self.encoder.encode(validated.withColumn("submitted", F.struct("*")))
        scored = self.fit.model.score(encoded, "p_survive", F.col("is_valid"))
        return scored.select("submitted.*", "p_survive", "predicted")

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return one weight per ``term``, naming flags by field and level, e.g. ``title_Mrs``."""
        table = self.fit.weight_table(spark)
        for field, levels in self.encoder.levels.items():
            weight = get_flag_weight(
                "place", self.fit.model.flag_weights[f"{field}_place"]
            )
            term = F.concat(F.lit(f"{field}_"), "category")
            encoded_levels = levels.places.table.filter("place > 0")
            table = table.union(
                encoded_levels.select(term, weight, F.lit(self.fit.rows))
            )
        return table

    def save(self, release: Release) -> None:
        """Save the encoder and fit to a release. Raises if the fit did not converge."""
        self.fit.require_converged()
        self.encoder.save(release)
        release.facts["fit"] = self.fit.to_json()

    @classmethod
    def load(cls, release: Release) -> "SurvivalModel":
        """Load a model written to a release by :meth:`save`."""
        return cls(PassengerEncoder.load(release), Fit.from_json(release.fact("fit")))


def with_display_columns(scored: DataFrame) -> DataFrame:
    """Add display columns: the ``outcome`` label and the probability as a percentage."""
    return scored.withColumns(
        {
            "outcome": label_outcome(F.col("predicted"), SURVIVED, DID_NOT_SURVIVE),
            "probability_text": format_percent(F.col("p_survive")),
        }
    )


def train_on_split(
    passengers: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[SurvivalModel, DataFrame]:
    """Train on a stratified 80% split; return the model and labelled rows with their ``side``.

    The encoder does not use labels and is fitted on the full table.
    """
    encoder, split = run_concurrently(
        passengers.sparkSession,
        lambda: PassengerEncoder.learn(passengers),
        lambda: stratified_split(labelled(passengers), "passenger_id", LABEL, seed),
    )
    return SurvivalModel.train(split.filter(is_train()), encoder), split


def fit_regularisation_path(
    passengers: DataFrame, exponents: Sequence[int] = range(-3, 2)
) -> DataFrame:
    """Fit a model for each ``C = 10**exponent`` in shared data passes, and return fit metrics."""
    encoder = PassengerEncoder.learn(passengers)
    specs = [_build_model_spec(encoder, 10.0**exponent) for exponent in exponents]
    fits = fit_logistic_models(encoder.encode(labelled(passengers)), LABEL, specs)
    return create_literal_df(
        passengers.sparkSession,
        [
            (
                exponent,
                fit.objective,
                fit.mean_log_loss,
                fit.model.norm,
                fit.iterations,
                fit.converged,
            )
            for exponent, fit in zip(exponents, fits)
        ],
        "c_exponent int, objective double, mean_log_loss double, weight_norm double, "
        "iterations int, converged boolean",
    )
