"""The default-risk classifier."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.display import format_percent, label_outcome
from tabflow.operators.logistic import Fit, L2Penalty, ModelSpec, fit_logistic
from tabflow.operators.scoring import LogisticModel
from tabflow.operators.splitting import DEFAULT_SEED, is_train, stratified_split
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.features import FEATURES, LoanEncoder
from tabflow.plans.loans.places import LABEL, filter_labelled, build_location_encoder
from tabflow.sources.releases import Release

PENALTY = L2Penalty(c=1.0, on_intercept=True)

# Display labels for the predicted class.
HIGH_RISK = "HIGH RISK (Predicted Default)"
LOW_RISK = "LOW RISK (Predicted Safe)"

# Fixed weights that require no training: risk decreases with age and years of employment.
SCORECARD = LogisticModel(
    0.75,
    {"age": -1 / 32, "experience": -1 / 16, "job_years": -1 / 8, "house_years": 1 / 64},
)


@dataclass(frozen=True)
class LoanModel:
    """A feature encoder and the logistic regression fitted on its output."""

    encoder: LoanEncoder
    fit: Fit

    @classmethod
    def train(
        cls,
        history: DataFrame,
        groups: DataFrame,
        training: Column | bool = True,
        start: LogisticModel | None = None,
    ) -> "LoanModel":
        """Fit the encoder and model on labelled ``training`` loans, unscaled and unweighted."""
        encoder = LoanEncoder.learn(history, groups, training)
        train_df = encoder.encode(
            filter_labelled(history).filter(F.lit(training)), training=True
        )
        return cls(
            encoder,
            fit_logistic(train_df, LABEL, ModelSpec(FEATURES, PENALTY, start=start)),
        )

    def with_location_risk(self, location_risk: DataFrame) -> "LoanModel":
        """Return a copy with the same weights and a newer ``places.compute_location_risk`` result."""
        return replace(
            self,
            encoder=replace(self.encoder, places=build_location_encoder(location_risk)),
        )

    def score_history(
        self, history: DataFrame, training: Column | bool = True
    ) -> DataFrame:
        """Score labelled loans. ``p_default`` and ``predicted`` are null if any feature is null."""
        return self.fit.model.score(
            self.encoder.encode(filter_labelled(history), training), "p_default"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Validate applications and score the valid ones. Each request is scored independently."""
        return self.fit.model.score(
            self.encoder.check(requests), "p_default", F.col("is_valid")
        )

    def save(self, release: Release) -> None:
        """Write the encoder and fit to a release. Raises if the fit did not converge."""
        self.fit.require_converged()
        self.encoder.save(release)
        release.facts["fit"] = self.fit.to_json()

    @classmethod
    def load(cls, release: Release) -> "LoanModel":
        """Load a model written to a release by :meth:`save`."""
        return cls(LoanEncoder.load(release), Fit.from_json(release.fact("fit")))


def split_history(history: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign labelled loans to a stratified 80/20 train/holdout split, recorded in ``side``."""
    return stratified_split(filter_labelled(history), "loan_id", LABEL, seed)


def train_on_split(
    history: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[LoanModel, DataFrame]:
    """Train on a stratified 80% and return the model and the labelled loans with their ``side``."""
    split = split_history(history, seed)
    return LoanModel.train(split, groups, is_train()), split


def score_holdout(
    history: DataFrame, groups: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score the holdout set with rates and weights fitted on the training set."""
    model, split = train_on_split(history, groups, seed)
    return model.score_history(split.filter(~is_train()), training=False)


def with_display(scored: DataFrame) -> DataFrame:
    """Add applicant-facing columns: ``p_safe``, ``risk_label`` and both formatted percentages."""
    p_default = F.col("p_default")
    return scored.withColumns(
        {
            "p_safe": 1 - p_default,
            "risk_label": label_outcome(F.col("predicted"), HIGH_RISK, LOW_RISK),
            "default_text": format_percent(p_default),
            "safe_text": format_percent(1 - p_default),
        }
    )


def score_by_weights(requests: DataFrame, scorecard: LogisticModel) -> DataFrame:
    """Score every application, valid or not, by applying a scorecard to its raw numeric columns."""
    scored = scorecard.decide(
        deduplicate_requests(requests, *scorecard.weights), "p_default"
    )
    return with_display(scored).select(
        "request_id",
        "margin",
        "p_default",
        "p_safe",
        "predicted",
        "risk_label",
        "default_text",
    )
