"""Cross-validation, segment analysis and score explanations for the default-risk model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.evaluation import accuracy, approx_auc, mean_log_loss
from tabflow.operators.grouped_logistic import fit_per_group
from tabflow.operators.logistic import ModelSpec, fit_logistic_models
from tabflow.operators.scoring import score_by_segment
from tabflow.operators.splitting import DEFAULT_SEED, stratified_folds
from tabflow.operators.target_encoding import encode_per_fold
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.features import (
    FEATURES,
    NUMERIC_FEATURES,
    PERSONAL_FEATURES,
    build_profession_lookup,
    with_personal_features,
    build_zone_flags,
)
from tabflow.plans.loans.model import PENALTY, LoanModel
from tabflow.plans.loans.places import LABEL, LOCATION_COLUMNS, filter_labelled
from tabflow.plans.loans.portfolio import SUBTOTAL_LABEL, with_profession_group


def score_out_of_fold(
    history: DataFrame, groups: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score every labelled loan with rates and weights fitted on the other folds only.

    Each loan remains a single row with one set of zone flags per fold, and the models for all
    folds are fitted in shared passes over the data.
    """
    folds = range(1, num_folds + 1)
    loans = stratified_folds(
        filter_labelled(history), "loan_id", LABEL, num_folds, seed
    )
    loans = encode_per_fold(loans, LOCATION_COLUMNS, LABEL, num_folds)
    loans = with_personal_features(loans, build_profession_lookup(groups))

    def build_out_of_fold_flags(fold: Column | int) -> dict[str, Column]:
        return build_zone_flags(
            F.element_at("state_scores", fold), F.element_at("city_scores", fold)
        )

    all_zone_flags, specs = {}, []
    for fold in folds:
        zone_flags = {
            f"{name}_{fold}": column
            for name, column in build_out_of_fold_flags(fold).items()
        }
        all_zone_flags.update(zone_flags)
        specs.append(
            ModelSpec([*PERSONAL_FEATURES, *zone_flags], PENALTY, set(folds) - {fold})
        )
    fits = fit_logistic_models(
        loans.withColumns(all_zone_flags), LABEL, specs, segment="fold"
    )

    held_out = loans.withColumns(build_out_of_fold_flags(F.col("fold")))
    scored = score_by_segment(
        held_out, "p_default", FEATURES, [fit.model for fit in fits], "fold"
    )
    return scored.select("loan_id", LABEL, "fold", "margin", "p_default", "predicted")


def compute_fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute scored row count, accuracy and log loss per fold of :func:`score_out_of_fold`."""
    scored_rows = F.count("p_default").alias("scored_rows")
    return scores.groupBy("fold").agg(
        scored_rows, accuracy(LABEL), mean_log_loss(LABEL)
    )


def fit_state_models(history: DataFrame, national_model: LoanModel) -> DataFrame:
    """Fit one model per state that has both classes, using the national model's features."""
    encoded = national_model.encoder.encode(filter_labelled(history), training=True)
    spec = ModelSpec(FEATURES, PENALTY, start=national_model.fit.model)
    return fit_per_group(encoded, "state_name", LABEL, spec).withColumnsRenamed(
        {
            "rows": "training_rows",
            "positives": "defaults",
            "objective_at_start": "national_objective",
        }
    )


def compute_auc_by_profession(
    history: DataFrame, groups: DataFrame, model: LoanModel
) -> DataFrame:
    """Compute the model's approximate training AUC, per profession group and overall."""
    scored = model.score_history(history.dropna(subset=list(NUMERIC_FEATURES)))
    return (
        with_profession_group(scored, groups)
        .rollup("profession_group")
        .agg(
            F.count("*").alias("loans"),
            F.sum(LABEL).alias("defaults"),
            approx_auc(LABEL, "p_default"),
        )
        .fillna(SUBTOTAL_LABEL, ["profession_group"])
    )


def get_top_risk_factors(
    requests: DataFrame, model: LoanModel, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features by risk contribution for each valid application.

    A contribution is ``weight * (value - training mean)``. Ties are broken by feature name.
    """
    fit = model.fit
    negated_contributions = [
        F.struct(
            ((fit.feature_means[name] - F.col(name)) * weight).alias("relief"),
            F.lit(name).alias("feature"),
        )
        for name, weight in fit.model.weights.items()
    ]
    top_factors = F.slice(F.sort_array(F.array(*negated_contributions)), 1, top_n)
    valid_requests = deduplicate_requests(
        model.encoder.check(requests).filter("is_valid"), *FEATURES
    )
    return valid_requests.select(
        "request_id", F.posexplode(top_factors).alias("place", "reason")
    ).select(
        "request_id",
        (F.col("place") + 1).alias("reason_rank"),
        "reason.feature",
        (0.0 - F.col("reason.relief")).alias("contribution"),
    )
