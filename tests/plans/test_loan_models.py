"""Test queries that use a fitted loan default model against in-memory reference implementations."""

import numpy as np
import pytest

from tabflow.plans.loans import duckdb_sql, queries
from tabflow.plans.loans.features import FEATURES, NUMERIC_FEATURES
from tabflow.recipes import modelling
from tabflow.streaming.queries import stream_loan_scoring
from tests.support import brute_force
from tests.support.brute_force import (
    to_pandas_by_key,
    approx_equal_to,
    pairwise_auc,
    query_to_pandas,
)

FEATURE_COLUMNS = list(FEATURES)


def fit_reference_model(loans):
    return brute_force.fit_logistic_weights(
        loans[FEATURE_COLUMNS], loans.risk_flag, on_intercept=True
    )


def predict_reference_scores(pdf, weights):
    return brute_force.predict_probabilities(pdf[FEATURE_COLUMNS], weights)


def recompute_zone_flags(pdf, train_pdf, training=False):
    """Return ``pdf`` with risk zone flags recomputed from default rates in ``train_pdf`` only."""
    for level in ("state", "city"):
        rates = train_pdf.groupby(f"{level}_name").risk_flag.mean()
        score = pdf[f"{level}_name"].map(rates)
        score = score.fillna(score.mean() if training else rates.mean())
        is_high_risk = score > 0.15
        pdf = pdf.assign(
            **{
                f"{level}_risk": (score > 0.1) & ~is_high_risk,
                f"{level}_high_risk": is_high_risk,
            }
        )
    return pdf


def predict_holdout_scores(pdf, train_pdf):
    return predict_reference_scores(
        recompute_zone_flags(pdf, train_pdf),
        fit_reference_model(recompute_zone_flags(train_pdf, train_pdf, training=True)),
    )


@pytest.fixture(scope="module")
def loans(odd_dir):
    sql = f"""
        SELECT f.*, state_name, city_name, coalesce(profession_group, 'Analyst_Consulting') AS trade
        FROM ({duckdb_sql.LOAN_FEATURES}) f JOIN loan_history USING (loan_id)
        LEFT JOIN profession_groups USING (profession)"""
    return query_to_pandas(odd_dir, sql, "loan_id")


@pytest.fixture(scope="module")
def requests(odd_dir):
    sql = f"""
        SELECT DISTINCT f.*, violations, is_valid, state_name, city_name, applicant_id, submitted_at
        FROM ({duckdb_sql.REQUEST_FEATURES}) f JOIN loan_requests USING (request_id)
        JOIN ({duckdb_sql.REQUEST_VIOLATIONS}) USING (request_id)"""
    return query_to_pandas(odd_dir, sql, "request_id")


@pytest.fixture(scope="module")
def valid(requests, loans):
    valid_pdf = requests[requests.is_valid]
    return valid_pdf.assign(
        p_default=predict_reference_scores(valid_pdf, fit_reference_model(loans))
    )


@pytest.fixture(scope="module")
def sides(spark, odd_dir):
    return to_pandas_by_key(queries.loan_training_job(spark, odd_dir), "loan_id")


def test_final_weights_match_reference(spark, odd_dir, loans):
    fitted = to_pandas_by_key(queries.loan_model_fit(spark, odd_dir), "term")
    assert fitted.weight[["intercept", *FEATURES]].values == approx_equal_to(
        fit_reference_model(loans)
    )
    assert (
        fitted.training_rows.tolist()
        == [len(loans.dropna(subset=FEATURE_COLUMNS))] * 20
    )


def test_stratified_split_is_exact_and_matches_training_job(
    spark, odd_dir, loans, sides
):
    split = to_pandas_by_key(queries.loan_stratified_split(spark, odd_dir), "loan_id")
    assert split.equals(sides[["risk_flag", "side"]])
    test_pdf = loans[split.side == "test"]
    assert len(test_pdf) == -(-len(loans) // 5)
    assert test_pdf.risk_flag.sum() == pytest.approx(
        len(test_pdf) * loans.risk_flag.mean(), abs=0.5
    )


def test_training_uses_only_train_split(loans, sides):
    is_train = sides.side == "train"
    train_pdf = recompute_zone_flags(loans[is_train], loans[is_train], training=True)
    assert sides.p_default[is_train].values == approx_equal_to(
        predict_reference_scores(train_pdf, fit_reference_model(train_pdf))
    )
    assert sides.p_default[~is_train].values == approx_equal_to(
        predict_holdout_scores(loans[~is_train], train_pdf)
    )


def test_scoring_job_returns_result_for_every_request(
    spark, odd_dir, loans, requests, valid, sides
):
    scores = to_pandas_by_key(queries.loan_scoring_job(spark, odd_dir), "request_id")
    assert scores.is_valid.equals(requests.is_valid)
    assert scores[~scores.is_valid].drop(columns="is_valid").isna().all(axis=None)
    valid_scores = scores[scores.is_valid]
    assert valid_scores.p_default.values == approx_equal_to(
        predict_holdout_scores(valid, loans[sides.side == "train"])
    )
    assert valid_scores.safe_text.tolist() == [
        f"{1 - p:.2%}" for p in valid_scores.p_default
    ]
    assert valid_scores.risk_label.str.startswith("HIGH").equals(
        valid_scores.p_default > 0.5
    )
    query_scores = to_pandas_by_key(queries.loan_scoring(spark, odd_dir), "request_id")
    assert query_scores.p_default.values == approx_equal_to(valid_scores.p_default)


def test_holdout_metrics_match_training_job(spark, odd_dir, sides):
    test_pdf = sides[sides.side == "test"]
    scored_pdf = test_pdf.dropna()
    metrics = queries.loan_holdout_evaluation(spark, odd_dir).first()
    assert metrics[:3] == (len(test_pdf), test_pdf.risk_flag.sum(), len(scored_pdf))
    assert metrics.accuracy == pytest.approx(
        (scored_pdf.predicted == scored_pdf.risk_flag).mean()
    )
    assert metrics.auc == pytest.approx(
        pairwise_auc(scored_pdf.p_default, scored_pdf.risk_flag)
    )
    sweep = to_pandas_by_key(
        queries.loan_threshold_sweep(spark, odd_dir), "cutoff_percent"
    )
    assert sweep.flagged.tolist() == [
        (scored_pdf.p_default > cutoff / 100).sum() for cutoff in range(1, 100)
    ]
    assert sweep.caught[50] == metrics.true_positives


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark, odd_dir, loans):
    result = to_pandas_by_key(queries.loan_cross_validation(spark, odd_dir), "loan_id")
    metrics = to_pandas_by_key(queries.loan_fold_metrics(spark, odd_dir), "fold")
    for fold in range(1, 6):
        in_fold = result.fold == fold
        assert result.p_default[in_fold].values == approx_equal_to(
            predict_holdout_scores(loans[in_fold], loans[~in_fold])
        )
        abs_errors = (result.p_default - result.risk_flag)[in_fold].dropna().abs()
        expected = [
            len(abs_errors),
            (abs_errors < 0.5).mean(),
            -np.log(1 - abs_errors).mean(),
        ]
        assert metrics.loc[fold].values == approx_equal_to(expected)


def test_saved_model_scores_valid_requests(spark, odd_dir, valid):
    result = to_pandas_by_key(
        queries.loan_saved_model_scoring(spark, odd_dir), "request_id"
    )
    assert result.index.equals(valid.index)
    assert result.p_default.values == approx_equal_to(valid.p_default)


def test_streaming_scores_match_reference(spark, odd_dir, requests, valid):
    scores = to_pandas_by_key(stream_loan_scoring(spark, odd_dir), "request_id")
    assert scores.violations.equals(requests.violations)
    assert scores.p_default.values == approx_equal_to(
        valid.p_default.reindex(requests.index)
    )


def test_upsert_keeps_latest_valid_score_per_applicant(spark, odd_dir, valid):
    sorted_requests = valid.reset_index().sort_values(["submitted_at", "request_id"])
    latest_requests = sorted_requests.groupby("applicant_id").last()
    result = to_pandas_by_key(
        queries.applicant_score_upsert(spark, odd_dir), "applicant_id"
    )
    assert result.request_id.tolist() == latest_requests.request_id.tolist()
    assert result.p_default.values == approx_equal_to(latest_requests.p_default)


def test_retraining_reaches_optimum_on_merged_history(spark, odd_dir, loans):
    features_sql = duckdb_sql.LOAN_FEATURES.replace(
        "loan_history", f"({duckdb_sql.MERGED_HISTORY})"
    )
    merged_pdf = query_to_pandas(odd_dir, features_sql)
    result = to_pandas_by_key(queries.loan_model_retrain(spark, odd_dir), "term")
    result = result.loc[["intercept", *FEATURES]]
    assert result.old_weight.values == approx_equal_to(fit_reference_model(loans))
    assert result.new_weight.values == approx_equal_to(fit_reference_model(merged_pdf))
    assert set(result.new_rows) == {len(merged_pdf.dropna())}


def test_rescoring_applies_retrained_model_to_stored_requests(spark, odd_dir, valid):
    merged_history_sql = f"({duckdb_sql.MERGED_HISTORY})"
    history_pdf = query_to_pandas(
        odd_dir, duckdb_sql.LOAN_FEATURES.replace("loan_history", merged_history_sql)
    )
    request_features_sql = duckdb_sql.REQUEST_FEATURES.replace(
        "loan_history", merged_history_sql
    )
    result = to_pandas_by_key(
        queries.applicant_rescore_job(spark, odd_dir), "applicant_id"
    )
    stored_requests = query_to_pandas(odd_dir, request_features_sql, "request_id").loc[
        result.request_id
    ]
    assert len(result) == valid.applicant_id.nunique()
    assert result.old_p_default.values == approx_equal_to(
        valid.p_default[result.request_id]
    )
    assert result.new_p_default.values == approx_equal_to(
        predict_reference_scores(stored_requests, fit_reference_model(history_pdf))
    )


def test_per_state_models_reach_optimum(spark, odd_dir, loans):
    result = to_pandas_by_key(
        queries.loan_models_per_state(spark, odd_dir), "state_name"
    )
    states = loans.dropna(subset=FEATURE_COLUMNS).groupby("state_name")
    two_class_states = {
        name: state_pdf
        for name, state_pdf in states
        if state_pdf.risk_flag.nunique() == 2
    }
    assert result.index.tolist() == list(two_class_states)
    national_weights = fit_reference_model(loans)
    for name, state_pdf in two_class_states.items():
        objectives = [
            brute_force.objective(
                state_pdf[FEATURE_COLUMNS],
                state_pdf.risk_flag,
                weights,
                on_intercept=True,
            )
            for weights in (fit_reference_model(state_pdf), national_weights)
        ]
        assert result.loc[name].values == approx_equal_to(
            [len(state_pdf), state_pdf.risk_flag.sum(), *objectives]
        )


def test_score_reasons_are_top_feature_contributions(spark, odd_dir, loans, valid):
    means = loans[FEATURE_COLUMNS].dropna().mean()
    contributions = (
        (valid[FEATURE_COLUMNS] - means) * fit_reference_model(loans)[1:]
    ).sort_index(axis=1)
    top_contributions = [row.nlargest(3) for _, row in contributions.iterrows()]
    result = to_pandas_by_key(
        queries.loan_score_reasons(spark, odd_dir), "request_id", "reason_rank"
    )
    assert result.feature.tolist() == [
        name for row in top_contributions for name in row.index
    ]
    assert result.contribution.values == approx_equal_to(
        np.concatenate(top_contributions)
    )


def test_approximate_auc_by_profession(spark, odd_dir, loans):
    scored_pdf = loans.assign(
        p_default=predict_reference_scores(loans, fit_reference_model(loans))
    ).dropna(subset="p_default")
    groups = {"(all)": scored_pdf, **dict(list(scored_pdf.groupby("trade")))}
    result = to_pandas_by_key(
        queries.approx_loan_auc(spark, odd_dir), "profession_group"
    )
    assert result.index.tolist() == list(groups)
    for name, group_pdf in groups.items():
        expected = [
            len(group_pdf),
            group_pdf.risk_flag.sum(),
            pairwise_auc(group_pdf.p_default, group_pdf.risk_flag),
        ]
        assert result.loc[name].tolist() == pytest.approx(expected, abs=0.006)


def test_approximate_income_quantiles_are_within_error_bounds(spark, odd_dir, loans):
    result = to_pandas_by_key(
        queries.approx_income_quantiles(spark, odd_dir), "state_name", "risk_flag"
    )
    groups = loans.dropna(subset="income").groupby(["state_name", "risk_flag"]).income
    assert result.loans.to_dict() == groups.size().to_dict()
    for key, incomes in groups:
        for percentile in (10, 50, 90):
            value = result[f"income_p{percentile}"][key]
            assert value in incomes.values
            assert 100 * (incomes < value).mean() <= percentile + 1
            assert 100 * (incomes <= value).mean() >= percentile - 1


def test_approximate_distinct_counts_are_within_error_bounds(spark, odd_dir, requests):
    result = to_pandas_by_key(
        queries.approx_distinct_applicants(spark, odd_dir), "state_name"
    )
    exact_counts = requests.groupby("state_name")[
        ["applicant_id", "city_name"]
    ].nunique()
    assert result[["applicants", "cities"]].values == pytest.approx(
        exact_counts.values, rel=0.05
    )


def test_baseline_model_scores_match_reference_after_reload(
    spark, odd_dir, loans, requests
):
    expected_weights = brute_force.fit_logistic_weights(
        loans[list(NUMERIC_FEATURES)], loans.risk_flag, on_intercept=True
    )
    fitted = to_pandas_by_key(
        modelling.logistic_fit_penalized_intercept(spark, odd_dir), "term"
    )
    assert fitted.weight[["intercept", *NUMERIC_FEATURES]].values == approx_equal_to(
        expected_weights
    )
    reloaded_scores = to_pandas_by_key(
        modelling.model_reuse(spark, odd_dir), "request_id"
    ).p_default
    assert reloaded_scores.values == approx_equal_to(
        brute_force.predict_probabilities(
            requests[list(NUMERIC_FEATURES)], expected_weights
        )
    )
