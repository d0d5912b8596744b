"""Tests comparing survival model queries and jobs with in-memory reference implementations."""

from itertools import product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tabflow.plans.passengers import duckdb_sql, jobs, queries
from tabflow.plans.passengers.features import SCALAR_FEATURES
from tabflow.plans.passengers.model import SurvivalModel
from tabflow.recipes import modelling
from tabflow.recipes.duckdb_sql import IMPUTED_AGES
from tabflow.sources.releases import get_current_release
from tabflow.sources.tables import PASSENGER_REQUESTS, PASSENGERS
from tabflow.streaming.queries import stream_survival_scoring
from tests.support import brute_force, made_up
from tests.support.brute_force import (
    to_pandas_by_key,
    approx_equal_to,
    pairwise_auc,
    query_to_pandas,
)
from tests.support.compare import assert_matches_sql
from tests.support.faults import stopped_before_publishing


def build_feature_matrix(pdf):
    one_hot = [np.array(pdf[name].tolist()) for name in ("port_flags", "title_flags")]
    return np.column_stack([pdf[list(SCALAR_FEATURES)].astype(float), *one_hot])


def fit_reference_model(pdf, c=1.0):
    return brute_force.fit_logistic_weights(build_feature_matrix(pdf), pdf.survived, c)


def predict_reference_scores(pdf, train_pdf):
    return brute_force.predict_probabilities(
        build_feature_matrix(pdf), fit_reference_model(train_pdf)
    )


@pytest.fixture(scope="module")
def labelled(odd_dir):
    pdf = query_to_pandas(odd_dir, duckdb_sql.PASSENGER_FEATURES, "passenger_id")
    return pdf[pdf.survived.isin([0, 1])]


@pytest.fixture(scope="module")
def complete(labelled):
    return labelled.dropna()


@pytest.fixture(scope="module")
def requests(odd_dir):
    sql = f"""
        SELECT DISTINCT f.*, is_valid, passenger_id, submitted_at::DATE AS submit_date
        FROM ({duckdb_sql.REQUEST_FEATURES}) f JOIN passenger_requests USING (request_id)
        JOIN ({duckdb_sql.REQUEST_VIOLATIONS}) USING (request_id)"""
    return query_to_pandas(odd_dir, sql, "request_id")


@pytest.fixture(scope="module")
def sides(spark, odd_dir):
    return to_pandas_by_key(
        queries.survival_training_job(spark, odd_dir), "passenger_id"
    )


def test_final_model_weights_are_named_by_category_level(spark, odd_dir, complete):
    state = query_to_pandas(odd_dir, duckdb_sql.ENCODER_STATE).sort_values(
        ["kind", "amount"]
    )
    encoded_levels = state[state.kind.str.endswith("_level") & (state.amount > 0)]
    terms = [
        "intercept",
        *SCALAR_FEATURES,
        *(encoded_levels.kind.str[:-5] + encoded_levels.entry),
    ]
    fitted = to_pandas_by_key(queries.survival_model_fit(spark, odd_dir), "term")
    assert fitted.index.tolist() == sorted(terms)
    assert fitted.weight[terms].values == approx_equal_to(fit_reference_model(complete))
    assert set(fitted.training_rows) == {len(complete)}


def test_high_cardinality_titles_and_ports_are_encoded_and_fitted(spark, tmp_path):
    rng, titles = np.random.default_rng(0), list(
        map("".join, product("aAbBcCd", repeat=4))
    )
    passenger_rows = [
        dict(
            made_up.DEFAULT_PASSENGER,
            full_name=f"Roe, {titles[n % 2_000]}. A",
            embarked=f"port {rng.integers(400)}" if n % 3 else "S",
            age=float(rng.integers(1, 80)),
            survived=int(rng.random() < 0.2 + 0.6 * (n % 2)),
        )
        for n in range(2_400)
    ]
    data_dir = made_up.create_data_dir(
        tmp_path, passengers=passenger_rows, passenger_requests=passenger_rows[:12:3]
    )
    state_df = queries.passenger_encoder_state(spark, data_dir)
    assert_matches_sql(state_df, data_dir, duckdb_sql.ENCODER_STATE)

    features = to_pandas_by_key(
        queries.passenger_features(spark, data_dir), "passenger_id"
    )
    ports, titles = sorted({row["embarked"] for row in passenger_rows}), sorted(
        titles[:2_000]
    )
    row_titles = np.array([row["full_name"][5:9] for row in passenger_rows])
    assert (
        np.array(features.title_flags.tolist()) == (row_titles[:, None] == titles[1:])
    ).all()

    one_hot_terms = [
        *(f"port_{port}" for port in ports[1:]),
        *(f"title_{title}" for title in titles[1:]),
    ]
    fitted = to_pandas_by_key(
        queries.survival_model_fit(spark, data_dir), "term"
    ).weight
    weights = fitted[["intercept", *SCALAR_FEATURES, *one_hot_terms]].values
    residuals = (
        brute_force.predict_probabilities(build_feature_matrix(features), weights)
        - features.survived.values
    )
    assert len(fitted) == len(weights)
    assert (
        np.abs(
            [
                residuals.sum(),
                *(residuals @ build_feature_matrix(features) + weights[1:]),
            ]
        ).max()
        < 1e-4
    )

    request_scores = to_pandas_by_key(
        queries.survival_scoring_job(spark, data_dir), "request_id"
    )
    training_scores = to_pandas_by_key(
        queries.survival_training_job(spark, data_dir), "passenger_id"
    )
    assert request_scores.p_survive.values == approx_equal_to(
        training_scores.p_survive.values[:12:3]
    )


def test_training_fits_on_train_set_of_exact_split(spark, odd_dir, labelled, sides):
    assert (sides.side == "test").sum() == -(-len(labelled) // 5)
    assert sides.p_survive.values == approx_equal_to(
        predict_reference_scores(labelled, labelled[sides.side == "train"])
    )
    standalone_split = to_pandas_by_key(
        modelling.stratified_split(spark, odd_dir), "passenger_id"
    )
    assert standalone_split.side.equals(sides.side)


def test_resumed_scoring_job_reuses_saved_model(
    spark, odd_dir, output, labelled, requests, sides
):
    paths = PASSENGERS.path(odd_dir), PASSENGER_REQUESTS.path(odd_dir)
    with stopped_before_publishing(after=1):
        jobs.run_scoring(spark, *paths, output)
    with patch.object(SurvivalModel, "train", side_effect=InterruptedError):
        scores = to_pandas_by_key(jobs.run_scoring(spark, *paths, output), "request_id")

    expected = predict_reference_scores(requests, labelled[sides.side == "train"])
    assert scores.p_survive.values == approx_equal_to(
        np.where(requests.is_valid, expected, np.nan)
    )
    assert (scores.outcome == "Survived").equals(scores.p_survive > 0.5)
    holdout = sides[sides.side == "test"].dropna()
    assert set(scores.accuracy_text) == {
        f"{(holdout.predicted == holdout.survived).mean():.2%}"
    }
    invalid_df = get_current_release(spark, f"{output}/scores").read("invalid")
    assert invalid_df.count() == (~requests.is_valid).sum()
    assert invalid_df.where("age = double('inf')").count() == 1
    uninterrupted_scores = to_pandas_by_key(
        queries.survival_scoring_job(spark, odd_dir), "request_id"
    )
    assert uninterrupted_scores.equals(scores)
    query_scores = to_pandas_by_key(
        queries.survival_scoring(spark, odd_dir), "request_id"
    )
    assert query_scores.p_survive.values == approx_equal_to(scores.p_survive.dropna())


def test_holdout_metrics_match_training_job(spark, odd_dir, sides):
    holdout = sides[sides.side == "test"].dropna()
    metrics = queries.survival_holdout_evaluation(spark, odd_dir).first()
    assert metrics.true_positives == (holdout.predicted * holdout.survived).sum()
    assert metrics.auc == pytest.approx(
        pairwise_auc(holdout.p_survive, holdout.survived)
    )


def test_saved_model_scores_valid_requests(spark, odd_dir, complete, requests):
    valid_requests = requests[requests.is_valid]
    result = to_pandas_by_key(
        queries.survival_saved_model_scoring(spark, odd_dir), "request_id"
    )
    assert result.index.equals(valid_requests.index)
    assert result.p_survive.values == approx_equal_to(
        predict_reference_scores(valid_requests, complete)
    )


def test_streaming_scoring_tracks_daily_metrics(spark, odd_dir, labelled, requests):
    scored = requests.assign(
        p=np.where(
            requests.is_valid, predict_reference_scores(requests, labelled), np.nan
        )
    )
    labels = scored.passenger_id.map(labelled.survived[labelled.index > 0])
    by_date = scored.assign(error=(scored.p - labels) ** 2).groupby("submit_date")
    expected = by_date.agg({"p": ["size", "count", "mean"], "error": ["count", "mean"]})
    result = to_pandas_by_key(stream_survival_scoring(spark, odd_dir), "submit_date")
    assert result.values == approx_equal_to(expected)


def test_calibration_deciles(spark, odd_dir, complete):
    scored = complete.assign(
        p=predict_reference_scores(complete, complete)
    ).sort_values(["p", "passenger_id"])
    deciles = scored.groupby(10 * np.arange(len(scored)) // len(scored))
    expected = deciles.agg({"p": ["size", "mean"], "survived": ["sum", "mean"]})
    result = to_pandas_by_key(queries.survival_calibration(spark, odd_dir), "decile")
    assert result.values == approx_equal_to(expected)


def test_fit_converges_for_each_regularization_strength(spark, odd_dir, complete):
    result = to_pandas_by_key(
        queries.survival_penalty_path(spark, odd_dir), "c_exponent"
    )
    assert result.index.tolist() == [-3, -2, -1, 0, 1]
    for exponent, actual in result.iterrows():
        c = 10.0**exponent
        weights = fit_reference_model(complete, c)
        min_objective = brute_force.objective(
            build_feature_matrix(complete), complete.survived, weights, c
        )
        norm = np.linalg.norm(weights[1:])
        assert actual.values == approx_equal_to(
            [min_objective, (min_objective - norm**2 / 2) / c / len(complete), norm]
        )


def test_unlabelled_uploads_are_imputed_and_scored(spark, output):
    passenger_rows = [
        dict(made_up.DEFAULT_PASSENGER, age=age, survived=int(age < 25))
        for age in (10, 20, 60)
    ]
    passengers_df = made_up.make_df(spark, "passengers", passenger_rows)
    model = jobs.publish_final_model(passengers_df, f"{output}/model")
    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Fare"
    uploads_df = made_up.make_uploads_df(
        spark,
        "passengers",
        f'{header}\n7,2,"Roe, Mr. A",male,,0,0,10\n8,2,"Roe, Mr. A",male,30,0,0,',
        f'{header},Survived\n9,2,"Roe, Mr. A",male,30,0,0,10,',
    )
    result = to_pandas_by_key(
        jobs.score_files(uploads_df, f"{output}/model", output), "passenger_id"
    )
    median_age_score = model.score(passengers_df.where("age = 20")).first().p_survive
    assert result.p_survive.values == approx_equal_to([median_age_score, np.nan])
    for file in Path(get_current_release(spark, output).path("predictions")).glob(
        "*.csv"
    ):
        assert file.read_text().startswith("file_id,passenger_id,p_survive,predicted\n")


def test_uploads_are_scored_with_final_model(spark, odd_dir, complete):
    unlabelled_sql = (
        "SELECT file_id FROM csv_files WHERE csv_text NOT LIKE '%Survived%'"
    )
    records_sql = f"(FROM ({duckdb_sql.PASSENGER_FILE_RECORDS}) WHERE file_id IN ({unlabelled_sql}))"
    features = query_to_pandas(
        odd_dir, duckdb_sql.features(records_sql, "file_id, passenger_id")
    )
    columns = ["file_id", "passenger_id", "p_survive"]
    expected = features.assign(p_survive=predict_reference_scores(features, complete))[
        columns
    ].sort_values(columns)
    result = (
        queries.score_passenger_files(spark, odd_dir)
        .toPandas()[columns]
        .sort_values(columns)
    )
    assert result.values == approx_equal_to(expected)


def test_imputed_ages_approximate_group_medians(spark, odd_dir):
    sql = "SELECT passenger_id, sex, pclass, if(isfinite(age), age, NULL) AS known FROM passengers"
    imputed = to_pandas_by_key(
        queries.approx_age_imputation(spark, odd_dir), "passenger_id"
    )
    joined = query_to_pandas(odd_dir, sql, "passenger_id").join(imputed)
    exact = query_to_pandas(odd_dir, IMPUTED_AGES, "passenger_id")
    assert joined.filled.equals(exact.filled)
    assert joined.age[~joined.filled].equals(joined.known[~joined.filled])
    for _, group in joined.groupby(["sex", "pclass"]):
        for imputed_age in set(group.age[group.filled]):
            observed = group.known.dropna()
            assert (
                max((observed < imputed_age).mean(), (observed > imputed_age).mean())
                <= 0.51
            )


def test_approx_stratified_split_holds_out_about_20_percent_per_class(
    spark, odd_dir, labelled
):
    split = to_pandas_by_key(
        queries.approx_stratified_split(spark, odd_dir), "passenger_id"
    )
    assert split.index.equals(labelled.index)
    for _, stratum in split.groupby("survived").side:
        assert (stratum == "test").sum() == pytest.approx(
            len(stratum) / 5, abs=2 * len(stratum) ** 0.5
        )


def test_baseline_model_excludes_imputed_ages(spark, odd_dir, labelled):
    is_imputed = query_to_pandas(odd_dir, IMPUTED_AGES, "passenger_id").filled
    observed = labelled[~is_imputed[labelled.index]]
    features = ["pclass", "sex_code", "age", "fare"]
    fitted = to_pandas_by_key(modelling.logistic_fit(spark, odd_dir), "term").weight[
        ["intercept", *features]
    ]
    assert fitted.values == approx_equal_to(
        brute_force.fit_logistic_weights(observed[features], observed.survived)
    )
