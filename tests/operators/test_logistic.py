import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tabflow.errors import TrainingError
from tabflow.operators import grouped_logistic, logistic, newton
from tabflow.operators.logistic import L2Penalty, ModelSpec, fit_logistic
from tabflow.operators.scoring import LogisticModel
from tests.support import brute_force

FEATURES = ["income", "kids", "household", "never"]


@pytest.fixture(scope="module")
def people():
    """Return training data with unscaled, collinear and constant features and a few nulls."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"income": rng.uniform(1e5, 1e7, 900)})
    pdf["kids"] = rng.integers(0, 5, 900)
    margin = 1 - pdf.income / 4e6 - pdf.kids / 3
    pdf["label"] = (rng.random(900) < 1 / (1 + np.exp(-margin))).astype(int)
    pdf["town"] = np.where(pdf.index < 600, "large", pdf.index % 3)
    pdf.loc[::50, "income"] = None
    return pdf.assign(household=pdf.kids + 1, never=0)


def terms(fit):
    return list(fit.model.terms.values())


@pytest.mark.parametrize(
    "penalty", [L2Penalty(), L2Penalty(0.001), L2Penalty(10, on_intercept=True)]
)
def test_fit_converges_to_optimum_in_few_iterations(spark, people, penalty):
    fit = fit_logistic(
        spark.createDataFrame(people), "label", ModelSpec(FEATURES, penalty)
    )
    complete_pdf = people.dropna()
    penalty_args = (penalty.c, penalty.on_intercept)
    expected_weights = brute_force.fit_logistic_weights(
        complete_pdf[FEATURES], complete_pdf.label, *penalty_args
    )
    expected_objective = brute_force.objective(
        complete_pdf[FEATURES], complete_pdf.label, expected_weights, *penalty_args
    )
    assert terms(fit) == pytest.approx(expected_weights, rel=1e-5, abs=0)
    assert fit.objective == pytest.approx(expected_objective, rel=1e-8)
    assert (fit.rows, fit.positives) == (len(complete_pdf), complete_pdf.label.sum())
    assert fit.feature_means == pytest.approx(complete_pdf[FEATURES].mean().to_dict())
    assert fit.converged and fit.iterations <= 6


def test_fit_matches_mllib(spark, people):
    df = spark.createDataFrame(people.dropna())
    assembled_df = VectorAssembler(
        inputCols=["income", "kids"], outputCol="features"
    ).transform(df)
    mllib_params = dict(regParam=1 / df.count(), standardization=False, tol=1e-12)
    mllib_model = LogisticRegression(**mllib_params).fit(assembled_df)
    fit = fit_logistic(df, "label", ModelSpec(["income", "kids"]))
    assert terms(fit) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-4, abs=0
    )


def test_fit_is_invariant_to_initial_weights_partitioning_and_spark_aggregation(
    spark, people, monkeypatch
):
    df = spark.createDataFrame(people)
    baseline_fit = fit_logistic(df, "label", ModelSpec(["kids"]))
    monkeypatch.setattr(logistic, "COLLECTED_NUMBERS", 0)
    poor_init_spec = ModelSpec(["kids"], start=LogisticModel(3.0, {"kids": 1.0}))
    assert terms(
        fit_logistic(df.repartition(5), "label", poor_init_spec)
    ) == pytest.approx(terms(baseline_fit))


def test_fit_tolerates_cache_eviction(spark, people, monkeypatch):
    original_one_pass = logistic._one_pass

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return original_one_pass(*args)

    monkeypatch.setattr(logistic, "_one_pass", clear_cache_and_run_pass)
    fit = fit_logistic(spark.createDataFrame(people), "label", ModelSpec(["kids"]))
    assert terms(fit) == pytest.approx(
        brute_force.fit_logistic_weights(people[["kids"]], people.label)
    )


@pytest.mark.parametrize("label", [0, 1])
def test_extreme_outlier_does_not_stop_solver_early(people, label):
    complete_pdf = people.dropna()
    block = np.array([[*complete_pdf.label, label], [*complete_pdf.income, 1e15]])
    solver = newton.NewtonSolver(np.ones(2))
    while not solver.finished:
        solver.advance(newton.compute_likelihood_sums(block, solver.weights))
    expected_weights = brute_force.fit_logistic_weights(
        block[1:].T, block[0], on_intercept=True
    )
    assert solver.converged
    assert solver.weights == pytest.approx(expected_weights, rel=1e-3, abs=0)


def test_solver_converges_with_outlier_in_collinear_features(people):
    block = np.array(
        [[*people.label, 0], [*people.kids, 1e12], [*people.household, 1e12 + 1]]
    )
    solver = newton.NewtonSolver(np.ones(3))
    while not solver.finished:
        solver.advance(newton.compute_likelihood_sums(block, solver.weights))
    weights_without_outlier = brute_force.fit_logistic_weights(
        people[["kids", "household"]], people.label, on_intercept=True
    )
    assert solver.converged
    assert solver.weights == pytest.approx(weights_without_outlier, rel=1e-3)


@pytest.mark.parametrize("rows", [[], [(1, 1.0), (1, 2.0)], [(1, 1.0), (0, None)]])
def test_fit_requires_both_classes(spark, rows):
    with pytest.raises(TrainingError, match="both classes"):
        fit_logistic(
            spark.createDataFrame(rows, "y int, x double"), "y", ModelSpec(["x"])
        )


def test_fit_rejects_infinite_feature(spark):
    df = spark.createDataFrame([(1, float("inf")), (0, 1.0)], "y int, x double")
    with pytest.raises(TrainingError, match="infinite"):
        fit_logistic(df, "y", ModelSpec(["x"]))


@pytest.mark.parametrize("rows_per_task", [0, 200, 10_000])
def test_fit_per_group_reaches_optimum_for_any_group_size(
    spark, people, monkeypatch, rows_per_task
):
    monkeypatch.setattr(grouped_logistic, "ROWS_PER_TASK", rows_per_task)
    edge_cases_pdf = people.head(3).assign(town=["gaps", "one class", None])
    df = spark.createDataFrame(pd.concat([people, edge_cases_pdf]))
    spec = ModelSpec(FEATURES, L2Penalty(on_intercept=True))
    fits = grouped_logistic.fit_per_group(df, "town", "label", spec).collect()
    assert sorted(fit.town for fit in fits) == ["0", "1", "2", "large"]
    for fit in fits:
        group_pdf = people[people.town == fit.town].dropna()
        expected_weights = brute_force.fit_logistic_weights(
            group_pdf[FEATURES], group_pdf.label, on_intercept=True
        )
        assert fit.weights == pytest.approx(expected_weights, rel=1e-5, abs=0)
        assert fit.objective_at_start == pytest.approx(len(group_pdf) * np.log(2))
        assert (fit.rows, fit.converged) == (len(group_pdf), True)
