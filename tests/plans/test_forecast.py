from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pytest

from tabflow.plans.regional import forecast, queries
from tabflow.plans.regional.duckdb_sql import STATE_DAY_CTES
from tests.support.brute_force import to_pandas_by_key, query_to_pandas
from tests.support.compare import assert_rows_equal


def test_forecast_follows_trend_despite_missing_days_and_outliers(spark):
    linear_totals = {day: 1000 + 100 * day for day in range(31)}
    series_by_state = {
        "steady": linear_totals,
        "sparse": {day: linear_totals[day] for day in (0, 9, 30)},
        "lost digit": {**linear_totals, 29: 390},
        "bad last report": {**linear_totals, 30: 400},
        "falling": {0: 50, 1: 40},
        "single": {0: 7},
    }
    rows = [
        (state, date(2024, 1, 1) + timedelta(day), total)
        for state, totals in series_by_state.items()
        for day, total in totals.items()
    ]
    daily_df = spark.createDataFrame(
        rows, "state_name string, report_date date, confirmed bigint"
    )
    totals = to_pandas_by_key(
        forecast.forecast_cases(daily_df), "state_name", "days_ahead"
    ).forecast_confirmed
    for state in ("steady", "sparse", "lost digit", "bad last report"):
        assert totals[state, 1] == pytest.approx(4100, abs=5)
        assert totals[state, 14] == pytest.approx(5400, rel=0.05)
    assert totals["single"].tolist() == [7] * 14
    assert all(totals[state].is_monotonic_increasing for state in series_by_state)


def test_forecast_beats_naive_baseline_on_holdout_days(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    backtest_df = queries.state_forecast_backtest(spark, larger_data_dir)
    errors = to_pandas_by_key(backtest_df.where("days_ahead <= 14"), "days_ahead")
    assert errors.index.tolist() == list(range(1, 15))
    assert errors.mean_error @ errors.forecasts < 0.8 * (
        errors.no_change_error @ errors.forecasts
    )
    assert errors.coverage.mean() > 0.75


def test_every_holdout_report_is_scored_or_counted_as_unscored(spark):
    series_by_state = {"gap": [(1, 10), (2, 10), (29, 16)], "new": [(5, 1), (6, 2)]}
    rows = [
        (state, date(2024, 1, day), total)
        for state in series_by_state
        for day, total in series_by_state[state]
    ]
    daily_df = spark.createDataFrame(
        rows, "state_name string, report_date date, confirmed bigint"
    )
    errors_df = forecast.backtest(daily_df).select(
        "days_ahead", "forecasts", "unscored", "mean_error"
    )
    assert_rows_equal(errors_df, [(27, 1, 0, 6.0), (None, 0, 2, None)])


def test_every_state_with_dated_total_has_forecast_within_prediction_interval(
    spark, odd_dir
):
    result = to_pandas_by_key(
        queries.state_case_forecast(spark, odd_dir), "state_name", "days_ahead"
    )
    states = query_to_pandas(
        odd_dir, f"WITH {STATE_DAY_CTES} SELECT DISTINCT state_name FROM case_days"
    )
    assert set(result.index) == set(product(states.state_name, range(1, 15)))
    assert result.forecast_confirmed.between(
        result.forecast_low, result.forecast_high
    ).all()
