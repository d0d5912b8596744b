"""Short-term forecast of confirmed cases per state, using a damped trend and a robust level.

Cumulative totals in the feed contain truncated values, drops and spikes, so medians replace the
usual exponentially weighted means. The input is ``trends.aggregate_daily_confirmed``, which has
at most one row per state and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 14

# Half-life of the exponential weights, measured in reports.
_HALF_LIFE_REPORTS = 2
# Daily damping factor applied to the trend, since case waves level off.
_DAMPING = 0.98
# The level is the median of this many recent reports, each extrapolated to the last report date.
_LEVEL_REPORTS = 3
# Weighted quantiles of daily new cases used for the low, expected and high forecasts.
_TREND_QUANTILES = [0.05, 0.5, 0.95]


def _estimate_level_and_trend(daily_df: DataFrame) -> DataFrame:
    """Estimate each state's latest ``level`` and daily ``slow``, ``trend`` and ``fast`` rates."""
    latest_first_window = Window.partitionBy("state_name").orderBy(
        F.desc("report_date")
    )
    delta = F.col("confirmed").cast("double") - F.lead("confirmed").over(
        latest_first_window
    )
    rates_df = daily_df.withColumns(
        {
            "reports_ago": F.row_number().over(latest_first_window) - 1,
            "days_ago": F.datediff(
                F.first("report_date").over(latest_first_window), "report_date"
            ),
            "per_day": delta
            / F.datediff(
                "report_date", F.lead("report_date").over(latest_first_window)
            ),
        }
    )
    # ``percentile`` requires integer weights, so scale them by a large power of two.
    integer_weight = F.ceil(F.pow(2.0, 40 - F.col("reports_ago") / _HALF_LIFE_REPORTS))
    rate_quantiles = F.percentile("per_day", _TREND_QUANTILES, integer_weight)
    low_rate, trend, high_rate = (
        F.greatest(rate_quantiles[i], F.lit(0.0)) for i in range(3)
    )
    recent_report = F.when(
        F.col("reports_ago") < _LEVEL_REPORTS, F.struct("confirmed", "days_ago")
    )
    states_df = rates_df.groupBy("state_name").agg(
        F.max("report_date").alias("last_date"),
        F.max_by("confirmed", "report_date").alias("last_confirmed"),
        low_rate.alias("slow"),
        trend.alias("trend"),
        high_rate.alias("fast"),
        F.collect_list(recent_report).alias("recent"),
    )
    levels = F.transform("recent", lambda x: x.confirmed + x.days_ago * F.col("trend"))
    median_index = (F.array_size("recent") / 2).cast("int")
    return states_df.withColumn("level", F.get(F.sort_array(levels), median_index))


def _build_forecast_columns() -> list[Column]:
    """Build forecast columns from :func:`_estimate_level_and_trend` output and ``days_ahead``."""
    days_ahead = F.col("days_ahead")
    trend = F.col("trend")
    damped_days = _DAMPING * (1 - F.pow(_DAMPING, days_ahead)) / (1 - _DAMPING)

    def project_total(new_cases: Column) -> Column:
        return F.rint(F.col("level") + new_cases).try_cast("bigint")

    return [
        project_total(trend * damped_days).alias("forecast_confirmed"),
        project_total(F.col("slow") * damped_days).alias("forecast_low"),
        project_total(F.col("fast") * days_ahead).alias("forecast_high"),
        (trend * F.pow(_DAMPING, days_ahead)).alias("forecast_new_cases"),
    ]


def forecast_cases(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast total and new cases for ``horizon`` days after each state's last report.

    The lower and upper bounds use the low and high quantiles of the state's recent growth rate;
    the upper bound is undamped. Forecast totals never decrease. A state with a single report
    gets a flat forecast.
    """
    days_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    forecast_date = F.date_add("last_date", F.col("days_ahead")).alias("forecast_date")
    base_columns = ["state_name", "last_date", "last_confirmed", "days_ahead"]
    horizon_df = _estimate_level_and_trend(daily_df).withColumn(
        "days_ahead", days_ahead
    )
    return horizon_df.select(*base_columns, forecast_date, *_build_forecast_columns())


def backtest(daily_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Compute forecast errors by days ahead, holding out each state's last ``horizon`` days.

    Every holdout report is counted. ``days_ahead`` is measured from the last training report, so
    it can exceed the horizon after a reporting gap. Reports from states with no training data
    count as ``unscored``, with a null ``days_ahead``.
    ``skill`` is the relative error reduction over a naive last-value forecast; 1 is perfect.
    ``coverage`` is the fraction of reported totals between the low and high forecasts.
    """
    last_date = F.max("report_date").over(Window.partitionBy("state_name"))
    flagged_df = daily_df.withColumn(
        "hidden", F.datediff(last_date, "report_date") < horizon
    )
    confirmed = F.col("confirmed").cast("double")
    forecast_mae = F.avg(F.abs(confirmed - F.col("forecast_confirmed")))
    baseline_mae = F.avg(F.abs(confirmed - F.col("last_confirmed")))
    in_interval = confirmed.between(F.col("forecast_low"), F.col("forecast_high"))
    return (
        flagged_df.filter("hidden")
        .join(
            _estimate_level_and_trend(flagged_df.filter("NOT hidden")),
            "state_name",
            "left",
        )
        .withColumn("days_ahead", F.datediff("report_date", "last_date"))
        .select("*", *_build_forecast_columns())
        .groupBy("days_ahead")
        .agg(
            F.count("forecast_confirmed").alias("forecasts"),
            F.count_if(F.isnull("forecast_confirmed")).alias("unscored"),
            forecast_mae.alias("mean_error"),
            baseline_mae.alias("no_change_error"),
            (1 - F.try_divide(forecast_mae, baseline_mae)).alias("skill"),
            F.avg(in_interval.cast("int")).alias("coverage"),
        )
    )
