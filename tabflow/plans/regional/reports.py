"""Regional report sections: national totals, case series and the latest metrics per state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.display import format_thousands
from tabflow.operators.columns import sum_or_zero
from tabflow.operators.latest import latest_non_null_per_key, recency_rank
from tabflow.operators.ranking import rank_distinct_values, add_row_numbers
from tabflow.plans.regional.feeds import TESTING, VACCINATION, Feed, union_feeds

PREFERRED_STATE = "Kestrany"
METRICS = ("samples", "doses", "individuals")
_METRIC_SOURCE_COLUMNS = {
    TESTING: {"samples": "total_samples"},
    VACCINATION: {"doses": "total_doses", "individuals": "total_individuals"},
}


def active_cases() -> Column:
    """Return confirmed minus cured minus deaths. Negative values are kept to expose bad reports."""
    return F.try_subtract(F.try_subtract("confirmed", "cured"), "deaths")


def report_rank() -> Column:
    """Return a recency rank that prefers the latest date, breaking ties by lowest ``row_id``."""
    return recency_rank(F.col("report_date"), F.col("row_id"))


def _compute_latest_day_totals(df: DataFrame, *counters: str) -> DataFrame:
    """Sum the counters for the latest date in one pass. The result is empty if no row is dated."""
    sum_exprs = [sum_or_zero(df, name) for name in counters]
    daily_df = df.dropna(subset=["report_date"]).groupBy("report_date").agg(*sum_exprs)
    return daily_df.orderBy(F.desc("report_date")).limit(1)


def compute_national_totals(cases: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Return one row of confirmed cases, deaths and doses, each summed for its feed's latest date.

    States that did not report on that date are excluded, and a missing case counter totals 0.
    A feed with no dated rows, or missing its dose column, yields nulls, displayed as ``N/A``.
    """
    if "total_doses" not in vaccination.columns:
        vaccination = vaccination.filter(F.lit(False))
    case_totals_df = _compute_latest_day_totals(cases, "confirmed", "deaths")
    dose_totals_df = _compute_latest_day_totals(vaccination, "total_doses").toDF(
        "vaccination_date", "doses"
    )
    totals_df = case_totals_df.withColumnRenamed(
        "report_date", "cases_date"
    ).unionByName(dose_totals_df, allowMissingColumns=True)
    text_columns = {
        f"{c}_text": format_thousands(F.col(c))
        for c in ("confirmed", "deaths", "doses")
    }
    return totals_df.agg(*(F.max(c).alias(c) for c in totals_df.columns)).withColumns(
        text_columns
    )


def get_latest_day_reports(cases: DataFrame) -> DataFrame:
    """Return the cleaned reports for the latest date, with their share of confirmed cases."""
    latest_date, total_confirmed = _compute_latest_day_totals(
        cases, "confirmed"
    ).first() or (None, None)
    share = F.try_divide("confirmed", F.lit(total_confirmed).cast("bigint")).alias(
        "confirmed_share"
    )
    return cases.filter(F.col("report_date") == F.lit(latest_date).cast("date")).select(
        "row_id", "report_date", "state_name", "confirmed", "cured", "deaths", share
    )


def build_case_series(cases: DataFrame) -> DataFrame:
    """Build each state's case series, numbering rows by date (nulls last), then ``row_id``."""
    series_df = cases.dropna(subset=["state_name"]).select(
        "row_id",
        "state_name",
        "report_date",
        "confirmed",
        "cured",
        active_cases().alias("active"),
    )
    numbered_df = add_row_numbers(
        series_df, [F.asc_nulls_last("report_date"), "row_id"], within="state_name"
    )
    return numbered_df.select(
        "row_id",
        "state_name",
        "sort_position",
        "report_date",
        "confirmed",
        "cured",
        "active",
    )


def state_list(cases: DataFrame, preferred: str = PREFERRED_STATE) -> DataFrame:
    """List the states that have case reports, in order, and flag the default.

    The default is ``preferred`` if present, otherwise the first state.
    """
    states_df = rank_distinct_values(cases, "state_name")
    preferred_position = (
        states_df.filter(F.col("state_name") == preferred)
        .select("sort_position")
        .scalar()
    )
    return states_df.withColumn(
        "is_default", F.col("sort_position") == F.coalesce(preferred_position, F.lit(1))
    )


def get_default_state_series(
    get_state_cases: Callable[[str | None], DataFrame], states_df: DataFrame
) -> DataFrame:
    """Return the case series for the default state in a :func:`state_list` result.

    ``get_state_cases`` takes a state name and returns its case reports.
    """
    default_row = states_df.filter("is_default").first()
    return build_case_series(
        get_state_cases(default_row and default_row.state_name).fillna(0)
    )


def select_feed_metrics(feed: Feed, df: DataFrame) -> DataFrame:
    """Select all ``METRICS`` from one feed's reports, with nulls for the other feed's metrics."""
    source_columns = _METRIC_SOURCE_COLUMNS[feed]
    metric_exprs = [
        f"CAST({source_columns.get(metric, 'NULL')} AS BIGINT) AS {metric}"
        for metric in METRICS
    ]
    return df.selectExpr(
        "state_name", "report_date", "row_id", "received_at", *metric_exprs
    )


def union_feed_metrics(testing: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Union the ``METRICS`` of both feeds so that one aggregation can replace an outer join."""
    reports_by_feed = {TESTING: testing, VACCINATION: vaccination}
    return union_feeds(
        {feed: select_feed_metrics(feed, df) for feed, df in reports_by_feed.items()}
    )


def get_latest_metrics(metrics_df: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metric per state."""
    return latest_non_null_per_key(metrics_df, ["state_name"], METRICS, report_rank())


def rank_by_samples(latest: DataFrame) -> DataFrame:
    """Fill null metrics with 0 and rank the states by samples descending."""
    return add_row_numbers(
        latest.fillna(0, list(METRICS)), [F.desc("samples"), "state_name"]
    )


def build_scoreboard(cases: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return each state's latest metrics from all three feeds. Missing values remain null."""
    reports_df = cases.unionByName(metrics_df, allowMissingColumns=True)
    metric_columns = ["confirmed", "cured", "deaths", "samples", "doses"]
    return latest_non_null_per_key(
        reports_df, ["state_name"], metric_columns, report_rank()
    ).withColumns(
        {
            "active": active_cases(),
            "fatality_rate": F.try_divide("deaths", "confirmed"),
            "positivity": F.try_divide("confirmed", "samples"),
        }
    )


def unpivot_report_sections(
    national: DataFrame, series: DataFrame, latest: DataFrame
) -> DataFrame:
    """Unpivot the three sections of the regional report into one row per metric value."""

    def unpivot_section(
        name: str, df: DataFrame, id_columns: list[str], metrics: list[str]
    ) -> DataFrame:
        unpivoted_df = df.unpivot(id_columns, metrics, "metric", "figure")
        return unpivoted_df.withColumn("report_section", F.lit(name))

    date_columns = ["cases_date", "vaccination_date"]
    metric_date = F.expr(
        "CASE metric WHEN 'doses' THEN vaccination_date ELSE cases_date END"
    )
    totals_long_df = unpivot_section(
        "national", national, date_columns, ["confirmed", "deaths", "doses"]
    ).withColumns(
        {"report_date": metric_date, "sort_position": F.lit(1).cast("bigint")}
    )
    keys = ["sort_position", "state_name"]
    series_long_df = unpivot_section(
        "series", series, [*keys, "report_date"], ["confirmed", "cured", "active"]
    )
    return (
        totals_long_df.unionByName(series_long_df, allowMissingColumns=True)
        .unionByName(
            unpivot_section("latest", latest, keys, list(METRICS)),
            allowMissingColumns=True,
        )
        .select(
            "report_section",
            "sort_position",
            "metric",
            "state_name",
            "report_date",
            "figure",
        )
    )
