"""Time series aggregations of the regional metrics.

Reports are first aggregated to one row per state and day or month. Each window over dates therefore
contains at most one row per calendar day, regardless of how many reports a state submits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.latest import latest_non_null_per_key
from tabflow.plans.regional.reports import METRICS, active_cases, report_rank
from tabflow.session import checkpoint

STATE_DAY_KEY = ["state_name", "report_date"]


def aggregate_daily_confirmed(cases: DataFrame) -> DataFrame:
    """Return the maximum non-null confirmed total per state and day, so duplicates have no effect."""
    non_null_df = cases.dropna(subset=[*STATE_DAY_KEY, "confirmed"])
    return non_null_df.groupBy(*STATE_DAY_KEY).agg(
        F.max("confirmed").alias("confirmed")
    )


def aggregate_daily_cases_and_samples(
    cases: DataFrame, testing: DataFrame
) -> DataFrame:
    """Return the maximum ``confirmed`` and ``samples`` per state and day, or null if unreported.

    Uses a union and one aggregation to avoid a many-to-many join on days with multiple reports.
    """
    samples_df = testing.select(
        *STATE_DAY_KEY, F.col("total_samples").alias("samples")
    ).dropna()
    confirmed_df = cases.select(*STATE_DAY_KEY, "confirmed").dropna()
    return (
        confirmed_df.unionByName(samples_df, allowMissingColumns=True)
        .groupBy(*STATE_DAY_KEY)
        .agg(F.max("confirmed").alias("confirmed"), F.max("samples").alias("samples"))
    )


def compute_national_daily_totals(cases: DataFrame) -> DataFrame:
    """Compute daily national totals, as reported and with non-reporting states forward-filled.

    The forward fill needs no cross join of states and dates: the sum of every state's latest value
    equals the running total of the per-state deltas.
    """
    state_window = Window.partitionBy("state_name").orderBy("report_date")
    has_state = F.col("state_name").isNotNull()
    previous_confirmed = F.col("previous")
    delta = F.col("confirmed") - F.coalesce(previous_confirmed, F.lit(0))
    daily_df = (
        cases.dropna(subset=["report_date"])
        .groupBy(*STATE_DAY_KEY)
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"))
        .withColumn("previous", F.lag("confirmed").over(state_window))
        .groupBy("report_date")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
            F.count("state_name").alias("states_reporting"),
            F.count_if(has_state & previous_confirmed.isNull()).alias("new_states"),
            F.sum(F.when(has_state, delta).otherwise(0)).alias("change"),
            F.sum(F.when(has_state, 0).otherwise(F.col("confirmed"))).alias("unnamed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy("report_date")
    return daily_df.withColumns(
        {
            "states_silent": F.sum("new_states").over(date_window)
            - F.col("states_reporting"),
            "carried_confirmed": F.sum("change").over(date_window) + F.col("unnamed"),
        }
    ).drop("new_states", "change", "unnamed")


def compute_daily_growth(cases: DataFrame) -> DataFrame:
    """Compute new cases since each state's previous report and their 7-calendar-day rolling mean."""
    state_window = Window.partitionBy("state_name").orderBy("day")
    return (
        aggregate_daily_confirmed(cases)
        .withColumn("day", F.unix_date("report_date"))
        .withColumns(
            {
                "new_cases": F.col("confirmed") - F.lag("confirmed").over(state_window),
                "gap_days": F.col("day") - F.lag("day").over(state_window),
            }
        )
        .withColumn(
            "new_cases_7d",
            F.sum("new_cases").over(state_window.rangeBetween(-6, 0)) / 7,
        )
        .drop("day")
    )


def compute_positivity_as_of(cases: DataFrame, testing: DataFrame) -> DataFrame:
    """Divide each state's daily confirmed total by its latest testing total as of that day."""
    state_window = Window.partitionBy("state_name").orderBy("report_date")
    samples_date = F.when(F.col("samples").isNotNull(), F.col("report_date"))
    return (
        aggregate_daily_cases_and_samples(cases, testing)
        .select(
            *STATE_DAY_KEY,
            "confirmed",
            F.max(samples_date).over(state_window).alias("samples_date"),
            F.last("samples", ignorenulls=True).over(state_window).alias("samples"),
        )
        .dropna(subset=["confirmed"])
        .withColumn("positivity", F.try_divide("confirmed", "samples"))
    )


def build_month_end_snapshots(metrics_df: DataFrame) -> DataFrame:
    """Return each state's latest metrics as of every month end.

    Snapshots run from the state's first reported month to the last month in any feed.
    """
    monthly_df = checkpoint(
        latest_non_null_per_key(
            metrics_df.withColumn("month", F.trunc("report_date", "month")),
            ["state_name", "month"],
            METRICS,
            report_rank(),
        )
    )
    state_window = Window.partitionBy("state_name").orderBy("month")
    end_month_exclusive = F.add_months(monthly_df.agg(F.max("month")).scalar(), 1)
    valid_until = F.coalesce(F.lead("month").over(state_window), end_month_exclusive)

    def forward_fill(metric: str) -> Column:
        return F.coalesce(
            F.last(metric, ignorenulls=True).over(state_window), F.lit(0)
        ).alias(metric)

    months_valid = (
        F.months_between(valid_until, "month").cast("int").alias("months_valid")
    )
    return (
        monthly_df.select(
            "state_name", "month", months_valid, *map(forward_fill, METRICS)
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months_valid") - 1)))
        .withColumn("month_end", F.last_day(F.add_months("month", "ahead")))
        .select("state_name", "month_end", *METRICS)
    )


def rank_states_by_active_cases(cases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` states by active cases for each date, breaking ties by name.

    Spark keeps only ``top_n`` rows per date in each partition before shuffling by date.
    """
    rank_window = Window.partitionBy("report_date").orderBy(
        F.desc("active"), "state_name"
    )
    return (
        cases.dropna(subset=STATE_DAY_KEY)
        .groupBy(*STATE_DAY_KEY)
        .agg(F.sum(active_cases()).alias("active"))
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .select("report_date", "day_rank", "state_name", "active")
    )
