"""Descriptive statistics for borrowers and applicants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.lookup import Lookup
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.features import BASELINE_GROUP, FEATURES, LoanEncoder
from tabflow.plans.loans.places import LABEL, filter_labelled, risk_zone

SUBTOTAL_LABEL = "(all)"

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY within each group.
_QUANTILE_ACCURACY = 1_000
_MAX_SAFE_INTEGER = 2**53 - 1
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def with_profession_group(loans: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``profession_group``; null and unlisted professions default to the baseline group."""
    enriched = Lookup.of(groups).attach(loans, F.col("profession"), "profession_group")
    return enriched.fillna(BASELINE_GROUP, ["profession_group"])


def compute_segment_default_rates(history: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute default rates by profession group, housing and state risk zone, with all subtotals.

    Loans are pre-aggregated to a few rows per state. State zones and subtotals are both derived
    from those aggregates, so the history is scanned once and the cube never expands raw rows.
    """
    house = F.col("house")
    state_window = Window.partitionBy("state_name")
    housing = F.when(house.isin("owned", "rented"), house).otherwise("norent_noown")
    state_rate = F.sum("defaults").over(state_window) / F.sum("loans").over(
        state_window
    )
    zone = F.when(F.isnull("state_name"), "unknown").otherwise(
        risk_zone(F.col("state_rate"))
    )
    dimensions = ["profession_group", "housing", "state_zone"]
    return (
        with_profession_group(filter_labelled(history), groups)
        .groupBy("profession_group", housing.alias("housing"), "state_name")
        .agg(
            F.count("*").alias("loans"),
            F.sum(LABEL).alias("defaults"),
            F.sum(F.col("income").cast("double")).alias("income"),
            F.count("income").alias("incomes"),
        )
        .withColumn("state_rate", state_rate)
        .withColumn("state_zone", zone)
        .cube(*dimensions)
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("defaults").alias("defaults"),
            (F.sum("defaults") / F.sum("loans")).alias("default_rate"),
            F.try_divide(F.sum("income"), F.sum("incomes")).alias("mean_income"),
        )
        .fillna(SUBTOTAL_LABEL, dimensions)
    )


def _compute_feature_moments(encoded: DataFrame, prefix: str) -> DataFrame:
    moments = [
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias(f"{prefix}_mean"),
            F.stddev_pop(name).alias(f"{prefix}_sd"),
        )
        for name in FEATURES
    ]
    return encoded.agg(F.array(*moments).alias("moments")).select(F.inline("moments"))


def compute_feature_drift(
    history: DataFrame, requests: DataFrame, encoder: LoanEncoder
) -> DataFrame:
    """Compute each feature's mean shift in valid applications, in historical standard deviations."""
    history_moments = _compute_feature_moments(
        encoder.encode(filter_labelled(history), training=True), "history"
    )
    valid_requests = deduplicate_requests(
        encoder.check(requests).filter("is_valid"), *FEATURES
    )
    mean_shift = F.col("request_mean") - F.col("history_mean")
    moments = history_moments.join(
        _compute_feature_moments(valid_requests, "request").drop("request_sd"),
        "feature",
    )
    return moments.withColumn("drift", F.try_divide(mean_shift, "history_sd"))


def estimate_income_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th income percentiles per state and label.

    Each result is an observed income. The sketch stores doubles, so an estimate outside the safe
    integer range is replaced by the smallest income in its group that rounds to it.
    """
    group_keys = ["state_name", LABEL]
    percentiles = {f"income_p{p}": p / 100 for p in (10, 50, 90)}
    incomes = filter_labelled(history).dropna(subset=["state_name", "income"])
    income_double = F.col("income").cast("double")
    quantiles = F.percentile_approx(
        income_double, list(percentiles.values()), _QUANTILE_ACCURACY
    )
    estimates = incomes.groupBy(*group_keys).agg(
        F.count("*").alias("loans"), quantiles.alias("all")
    )
    out_of_range = incomes.filter(
        ~F.col("income").between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER)
    )
    exact_values = out_of_range.groupBy(
        *group_keys, income_double.alias("estimate")
    ).agg(F.min("income").alias("real"))
    income = F.coalesce("real", F.col("estimate").try_cast("bigint"))
    return (
        estimates.select(
            *group_keys, "loans", F.posexplode("all").alias("place", "estimate")
        )
        .join(exact_values, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "loans")
        .agg(
            *(
                F.max(F.when(F.col("place") == i, income)).alias(name)
                for i, name in enumerate(percentiles)
            )
        )
    )


def estimate_distinct_applicants(requests: DataFrame) -> DataFrame:
    """Count requests per state, including duplicates, and estimate distinct applicants and cities."""

    def estimate_distinct(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return (
        requests.dropna(subset=["state_name"])
        .groupBy("state_name")
        .agg(
            F.count("*").alias("deliveries"),
            estimate_distinct("applicant_id").alias("applicants"),
            estimate_distinct("city_name").alias("cities"),
        )
    )
