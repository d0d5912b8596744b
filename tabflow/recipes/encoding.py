"""Recipes for encoding categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions import categories
from tabflow.operators.one_hot import OneHotEncoder
from tabflow.operators.target_encoding import TargetEncoder
from tabflow.operators.validation import deduplicate_requests
from tabflow.plans.loans.features import BASELINE_GROUP
from tabflow.plans.loans.places import LABEL, ZONES, filter_labelled, risk_zone
from tabflow.plans.loans.portfolio import with_profession_group
from tabflow.plans.passengers.titles import RARE_TITLE_LEVEL, RARE_TITLES
from tabflow.recipes.cleaning import extract_title
from tabflow.recipes.shaping import group_target_mean
from tabflow.sources.tables import (
    LOAN_HISTORY,
    LOAN_REQUESTS,
    PASSENGERS,
    PROFESSION_GROUPS,
)

# Integer codes for the categorical loan application fields. Unmapped values default to 0.
_CATEGORY_CODES = {
    "marital": {"single": 0, "married": 1},
    "house": {"norent_noown": 0, "rented": 1, "owned": 2},
    "car": {"no": 0, "yes": 1},
}
_CITY_FIELDS = {"city": "city_name"}


def indicator_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each borrower owns or rents their home. Unknown values set neither flag."""
    flags = [
        categories.flag(F.col("house") == status).alias(status)
        for status in ("owned", "rented")
    ]
    return LOAN_HISTORY.read(spark, data_dir).select("loan_id", *flags)


def encode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each borrower's marital status, housing and car ownership as fixed integer codes."""
    encoded_columns = [
        categories.encode_codes(F.col(name), codes, default=0).alias(name)
        for name, codes in _CATEGORY_CODES.items()
    ]
    return LOAN_HISTORY.read(spark, data_dir).select("loan_id", *encoded_columns)


def group_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each borrower's profession to its group."""
    history = LOAN_HISTORY.read(spark, data_dir)
    groups = PROFESSION_GROUPS.read(spark, data_dir)
    return with_profession_group(history, groups).select("loan_id", "profession_group")


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rare passenger titles into a single category."""
    collapsed = categories.collapse_categories(
        F.col("title"), RARE_TITLES, RARE_TITLE_LEVEL
    )
    return extract_title(spark, data_dir).withColumn("title", collapsed)


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the observed embarkation ports, dropping the first category."""
    ports = PASSENGERS.read(spark, data_dir).select("passenger_id", "embarked")
    return (
        OneHotEncoder.learn(ports, {"embarked": "Embarked"})
        .encode(ports)
        .drop("embarked")
    )


def one_hot_named_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the observed profession groups, dropping the baseline category."""
    borrowers = group_categories(spark, data_dir)
    group_col = "profession_group"
    encoder = OneHotEncoder.learn(
        borrowers, {group_col: "Profession"}, left_out={group_col: BASELINE_GROUP}
    )
    return encoder.encode(borrowers).drop(group_col)


def one_hot_declared_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each city's risk zone as two flags, regardless of which zones are observed."""
    flags = categories.one_hot(F.col("risk_zone"), ZONES).values()
    encoded = bin_right_closed(spark, data_dir).select("city_name", *flags)
    return encoded.toDF("city_name", "risk", "high_risk")


def target_encode_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled loan's city. Nulls get the mean label of loans with a city."""
    loans = filter_labelled(LOAN_HISTORY.read(spark, data_dir))
    encoder = TargetEncoder.learn(loans, _CITY_FIELDS, LABEL)
    return encoder.encode(loans, training=True).select("loan_id", "city_score")


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each application's city. Unseen cities get the unweighted mean city rate."""
    encoder = TargetEncoder.learn(
        filter_labelled(LOAN_HISTORY.read(spark, data_dir)), _CITY_FIELDS, LABEL
    )
    return deduplicate_requests(
        encoder.encode(LOAN_REQUESTS.read(spark, data_dir)), "city_score"
    )


def bin_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each city's default rate into a risk zone using right-closed intervals."""
    return group_target_mean(spark, data_dir).withColumn(
        "risk_zone", risk_zone(F.col("rate"))
    )
