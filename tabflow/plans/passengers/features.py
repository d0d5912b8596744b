"""Feature engineering and request validation rules for the survival model."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.categories import encode_codes, flag
from tabflow.functions.numbers import finite
from tabflow.operators.imputation import fill_by_group, group_medians
from tabflow.operators.levels import Levels, learn_levels, levels_from_counts
from tabflow.operators.literals import create_literal_df
from tabflow.operators.lookup import Lookup
from tabflow.operators.validation import validate_rows
from tabflow.plans.passengers.titles import extract_title, group_title
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release

LABEL = "survived"

# Any other value, including null, is encoded as -1.
SEX_CODES = {"male": 0, "female": 1}

FEATURE_COLUMNS = (
    "pclass",
    "sex_code",
    "age",
    "sibsp",
    "parch",
    "fare",
    "port_flags",
    "family_size",
    "is_alone",
    "title_flags",
    "fare_per_person",
)
SCALAR_FEATURES = tuple(name for name in FEATURE_COLUMNS if not name.endswith("_flags"))

# Ranges and allowed values for the request form's fields.
VALIDATION_RULES = {
    "passenger_id": "passenger_id IS NULL OR passenger_id >= 0",
    "pclass": "pclass IN (1, 2, 3)",
    "sex": "sex IN ('male', 'female')",
    "age": "age > 0 AND age <= 100",
    "sibsp": "sibsp BETWEEN 0 AND 10",
    "parch": "parch BETWEEN 0 AND 10",
    "fare": "fare BETWEEN 0 AND 600",
    "embarked": "embarked IN ('C', 'Q', 'S')",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid``. Name, ticket and cabin are not validated."""
    return validate_rows(requests, VALIDATION_RULES)


def age_group() -> Column:
    """Return the group key for age imputation, e.g. ``female/1``; null if sex or class is null."""
    return F.concat("sex", F.lit("/"), F.col("pclass").cast("string"))


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add row-level derived features. NaN and infinite ages and fares become null."""
    return df.withColumns(
        {
            "sex_code": encode_codes(F.col("sex"), SEX_CODES, default=-1),
            "age": finite(F.col("age")),
            "fare": finite(F.col("fare")),
            "family_size": F.try_add(F.try_add("sibsp", "parch"), F.lit(1)),
            "raw_title": extract_title(F.col("full_name")),
        }
    ).withColumns(
        {
            "is_alone": flag(F.col("family_size") == 1),
            "fare_per_person": F.try_divide("fare", "family_size"),
            "title": group_title(F.col("raw_title")),
        }
    )


@dataclass(frozen=True)
class PassengerEncoder:
    """Feature encoder fitted on labelled and unlabelled passengers, and reused for all requests.

    ``levels`` holds the ``port`` and ``title`` levels. One-hot encoding drops the first of each.
    """

    age_medians: Lookup
    levels: Mapping[str, Levels]

    @classmethod
    def learn(cls, passengers: DataFrame) -> "PassengerEncoder":
        """Fit exact median ages by sex and class, and the distinct port and title levels."""
        df = with_derived_columns(passengers)
        medians, levels = run_concurrently(
            passengers.sparkSession,
            lambda: Lookup.of(group_medians(df, age_group(), F.col("age"))),
            lambda: learn_levels(
                df, {"port": F.col("embarked"), "title": F.col("title")}
            ),
        )
        return cls(medians, levels)

    @property
    def categories(self) -> dict[str, int]:
        """Mapping from each category index column to its number of one-hot flags."""
        return {
            f"{field}_place": levels.flag_count for field, levels in self.levels.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``FEATURE_COLUMNS`` and ``categories``. Unseen levels get a null index and all-zero flags."""
        imputed = fill_by_group(
            with_derived_columns(df), "age", age_group(), self.age_medians
        )
        indexed = imputed.withColumn(
            "port", F.coalesce("embarked", F.lit(self.levels["port"].mode))
        )
        for field, levels in self.levels.items():
            indexed = levels.places.attach(indexed, F.col(field), f"{field}_place")
        flags = {
            f"{name}_flags": field_levels.flags(F.col(f"{name}_place"))
            for name, field_levels in self.levels.items()
        }
        return indexed.withColumns(flags)

    def state(self) -> DataFrame:
        """Return the fitted state as rows of ``kind``, ``entry`` and ``amount``."""
        ports = self.levels["port"]
        medians = self.age_medians.table
        mode_rows = [("port_mode", ports.mode, ports.mode_count)] if ports.size else []
        state_dfs = [
            create_literal_df(
                medians.sparkSession,
                mode_rows,
                "kind string, entry string, amount double",
            ),
            medians.select(F.lit("age_median"), "*"),
            *(
                levels.places.table.select(F.lit(f"{field}_level"), "*")
                for field, levels in self.levels.items()
            ),
        ]
        return reduce(lambda acc, df: acc.union(df), state_dfs)

    def save(self, release: Release) -> DataFrame:
        """Save the encoder to a release, and return its :meth:`state` read back from storage."""
        ports = self.levels["port"]
        release.facts["usual_port"] = {
            "mode": ports.mode,
            "mode_count": ports.mode_count,
        }
        return release.write("encoder_state", self.state())

    @classmethod
    def load(cls, release: Release) -> "PassengerEncoder":
        """Load an encoder written to a release by :meth:`save`."""
        port_mode_stats = release.fact("usual_port")
        state = release.read("encoder_state")
        level_counts = state.filter(F.col("kind").endswith("_level")).selectExpr(
            "replace(kind, '_level') AS field", "entry AS category", "1L AS count"
        )
        medians, levels = run_concurrently(
            release.spark,
            lambda: Lookup.of(state.filter("kind = 'age_median'").drop("kind")),
            lambda: levels_from_counts(level_counts, ["port", "title"]),
        )
        return cls(
            medians, {**levels, "port": replace(levels["port"], **port_mode_stats)}
        )
