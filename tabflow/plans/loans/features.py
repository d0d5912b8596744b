"""The default-risk model's 19 features and the application form's validation rules."""

from dataclasses import asdict, dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.categories import flag
from tabflow.operators.lookup import Lookup
from tabflow.operators.target_encoding import RateSummary, TargetEncoder
from tabflow.operators.validation import validate_rows
from tabflow.plans.loans.places import (
    LABEL,
    LOCATION_COLUMNS,
    ZONE_EDGES,
    filter_labelled,
)
from tabflow.session import run_concurrently
from tabflow.sources.releases import Release

# Reference category: it has no indicator feature and is the default for unlisted professions.
BASELINE_GROUP = "Analyst_Consulting"
# The other profession groups, lower-cased.
_FEATURED_GROUPS = (
    "aviation_operations",
    "creative_hospitality",
    "government_civil",
    "high_income_specialized",
    "stem_technical",
    "service_mid_range",
)
# Maps each binary feature to its source column and matching value.
_CATEGORICAL_FLAGS = {
    "married": ("marital", "married"),
    "has_car": ("car", "yes"),
    "house_owned": ("house", "owned"),
    "house_rented": ("house", "rented"),
    **{f"prof_{group}": ("featured_group", group) for group in _FEATURED_GROUPS},
}

NUMERIC_FEATURES = ("income", "age", "experience", "job_years", "house_years")
PERSONAL_FEATURES = (*NUMERIC_FEATURES, *_CATEGORICAL_FLAGS)
ZONE_FEATURES = ("state_risk", "state_high_risk", "city_risk", "city_high_risk")
FEATURES = (*PERSONAL_FEATURES, *ZONE_FEATURES)

# Ranges and values allowed on the application form, evaluated against encoded rows.
VALIDATION_RULES = {
    "income": "income >= 100000",
    "age": "age BETWEEN 18 AND 85",
    "experience": "experience BETWEEN 0 AND 60",
    "job_years": "job_years BETWEEN 0 AND 15",
    "house_years": "house_years BETWEEN 0 AND 20",
    "marital": "marital IN ('single', 'married')",
    "house": "house IN ('rented', 'owned', 'norent_noown')",
    "car": "car IN ('no', 'yes')",
    "profession": "featured_group IS NOT NULL",
    "state_name": "state_known",
    "city_name": "city_known",
}


def build_profession_lookup(groups: DataFrame) -> Lookup:
    """Build a profession-to-group lookup, with groups lower-cased to match the feature names."""
    lowercase_group = F.translate("profession_group", ascii_uppercase, ascii_lowercase)
    return Lookup.of(
        groups.select("profession", lowercase_group.alias("profession_group"))
    )


def with_personal_features(df: DataFrame, profession_lookup: Lookup) -> DataFrame:
    """Add the categorical flags that require no fitting. Unknown and null values encode as 0."""
    flags = {
        name: flag(F.col(column) == value)
        for name, (column, value) in _CATEGORICAL_FLAGS.items()
    }
    return profession_lookup.attach(
        df, F.col("profession"), "featured_group"
    ).withColumns(flags)


def build_zone_flags(state_score: Column, city_score: Column) -> dict[str, Column]:
    """Build ``ZONE_FEATURES`` by one-hot encoding each score's risk zone, dropping the lowest."""
    flags = [
        flag((score > low) & (score <= high))
        for score in (state_score, city_score)
        for low, high in pairwise(ZONE_EDGES[1:])
    ]
    return dict(zip(ZONE_FEATURES, flags))


@dataclass(frozen=True)
class LoanEncoder:
    """Fitted lookups for encoding and validating loans without reading the history."""

    professions: Lookup
    places: TargetEncoder

    @classmethod
    def learn(
        cls, history: DataFrame, groups: DataFrame, training: Column | bool = True
    ) -> "LoanEncoder":
        """Fit rates on labelled ``training`` loans; any labelled location passes validation."""
        profession_lookup, location_encoder = run_concurrently(
            history.sparkSession,
            lambda: build_profession_lookup(groups),
            lambda: TargetEncoder.learn(
                filter_labelled(history), LOCATION_COLUMNS, LABEL, training
            ),
        )
        return cls(profession_lookup, location_encoder)

    def encode(self, df: DataFrame, training: Column | bool = False) -> DataFrame:
        """Add ``FEATURES``. ``training`` marks the rows that the rates were fitted on."""
        encoded = self.places.encode(
            with_personal_features(df, self.professions), training
        )
        return encoded.withColumns(
            build_zone_flags(F.col("state_score"), F.col("city_score"))
        )

    def check(self, requests: DataFrame) -> DataFrame:
        """Encode and validate applications, adding ``violations`` and ``is_valid``."""
        return validate_rows(self.encode(requests), VALIDATION_RULES)

    def save(self, release: Release) -> None:
        """Write profession groups, rates, fallbacks and the feature order to a release."""
        release.write_all(
            profession_groups=self.professions.table, rates=self.places.counts
        )
        release.facts["features"] = FEATURES
        release.facts["fallbacks"] = {
            k: asdict(v) for k, v in self.places.summaries.items()
        }

    @classmethod
    def load(cls, release: Release) -> "LoanEncoder":
        """Load an encoder written to a release by :meth:`save`."""
        summaries = {k: RateSummary(**v) for k, v in release.fact("fallbacks").items()}
        location_encoder = TargetEncoder(
            LOCATION_COLUMNS, release.read("rates"), summaries
        )
        return cls(Lookup.of(release.read("profession_groups")), location_encoder)
