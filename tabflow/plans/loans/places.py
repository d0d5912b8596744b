"""Default rates and risk zones by state and city.

Names are matched exactly, and cities are keyed by name only, regardless of state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.categories import bin_right_closed
from tabflow.functions.numbers import is_binary_label
from tabflow.operators.ranking import add_row_numbers
from tabflow.operators.target_encoding import TargetEncoder, count_labels_by_category

LABEL = "risk_flag"

# Maps each location type to its name column.
LOCATION_COLUMNS = {"state": "state_name", "city": "city_name"}
LOCATION_KEY = ["place_kind", "place_name"]

# Default-rate bin edges and labels for the risk zones.
ZONE_EDGES = (0.0, 0.10, 0.15, 1.0)
ZONES = ("stable zone", "risk zone", "high risk zone")


def filter_labelled(history: DataFrame) -> DataFrame:
    """Return the loans with a valid label: 1 for default, 0 for non-default."""
    return history.filter(is_binary_label(F.col(LABEL)))


def risk_zone(rate: Column) -> Column:
    """Map a default rate to its risk zone. Boundary values fall in the lower-risk zone."""
    return bin_right_closed(rate, ZONE_EDGES, ZONES)


def count_loans_by_location(history: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count labelled ``loans`` and ``defaults`` for every state and city in a single pass."""
    counts = count_labels_by_category(
        filter_labelled(history), LOCATION_COLUMNS, LABEL, weight
    )
    return counts.toDF(*LOCATION_KEY, "loans", "defaults")


def with_risk(counts: DataFrame) -> DataFrame:
    """Add unsmoothed ``risk_rate`` and ``risk_zone``; both are null for locations with no loans."""
    rates = counts.withColumn("risk_rate", F.try_divide("defaults", "loans"))
    return rates.withColumn("risk_zone", risk_zone(F.col("risk_rate")))


def compute_location_risk(history: DataFrame) -> DataFrame:
    """Compute the default rate and zone of every state and city from batch or streaming input."""
    return with_risk(count_loans_by_location(history))


def build_location_encoder(location_risk: DataFrame) -> TargetEncoder:
    """Build a location target encoder from a stored result of :func:`compute_location_risk`."""
    counts = location_risk.filter("loans > 0").select(
        *LOCATION_KEY, "loans", "defaults"
    )
    return TargetEncoder.from_counts(
        counts.toDF("field", "category", "rows", "positives"), LOCATION_COLUMNS
    )


def get_form_choices(history: DataFrame) -> DataFrame:
    """Return states and cities that have a rate, numbered in code-point order within each type."""
    locations = count_loans_by_location(history).select(*LOCATION_KEY)
    return add_row_numbers(locations, ["place_name"], within="place_kind")
