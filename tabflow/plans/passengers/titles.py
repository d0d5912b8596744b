"""Extract and group titles from passenger names as a proxy for age, sex and social status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.functions.categories import canonicalize, collapse_categories

# A title is the first run of ASCII letters between a space and a full stop.
TITLE_PATTERN = r" ([A-Za-z]+)\."

# Rare titles are collapsed into one category; aliases map to their canonical title.
RARE_TITLE_LEVEL = "Rare"
RARE_TITLES = (
    "Don",
    "Rev",
    "Dr",
    "Major",
    "Lady",
    "Sir",
    "Mlle",
    "Col",
    "Capt",
    "Countess",
    "Jonkheer",
)
TITLE_ALIASES = {"Mme": "Mrs", "Ms": "Miss"}


def extract_title(name: Column) -> Column:
    """Return the raw title, or null if the name has none."""
    return F.nullif(F.regexp_extract(name, TITLE_PATTERN, 1), F.lit(""))


def group_title(title: Column) -> Column:
    """Map a title to its category. Unlisted titles are unchanged, regardless of frequency."""
    return canonicalize(
        collapse_categories(title, RARE_TITLES, RARE_TITLE_LEVEL), TITLE_ALIASES
    )
