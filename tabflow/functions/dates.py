"""Column expressions for parsing report dates from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"

_YEAR = r"((?!0000)\d{4})"
_DAY_FIRST = rf"(\d\d?)([/-])(\d\d?)\2{_YEAR}"
_YEAR_FIRST = rf"{_YEAR}-(\d\d?)-(\d\d?)"
_DASHED = rf"(\d\d?)-(\d\d?)-{_YEAR}"


def _to_iso_format(text: Column, pattern: str, replacement: str) -> Column:
    """Rewrite text matching ``pattern`` as year-month-day. Non-matching text becomes ``--``."""
    return F.regexp_replace(F.trim(text), rf"(?s)\A(?:{pattern}|.*)\z", replacement)


def parse_date(text: Column, dashed_only: Column | bool) -> Column:
    """Parse as :func:`parse_date_dashed` if ``dashed_only``, else as :func:`parse_date_dayfirst`.

    One regex match per row is several times cheaper than trying date formats in turn, where
    every failed attempt throws a JVM exception.
    """
    dashed = _to_iso_format(text, _DASHED, "$3-$2-$1")
    any_format = _to_iso_format(text, f"{_DAY_FIRST}|{_YEAR_FIRST}", "$4$5-$3$6-$1$7")
    iso = F.when(F.lit(dashed_only), dashed).otherwise(any_format)
    return F.nullif(iso, F.lit("--")).try_cast("date")


def parse_date_dayfirst(text: Column) -> Column:
    """Trim and parse a d/m/yyyy, d-m-yyyy or yyyy-m-d date, returning null if invalid."""
    return parse_date(text, dashed_only=False)


def parse_date_dashed(text: Column) -> Column:
    """Trim and parse a d-m-yyyy date, returning null if invalid."""
    return parse_date(text, dashed_only=True)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def parse_date_strict(text: Column) -> Column:
    """Like :func:`parse_date_dashed`, but malformed text fails the job. Blank text returns null."""
    error = F.raise_error(F.concat(F.lit("not a d-m-yyyy date: "), text))
    return F.when(~is_blank(text), F.coalesce(parse_date_dashed(text), error))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-mm``, or ``undated`` for null."""
    return F.coalesce(F.substring(date.cast("string"), 1, 7), F.lit(UNDATED))


def quarter_number(date: Column) -> Column:
    """Encode a date's year and quarter as an integer, e.g. 20241 for Q1 2024."""
    return F.year(date) * 10 + F.quarter(date)
