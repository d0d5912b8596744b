"""Numeric parsing and validation. Results do not depend on whether the session uses ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[+-]?\d++\z"
_INTEGER = r"\A[+-]?\d++(?:\.0)?\z"
_MANTISSA = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL_NUMBER = rf"\A{_MANTISSA}(?:[eE][+-]?\d++)?\z"
_FIXED_POINT = rf"\A *+{_MANTISSA} *+\z"
# Cap the exponent at four digits: longer ones yield no non-zero 64-bit value and expand to
# huge digit strings.
_SCIENTIFIC = rf"\A *+{_MANTISSA}[eE][+-]?0*\d{{1,4}} *+\z"

_LONG_LIMIT = 2.0**63


def is_decimal_number(text: Column) -> Column:
    """Check whether text is digits with an optional sign, fraction and exponent.

    This is stricter than Spark's cast, which also accepts ``1d``, ``NaN`` and padded text.
    """
    return text.rlike(_DECIMAL_NUMBER)


def is_long(text: Column) -> Column:
    """Check whether text is an optionally signed integer that fits in a bigint."""
    return text.rlike(_DIGITS) & text.try_cast("bigint").isNotNull()


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid."""
    return F.when(is_decimal_number(text), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional sign and ``.0`` suffix; null if invalid or out of range."""
    return F.when(
        text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def _extract_integer_part(text: Column) -> Column:
    """Return the signed integer part of a string in scientific notation, without rounding."""
    pattern = r"([+-]?)(\d*)\.?(\d*)[eE](\S+)"
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, pattern, n) for n in (1, 2, 3, 4)
    )
    length = F.greatest(F.length(integer) + exponent.try_cast("int"), F.lit(0))
    return F.concat(sign, F.lit("0"), F.rpad(F.concat(integer, fraction), length, "0"))


def coerce_text_to_long(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero and ignoring surrounding spaces.

    Invalid text and values that overflow 64 bits become 0; nulls are preserved. Values are never
    cast to double, which would lose precision above 2**53.
    """
    integer_part = F.when(
        text.rlike(_FIXED_POINT), F.substring_index(text, ".", 1).try_cast("bigint")
    ).when(text.rlike(_SCIENTIFIC), _extract_integer_part(text).try_cast("bigint"))
    return F.when(text.isNotNull(), F.coalesce(integer_part, F.lit(0)))


def is_missing(number: Column) -> Column:
    """Check whether a floating-point number is null or NaN."""
    return number.isNull() | F.isnan(number)


def to_count(number: Column) -> Column:
    """Cast a float to bigint; null if it is missing, fractional, infinite or out of range."""
    as_long = number.try_cast("bigint")
    return F.when((number < _LONG_LIMIT) & (as_long == number), as_long)


def is_broken_count(number: Column) -> Column:
    """Check whether a non-missing number is fractional, infinite or outside the bigint range."""
    return ~is_missing(number) & to_count(number).isNull()


def fill_zero_as_long(number: Column) -> Column:
    """Cast a float to bigint, filling missing values with 0. An invalid count fails the job."""
    error = F.raise_error(
        F.concat(F.lit("not a whole number: "), number.cast("string"))
    )
    return F.when(is_missing(number), 0).otherwise(F.coalesce(to_count(number), error))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def is_binary_label(label: Column) -> Column:
    """Check whether a label is 0 or 1, rather than null or an invalid code."""
    return label.isin(0, 1)
