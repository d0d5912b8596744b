from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabflow.functions import numbers
from tests.support.compare import evaluate_column_function


def test_coerce_text_to_long_truncates_and_maps_invalid_input_to_zero(either_mode):
    # Synthetic malformed counts.
    expected = {
        "12.7": 12,
        "-12.7": -12,
        " +8 ": 8,
        "007": 7,
        ".9": 0,
        "5.": 5,
        " 1.55E1 ": 15,
        "9007199254740993.5": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": 0,
        "9.3e18": 0,
        "1e-999999999": 0,
        "1d": 0,
        "1,204": 0,
        "NaN": 0,
        "-": 0,
        "": 0,
        "\t1": 0,
        "-1e3": -1000,
        "0.99999999999999999999e0": 0,
        "-19999999999999999999999e-22": -1,
        None: None,
    }
    assert evaluate_column_function(
        either_mode, numbers.coerce_text_to_long, expected
    ) == list(expected.values())


NUMBER_PATTERN = r"[+-]?[0-9]{1,12}(\.[0-9]{0,7})?([eE][+-]?[0-9]{1,2})?"


@given(st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=20))
def test_coerce_text_to_long_matches_python_decimal(spark, texts):
    exact_counts = [int(Decimal(text)) for text in texts]
    expected = [count if -(2**63) <= count < 2**63 else 0 for count in exact_counts]
    assert (
        evaluate_column_function(spark, numbers.coerce_text_to_long, texts) == expected
    )


def test_parse_integer_allows_only_sign_and_dot_zero_suffix(either_mode):
    texts = ["+3", "3.0", "3.00", "3.5", " 3", "12k", "9" * 19]
    assert evaluate_column_function(either_mode, numbers.parse_integer, texts) == [
        3,
        3,
        *[None] * 5,
    ]


def test_parse_double_accepts_only_decimal_and_scientific_notation(either_mode):
    texts = ["1e1", ".5", "inf", "1d", " 1"]
    assert evaluate_column_function(either_mode, numbers.parse_double, texts) == [
        10.0,
        0.5,
        None,
        None,
        None,
    ]


def test_counts_must_be_integers_in_long_range(either_mode):
    values = [3.0, -(2.0**63), nan, None, 3.5, inf, 2.0**63]
    counts = evaluate_column_function(either_mode, numbers.to_count, values, "double")
    invalid_flags = evaluate_column_function(
        either_mode, numbers.is_broken_count, values, "double"
    )
    assert counts == [3, -(2**63), *[None] * 5]
    assert invalid_flags == [False] * 4 + [True] * 3


def test_fill_zero_as_long_raises_on_fractional_value(spark):
    assert evaluate_column_function(
        spark, numbers.fill_zero_as_long, [3.0, None, nan], "double"
    ) == [3, 0, 0]
    with pytest.raises(Exception, match="not a whole number: 3.5"):
        evaluate_column_function(spark, numbers.fill_zero_as_long, [3.5], "double")


def test_non_finite_values_become_null(spark):
    assert evaluate_column_function(
        spark, numbers.finite, [1.5, nan, -inf], "double"
    ) == [1.5, None, None]
