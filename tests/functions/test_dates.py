from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabflow.functions import dates
from tests.support.compare import evaluate_column_function

APRIL_3 = date(2021, 4, 3)


def test_parse_date_dayfirst_accepts_all_three_formats(spark):
    texts = ["3/4/2021", "03-04-2021", "2021-4-03", "  3/4/2021 "]
    assert (
        evaluate_column_function(spark, dates.parse_date_dayfirst, texts)
        == [APRIL_3] * 4
    )


def test_parse_date_dayfirst_returns_null_for_invalid_input(spark):
    # Synthetic malformed dates.
    texts = [
        "31/02/2021",
        "3/4-2021",
        "3/4/21",
        "2021/04/03",
        "3/4/20211",
        "003/4/2021",
        "1/1/0000",
        "2021-04-03T00",
        "3/4/2021\n",
        "\t3/4/2021",
        "2021",
        "--",
        "",
        None,
    ]
    assert evaluate_column_function(spark, dates.parse_date_dayfirst, texts) == [
        None
    ] * len(texts)


@given(st.lists(st.dates(), min_size=20))
def test_parse_date_dayfirst_round_trips_valid_dates(spark, days):
    texts = [f"{day.day}/{day.month}/{day.year:04}" for day in days]
    assert evaluate_column_function(spark, dates.parse_date_dayfirst, texts) == days


def test_parse_date_dashed_returns_null_for_other_formats(spark):
    texts = ["3-4-2021", "3/4/2021", "2021-04-03"]
    assert evaluate_column_function(spark, dates.parse_date_dashed, texts) == [
        APRIL_3,
        None,
        None,
    ]


def test_parse_date_strict_allows_blanks_and_raises_on_invalid_input(spark):
    texts = ["3-4-2021", " ", None]
    assert evaluate_column_function(spark, dates.parse_date_strict, texts) == [
        APRIL_3,
        None,
        None,
    ]
    with pytest.raises(Exception, match="not a d-m-yyyy date: 2021/04/03"):
        evaluate_column_function(spark, dates.parse_date_strict, ["2021/04/03"])


def test_month_label_and_quarter_number(spark):
    assert evaluate_column_function(
        spark, dates.month_label, [APRIL_3, None], "date"
    ) == ["2021-04", "undated"]
    assert evaluate_column_function(spark, dates.quarter_number, [APRIL_3], "date") == [
        20212
    ]
