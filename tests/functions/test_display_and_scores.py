from functools import partial
from math import log

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.functions import display, scores
from tests.support.compare import evaluate_column_function


def test_format_thousands(spark):
    texts = evaluate_column_function(
        spark, display.format_thousands, [0, -1234567, 2**63 - 1, None], "bigint"
    )
    assert texts == ["0", "-1,234,567", f"{2**63 - 1:,}", "N/A"]


@given(st.lists(st.floats(0, 1), min_size=20))
def test_format_percent_matches_python_formatting(spark, ratios):
    ratios = [*ratios, 0.00125, 0.00375]
    assert evaluate_column_function(
        spark, display.format_percent, ratios, "double"
    ) == [f"{r:.2%}" for r in ratios]


def test_label_outcome_preserves_null(spark):
    label = partial(display.label_outcome, positive="yes", negative="no")
    assert evaluate_column_function(spark, label, [1, 0, None], "int") == [
        "yes",
        "no",
        None,
    ]


def test_extreme_margins_saturate_and_zero_margin_predicts_class_zero(spark):
    probabilities = evaluate_column_function(
        spark, scores.probability, [-1e9, 0.0, 1e9, None], "double"
    )
    assert probabilities == [0.0, 0.5, 1.0, None]
    assert evaluate_column_function(
        spark, scores.predicted_class, probabilities, "double"
    ) == [0, 0, 1, None]


def test_log_loss_stays_finite(spark):
    loss = partial(scores.log_loss, label=F.lit(1))
    losses = evaluate_column_function(spark, loss, [0.0, 1e9, -1e9, None], "double")
    assert losses == [pytest.approx(log(2)), 0.0, 1e9, None]
