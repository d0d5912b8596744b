from functools import partial
from math import nan

import pytest
from pyspark.sql import functions as F

from tabflow.functions import categories
from tests.support.compare import evaluate_column_function


def test_encode_codes_requires_exact_match(spark):
    encode = partial(
        categories.encode_codes, codes={"male": 0, "female": 1}, default=-1
    )
    assert evaluate_column_function(
        spark, encode, ["male", "female", "Male", None]
    ) == [0, 1, -1, -1]


def test_canonicalize_does_not_chain_replacements(spark):
    replace = partial(categories.canonicalize, replacements={"a": "b", "b": "c"})
    assert evaluate_column_function(spark, replace, ["a", "b", "A", None]) == [
        "b",
        "c",
        "A",
        None,
    ]


@pytest.mark.parametrize(
    ("baseline", "expected"), [(None, [[0, 0], [1, 0]]), ("Q", [[1, 0], [0, 0]])]
)
def test_one_hot_drops_baseline_category(spark, baseline, expected):
    def encode(port):
        return F.array(*categories.one_hot(port, ["C", "Q", "S"], baseline).values())

    assert evaluate_column_function(spark, encode, ["C", "Q", "X", None]) == [
        *expected,
        [0, 0],
        [0, 0],
    ]


def test_bins_are_right_closed(spark):
    assign_bin = partial(
        categories.bin_right_closed, edges=[0, 0.10, 0.15, 1], labels="abc"
    )
    values = [0.0, 1 / 10, 3 / 20, 1.0, -0.01, 1.01, nan, None]
    assert evaluate_column_function(spark, assign_bin, values, "double") == [
        *"aabc",
        None,
        None,
        None,
        None,
    ]


def test_bins_require_increasing_edges(spark):
    with pytest.raises(ValueError):
        categories.bin_right_closed(F.lit(1), [0, 2, 1], "ab")
