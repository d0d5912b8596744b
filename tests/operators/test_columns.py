import pytest
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.operators import columns
from tests.support.compare import assert_rows_equal


def test_align_columns_zero_fills_missing_keeps_nulls_and_drops_extras(spark):
    df = spark.createDataFrame([(None, 1)], "`b.c / d` int, z int")
    aligned_df = columns.align_columns(df, ["a", "b.c / d"])
    assert aligned_df.columns == ["a", "b.c / d"]
    assert_rows_equal(aligned_df, [(0, None)])


def test_exclude_values_keeps_null_keys(spark):
    df = spark.createDataFrame([("a",), ("gone",), (None,)], "key string")
    assert_rows_equal(columns.exclude_values(df, "key", ["gone"]), [("a",), (None,)])


def test_append_columns_full_outer_joins_on_key(spark):
    left_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    right_df = spark.createDataFrame([(3, "z"), (2, "y")], "id int, y string")
    joined_df = columns.append_columns(left_df, right_df, "id")
    assert_rows_equal(joined_df, [(1, "a", None), (2, "b", "y"), (3, None, "z")])
    with pytest.raises(InputError, match="share"):
        columns.append_columns(left_df, right_df.toDF("id", "X"), "id")


def test_all_null_and_missing_columns_sum_to_zero(spark):
    df = spark.createDataFrame([(2, None), (3, None)], "a int, blank int")
    totals_df = df.agg(
        *(columns.sum_or_zero(df, name) for name in ("a", "blank", "absent"))
    )
    assert_rows_equal(totals_df, [(5, 0, 0)])


def test_compute_once_prevents_inlining_into_filters(spark, capsys):
    df = columns.compute_once(spark.range(4), root=F.sqrt("id")).filter(
        "root > 1 AND root < 1.5"
    )
    assert_rows_equal(df, [(2, 2**0.5)])
    df.explain()
    assert capsys.readouterr().out.count("SQRT") == 1
