from datetime import date

from pyspark.sql import functions as F

from tabflow.operators import latest
from tests.support.compare import assert_rows_equal

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)
SCHEMA = "key string, day date, id bigint, a int, b int"


def test_selects_latest_non_null_value_per_column(spark):
    rows = [
        ("mixed", DAY_1, 1, 5, 8),
        ("mixed", DAY_2, 2, 6, None),
        ("tied", DAY_1, 2**63 - 1, 9, 9),
        ("tied", DAY_1, 2**63 - 2, 5, None),
        ("far ids", DAY_1, -(2**63), 1, 1),
        ("far ids", DAY_2, 2**63 - 1, 2, None),
        ("undated", None, 1, 1, 1),
        ("undated", date.min, 2, 2, None),
        ("blank", DAY_1, 1, None, None),
        (None, DAY_2, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    rank = latest.recency_rank(F.col("day"), F.col("id"))
    expected = [
        ("mixed", 6, 8),
        ("tied", 5, 9),
        ("far ids", 2, 1),
        ("undated", 2, 1),
        ("blank", None, None),
    ]
    assert_rows_equal(
        latest.latest_non_null_per_key(df, ["key"], ["a", "b"], rank), expected
    )


def test_last_row_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", DAY_1, 9, 1, 1), ("k", DAY_2, 1, 2, None)], SCHEMA
    )
    assert_rows_equal(
        latest.last_row_per_key(df, ["key"], ["day", "id"]), [("k", DAY_2, 1, 2, None)]
    )


def test_snapshot_excludes_keys_without_rows_on_latest_date(spark):
    df = spark.createDataFrame(
        [("a", DAY_2), ("b", DAY_1), ("c", None)], "key string, day date"
    )
    assert_rows_equal(latest.latest_snapshot(df, "day"), [("a", DAY_2)])
