import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabflow.operators.ranking import rank_distinct_values, add_row_numbers
from tests.support.compare import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("within", [None, "key"])
@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_match_window_function_with_skewed_key(spark, within, size):
    df = spark.range(size).selectExpr(
        "id", "if(id % 5 > 0, 50, id % 97) AS key", "nullif(id * 31 % 11, 0) AS value"
    )
    order_by = [F.desc_nulls_last("value"), "id"]
    row_number = F.row_number().over(
        Window.partitionBy(within or []).orderBy(*order_by)
    )
    assert_rows_equal(
        add_row_numbers(df, order_by, within),
        collect_sorted_rows(df.withColumn("place", row_number)),
    )


def test_names_are_ordered_by_code_point(spark):
    names = ["b", "B", " b", "é", "Ａ", "\U0001d538", ""]
    df = spark.createDataFrame(
        [(name,) for name in [*names, *names, None]], "name string"
    )
    assert_rows_equal(rank_distinct_values(df, "name"), zip(sorted(names), range(1, 8)))
