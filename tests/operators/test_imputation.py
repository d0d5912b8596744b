import pytest
from pyspark.sql import functions as F

from tabflow.errors import InputError
from tabflow.operators import imputation
from tabflow.operators.lookup import Lookup
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("counted_in_memory", [100, 0])
def test_medians_are_exact_on_in_memory_and_fallback_paths(
    spark, monkeypatch, counted_in_memory
):
    monkeypatch.setattr(imputation, "MEDIAN_DISTINCT_VALUES", counted_in_memory)
    groups = {
        "even": [1.0, 4.0, None],
        "odd": [9.0, 1.0, 2.0],
        "tied": [3.0] * 50 + [8.0] * 50,
        "blank": [None],
        None: [7.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g string, v double")
    medians_df = imputation.group_medians(df, F.col("g"), F.col("v"))
    assert_rows_equal(
        medians_df, [("even", 2.5), ("odd", 2.0), ("tied", 5.5), ("blank", None)]
    )


def test_fill_by_group_preserves_non_null_values(spark):
    fill_lookup = Lookup.of(
        spark.createDataFrame([("a", 2.5), ("b", None)], "g string, fill double")
    )
    rows = [("a", None), ("a", 1.0), ("b", None), (None, 7.0)]
    imputed_df = imputation.fill_by_group(
        spark.createDataFrame(rows, "g string, v double"), "v", F.col("g"), fill_lookup
    )
    unchanged_rows = [(*row, False) for row in rows[1:]]
    assert_rows_equal(imputed_df, [("a", 2.5, True), *unchanged_rows])


def test_mode_imputation_is_per_column_and_breaks_ties_by_smallest_value(spark):
    rows = [("S", 10), ("S", 10), ("C", 9), ("C", 9), ("A", None), (None, None)]
    df = spark.createDataFrame(rows, "`a.b` string, count int")
    unchanged_rows = [(*row, "") for row in rows[:4]]
    imputed_df = imputation.fill_with_modes(df, ["a.b", "count"])
    assert_rows_equal(
        imputed_df, [*unchanged_rows, ("A", 9, "count"), ("C", 9, "a.b,count")]
    )


def test_mode_imputation_handles_high_cardinality(spark):
    df = spark.range(5_002).selectExpr("nullif(least(id, 5000), 0)::string AS v")
    imputed_df = imputation.fill_with_modes(df, ["v"])
    assert_rows_equal(imputed_df.filter("filled_columns = 'v'"), [("5000", "v")])


def test_all_null_column_raises_unless_input_is_empty(spark):
    df = spark.createDataFrame([(None, 1)], "blank string, known int")
    with pytest.raises(InputError, match="cannot fill blank: no value is known"):
        imputation.fill_with_modes(df, ["blank", "known"])
    assert_rows_equal(imputation.fill_with_modes(df.filter("known = 0"), ["blank"]), [])
