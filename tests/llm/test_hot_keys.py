import pytest
from pyspark.sql import functions as F

from tabflow.llm import hot_keys
from tabflow.llm.hot_keys import salted_join

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third have key 0, a ninth have key 1, and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 = 1 THEN 1 WHEN id % 50 > 0 THEN id END AS key"
    return spark.range(ROW_COUNT).selectExpr("id", key_expr)


@pytest.fixture
def table(rows):
    return rows.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("count")
    )


@pytest.fixture
def fixed_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.id)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(rows, table, how):
    subset_df = table.filter("key IS NULL OR key % 5 != 1")
    expected = collect_sorted_by_id(rows.join(subset_df.drop("count"), "key", how))
    assert (
        collect_sorted_by_id(salted_join(rows, subset_df, ["key"], table, how))
        == expected
    )


def test_preserves_rows_when_hot_keys_exceed_broadcast_limit(rows, table, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", 1)
    assert collect_sorted_by_id(
        salted_join(rows, table, ["key"])
    ) == collect_sorted_by_id(rows.join(table.drop("count"), "key"))


def test_empty_join_inputs(rows, table):
    assert salted_join(rows.limit(0), table, ["key"]).count() == 0
    assert salted_join(rows, table.limit(0), ["key"], how="left").count() == ROW_COUNT


@pytest.mark.usefixtures("fixed_shuffles")
def test_spreads_hot_keys_across_partitions(rows, table):
    def max_partition_size(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert (
        max_partition_size(rows.join(table.drop("count").hint("merge"), "key"))
        > ROW_COUNT / 3
    )
    assert max_partition_size(salted_join(rows, table, ["key"])) < ROW_COUNT / 10
