import pytest
from pyspark.sql import functions as F

from tabflow.operators import lookup
from tabflow.operators.lookup import Lookup
from tests.support.compare import assert_rows_equal


def make_squares_lookup(spark, count):
    return Lookup.of(
        spark.range(count).selectExpr("string(id) AS key", "id * id AS square")
    )


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id) END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.mark.parametrize(
    ("entries", "limit", "join"),
    [
        (10, 10**6, None),
        (100, 10**6, "BroadcastHashJoin"),
        (2000, 10**6, "BroadcastHashJoin"),
        (2000, 10**4, "SortMergeJoin"),
    ],
)
def test_results_match_across_lookup_sizes_and_join_strategies(
    spark, monkeypatch, capsys, entries, limit, join
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    df = make_skewed_df(spark)
    joined_df = make_squares_lookup(spark, entries).attach(df, F.col("key"), "value")
    joined_df.explain()
    plan = capsys.readouterr().out
    assert join in plan if join else "Join" not in plan
    squares = {str(number): number**2 for number in range(entries)}
    assert_rows_equal(joined_df, [(*row, squares.get(row.key)) for row in df.collect()])


def test_hot_and_null_keys_are_salted_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    joined_df = make_squares_lookup(spark, 2000).attach(
        make_skewed_df(spark), F.col("key"), "value"
    )
    partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 500


def test_duplicate_rows_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    duplicates_df = spark.range(1000, numPartitions=100).selectExpr("'7' AS key")
    df = duplicates_df.union(spark.range(1).selectExpr("string(id)"))
    joined_df = make_squares_lookup(spark, 2000).attach(df, F.col("key"), "value")
    partition_counts_df = joined_df.groupBy("value", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 500


def test_skewed_stream_keys_are_distributed_across_partitions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    df, (source, sink, checkpoint) = make_skewed_df(spark), (
        str(tmp_path / n) for n in "abc"
    )
    df.write.parquet(source)
    stream_df = spark.readStream.schema(df.schema).parquet(source)
    writer = (
        make_squares_lookup(spark, 2000)
        .attach(stream_df, F.col("key"), "value")
        .writeStream
    )
    writer.trigger(availableNow=True).start(
        sink, checkpointLocation=checkpoint
    ).awaitTermination()
    joined_df = spark.read.parquet(sink)
    squares = {str(n): n**2 for n in range(2000)}
    assert_rows_equal(joined_df, [(*row, squares.get(row.key)) for row in df.collect()])
    partition_counts_df = joined_df.groupBy("key", F.input_file_name()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 700


def test_keys_support_arbitrary_strings(spark):
    pairs = [('"\\\n', "x"), ("", "y"), ("\U0001d538", "z")]
    replacements = Lookup.of(spark.createDataFrame(pairs, "key string, value string"))
    df = spark.createDataFrame(
        [(key,) for key in [*dict(pairs), "other", None]], "name string"
    )
    assert_rows_equal(
        replacements.replace(df, "name"), [("x",), ("y",), ("z",), ("other",), (None,)]
    )


@pytest.mark.parametrize("size", [2, 500, 501])
@pytest.mark.parametrize(
    "value", ["date_add(DATE '2024-1-1', id::int)", "id::decimal(30,20) / 3"]
)
def test_value_types_are_preserved_across_lookup_sizes(spark, size, value):
    df = spark.range(size).selectExpr("id::string AS key", f"{value} AS value")
    joined_df = Lookup.of(df).attach(df, df.key, "found")
    assert joined_df.filter("found = value").count() == size
