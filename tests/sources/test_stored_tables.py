import pytest
from pyspark.sql import functions as F

from tabflow.sources import stored_tables
from tabflow.sources.batches import split_by_arrival_time
from tabflow.sources.releases import get_current_release
from tabflow.sources.stored_tables import AppendOnlyTable, UpsertTable
from tests.support import made_up
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before_publishing


def test_append_is_atomic_and_idempotent(spark, output):
    table = AppendOnlyTable(spark, output)
    table.append("09:00/a b", spark.range(2))
    with stopped_before_publishing():
        table.append("second", spark.range(2, 4))
    assert (table.finished_batches(), table.read().count()) == (["09:00/a b"], 2)
    table.append("09:00/a b", spark.range(2))
    table.append("second", spark.range(2, 4))
    assert_rows_equal(table.read(), [(0,), (1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("first", "second"), [("b", "a"), (0, 1)], ids=["names", "numbers"]
)
def test_merge_is_atomic_and_idempotent(spark, output, first, second):
    table = UpsertTable(spark, output)

    def merge_batch(batch_id, amount):
        df = spark.range(amount, amount + 1)
        table.merge(
            batch_id,
            df,
            lambda target, source: target.union(source).selectExpr("sum(id) AS id"),
        )

    merge_batch(first, 1)
    with stopped_before_publishing():
        merge_batch(second, 10)
    assert_rows_equal(table.read(), [(1,)])
    for batch_id in (second, first, second):
        merge_batch(batch_id, 10)
    assert_rows_equal(table.read(), [(11,)])


def test_merge_rewrites_only_affected_partitions(spark, output):
    table = UpsertTable(spark, output)
    partition_expr = F.floor(F.col("key") / 10)

    def upsert_by_key(target, source):
        return source.union(target.join(source, "key", "left_anti"))

    for batch_id, rows in enumerate(
        [[(1, "old"), (11, "old"), (12, "old")], [(12, "new")], []]
    ):
        table.merge(
            batch_id,
            spark.createDataFrame(rows, "key int, text string"),
            upsert_by_key,
            partition_expr,
        )
    assert_rows_equal(table.read(), [(1, "old"), (11, "old"), (12, "new")])
    partitions = {tuple(path.split("/")[-4:-1:2]) for path in table.read().inputFiles()}
    assert partitions == {("v00000001", "slice=0"), ("v00000002", "slice=1")}


def test_upsert_writes_only_batch_rows_and_limits_directory_count(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_FOLDERS", 3)
    table = UpsertTable(spark, output)
    for batch_id in range(8):
        batch_df = spark.range(10 if batch_id else 100_000).withColumn(
            "batch", F.lit(batch_id)
        )
        table.upsert(batch_id, batch_df, ["id"])
        written_df = spark.read.parquet(get_current_release(spark, output).path("rows"))
        assert written_df.count() == batch_df.count()
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read().groupBy("batch").count(), [(0, 99_990), (7, 10)])


def test_appended_batches_are_compacted_without_loss(spark, output, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_FOLDERS", 2)
    table = AppendOnlyTable(spark, output)
    for batch_id in (0, 1, 2, 3, 4, 0):
        table.append(str(batch_id), spark.range(batch_id, batch_id + 1))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
    assert_rows_equal(table.read(), [(batch_id,) for batch_id in range(5)])


def test_split_by_arrival_time_uses_equal_intervals(spark):
    batches = split_by_arrival_time(
        made_up.make_df(spark, "case_reports", [{}] * 7), "received_at", 3
    )
    ids = [[row.row_id for row in batch.rows.collect()] for batch in batches]
    assert ids == [[1, 2, 3], [4, 5], [6, 7]]
