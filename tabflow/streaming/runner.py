"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabflow.session import checkpoint
from tabflow.sources.stored_tables import UpsertTable

# State grows with the number of keys, so store it in RocksDB instead of on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings the session has not configured."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[int, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's ID and new or updated rows.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes the
    available data and stops. Progress is checkpointed under ``output_dir``. On restart, Spark
    replays the unfinished micro-batch with the same ID, and tables that already have it skip it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpointing consumes every row, which commits the state even if all tables skip the
        # batch. It also avoids recomputing the stateful step if an executor is lost during a write.
        write_batch(batch_id, checkpoint(batch_df))

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{output_dir}/progress").start()


def start_upserts(
    agg_df: DataFrame,
    output_dir: str,
    table_name: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregate into ``table_name``."""
    table = UpsertTable(agg_df.sparkSession, f"{output_dir}/{table_name}")
    return start_stream(agg_df, output_dir, partial(table.upsert, keys=keys), every)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, no matter how late or how often duplicates arrive.

    Streaming deduplication has no map-side step, so every row of a hot key would go to a single
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), keys))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
