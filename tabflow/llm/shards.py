"""Deterministic range partitioning, and helpers for writing files from Spark tasks."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabflow.llm.frames import limit_arrow_batch_size

MAX_SHARDS = 2**15
_SAMPLES_PER_SHARD = 24


def range_sort(
    df: DataFrame, row_sizes: DataFrame, shard_bytes: int, *then_by: str
) -> DataFrame:
    """Sort rows by ``key`` into one partition per ``shard``, each of about ``shard_bytes``.

    ``row_sizes`` holds each row's ``key`` and ``bytes`` and is scanned twice. Spark's built-in range
    partitioning samples randomly, so its partitions differ between runs. Here keys are sampled by
    hash, weighted by size, so the partition bounds depend only on the data. The shard count is
    capped at ``MAX_SHARDS`` to limit the sample size; beyond that, shards grow larger.
    """
    limit_arrow_batch_size(df)
    total_bytes = row_sizes.agg(F.sum("bytes")).first()[0] or 0
    n_shards = min(total_bytes // shard_bytes + 1, MAX_SHARDS)
    bytes_per_sample = total_bytes // (n_shards * _SAMPLES_PER_SHARD) + 1
    sample = (
        row_sizes.filter(
            F.pmod(F.xxhash64("key"), F.lit(bytes_per_sample)) < F.col("bytes")
        )
        .groupBy("key")
        .agg(F.sum(F.greatest("bytes", F.lit(bytes_per_sample))).alias("weight"))
        .orderBy("key")
        .toArrow()
    )
    weights = sample["weight"].to_numpy()
    quantiles = (np.cumsum(weights) - weights) / max(weights.sum(), 1)
    bounds = (
        sample["key"]
        .take(np.flatnonzero(np.diff(np.floor(quantiles * n_shards))) + 1)
        .to_pylist()
    )
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), ArrayType(df.schema["key"].dataType)
    )
    with_shard_id = df.withColumn(
        "shard", _search_sorted_bounds(F.col("key"), bounds_array, len(bounds))
    )
    partitioned = with_shard_id.repartitionById(len(bounds) + 1, F.col("shard"))
    return partitioned.sortWithinPartitions(
        "key.unnamed", "key.id", "key.text_hash", *then_by
    )


def _search_sorted_bounds(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the sorted bounds that are less than or equal to ``key``, using binary search."""
    steps = F.lit([2**power for power in range(n_bounds.bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


@contextmanager
def committed_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` only on success.

    Every task attempt writes the same bytes, so it does not matter which one commits last.
    """
    fs, path = _locate(uri)
    fs.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}.tmp"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
