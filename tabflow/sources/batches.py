"""Incremental batch loading in arrival order."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpoint
from tabflow.sources.storage import escape_glob
from tabflow.sources.stored_tables import SideTables, StoredTable

DEFAULT_BATCH_COUNT = 3


@dataclass(frozen=True)
class Batch:
    """A set of rows loaded together, with ``name`` as the idempotency key."""

    name: str
    rows: DataFrame
    notes: SideTables = field(default_factory=dict)


def _timestamp_literal(timestamp: str) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[Batch]:
    """Split rows into equal time intervals on ``arrival_col``. Empty input yields one empty batch.

    Each batch is a range filter pushed down to the Parquet scan. Its name is its inclusive upper
    bound followed by a hash of the input's first column, to distinguish batches of other inputs.
    """
    if num_batches < 1:
        raise ValueError("count must be at least 1")
    bounds = [agg_fn(arrival_col).cast("string") for agg_fn in (F.min, F.max)]
    min_ts, max_ts, digest = df.agg(
        *bounds, F.hex(F.bit_xor(F.xxhash64(df[0])))
    ).first()
    if min_ts is None:
        return [Batch("no rows", df)]
    start = datetime.fromisoformat(min_ts)
    end = datetime.fromisoformat(max_ts)
    batches, above_lower_bound = [], F.lit(True)
    for batch_end in sorted(
        {start + (end - start) * i // num_batches for i in range(1, num_batches + 1)}
    ):
        upper_bound = batch_end.isoformat(timespec="microseconds")
        in_range = above_lower_bound & (
            F.col(arrival_col) <= _timestamp_literal(upper_bound)
        )
        batches.append(Batch(f"{upper_bound} {digest}", df.filter(in_range)))
        above_lower_bound = F.col(arrival_col) > _timestamp_literal(upper_bound)
    return batches


def get_pending_batches(
    table: StoredTable,
    source: str,
    raw_df: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    num_batches: int = DEFAULT_BATCH_COUNT,
) -> list[Batch]:
    """Return cleaned batches of Parquet source rows not yet in ``table``, in arrival order.

    Progress is tracked by ID rather than by watermark, so even late rows load exactly once. Each
    batch records its raw ``row_id`` values, and the last also records the files for later loads to
    skip. Rewritten or partially loaded files are read again, excluding rows already loaded.
    """
    files_table = f"{source}_files"
    rows_table = f"{source}_rows"
    paths = [escape_glob(unquote(path)) for path in raw_df.inputFiles()]
    files = raw_df.sparkSession.read.load(paths, "binaryFile").drop("content")
    if (loaded_files := table.notes(files_table)) is not None:
        files = checkpoint(files.join(loaded_files, files.columns, "left_anti"))
        (min_mtime_micros,) = files.agg(
            F.unix_micros(F.min("modificationTime"))
        ).first()
        if min_mtime_micros is None:
            return []
        min_mtime = F.timestamp_micros(F.lit(min_mtime_micros))
        raw_df = raw_df.filter(F.col("_metadata.file_modification_time") >= min_mtime)
    if (loaded_ids := table.notes(rows_table)) is not None:
        id_bounds = raw_df.agg(F.min("row_id"), F.max("row_id")).first()
        loaded_ids_in_range = loaded_ids.filter(F.col("row_id").between(*id_bounds))
        raw_df = checkpoint(raw_df.join(loaded_ids_in_range, "row_id", "left_anti"))

    batches = split_by_arrival_time(raw_df, "received_at", num_batches)
    side_tables = [{rows_table: batch.rows.select("row_id")} for batch in batches]
    side_tables[-1][files_table] = files
    return [
        Batch(f"{b.name} {source}", clean(b.rows), tables)
        for b, tables in zip(batches, side_tables)
    ]
