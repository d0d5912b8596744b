"""Incremental Parquet tables with exactly-once batch writes.

A batch's rows and its commit record are published in one release, so partial writes are never
visible and replayed batches are skipped. A batch ID is a name or, in a stream, a micro-batch number.
The latest manifest lists all active folders, including those from earlier releases. In addition to
its ``rows``, a batch may append to side tables (``notes``), for example to record input lineage.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.operators.latest import last_row_per_key
from tabflow.operators.literals import create_literal_df
from tabflow.session import run_concurrently
from tabflow.sources.releases import (
    Release,
    get_current_release,
    find_latest_release,
    is_published,
    publish,
)
from tabflow.sources.storage import StoragePath, escape_glob

# When a part would exceed this many folders, its smallest folders are compacted into one.
MAX_FOLDERS = 16

_ROWS_PART = "rows"
_VERSION_COLUMN = "stored_version"

SideTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """Base class for stored tables, providing reads and batch commit tracking."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        release = get_current_release(self.spark, self.folder)
        rows = self._scan(release, _ROWS_PART)
        if "keys" not in release.facts:
            return rows
        return last_row_per_key(rows, release.fact("keys"), release.fact("order")).drop(
            _VERSION_COLUMN
        )

    def notes(self, name: str) -> DataFrame | None:
        """Read a side table, or return ``None`` if no committed batch has written to it."""
        release = find_latest_release(self.spark, self.folder)
        return (
            self._scan(release, name)
            if release and name in release.fact("parts")
            else None
        )

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch is committed. The cost is independent of the batch count."""
        if isinstance(batch_id, str):
            return any(self._finished(_hash_name(batch_id)))
        release = find_latest_release(self.spark, self.folder)
        return release is not None and batch_id <= release.facts.get("last_number", -1)

    def finished_batches(self) -> list[str]:
        """List the names of all committed batches. For inspection only; loads do not need it."""
        return sorted(
            StoragePath(self.spark, path).read_text() for path in self._finished("*")
        )

    def _finished(self, digest_glob: str) -> Iterator[str]:
        attempts = StoragePath(
            self.spark, f"{escape_glob(self.folder)}/batches/{digest_glob}/*"
        )
        for path in attempts.matches_descending():
            if is_published(self.spark, self.folder, basename(path)):
                yield path

    @contextmanager
    def _next_release(self, batch_id: str | int) -> Iterator[Release]:
        current = find_latest_release(self.spark, self.folder)
        with publish(self.spark, self.folder) as release:
            release.facts.update(current.facts if current else {"parts": {}})
            yield release
            if isinstance(batch_id, str):
                attempt_path = (
                    f"{self.folder}/batches/{_hash_name(batch_id)}/{release.version}"
                )
                StoragePath(self.spark, attempt_path).create(batch_id)
            else:
                release.facts["last_number"] = batch_id

    def _store(
        self,
        batch_id: str | int,
        write: Callable[[Release], None],
        notes: SideTables | None,
    ) -> None:
        if self.has(batch_id):
            return
        with self._next_release(batch_id) as release:
            side_writes = (
                partial(self._add, release, *item) for item in (notes or {}).items()
            )
            run_concurrently(self.spark, partial(write, release), *side_writes)

    def _add(
        self,
        release: Release,
        name: str,
        rows: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append rows to a part as a new folder, compacting at ``MAX_FOLDERS``.

        Compaction is size-tiered: a large folder is rewritten only with data of comparable size.
        """
        sizes = _get_folder_sizes(release, name, rows.schema)
        to_compact = {}
        if len(sizes) >= MAX_FOLDERS:
            for folder in sorted(sizes, key=sizes.get):
                if not to_compact or sizes[folder] <= 2 * sum(to_compact.values()):
                    to_compact[folder] = sizes.pop(folder)
            rows = rows.unionByName(self._scan(release, name, to_compact))
        deduplicate(rows).write.parquet(release.path(name))
        sizes[f"{release.version}/{name}"] = StoragePath(
            self.spark, release.path(name)
        ).size()

    def _scan(
        self, release: Release, name: str, folders: Iterable[str] | None = None
    ) -> DataFrame:
        part = release.fact("parts")[name]
        schema = StructType.fromJson(part["schema"])
        paths = [
            f"{self.folder}/{f}"
            for f in (part["folders"] if folders is None else folders)
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class AppendOnlyTable(StoredTable):
    """A table to which each batch appends its rows."""

    def append(
        self, batch_id: str | int, rows: DataFrame, notes: SideTables | None = None
    ) -> None:
        """Append a batch unless it is already committed."""
        self._store(
            batch_id, lambda release: self._add(release, _ROWS_PART, rows), notes
        )


class UpsertTable(StoredTable):
    """An updatable table with one row per key. Use either ``upsert`` or ``merge``, not both."""

    def upsert(
        self,
        batch_id: str | int,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        """Upsert a batch, keeping the latest row per key by ``order_by`` and then by batch.

        This is merge-on-read: only the batch's rows are written, and reads deduplicate by key.
        """
        order_columns = [*order_by, _VERSION_COLUMN]

        def write(release: Release) -> None:
            release.facts.update(keys=list(keys), order=order_columns)
            versioned_df = rows.withColumn(_VERSION_COLUMN, F.lit(release.version))
            self._add(
                release,
                _ROWS_PART,
                versioned_df,
                lambda df: last_row_per_key(df, keys, order_columns),
            )

        self._store(batch_id, write, None)

    def merge(
        self,
        batch_id: str | int,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        slice_by: Column | None = None,
        notes: SideTables | None = None,
    ) -> None:
        """Replace existing rows with ``combine(existing, rows)``; all three share one schema.

        ``slice_by`` maps the keys to a few numbered partitions, such as calendar quarters, so that
        only the partitions affected by the batch are read and rewritten. ``rows`` is evaluated
        twice in that case, so checkpoint it if it is expensive to compute.
        """

        def write(release: Release) -> None:
            affected_paths = [_ROWS_PART]
            if slice_by is not None:
                partition_values = rows.select(slice_by).distinct().collect()
                affected_paths = [
                    f"{_ROWS_PART}/slice={value}" for (value,) in partition_values
                ]
            folders = _get_folder_sizes(release, _ROWS_PART, rows.schema)
            to_replace = [
                folder
                for folder in folders
                if folder.partition("/")[2] in affected_paths
            ]
            merged_df = combine(self._scan(release, _ROWS_PART, to_replace), rows)
            if slice_by is None:
                merged_df.write.parquet(release.path(_ROWS_PART))
            else:
                partitioned_df = merged_df.withColumn("slice", slice_by)
                partitioned_df.write.parquet(
                    release.path(_ROWS_PART), partitionBy="slice"
                )
            for folder in to_replace:
                del folders[folder]
            folders.update(
                dict.fromkeys(
                    f"{release.version}/{folder}" for folder in affected_paths
                )
            )

        self._store(batch_id, write, notes)


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def _get_folder_sizes(
    release: Release, name: str, schema: StructType
) -> dict[str, int | None]:
    """Return a part's mutable folder-to-size map in a pending release, adding the part if new."""
    new_part = {"schema": schema.jsonValue(), "folders": {}}
    return release.facts["parts"].setdefault(name, new_part)["folders"]
