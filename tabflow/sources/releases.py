"""Atomic, versioned publishing of reports, tables and models.

Each run writes a new version directory and creates its commit marker last::

    <folder>/v00000002/<table>/...      Parquet or CSV, readable by any tool
    <folder>/v00000002/manifest.json    schemas, sizes and metadata such as model weights
    <folder>/v00000002/_PUBLISHED

Readers use the latest committed version. An interrupted run leaves an uncommitted directory that
readers ignore, and a rerun supersedes the previous version. Nothing is overwritten or deleted, so
the protocol is safe on object stores. Only one job at a time may publish to a folder.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from posixpath import basename
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabflow.errors import NotPublishedError
from tabflow.operators.literals import create_literal_df
from tabflow.operators.screening import kept, get_rejected_rows
from tabflow.session import run_concurrently
from tabflow.sources.csv_exports import export_csv, read_export
from tabflow.sources.storage import StoragePath, escape_glob

_VERSION_GLOB = "v" + "[0-9]" * 8
_MANIFEST_FILE = "manifest.json"
_COMMIT_MARKER = "_PUBLISHED"


@dataclass
class Release:
    """A versioned set of outputs that are published together."""

    spark: SparkSession
    folder: str
    version: str
    facts: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    def path(self, name: str = "") -> str:
        """Return the path of a table or file in this release, or the release root by default."""
        return f"{self.folder}/{self.version}/{self.tables.get(name, {}).get('folder', name)}"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame over the written files."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self._list(name, name, "parquet", df.schema)

    def write_csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as lossless CSV and return a DataFrame over the written files."""
        export_csv(df, self.path(name), partition_by)
        return self._list(name, name, "csv", df.schema)

    def write_split(
        self,
        df: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        *partition_by: str,
    ) -> list[DataFrame]:
        """Write several tables in one pass, routing each row by its ``table`` column.

        ``columns_by_table`` lists each table's columns. Repeated calls append to the same tables.
        """
        df.write.parquet(
            self.path(), mode="append", partitionBy=["table", *partition_by]
        )
        return [
            self._list(name, f"table={name}", "parquet", df.select(*columns).schema)
            for name, columns in columns_by_table.items()
        ]

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write tables concurrently and return DataFrames over the written files, in order."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *write_tasks)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising if it is missing or smaller than its size in the manifest."""
        if name not in self.tables or self._size(name) < self.tables[name]["bytes"]:
            raise NotPublishedError(
                f"{self.path()} is incomplete: {name} is missing or damaged"
            )
        return self._scan(name)

    def fact(self, name: str) -> Any:
        """Return a required metadata value from the manifest."""
        if name not in self.facts:
            raise NotPublishedError(
                f"{self.path()} is incomplete: its manifest lacks {name}"
            )
        return self.facts[name]

    def _size(self, name: str) -> int:
        table_path = StoragePath(self.spark, self.path(name))
        return table_path.size() if table_path.exists() else 0

    def _list(
        self, name: str, folder: str, file_format: str, schema: StructType
    ) -> DataFrame:
        self.tables[name] = {
            "folder": folder,
            "format": file_format,
            "schema": schema.jsonValue(),
        }
        self.tables[name]["bytes"] = self._size(name)
        return self._scan(name)

    def _scan(self, name: str) -> DataFrame:
        entry = self.tables[name]
        schema = StructType.fromJson(entry["schema"])
        if not entry["bytes"]:
            return create_literal_df(self.spark, [], schema).limit(0)
        if entry.get("format") == "csv":
            return read_export(self.spark, self.path(name), schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(*schema.names)


def _list_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    paths = StoragePath(
        spark, f"{escape_glob(folder)}/{_VERSION_GLOB}"
    ).matches_descending()
    return map(basename, paths)


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield the next release in a folder and commit it only if the block succeeds."""
    latest_version = next(_list_versions(spark, folder), "v0")
    release = Release(spark, folder.rstrip("/"), f"v{int(latest_version[1:]) + 1:08d}")
    yield release
    manifest = json.dumps({"facts": release.facts, "tables": release.tables}, indent=1)
    StoragePath(spark, release.path(_MANIFEST_FILE)).create(manifest)
    StoragePath(spark, release.path(_COMMIT_MARKER)).create()


def publish_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Publish a single-table release and return a DataFrame over the written files."""
    with publish(df.sparkSession, folder) as release:
        return release.write(name, df, partition_by)


def publish_with_rejects(
    screened_df: DataFrame,
    folder: str,
    write_valid: Callable[[Release, DataFrame], DataFrame],
) -> DataFrame:
    """Publish valid rows through ``write_valid`` and invalid rows to the ``rejected`` table.

    Each write runs its own pruned scan of the input, which is cheaper than caching all rows.
    """
    with publish(screened_df.sparkSession, folder) as release:
        written_df, _ = run_concurrently(
            release.spark,
            lambda: write_valid(release, kept(screened_df)),
            lambda: release.write("rejected", get_rejected_rows(screened_df)),
        )
    return written_df


def _open(spark: SparkSession, folder: str, version: str) -> Release:
    try:
        manifest = json.loads(
            StoragePath(spark, f"{folder}/{version}/{_MANIFEST_FILE}").read_text()
        )
    except (Py4JJavaError, ValueError) as exc:
        raise NotPublishedError(f"{folder}/{version} has no readable manifest") from exc
    return Release(spark, folder, version, **manifest)


def is_published(spark: SparkSession, folder: str, version: str) -> bool:
    """Return whether a version has a commit marker."""
    return StoragePath(spark, f"{folder}/{version}/{_COMMIT_MARKER}").exists()


def find_latest_release(spark: SparkSession, folder: str) -> Release | None:
    """Return the latest committed release in a folder, or ``None`` if there is none."""
    for version in _list_versions(spark, folder):
        if is_published(spark, folder, version):
            return _open(spark, folder.rstrip("/"), version)
    return None


def get_current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest committed release in a folder, or raise :class:`NotPublishedError`."""
    release = find_latest_release(spark, folder)
    if release is None:
        raise NotPublishedError(f"nothing complete has been published in {folder}")
    return release
