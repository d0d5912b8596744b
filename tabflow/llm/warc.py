"""Deterministic, sharded WARC writer and matching reader.

Records are range-sorted by page id, and each task writes its range to files that roll over by
compressed size. A file gets its final name only when complete, the manifest lists the files of
successful tasks, and the release is committed last. Output is byte-identical for the same pages,
regardless of input partitioning::

    <folder>/v00000001/archives/00003-00000.warc.gz
    <folder>/v00000001/files/       the manifest: name, records, bytes and SHA-256 of each file
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.llm import warc_records
from tabflow.llm.arrays import CHUNK_BYTES
from tabflow.llm.frames import settle
from tabflow.llm.hot_keys import salted_join
from tabflow.llm.shards import MAX_SHARDS, committed_file, open_file, range_sort
from tabflow.sources.releases import get_current_release, publish
from tabflow.sources.storage import StoragePath

_MANIFEST_SCHEMA = "name string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, file string"
)
_HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 10**9,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Publish one WARC record per ``(page_id, url, html)`` row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record and the rest become revisit records. No file exceeds
    ``max_file_bytes`` unless a single record does. ``date`` is the capture time of every record.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. Null ids
    sort last. Rows that share an id are ordered by content hash, and duplicate rows each get a
    record. Other columns are ignored; empty input produces a release with no archive files.
    """
    content_hash = F.xxhash64("url", F.isnull("url"), "payload").alias("text_hash")
    key = F.struct(
        F.isnull("page_id").alias("unnamed"), F.col("page_id").alias("id"), content_hash
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).select(key.alias("key"), F.struct("page_id", "url").alias("page"), "payload")
    digests = settle(
        keyed_pages.select(
            "key",
            "page",
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            F.length("payload").alias("size"),
        )
    )
    record_sizes = digests.select("key", (F.col("size") + _HEADER_BYTES).alias("bytes"))
    # Marker rows have no payload and sort just before their page, so payloads shuffle only once.
    markers = _find_revisit_originals(digests.where(F.col("size") >= min_revisit_bytes))
    pages_with_markers = keyed_pages.unionByName(markers, allowMissingColumns=True)
    sorted_rows = range_sort(pages_with_markers, record_sizes, shard_bytes, "payload")

    with publish(pages.sparkSession, folder) as release:
        base_uri = StoragePath(release.spark, release.path("archives")).uri()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                members = _build_gzip_members(shard_rows, date)
                for entry in _write_rolling_files(
                    members, base_uri, shard, date, max_file_bytes
                ):
                    yield pa.RecordBatch.from_pylist([entry])

        return release.write(
            "files", sorted_rows.mapInArrow(write_shard, _MANIFEST_SCHEMA)
        )


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the page records of the latest complete release, streaming the files in its manifest.

    A revisit record has a null ``payload`` but reports its size and digest, and references the
    original response by page id (``refers_to``) and record id. A missing, truncated or corrupted
    file raises an error.
    """
    release = get_current_release(spark, folder)
    base_uri = StoragePath(spark, release.path("archives")).uri()
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            records, buffered_bytes = [], 0
            with open_file(f"{base_uri}/{entry['name']}") as stream:
                if stream.size() != entry["bytes"]:
                    raise ValueError(
                        f"{entry['name']} does not have the size in the manifest"
                    )
                for record in warc_records.read_pages(stream):
                    records.append(record | {"file": entry["name"]})
                    buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files = release.read("files")
    return files.repartition(min(files.count() + 1, MAX_SHARDS)).mapInArrow(
        read_files, schema
    )


def _find_revisit_originals(digests: DataFrame) -> DataFrame:
    """Map each key with a duplicated payload to the key and page of its first occurrence."""
    original = F.min(F.struct("key", "page")).alias("original")
    digest_stats = digests.groupBy("digest").agg(original, F.count("*").alias("count"))
    duplicates = settle(digest_stats.where("count > 1"))
    return salted_join(digests.select("digest", "key"), duplicates, ["digest"]).drop(
        "digest"
    )


def _build_gzip_members(rows: Iterable[dict[str, Any]], date: str) -> Iterator[bytes]:
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in key_rows:
            if row["payload"] is None:
                original = row["original"]
                continue
            copy_index = next(copy_counter)
            refers_to = (
                original["page"]
                if original and (copy_index or original["key"] != key)
                else None
            )
            yield warc_records.build_page_record(
                row["page"], row["payload"], date, copy_index, refers_to
            )


def _write_rolling_files(
    members: Iterator[bytes], folder: str, shard: int, date: str, max_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write gzip members, rolling over at ``max_bytes``, and yield a manifest entry per file."""
    member = next(members, None)
    file_counter = count()
    while member:
        name = f"{shard:05d}-{next(file_counter):05d}.warc.gz"
        warcinfo = warc_records.build_warcinfo_record(name, date)
        with committed_file(f"{folder}/{name}") as stream:
            digest, size, record_count = (
                hashlib.sha256(warcinfo),
                stream.write(warcinfo),
                0,
            )
            while member and (not record_count or size + len(member) <= max_bytes):
                digest.update(member)
                size += stream.write(member)
                record_count += 1
                member = next(members, None)
        yield {
            "name": name,
            "records": record_count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }
