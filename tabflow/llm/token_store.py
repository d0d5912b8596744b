"""Token ids stored as raw binary shards, with a minimal perfect hash index on document id.

::

    <folder>/v00000001/tokens/00000.bin   little-endian token ids, ordered by document id
    <folder>/v00000001/index/00000.mph    hash function size (8 bytes), hash function, slots
    <folder>/v00000001/documents/         Parquet: location of each document
    <folder>/v00000001/manifest.json      token dtype, shard start offsets, index file count

Concatenated in order, the shards form a single token stream that a trainer can memory-map.
Document ids are hash-partitioned into index files of bounded size, so a lookup takes a constant
number of reads regardless of store size. Each slot holds a 64-bit fingerprint of its document id,
which is used to detect ids that are not in the store.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.frames import document_key, settle
from tabflow.llm.perfect_hash import PerfectHash
from tabflow.llm.shards import committed_file, open_file, range_sort
from tabflow.llm.tokenizer import TextEncoder, Vocabulary
from tabflow.sources.releases import Release, get_current_release, publish
from tabflow.sources.storage import StoragePath

_LOCATION_COLUMNS = ["shard", "offset", "n_tokens"]
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_SPARK_HASH_SEED = 42
_ROW_BYTES = 32


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a token store's binary files. Does not require a Spark session."""

    uri: str
    id_type: str
    shard_starts: list[int]
    index_files: int

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, including the end token, or None if it is not found."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        index_number = int.from_bytes(digest, signed=True) % self.index_files
        for location in self.locate(index_number, np.array([doc_id])).to_pylist():
            with open_file(_shard_path(self.uri, location["shard"])) as shard_file:
                return self.read(shard_file, location["offset"], location["n_tokens"])
        return None

    def locate(self, index_number: int, doc_ids: np.ndarray) -> pa.Table:
        """Look up document locations in one index file, omitting ids it does not contain."""
        with open_file(_index_path(self.uri, index_number)) as index_file:
            mph_size = int.from_bytes(index_file.read(8), "little")
            slots = PerfectHash.from_bytes(index_file.read(mph_size)).slots(doc_ids)
            doc_ids, slots = doc_ids[slots >= 0], slots[slots >= 0]
            min_slot, max_slot = (slots.min(), slots.max()) if len(slots) else (0, -1)
            index_file.seek(8 + mph_size + min_slot * _SLOT_DTYPE.itemsize)
            slot_data = np.frombuffer(
                index_file.read((max_slot - min_slot + 1) * _SLOT_DTYPE.itemsize),
                _SLOT_DTYPE,
            )
        entries = slot_data[slots - min_slot]
        locations = {name: entries[name].astype(np.int64) for name in _LOCATION_COLUMNS}
        is_match = entries["fingerprint"] == arrays.mix64(doc_ids)
        return pa.table({"doc_id": doc_ids, **locations}).filter(is_match)

    def read(self, shard_file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """Read token ids at a token offset in an open shard. Raises if the shard is truncated."""
        itemsize = np.dtype(self.id_type).itemsize
        data = shard_file.read_at(n_tokens * itemsize, offset * itemsize)
        return np.frombuffer(data, self.id_type, n_tokens)


@dataclass(frozen=True)
class TokenStore:
    """A published token store. Reads return ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream. ``ids`` holds the token ids
    packed as little-endian unsigned 32-bit integers, regardless of the on-disk dtype.
    """

    release: Release

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the latest complete release in ``folder``."""
        return cls(get_current_release(spark, folder))

    @property
    def files(self) -> TokenFiles:
        """A reader for direct access to the shard and index files."""
        uri = StoragePath(self.release.spark, self.release.path()).uri()
        return TokenFiles(uri, **self.release.facts)

    def lookup(self, keys: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Fetch one document per distinct id using the index. Null and missing ids are skipped."""
        return self._read(self._locate(keys, id_column))

    def read_all(self) -> DataFrame:
        """Read all documents, including unindexed rows with null or duplicate ids."""
        indexed_df = self._locate(self.release.read("documents"), "doc_id")
        return self._read(indexed_df.unionByName(self.release.read("unindexed")))

    def _locate(self, keys: DataFrame, id_column: str) -> DataFrame:
        files = self.files

        def locate_group(group: pa.Table) -> pa.Table:
            return files.locate(group["file"][0].as_py(), group["doc_id"].to_numpy())

        ids_df = (
            keys.select(F.col(id_column).cast("long").alias("doc_id"))
            .dropna()
            .distinct()
        )
        by_file = ids_df.withColumn("file", _index_number(files.index_files)).groupBy(
            "file"
        )
        return by_file.applyInArrow(locate_group, _LOCATION_SCHEMA)

    def _read(self, locations_df: DataFrame) -> DataFrame:
        files = self.files

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_number, shard_batches in groupby(batches, _get_shard_number):
                with open_file(_shard_path(files.uri, shard_number)) as shard_file:
                    for batch in shard_batches:
                        yield from _read_token_batches(files, shard_file, batch)

        partitioned_df = locations_df.repartitionById(
            len(files.shard_starts), F.col("shard").cast("int")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return partitioned_df.sortWithinPartitions("offset").mapInArrow(
            read_partition, schema
        )


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 32 * 2**20,
    keys_per_index: int = 2**16,
) -> TokenStore:
    """Tokenize each document in full, append ``end_id``, and publish the shards and their index.

    Null and empty texts are stored as just ``end_id``. All rows are stored, sorted by integer id
    with nulls last and ties broken by a hash of the text. The index points to the first row for
    each non-null id. Other columns are ignored, and empty input produces an empty store.
    ``shard_bytes`` is the target size of the input text per shard.
    """
    spark = documents.sparkSession
    keyed_df = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    ).select(document_key("id", "text").alias("key"), "text")
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    sorted_df = range_sort(
        keyed_df, settle(keyed_df.select("key", row_size.alias("bytes"))), shard_bytes
    )
    texts_df = sorted_df.select("key.id", "shard", "text")
    encoder = TextEncoder(spark, vocabulary)
    end_token = np.array([end_id], vocabulary.id_type).tobytes()

    with publish(spark, folder) as release:
        uri = StoragePath(spark, release.path()).uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_number, shard_batches in groupby(batches, _get_shard_number):
                with committed_file(_shard_path(uri, shard_number)) as shard_file:
                    yield from _write_shard(
                        shard_file, shard_batches, encoder, end_token
                    )

        locations_df = release.write(
            "documents", texts_df.mapInArrow(write_partition, _LOCATION_SCHEMA)
        )
        shard_stats = (
            locations_df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
        )
        token_counts = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
        shard_sizes = [
            token_counts.get(shard, 0) for shard in range(max(token_counts, default=0))
        ]
        n_index_files = sum(n_rows for *_, n_rows in shard_stats) // keys_per_index + 1
        _write_index(release, uri, locations_df, n_index_files)
        release.facts.update(
            id_type=vocabulary.id_type,
            shard_starts=arrays.sizes_to_offsets(shard_sizes).tolist(),
            index_files=n_index_files,
        )
    return TokenStore(release)


def _shard_path(uri: str, shard_number: int) -> str:
    return f"{uri}/tokens/{shard_number:05d}.bin"


def _index_path(uri: str, index_number: int) -> str:
    return f"{uri}/index/{index_number:05d}.mph"


def _index_number(n_index_files: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_index_files))


def _get_shard_number(batch: pa.RecordBatch) -> int:
    return batch["shard"][0].as_py()


def _write_shard(
    shard_file: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_token: bytes,
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for chunk in arrays.chunk_text_batches(batches):
        payloads = [
            token_ids + end_token for token_ids in encoder.encode(chunk["text"])
        ]
        shard_file.write(b"".join(payloads))
        token_counts = [len(payload) // len(end_token) for payload in payloads]
        offsets = tokens_written + arrays.sizes_to_offsets(token_counts)
        tokens_written = offsets[-1]
        columns = [
            chunk["id"],
            chunk["shard"].cast(pa.int64()),
            offsets[:-1],
            token_counts,
        ]
        yield pa.record_batch(columns, ["doc_id", *_LOCATION_COLUMNS])


def _write_index(
    release: Release, uri: str, locations_df: DataFrame, n_index_files: int
) -> None:
    """Write the index files, a table listing them, and a table of unindexed rows."""

    def write_index_file(group: pa.Table) -> pa.Table:
        index_number = group["file"][0].as_py()
        group = group.drop_null()
        doc_ids = group["doc_id"].to_numpy()
        perfect_hash = PerfectHash.of(doc_ids)
        entries = np.empty(len(group), _SLOT_DTYPE)
        slots = perfect_hash.slots(doc_ids)
        entries["fingerprint"][slots] = arrays.mix64(doc_ids)
        for name in _LOCATION_COLUMNS:
            entries[name][slots] = group[name].to_numpy()
        with committed_file(_index_path(uri, index_number)) as index_file:
            mph_bytes = perfect_hash.to_bytes()
            index_file.write(
                len(mph_bytes).to_bytes(8, "little") + mph_bytes + entries.tobytes()
            )
        return pa.table({"file": [index_number], "keys": [len(group)]})

    location = F.struct(*_LOCATION_COLUMNS)
    first_locations_df = settle(
        locations_df.groupBy("doc_id").agg(
            F.min(location).alias("first"), F.count("*").alias("n")
        )
    )
    indexed_df = first_locations_df.dropna().select(
        "doc_id", "first.*", _index_number(n_index_files).alias("file")
    )
    all_files_df = release.spark.range(n_index_files, numPartitions=1).toDF("file")
    by_file = indexed_df.unionByName(all_files_df, allowMissingColumns=True).groupBy(
        "file"
    )
    release.write(
        "indexes", by_file.applyInArrow(write_index_file, "file long, keys long")
    )
    duplicates_df = locations_df.join(
        first_locations_df.filter("n > 1"), "doc_id"
    ).filter(location != F.col("first"))
    release.write(
        "unindexed",
        duplicates_df.select(locations_df.columns).union(
            locations_df.filter("doc_id IS NULL")
        ),
    )


def _read_token_batches(
    files: TokenFiles, shard_file: pa.NativeFile, locations: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    offsets = locations["offset"].to_numpy()
    token_counts = locations["n_tokens"].to_numpy()
    starts = files.shard_starts[_get_shard_number(locations)] + offsets
    for chunk in arrays.slice_by_size(4 * token_counts, arrays.CHUNK_BYTES):
        token_ids = np.concatenate(
            [
                files.read(shard_file, *span)
                for span in zip(offsets[chunk], token_counts[chunk])
            ]
        )
        payloads = arrays.make_binary_array(
            4 * arrays.sizes_to_offsets(token_counts[chunk]), token_ids.astype("<u4")
        )
        columns = [
            locations["doc_id"][chunk],
            starts[chunk],
            token_counts[chunk],
            payloads,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
