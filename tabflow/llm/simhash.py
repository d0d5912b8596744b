"""SimHash near-duplicate detection using exact search over vantage-point trees.

The upper levels of a tree partition the distinct fingerprints into balanced shards by Hamming
distance. Each fingerprint is indexed in one home shard and also queries the shards that the
triangle inequality cannot prune. Each shard builds the lower levels, runs its queries, and emits a
spanning forest instead of all pairs, so a dense cluster of near-duplicates produces few edges.

Over all 64 bits, unrelated fingerprints are nearly equidistant, which defeats pruning. Several
trees are therefore built, each on its own subset of the bits: a pair within distance ``d`` is
within ``d // trees`` in at least one of them. Leaves compare all 64 bits.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.components import connected_components
from tabflow.llm.frames import (
    attach,
    document_key,
    limit_arrow_batch_size,
    settle,
    get_shuffle_partitions,
    unique_column_name,
)
from tabflow.llm.hot_keys import salted_join
from tabflow.llm.vantage_trees import VantageTree, union_sets

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 2**13
_LINK_BATCH_SIZE = 2**20
_SHARD_SIZE = 2**16
# Fingerprints sampled per shard to build the upper tree levels, and the cap on the shard count.
_SAMPLES_PER_SHARD = 32
_MAX_SHARDS = 2**16


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle, and a null or blank text returns zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = (
            arrays.encode_utf8(texts[row_slice])
            for row_slice in arrays.slice_texts(texts)
        )
        packed = b"".join(
            _fingerprint(text, shingle_words) for chunk in chunks for text in chunk
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return compute_fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    trees: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. Null and blank texts have fingerprint zero and are linked as
    usual. Duplicate rows are preserved, ``component_id`` is null only if all ids in the component
    are null, other columns are ignored, and empty input gives empty output. ``trees`` affects only
    performance.
    """
    groups = _assign_components(
        documents, shingle_words, max_distance, trees, id_column, text_column
    )
    component_id = F.col("first.id").alias("component_id")
    return groups.select(F.col("key.id").alias(id_column), "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    trees: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`near_duplicate_groups` group.

    Exactly one row is kept even if several share that id; ties are broken by hashing their values.
    """
    groups = _assign_components(
        documents, shingle_words, max_distance, trees, id_column, text_column
    )
    canonical_keys = settle(groups.filter("key = first").groupBy("key").count())
    key = document_key(id_column, text_column)
    count_column = unique_column_name(documents, "copies")
    with_counts = attach(documents, key, canonical_keys, count_column)
    unique_rows = with_counts.filter(F.col(count_column) == 1).drop(count_column)
    if canonical_keys.filter("count > 1").isEmpty():
        return unique_rows
    tied_rows = with_counts.filter(F.col(count_column) > 1).drop(count_column)
    packed = tied_rows.select(key.alias("key"), F.struct("*").alias("row"))
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return unique_rows.union(packed.groupBy("key").agg(min_hash_row).select("row.*"))


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    trees: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's smallest key as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < 64 or not 1 <= trees <= 64:
        raise ValueError(
            "need at least one word, a distance under 64 bits, and 1 to 64 trees"
        )
    limit_arrow_batch_size(documents)
    key = document_key(id_column, text_column).alias("key")
    rows = settle(
        documents.select(key, simhash(text_column, shingle_words).alias("fingerprint"))
    )
    count = F.count("*").alias("count")
    distinct = settle(
        rows.groupBy("fingerprint").agg(F.min("key").alias("first"), count)
    )
    edges = hamming_links(distinct.select("fingerprint"), max_distance, trees)
    labels = connected_components(edges).toDF("fingerprint", "component")
    members = settle(
        distinct.join(labels, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    min_keys = settle(
        members.groupBy("component").agg(F.min("first").alias("first"), count)
    )
    labeled = salted_join(
        members.select("fingerprint", "component"), min_keys, ["component"]
    )
    return salted_join(rows, labeled, ["fingerprint"], distinct).select(
        "key", "fingerprint", "first"
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, trees: int = 3
) -> DataFrame:
    """Return a sparse edge list over distinct fingerprints.

    It has the same connected components as the graph of all pairs within ``max_distance``.
    """
    count = fingerprints.count()
    target_shards = max(
        count // _SHARD_SIZE,
        min(get_shuffle_partitions(fingerprints), count // _LEAF_SIZE),
        1,
    )
    stride = count // (min(target_shards, _MAX_SHARDS) * _SAMPLES_PER_SHARD) + 1
    sampled = fingerprints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0)
    sample = _to_uint64(sampled.toArrow()["fingerprint"])
    masks = [
        sum(1 << bit for bit in range(tree_id, 64, trees)) for tree_id in range(trees)
    ]
    routing_trees = [VantageTree(sample, mask, _SAMPLES_PER_SHARD) for mask in masks]
    radius = max_distance // trees

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(routing_trees):
                yield _route_to_shards(
                    _to_uint64(batch["fingerprint"]), tree_id, tree, radius
                )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(
            shard, masks[shard["tree"][0].as_py()], radius, max_distance
        )

    routed = fingerprints.mapInArrow(
        route, "tree long, shard long, fingerprint long, home boolean"
    )
    return routed.groupBy("tree", "shard").applyInArrow(search, "a long, b long")


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _route_to_shards(
    values: np.ndarray, tree_id: int, tree: VantageTree, radius: int
) -> pa.RecordBatch:
    """Route each fingerprint to its home shard and to later shards within ``radius``.

    Earlier shards are skipped because their fingerprints query this one's home shard instead.
    """
    home_shards = np.empty(len(values), np.int64)
    for leaf, indices in tree.visits(values, None):
        home_shards[indices] = leaf.start
    visits = list(tree.visits(values, radius))
    shard_ids = np.concatenate(
        [np.full(len(indices), leaf.start) for leaf, indices in visits]
    )
    query_indices = np.concatenate([indices for _, indices in visits])
    columns = {
        "tree": np.full(len(shard_ids), tree_id),
        "shard": shard_ids,
        "fingerprint": values[query_indices].view(np.int64),
        "home": shard_ids == home_shards[query_indices],
    }
    return pa.record_batch(columns).filter(shard_ids >= home_shards[query_indices])


def _search_shard(
    shard: pa.Table, mask: int, radius: int, max_distance: int
) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    signed = shard["fingerprint"].to_numpy()
    values = signed.view(np.uint64)
    tree = VantageTree(values[shard["home"].to_numpy()], mask, _LEAF_SIZE)
    point_indices = np.searchsorted(signed, tree.points.view(np.int64))
    roots = np.arange(len(values))
    edges = []
    num_buffered = 0
    for leaf, query_indices in tree.visits(values, radius):
        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            indices = query_indices[start : start + _QUERY_BATCH_SIZE]
            is_match = (
                np.bitwise_count(values[indices, None] ^ tree.points[leaf])
                <= max_distance
            )
            query, point = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            edges.append(np.stack([indices[query], point_indices[leaf][point]]))
            if (num_buffered := num_buffered + len(query)) > _LINK_BATCH_SIZE:
                union_sets(roots, *np.concatenate(edges, axis=1))
                edges, num_buffered = [], 0
    if edges:
        union_sets(roots, *np.concatenate(edges, axis=1))
    has_parent = roots != np.arange(len(values))
    return pa.table({"a": signed[roots[has_parent]], "b": signed[has_parent]})
