"""Build a distributed suffix array with the DC3 difference-cover algorithm (Karkkainen and Sanders).

1. Sort the triples that start at positions 1 and 2 modulo 3, and replace each with its rank.
2. Recurse on the sequences of ranks, which are a third shorter, to rank the sampled suffixes.
3. Merge in the remaining suffixes: after one or two symbols, any two suffixes are both in the
   sample, so they compare in constant time. A sample sort distributes this over balanced buckets.
4. Compute the longest common prefix (LCP) of adjacent suffixes.

Each level triples the prefix length that suffixes are sorted by, so the recursion stops as soon as
it reaches the requested ``depth``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.frames import collect_ordered_lists, settle, get_shuffle_partitions
from tabflow.llm.hot_keys import salted_join

# End-of-sequence marker. Sorts before every symbol.
_END_SENTINEL = -(2**63)
# Suffix row layout: sequence, position, the sample ranks at offsets 0, 1 and 2, then the prefix.
_SEQUENCE, _POSITION, _RANK, _NEXT_RANK, _RANK_AFTER_NEXT, _SYMBOL, _NEXT_SYMBOL = (
    range(7)
)
_SUFFIXES_PER_BUCKET = 2**19
_SAMPLES_PER_BUCKET = 16
_MAX_BUCKETS = 2**17


def build_suffix_array(sequences: DataFrame, depth: int) -> DataFrame:
    """Sort all suffixes of the ``(sequence, symbols)`` rows by their first ``depth`` symbols.

    The input must be materialized. ``sequence`` is a unique numeric id, and ``symbols`` are longs
    other than the minimum value. Returns ``sequence``, ``position``, ``rank`` (increasing, with
    gaps) and ``shared``: the LCP length with any other suffix, capped at ``depth``. Suffixes never
    cross sequence boundaries.
    """
    sequences = sequences.select("sequence", "symbols").filter(F.size("symbols") > 0)
    ranks = _rank_sampled_triples(sequences)
    if depth > 3:
        reduced = settle(
            collect_ordered_lists(ranks, "sequence", "position", "rank").toDF(
                *sequences.columns
            )
        )
        ranks = build_suffix_array(reduced, -(-depth // 3))
    sample_ranks = collect_ordered_lists(ranks, "sequence", "position", "rank").toDF(
        "sequence", "ranks"
    )
    return _merge_suffixes(
        settle(sequences.join(sample_ranks.hint("merge"), "sequence")), depth
    )


def _triples_per_residue() -> Column:
    return F.ceil(F.size("symbols") / 3).cast("int")


def _symbol_at(position: Column) -> Column:
    return F.coalesce(F.get("symbols", position), F.lit(_END_SENTINEL))


def _rank_sampled_triples(sequences: DataFrame) -> DataFrame:
    """Return the ``rank`` of each sampled triple and its ``position`` in the reduced sequence.

    The reduced sequence lists the triples at 1 modulo 3, then those at 2. Only distinct triples are
    sorted, so frequent triples do not cause skew.
    """
    half, position = F.col("half"), F.col("position")
    start = 3 * (position % half) + F.when(position < half, 1).otherwise(2)
    triple_columns = ["first", "second", "third"]
    triples = (
        sequences.withColumn("half", _triples_per_residue())
        .withColumn("position", F.explode(F.sequence(F.lit(0), 2 * half - 1)))
        .select(
            "sequence",
            "position",
            *(_symbol_at(start + i).alias(triple_columns[i]) for i in range(3))
        )
    )
    sorted_triples = triples.groupBy(*triple_columns).count().orderBy(*triple_columns)
    triple_ranks = settle(
        sorted_triples.withColumn("rank", F.monotonically_increasing_id())
    )
    return salted_join(triples, triple_ranks, triple_columns)


def _explode_suffixes(ranked: DataFrame, depth: int) -> DataFrame:
    def rank_at(position: Column) -> Column:
        index = (position % 3 - 1) * _triples_per_residue() + F.floor(
            position / 3
        ).cast("int")
        is_sampled = (position % 3 != 0) & (position < F.size("symbols"))
        return F.when(is_sampled, F.get("ranks", index)).otherwise(-1)

    position = F.col("position")
    ranks = [rank_at(position + offset) for offset in range(3)]
    prefix = [_symbol_at(position + offset) for offset in range(max(depth, 2))]
    exploded = ranked.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("symbols") - 1))
    )
    return exploded.select(
        F.array("sequence", position, *ranks, *prefix).alias("suffix")
    )


def _merge_suffixes(ranked: DataFrame, depth: int) -> DataFrame:
    suffixes = _explode_suffixes(ranked, depth)
    count = ranked.agg(F.sum(F.size("symbols"))).first()[0] or 0
    num_buckets = min(
        max(count // _SUFFIXES_PER_BUCKET, get_shuffle_partitions(ranked)), _MAX_BUCKETS
    )
    stride = count // (num_buckets * _SAMPLES_PER_BUCKET) + 1
    sampled = suffixes.filter(F.pmod(F.xxhash64("suffix"), F.lit(stride)) == 0)
    sample = _to_suffix_matrix(sampled.toArrow(), depth)
    splitters = sample[_merged_order(sample)][_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = _merged_order(
                np.concatenate([_to_suffix_matrix(batch, depth), splitters])
            )
            bucket_ids = np.empty(len(order), np.int64)
            bucket_ids[order] = np.cumsum(order >= len(batch))
            yield batch.append_column("bucket", pa.array(bucket_ids[: len(batch)]))

    def sort(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        bounds = splitters[max(bucket_id - 1, 0) : bucket_id + 1]
        return _sort_bucket(bucket_id, _to_suffix_matrix(bucket, depth), bounds, depth)

    return (
        suffixes.mapInArrow(assign_buckets, "suffix array<long>, bucket long")
        .groupBy("bucket")
        .applyInArrow(sort, "sequence long, position long, rank long, shared long")
        .repartition("sequence")
        .groupBy("sequence", "position")
        .agg(F.max("rank").alias("rank"), F.max("shared").alias("shared"))
    )


def _to_suffix_matrix(rows: pa.Table | pa.RecordBatch, depth: int) -> np.ndarray:
    values = pa.table(rows)["suffix"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), _SYMBOL + max(depth, 2))


def _merged_order(suffixes: np.ndarray) -> np.ndarray:
    """Return sort indices that place each unsampled suffix after its sampled predecessor.

    Ties are broken by sequence and position, so splitters can divide a long run of equal prefixes.
    """
    columns = suffixes.T
    residue = columns[_POSITION] % 3
    merge_rank = columns[_RANK].copy()
    for sample_residue, keys in (1, [_NEXT_RANK]), (
        2,
        [_RANK_AFTER_NEXT, _NEXT_SYMBOL],
    ):
        indices = np.flatnonzero((residue == 0) | (residue == sample_residue))
        order = indices[
            np.lexsort(columns[[_POSITION, _SEQUENCE, *keys, _SYMBOL]][:, indices])
        ]
        prev_rank = np.maximum.accumulate(columns[_RANK, order])
        merge_rank[order] = np.maximum(
            merge_rank[order], np.where(residue[order] == 0, prev_rank, -1)
        )
    return np.lexsort(
        [
            *columns[[_POSITION, _SEQUENCE, _NEXT_RANK, _SYMBOL]],
            residue == 0,
            merge_rank,
        ]
    )


def _sort_bucket(
    bucket_id: int, bucket: np.ndarray, bounds: np.ndarray, depth: int
) -> pa.Table:
    """Rank a bucket's suffixes, adding its splitters unranked to compute LCPs across buckets."""
    missing_bounds = [
        bound
        for bound in bounds
        if not (bucket[:, :_RANK] == bound[:_RANK]).all(axis=1).any()
    ]
    suffixes = np.vstack([bucket, *missing_bounds])
    order = _merged_order(suffixes)
    prefixes = suffixes[order, _SYMBOL : _SYMBOL + depth]
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != _END_SENTINEL)
    lcp = np.pad(np.logical_and.accumulate(is_match, axis=1).sum(axis=1), 1)
    return pa.table(
        {
            "sequence": suffixes[order, _SEQUENCE],
            "position": suffixes[order, _POSITION],
            "rank": np.where(
                order < len(bucket), (bucket_id << 32) + np.arange(len(order)), -1
            ),
            "shared": np.maximum(lcp[1:], lcp[:-1]),
        }
    )
