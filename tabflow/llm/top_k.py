"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor.

Candidates are hash-partitioned into shards and queries into blocks. Each task handles one
(block, shard) pair, so nothing is broadcast and task size stays bounded as the data grows. A task
sorts its shard once per dimension and scans the sorted lists. A query terminates early once the
upper bound on any unseen vector's score falls below its k-th best score. The per-shard top-k
results are then merged for each query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.frames import settle

_QUERY_BATCH_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_self: bool = True,
    rows_per_task: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, breaking ties by smaller id.

    Both inputs need an integer id and an integer vector; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``candidate_id`` and ``score``, with fewer than ``k`` rows per
    query if there are too few candidates and no rows if either input is empty. With
    ``exclude_self``, candidates with the same id as the query are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates each get a rank, duplicate queries are deduplicated, and different queries
    sharing an id are ranked separately. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks_df, n_blocks = _partition_vectors(
        queries, id_column, vector_column, rows_per_task
    )
    candidate_shards_df, n_shards = _partition_vectors(
        candidates, id_column, vector_column, rows_per_task
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    replicated_queries_df = query_blocks_df.withColumnRenamed(
        "part", "block"
    ).withColumn("shard", explode_range(n_shards))
    replicated_candidates_df = candidate_shards_df.withColumnRenamed(
        "part", "shard"
    ).withColumn("block", explode_range(n_blocks))
    matches_df = (
        replicated_queries_df.groupBy("block", "shard")
        .cogroup(replicated_candidates_df.groupBy("block", "shard"))
        .applyInArrow(
            search, "query_id long, query long, candidate_id long, score long, n long"
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k)))))
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "candidate_id"
    )
    ranked_df = matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "candidate_id", "score")


def _partition_vectors(
    df: DataFrame, id_column: str, vector_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Deduplicate and hash-partition the valid rows.

    Returns the rows with ``count``, ``hash`` and ``part`` columns, and the number of partitions.
    """
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    valid_df = vectors_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    distinct_df = settle(valid_df.groupBy("id", "vector").count())
    n_partitions = distinct_df.count() // rows_per_partition + 1
    hashed_df = distinct_df.withColumn("hash", F.xxhash64("id", "vector"))
    return (
        hashed_df.withColumn("part", F.pmod("hash", F.lit(n_partitions))),
        n_partitions,
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the tables' vectors into equal-width matrices whose dtype keeps scores exact."""
    vector_columns = [table["vector"].combine_chunks() for table in tables]
    column_lengths = [column.value_lengths().to_numpy() for column in vector_columns]
    width = int(np.concatenate(column_lengths).max(initial=1))
    matrices, score_bound = [], width
    for column, lengths in zip(vector_columns, column_lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
        score_bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    exact_dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else object
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    queries, vectors = _to_padded_matrices(block, shard)
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    sorted_lists = np.argsort(vectors, axis=0, kind="stable")
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        excluded = (query_ids[batch, None] == candidate_ids) & exclude_self
        top_k, _ = threshold_search(queries[batch], vectors, sorted_lists, k, excluded)
        top_k[0] += start
        results.append(top_k)
    query_indices, candidate_indices, scores = np.concatenate(results, axis=1)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query": block["hash"].take(query_indices),
            "candidate_id": candidate_ids[candidate_indices],
            "score": scores,
            "n": shard["count"].take(candidate_indices),
        }
    )


def threshold_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    sorted_lists: np.ndarray,
    k: int,
    excluded: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Find the top ``k`` vectors for each query using the threshold algorithm.

    Returns an array with three rows (query index, vector index, score) and the number of inner
    products computed.

    ``sorted_lists`` holds the vector indices sorted by each dimension. All queries scan the lists
    together, doubling the step size each round. Both ends are scanned because negative weights
    favour the smallest values. Ties go to the lower vector index, so a query terminates only when
    its k-th score is strictly above the threshold.
    """
    n_vectors = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    top_k = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(queries), _INT64_INFO.min)
    active, seen, depth, n_scored = (
        np.arange(len(queries)),
        np.zeros(n_vectors, bool),
        0,
        0,
    )
    while len(active) and not seen.all():
        next_depth = min(2 * depth + 1, n_vectors)
        scanned = np.union1d(
            sorted_lists[depth:next_depth],
            sorted_lists[n_vectors - next_depth : n_vectors - depth],
        )
        new_indices, depth = scanned[~seen[scanned]], next_depth
        seen[new_indices] = True

        scores = _to_int64(queries[active] @ vectors[new_indices].T)
        n_scored += scores.size
        rows, columns = np.nonzero(scores >= kth_scores[active, None])
        candidates = np.stack(
            [active[rows], new_indices[columns], scores[rows, columns]]
        )
        top_k = np.concatenate(
            [top_k, candidates[:, ~excluded[candidates[0], candidates[1]]]], axis=1
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = (
            np.arange(top_k.shape[1])
            - arrays.sizes_to_offsets(np.bincount(top_k[0]))[top_k[0]]
        )
        kth_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]

        low, high = (
            vectors[sorted_lists[position], dimensions]
            for position in (depth - 1, n_vectors - depth)
        )
        threshold = np.maximum(queries[active] * low, queries[active] * high).sum(
            axis=1
        )
        active = active[kth_scores[active] <= _to_int64(threshold)]
    return top_k, n_scored


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)
