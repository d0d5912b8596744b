"""Test the top-k threshold algorithm against brute-force pairwise scoring."""

import numpy as np
import pytest

from tabflow.llm import duckdb_sql
from tabflow.llm.queries import nearest_vectors
from tabflow.llm.top_k import quantize, threshold_search, top_inner_products
from tests.llm import support
from tests.llm.support import sort_rows, make_partitioned_df
from tests.support.compare import assert_matches_sql, evaluate_column_function

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


@pytest.mark.parametrize(("dimensions", "largest"), [(2, 3), (12, 50), (3, 10**9)])
def test_matches_brute_force_across_shards_and_blocks(spark, dimensions, largest):
    vectors = (
        np.random.default_rng(8).integers(-largest, largest, (400, dimensions)).tolist()
    )
    rows = list(enumerate(vectors + [vectors[0]] * 200 + [[0] * dimensions]))
    input_dfs = (
        make_partitioned_df(spark, subset, VECTOR_SCHEMA)
        for subset in (rows[::2], rows)
    )
    actual_df = top_inner_products(*input_dfs, k=7, rows_per_task=280)
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_top_k(rows[::2], rows, 7)
    )


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 1_000, (20_000, 3)).round()
    exclusion_mask = np.zeros((10, len(vectors)), bool)
    _, num_scored = threshold_search(
        vectors[:10], vectors, vectors.argsort(axis=0), 5, exclusion_mask
    )
    assert num_scored < 0.3 * exclusion_mask.size


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        nearest_vectors(spark, data_dir), data_dir, duckdb_sql.NEAREST_VECTORS
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.99, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    actual = evaluate_column_function(
        spark, lambda vector: quantize(vector, 64), vectors, "array<float>"
    )
    assert actual == [[63, -1], [], None, None, None, None]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, [9, 9]),
        (1, None),
        (2, [9, None]),
        (3, [2]),
        (3, [2]),
        (4, []),
        (5, [1, 1, 1]),
    ]
    rows += [(6, [2**62, 2**62]), (0, [9, 9])]
    candidates_df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows, VECTOR_SCHEMA), "id", "score"
    )
    queries_df = make_partitioned_df(
        spark, [(0, [1, 2]), (0, [1, 2]), (None, [1, 1]), (7, None)], VECTOR_SCHEMA
    )
    assert sorted(top_inner_products(queries_df, candidates_df).collect()) == [
        (0, 1, 6, 2**63 - 1),
        (0, 2, 5, 3),
        (0, 3, 3, 2),
        (0, 4, 3, 2),
        (0, 5, 4, 0),
    ]


def test_empty_tables(spark):
    empty_df = make_partitioned_df(spark, [], VECTOR_SCHEMA)
    single_row_df = make_partitioned_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, single_row_df).collect() == []
    assert top_inner_products(single_row_df, empty_df).collect() == []
