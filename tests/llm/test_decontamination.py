"""Test benchmark overlap detection against a brute-force comparison of all position pairs."""

import random

import numpy as np
import pytest

from tabflow.llm import duckdb_sql
from tabflow.llm.decontamination import (
    drop_contaminated,
    find_benchmark_overlap,
    build_suffix_array,
)
from tabflow.llm.queries import benchmark_overlap
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df
from tests.support.compare import assert_matches_sql

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text, items, window):
    words = text.split()
    for item_id, item_words in (
        (item_id, item_text.split()) for item_id, item_text in items
    ):
        for i, j in np.ndindex(len(words), len(item_words)):
            pairs = list(zip(words[i:], item_words[j:]))
            length = next((n for n, (a, b) in enumerate(pairs) if a != b), len(pairs))
            if length >= min(window, len(item_words)) and not (
                i and j and words[i - 1] == item_words[j - 1]
            ):
                yield i, length, item_id, j


@pytest.mark.parametrize(
    "codes", [[], [0] * 300, [1, 0] * 90, [2**40, 3] * 9, [3, 1, 4, 1, 3, 1]]
)
def test_suffix_array_is_sorted(codes):
    codes = [*codes, 7]
    expected = sorted(range(len(codes)), key=lambda start: codes[start:])
    assert build_suffix_array(np.array(codes)).tolist() == expected


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(10**6, 10**6), (300, 250)])
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(6)
    rows = [(n, prose(n, rng.randrange(60), vocabulary=3)) for n in range(40)]
    items = [(n, prose(-n - 99, rng.randrange(2, 14), vocabulary=3)) for n in range(14)]
    overlap_df = find_benchmark_overlap(
        make_partitioned_df(spark, rows),
        make_partitioned_df(spark, items, ITEM_SCHEMA),
        5,
        "text",
        shard_bytes,
        block_bytes,
    )
    for row in overlap_df.collect():
        expected = sorted(brute_force_overlaps(row.text, items, 5))
        assert list(map(tuple, row.matches)) == expected
        assert row.n_hit == len(
            {start + n for start, length, *_ in expected for n in range(length)}
        )
        assert row.longest_match == max((match[1] for match in expected), default=0)
        assert row.item_ids == sorted({match[2] for match in expected})


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), data_dir, duckdb_sql.BENCHMARK_OVERLAP
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    passage = "a b c d e f g h i j"
    items = [
        (1, passage + " k"),
        (1, passage + " k"),
        (2, None),
        (3, "?!"),
        (None, "Ünïcode_pair"),
    ]
    rows = [(None, "A, b; c-d e\nf g h i J."), (1, None), (2, ""), (3, "a b c d e")]
    rows += [
        (4, "f g h i j"),
        (5, "Ünïcode pair"),
        (5, "Ünïcode pair"),
        (6, "ünïcode pair"),
    ]
    rows += [(7, f"{prose(0, 900_000)} {passage} k")]
    input_df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows, partitions=1), "matches", "n_hit"
    )
    benchmark_df = make_partitioned_df(spark, items, ITEM_SCHEMA)
    actual = find_benchmark_overlap(input_df, benchmark_df).drop("text").collect()
    support.assert_conflicting_columns_preserved(actual)
    assert sort_rows((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in actual) == [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 5, 0, []),
        (4, 5, 0, []),
        (5, 2, 2, []),
        (5, 2, 2, []),
        (6, 2, 0, []),
        (7, 900_011, 11, [1]),
        (None, 10, 10, [1]),
    ]
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4, 6]


def test_empty_tables(spark):
    rows = [(1, "a b")]
    assert (
        drop_contaminated(
            make_partitioned_df(spark, []),
            make_partitioned_df(spark, rows, ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_partitioned_df(spark, rows),
            make_partitioned_df(spark, [], ITEM_SCHEMA),
        ).collect()
        == rows
    )
