"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from tabflow.llm.components import connected_components
from tabflow.llm.queries import simhash_groups
from tabflow.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tabflow.llm.vantage_trees import VantageTree
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(values, max_distance):
    values = np.array(sorted(set(values)), np.uint64)
    groups = set()
    unvisited = np.ones(len(values), bool)
    while unvisited.any():
        members = [unvisited.argmax()]
        unvisited[members] = False
        for member in members:
            neighbours = np.flatnonzero(
                unvisited & (np.bitwise_count(values ^ values[member]) <= max_distance)
            )
            unvisited[neighbours] = False
            members += neighbours.tolist()
        groups.add(frozenset(values[members].tolist()))
    return groups


def labels_to_groups(labels):
    members = {}
    for node, component in labels.collect():
        members.setdefault(component, set()).add(node % 2**64)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize(("distance", "trees"), [(4, 3), (4, 1), (7, 2)])
def test_hamming_link_components_match_brute_force(spark, distance, trees):
    rng, values = random.Random(5), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(900):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(
                value := flip_random_bits(
                    value, rng.choice([distance, distance, distance + 1])
                )
            )
    values |= {flip_random_bits(2**63, rng.randrange(5)) for _ in range(2_000)}
    df = make_partitioned_df(
        spark, [((v + 2**63) % 2**64 - 2**63,) for v in values], "fingerprint long"
    )
    edges_df = hamming_links(df, distance, trees)
    expected = {
        group for group in brute_force_groups(values, distance) if len(group) > 1
    }
    assert labels_to_groups(connected_components(edges_df)) == expected
    assert edges_df.count() < 10 * len(values)


def test_search_visits_neighbour_leaf_in_tree_built_from_sample():
    rng = np.random.default_rng(1)
    points = rng.integers(2**64, size=50_000, dtype=np.uint64)
    flip_masks = np.uint64(1) << rng.integers(
        64, size=(2, len(points)), dtype=np.uint64
    )
    tree = VantageTree(points[:200], mask=2**64 - 1, leaf_size=4)
    leaf_starts = np.empty(len(points))
    for leaf, indices in tree.visits(points, None):
        leaf_starts[indices] = leaf.start
    visits = tree.visits(points ^ flip_masks[0] ^ flip_masks[1], reach=2)
    assert sum(
        (leaf_starts[indices] == leaf.start).sum() for leaf, indices in visits
    ) == len(points)


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**63, size=50_000).astype(np.uint64)
    tree = VantageTree(points, mask=2**22 - 1, leaf_size=32)
    num_comparisons = sum(
        (leaf.stop - leaf.start) * len(q) for leaf, q in tree.visits(points[:100], 1)
    )
    assert num_comparisons < 0.05 * 100 * len(points)


def test_each_long_chain_forms_one_component(spark):
    edges = [(n, n + 1) for n in range(120) if n != 99]
    actual = labels_to_groups(
        connected_components(make_partitioned_df(spark, edges, "a long, b long"))
    )
    assert actual == {frozenset(range(100)), frozenset(range(100, 121))}


def test_query_matches_brute_force(spark, data_dir):
    rows = support.read_sample_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = []
    for group in brute_force_groups(fingerprints.values(), 4):
        ids = [doc_id for doc_id, value in fingerprints.items() if value in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids)) for doc_id in ids
        ]
    assert sort_rows(simhash_groups(spark, data_dir).collect()) == sort_rows(expected)


def test_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(0, 70_000)
    rows = [
        (None, "Two  WORDS"),
        (9, "two\x0bwords"),
        (None, "É alone"),
        (2, None),
        (1, " "),
    ]
    rows += [(3, ""), (4, "twice"), (4, "twice"), (4, "other")]
    rows += [(6, long_text), (5, long_text + " x")]
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "fingerprint", "component"
    )
    actual = [
        (doc_id, bits % 2**64, group)
        for doc_id, bits, group in near_duplicate_groups(df).collect()
    ]
    expected_groups = [9, 9, None, 1, 1, 1, 4, 4, 4, 5, 5]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprint(text), group)
        for (doc_id, text), group in zip(rows, expected_groups)
    )
    deduplicated_rows = drop_near_duplicates(df).collect()
    support.assert_conflicting_columns_preserved(deduplicated_rows)
    expected = [rows[i] for i in (1, 2, 4, 6, 8, 10)]
    assert sort_rows(row[:2] for row in deduplicated_rows) == sort_rows(expected)


def test_empty_table(spark):
    assert near_duplicate_groups(make_partitioned_df(spark, [])).collect() == []
