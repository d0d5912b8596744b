"""Test the suffix array against a naive sort and substring dedup against sliding-window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest

from tabflow.llm.frames import settle
from tabflow.llm.queries import repeated_substrings
from tabflow.llm.substring_dedup import remove_repeated_substrings
from tabflow.llm.suffix_array import build_suffix_array
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df


def brute_force_substring_dedup(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                removed_mask[i : i + size] = b"\x01" * size
        runs = [
            list(run)
            for flag, run in groupby(range(len(text)), removed_mask.__getitem__)
            if flag
        ]
        retained_bytes = bytes(
            byte for byte, flag in zip(text, removed_mask) if not flag
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def find_shared_spans(rows, size):
    texts = [(text or "").encode().split() for _, text in rows]
    windows = [
        [b" ".join(t[i : i + size]) for i in range(len(t) - size + 1)] for t in texts
    ]
    doc_counts = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    for words, doc_windows in zip(texts, windows):
        shared_mask = bytearray(len(words))
        for i, window in enumerate(doc_windows):
            if doc_counts[window] > 1:
                shared_mask[i : i + size] = b"\x01" * size
        runs = [
            list(run)
            for flag, run in groupby(range(len(words)), shared_mask.__getitem__)
            if flag
        ]
        yield [(run[0], run[-1] + 1) for run in runs]


def assert_both_results_match_brute_force(actual, rows, min_words):
    assert normalize_results(actual) == sort_rows(
        brute_force_substring_dedup(rows, 400)
    )
    assert sort_rows(
        (r.doc_id, r.text, list(map(tuple, r.shared))) for r in actual
    ) == (
        sort_rows(
            (*row, spans)
            for row, spans in zip(rows, find_shared_spans(rows, min_words))
        )
    )


def normalize_results(rows):
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in rows
    )


@pytest.mark.parametrize("depth", [3, 27])
def test_suffix_array_is_sorted_with_correct_common_prefix_lengths(spark, depth):
    rng = random.Random(depth)
    sequences = [
        rng.choices([-5, 0, 9], [1, 8, 1], k=size) for size in [*range(12), 300, 301]
    ]
    sequences += [[0] * 200, sequences[-1], [9, 0] * 40]
    df = make_partitioned_df(
        spark, list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    actual = sorted(
        build_suffix_array(settle(df), depth).collect(), key=lambda row: row["rank"]
    )
    prefixes = [sequences[row.sequence][row.position :][:depth] for row in actual]
    assert prefixes == sorted(
        s[i : i + depth] for s in sequences for i in range(len(s))
    )
    lcp_lengths = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        0,
    ]
    assert [row.shared for row in actual] == list(
        map(max, lcp_lengths, lcp_lengths[1:])
    )


@pytest.mark.parametrize("size", [32, 400])
def test_overlapping_excerpts_near_length_threshold_match_brute_force(spark, size):
    rng = random.Random(size)
    sources = [
        "".join(rng.choices(alphabet, k=5 * size)) for alphabet in ("abcdeé ", "ab")
    ]
    sources += ["ab" * 3 * size, "z" * 5 * size]

    def sample_excerpt():
        start = rng.randrange(3 * size)
        length = rng.choice([size - 1, size, size + 1, rng.randrange(2 * size)])
        source = rng.choices(sources, [6, 3, 1, 1])[0]
        return source[start : start + length] + prose(rng.random(), rng.randrange(9))

    rows = [
        (n, sample_excerpt() + sample_excerpt() + sample_excerpt()) for n in range(40)
    ]
    for n in range(60):
        passage = "".join(rng.choices("klmnopq", k=size - 1 + n % 3))
        rows += [
            (100 + n, f"{prose(n, n)}<{passage}>"),
            (200 + n, f"{passage}]{prose(-n - 1, n)}"),
        ]
    actual = remove_repeated_substrings(
        make_partitioned_df(spark, rows), size
    ).collect()
    assert normalize_results(actual) == sort_rows(
        brute_force_substring_dedup(rows, size)
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = support.read_sample_rows(data_dir, "documents", "doc_id", "text")
    shared_counts = [
        sum(stop - start for start, stop in spans)
        for spans in find_shared_spans(rows, 51)
    ]
    assert sort_rows(repeated_substrings(spark, data_dir).collect()) == sort_rows(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            num_words,
        )
        for (doc_id, size, spans, retained), num_words in zip(
            brute_force_substring_dedup(rows, 400), shared_counts
        )
    )


def test_query_reports_shared_passages_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit = prose(1, 51)
    at_limit = prose(2, 50)
    intra_doc = prose(3, 51)
    assert len(over_limit) < 400
    rows = [
        (1, f"{prose(4, 70)} {over_limit} a"),
        (2, f"{over_limit}\n{prose(5, 70)}"),
        (3, f"b {at_limit} c"),
    ]
    rows += [
        (4, f"d {at_limit} e"),
        (5, f"{intra_doc} f {intra_doc}"),
        (6, prose(6, 200)),
    ]
    document_rows = [(*row, "en", "web", len(row[1])) for row in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    make_partitioned_df(spark, document_rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(repeated_substrings(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in actual] == [0] * 6
    assert [row.n_shared_words for row in actual] == [51, 51, 0, 0, 0, 0]


@pytest.mark.parametrize("size", [1, 7, 51])
def test_shared_words_match_brute_force(spark, size):
    rng = random.Random(size)
    sources = [
        prose(size, 5 * size, vocab_size).split() for vocab_size in (5_000, 2, 1)
    ]

    def sample_excerpt():
        start = rng.randrange(3 * size)
        length = rng.choice([size - 1, size, size + 1, rng.randrange(2 * size)])
        words = rng.choices(sources, [6, 3, 1])[0][start : start + length]
        return rng.choice([" ", "\n", " \t"]).join([*words, prose(rng.random(), 3), ""])

    rows = [(n, sample_excerpt() + sample_excerpt()) for n in range(25)]
    rows += [
        (None, sample_excerpt()),
        (None, None),
        (30, ""),
        (31, " \n"),
        (1, sample_excerpt()),
    ]
    rows += [(32, prose(32, 60))] * 2 + [
        (33, prose(32, 55) + " é"),
        (34, f"{prose(34, 60)} " * 2),
    ]
    rows += [(100 + n, f"a{n} {prose(35, size)} b{n}") for n in range(300)]
    for length in 1, 8, 9, 16, 17, 40:
        for position in range(length + 1):
            word = ("x" * position + "y").ljust(length, "x")[:length]
            rows.append((40, f"{prose(length, size - 1)} {word}"))
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "shared", "_shared"
    )
    actual = remove_repeated_substrings(df, report_words=size).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert_both_results_match_brute_force(actual, rows, size)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "few words")], [(1, prose(1, 60))] * 2]
)
def test_shared_words_without_ambiguous_windows(spark, rows):
    actual = remove_repeated_substrings(
        make_partitioned_df(spark, rows), report_words=51
    ).collect()
    assert_both_results_match_brute_force(actual, rows, 51)


def test_edge_case_rows_and_conflicting_columns(spark):
    passage = prose(1, 90)
    split_passage = prose(2, 100)
    rows = [
        (None, passage + "!"),
        (None, prose(3, 90)),
        (1, None),
        (2, ""),
        (3, "é" * 200),
    ]
    rows += [(4, "y" * 401), (5, prose(5, 80)), (5, prose(5, 80)), (5, prose(6, 80))]
    rows += [
        (6, split_passage[:300]),
        (7, split_passage[300:]),
        (8, split_passage),
        (9, prose(9, 30_000) + passage),
    ]
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "kept", "removed"
    )
    actual = remove_repeated_substrings(df).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert normalize_results(actual) == sort_rows(
        brute_force_substring_dedup(rows, 400)
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(make_partitioned_df(spark, [])).collect() == []
