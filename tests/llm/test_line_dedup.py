"""Test line deduplication against a brute-force comparison of all line pairs."""

import random

import pytest

from tabflow.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tabflow.llm.queries import deduplicated_lines
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_line_dedup(rows, max_edits=1, min_near_chars=20):
    seen, result = [], []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            bounds = (
                (o, max_edits * (min(len(o), len(stripped)) >= min_near_chars))
                for o in seen
            )
            if not stripped or not any(
                is_within_edit_distance(stripped, other, bound)
                for other, bound in bounds
            ):
                kept_lines.append(line)
            seen.append(stripped)
        result.append((doc_id, "\n".join(kept_lines)))
    return sort_rows(result)


def make_near_duplicate_corpus(lengths, documents):
    rng = random.Random(1)
    base_lines = ["".join(rng.choices("abé😀", k=length)) for length in lengths]

    def apply_random_edits(line):
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
            )
            line = (
                line[:pos] + rng.choice(["", "a", "z"]) + line[pos + rng.randrange(2) :]
            )
        return line

    return [
        (n, "\n".join(map(apply_random_edits, rng.choices(base_lines, k=8))))
        for n in range(documents)
    ]


@pytest.mark.parametrize(
    ("edits", "min_near_chars", "lengths"),
    [
        (0, 20, [5, 30]),
        (1, 1, [1, 2, 7, 8, 9, 16, 23, 24, 25, 63, 64, 65, 700]),
        (2, 6, [5, 9, 14]),
    ],
)
def test_matches_brute_force(spark, edits, min_near_chars, lengths):
    rows = make_near_duplicate_corpus(lengths, documents=8 * len(lengths))
    deduped_df = deduplicate_lines(
        make_partitioned_df(spark, rows), edits, min_near_chars
    )
    assert sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows, edits, min_near_chars)


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    deduped_df = deduplicated_lines(spark, data_dir)
    rows = support.read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force_line_dedup(rows)
    assert "Python" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_and_conflicting_columns(spark):
    long_line = prose(0, 40_000)
    rows = [
        (None, "shared\nunnamed"),
        (1, None),
        (2, ""),
        (3, "shared\n\n \nown\n\n shared\r"),
        (4, "twice"),
        (4, "twice"),
        (5, long_line),
        (6, long_line[:100_000] + "!" + long_line[100_000:] + "\nend"),
    ]
    input_df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "n_lines"
    )
    actual = deduplicate_lines(input_df).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert sort_rows(
        (r.doc_id, r.text, r.n_lines, r.removed_lines) for r in actual
    ) == [
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "shared\n\n \nown\n", 6, [5]),
        (4, "twice", 1, []),
        (4, "twice", 1, []),
        (5, long_line, 1, []),
        (6, "end", 2, [0]),
        (None, "unnamed", 2, [0]),
    ]


def test_comparison_trims_only_spaces_tabs_and_carriage_returns(spark):
    padded_lines = [line for char in " \t\r" for line in (f"{char}a b", f"a b{char}")]
    distinct_lines = ["a b\N{NO-BREAK SPACE}", "\fa b", "a  b"]
    rows = [(1, "a b"), (2, "\n".join(padded_lines + distinct_lines))]
    deduped_df = drop_repeated_lines(make_partitioned_df(spark, rows))
    assert sort_rows(deduped_df.collect()) == [
        (1, "a b"),
        (2, "\n".join(distinct_lines)),
    ]


def test_drops_only_fully_duplicated_documents(spark):
    rows = [(1, "a\nb"), (2, "b\n\na"), (3, "a\nc"), (4, None), (5, " ")]
    deduped_df = drop_repeated_lines(make_partitioned_df(spark, rows))
    assert sort_rows(deduped_df.collect()) == [
        (1, "a\nb"),
        (3, "c"),
        (4, None),
        (5, " "),
    ]


def test_empty_table(spark):
    assert deduplicate_lines(make_partitioned_df(spark, [])).collect() == []
