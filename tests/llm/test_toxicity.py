"""Test the toxicity index against a full matrix product and the scores against held-out labels."""

from pathlib import Path

import numpy as np
import pytest

from tabflow.llm.block_max import BlockMaxIndex, SparseRows
from tabflow.llm.queries import toxicity_scores
from tabflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import support
from tests.llm.support import prose, make_partitioned_df

# Synthetic insults used as test data.
INSULTS = ["grotnik", "blargh", "snurd", "vexler"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_corpus():
    texts = [prose(n, 60, vocabulary=300) for n in range(300)]
    for n in range(0, 300, 5):
        texts[n] += f" {INSULTS[n % 4]}, {INSULTS[n % 3]}!"
    return list(enumerate(texts)), [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus()
    # A third of the examples are near-duplicates of one toxic text with unique non-toxic words.
    base_text = "harmless " + prose(999, 200, vocabulary=10**6) + " snurd blargh"
    rows += [(1_000 + n, f"{base_text} copy{n}") for n in range(150)] + [
        (None, "x"),
        (900, None),
    ]
    labels += [(1_000 + n, 1) for n in range(150)]
    labels += [(None, 1), (1, None), (2, 7), (900, 0), (0, 0)]
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "toxic", "id"
    )
    return fit_toxicity(df, make_partitioned_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize("k", [1, 7, 900])
def test_index_returns_exact_neighbours_and_breaks_ties_by_row(k):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (800, 30)) * (rng.random((800, 30)) < 0.1) / 4
    index = BlockMaxIndex(
        SparseRows(*np.nonzero(matrix), matrix[matrix > 0]), block_rows=8
    )
    for query in matrix[:60]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable") if scores[row] > 0
        ][:k]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert actual_rows.tolist() == expected_rows
        assert actual_scores.tolist() == scores[expected_rows].tolist()


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    folder = Path(data_dir).with_name("sf0.1")
    labels = dict(support.read_sample_rows(folder, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, str(folder)).collect()
    held_out = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert np.mean([row.predicted for row, label in held_out if label]) >= 0.9
    assert np.mean([row.predicted for row, label in held_out if not label]) <= 0.02
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.02


def test_benign_words_in_near_duplicates_are_not_learned_as_toxic(model):
    assert sorted(model.terms.to_pylist()) == sorted(INSULTS)


def test_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (None, "“Grotnik” SNURD"),
        (1, None),
        (2, ""),
        (3, "harmless"),
        (3, "harmless"),
    ]
    rows += [(4, prose(1, 200_000) + " vexler blargh")]
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "score", "evidence"
    )
    actual = score_toxicity(df, model).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert {row.doc_id for row in actual if row.score > 0.9} == {None, 4}
    non_toxic_ids = [
        row.doc_id for row in actual if row.score < 0.1 and not row.evidence
    ]
    assert sorted(non_toxic_ids) == [1, 2, 3, 3]
    evidence = next(row.evidence for row in actual if row.doc_id == 4)
    assert evidence == sorted(
        evidence, key=lambda example: (-example.similarity, example.id)
    )
    assert all(
        0 < example.similarity < 1 and example.toxic == 1 for example in evidence
    )
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 3, 3]


def test_training_sample_is_capped_at_max_examples(spark):
    rows, labels = make_labelled_corpus()
    model = fit_toxicity(
        make_partitioned_df(spark, rows),
        make_partitioned_df(spark, labels, LABEL_SCHEMA),
        max_examples=40,
    )
    assert len(model.labels) == 40


def test_empty_tables(spark, model):
    empty_df = make_partitioned_df(spark, [])
    single_row_df = make_partitioned_df(spark, [(1, "snurd")])
    assert score_toxicity(empty_df, model).collect() == []
    untrained_model = fit_toxicity(
        empty_df, make_partitioned_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(single_row_df, untrained_model).first()[2:] == (0.5, [])
    assert drop_toxic(single_row_df, untrained_model).count() == 1
