"""Test the corpus pipeline with injected cases, edge-case rows and empty tables."""

import pytest

import corpus_pipeline
from tabflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tabflow.sources.releases import get_current_release
from tests.llm import support
from tests.llm.support import prose, make_partitioned_df
from tests.llm.test_toxicity import make_labelled_corpus
from tests.support.faults import stopped_before_publishing


def create_data_dir(spark, folder, documents, labels, benchmark_items):
    document_rows = [(doc_id, text, None, "source", None) for doc_id, text in documents]
    for table, rows in (
        (DOCUMENTS, document_rows),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        df = support.add_conflicting_columns(
            make_partitioned_df(spark, rows, table.schema)
        )
        df.write.parquet(table.path(str(folder)))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer):
    documents, labels = make_labelled_corpus()
    original, leaked = prose(-1, 3_000), prose(-2, 30)
    documents += [
        (400, "You snurd, you grotnik."),
        (401, original),
        (402, original),
        (403, original + " and two more"),
        (404, f"Quoting: {leaked}."),
        (405, f"{documents[1][1]}\nA line of its own."),
        (406, None),
        (407, ""),
        (408, "The same row twice."),
        (408, "The same row twice."),
        (None, "A text without an id."),
    ]
    folder = create_data_dir(spark, tmp_path, documents, labels, [(1, leaked)])
    docs_df = spark.read.parquet(DOCUMENTS.path(folder))
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        with support.losing_executors(spark):
            stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        previous_df = docs_df
        docs_df = spark.read.parquet(str(tmp_path / name))
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids[name] = sorted(row.doc_id for row in removed_df.collect())
        assert name == "bpe_encoding" or docs_df.dtypes == list(DOCUMENTS.types.items())
    assert removed_ids == {
        "toxicity": [*range(0, 300, 5), 400],
        "line_dedup": [402],
        "simhash_near_dedup": [403, 407, 408],
        "benchmark_decontamination": [404],
        "bpe_encoding": [],
    }
    assert (
        docs_df.filter("doc_id = 405").first().ids
        == tokenizer.encode("A line of its own.").ids
    )


@pytest.mark.parametrize("documents", [[], [(1, "Nothing is labelled.")]])
def test_run_without_labels_or_benchmark_keeps_all_documents(
    spark, tmp_path, documents
):
    folder = create_data_dir(spark, tmp_path, documents, [], [])
    assert corpus_pipeline.run_pipeline(spark, folder).count() == len(documents)


def test_rerun_skips_completed_stages_unless_input_changed(spark, tmp_path, output):
    folder = create_data_dir(
        spark, tmp_path, [(1, "One."), (2, "One."), (3, "Two.")], [], []
    )

    def get_versions_and_row_counts():
        releases = [
            get_current_release(spark, f"{output}/{name}")
            for name, _ in corpus_pipeline.STAGES
        ]
        return [
            (int(release.version[1:]), release.fact("rows")) for release in releases
        ]

    with stopped_before_publishing(after=3):
        corpus_pipeline.run_pipeline(spark, folder, output)
    corpus_pipeline.run_pipeline(spark, folder, output)
    assert get_versions_and_row_counts() == [(1, 3), (1, 2), (1, 2), (2, 2), (1, 2)]

    make_partitioned_df(spark, [(4, "Two.")], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(folder), "append"
    )
    assert corpus_pipeline.run_pipeline(spark, folder, output).select(
        "doc_id"
    ).collect() == [(1,)]
    assert get_versions_and_row_counts() == [(2, 3), (2, 2), (2, 2), (3, 1), (2, 1)]
