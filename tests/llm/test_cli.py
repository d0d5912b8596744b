"""End-to-end tests for the corpus CLI commands, from Parquet input to published output."""

from pathlib import Path

import pytest

from tabflow.llm import cli
from tabflow.llm.tables import EMBEDDINGS
from tabflow.llm.token_store import TokenStore
from tabflow.llm.tokenizer import resolve_tokenizer_path
from tabflow.llm.warc import read_warc
from tabflow.sources.releases import get_current_release
from tests.llm.support import sort_rows, prose, read_sample_rows, make_partitioned_df
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_corpus


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_parquet(*rows_and_schema):
        path = str(tmp_path_factory.mktemp("table") / "rows.parquet")
        make_partitioned_df(spark, *rows_and_schema).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, output):
    def run_command(command_line):
        assert cli.main([*command_line.split(), "--output", output]) == 0
        return get_current_release(spark, output)

    return run_command


def test_archive_pages_and_extract_text_process_every_page(
    spark, data_dir, output, run
):
    pages_path = Path(data_dir) / "pages.parquet"
    ids = read_sample_rows(data_dir, "pages", "page_id")
    run(
        f"archive-pages --pages {pages_path} --date 2024-03-11T00:00:00Z --max-file-bytes 30000"
    )
    assert sorted(read_warc(spark, output).select("page_id").collect()) == sorted(ids)
    documents_df = run(f"extract-text --pages {pages_path}").read("documents")
    assert sorted(
        documents_df.filter("n_chars > 0").select("doc_id").collect()
    ) == sorted(ids)


def test_filter_toxic_removes_documents_and_records_evidence(stored, run):
    rows, labels = make_labelled_corpus()
    release = run(
        f"filter-toxic --documents {stored(rows)} --labels {stored(labels, LABEL_SCHEMA)}"
    )
    assert sorted(release.read("documents").collect()) == [
        row for row in rows if row[0] % 5
    ]
    assert (
        release.read("removed").filter("score > 0.3 AND size(evidence) > 0").count()
        == 60
    )


@pytest.mark.parametrize("command", ["dedup-lines --max-edits 0", "dedup-documents"])
def test_dedup_commands_remove_duplicate_document(stored, run, command):
    documents_path = stored([(1, prose(1, 30)), (2, prose(2, 30)), (3, prose(1, 30))])
    deduped_df = run(f"{command} --documents {documents_path}").read("documents")
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]


def test_dedup_passages_leaves_no_partial_utf8_characters(stored, run):
    passage = prose(1, 90)
    # The synthetic characters around the passage share one of their two UTF-8 bytes.
    rows = [
        (1, f"a©{passage}éb"),
        (2, f"cé{passage}èd"),
        (3, "other"),
        (4, None),
        (5, ""),
    ]
    deduped_df = run(f"dedup-passages --documents {stored(rows)}").read("documents")
    expected = [
        (1, "ab", 2),
        (2, "cd", 2),
        (3, "other", 5),
        (4, None, None),
        (5, "", 0),
    ]
    assert sort_rows(deduped_df.collect()) == expected


def test_decontaminate_removes_documents_and_reports_leaked_items(stored, run):
    documents_path = stored(
        [(1, "x a b c"), (2, "a b a b c d"), (3, "a b c d"), (4, "c b a")]
    )
    benchmark_path = stored([(7, "z a b c d"), (8, "q r")], "item_id long, text string")
    release = run(
        f"decontaminate --documents {documents_path} --benchmark {benchmark_path} --window 2"
    )
    assert release.read("documents").collect() == [(4, "c b a")]
    assert sorted(row.n_hit for row in release.read("removed").collect()) == [3, 4, 6]
    assert [row.asDict() for row in release.read("leaked_items").collect()] == [
        {
            "item_id": 7,
            "n_documents": 3,
            "doc_id": 2,
            "start": 2,
            "length": 4,
            "item_start": 1,
        }
    ]


def test_encode_and_store_tokens_write_token_ids(spark, output, stored, run, tokenizer):
    input_args = f"--documents {stored([(5, 'Two words.')])} --tokenizer {resolve_tokenizer_path()}"
    ids = tokenizer.encode("Two words.", add_special_tokens=False).ids
    assert run(f"encode {input_args}").read("token_ids").collect() == [(5, ids)]
    run(f"store-tokens {input_args} --end-id 1")
    assert TokenStore.open(spark, output).files.get(5).tolist() == [*ids, 1]


def test_search_ranks_neighbours_excluding_query_vector(stored, run):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 9.0]), (3, [2.0, 0.0]), (4, [-1.0, 0.0])]
    queries_path = stored(rows[:1], EMBEDDINGS.schema)
    candidates_path = stored(rows, EMBEDDINGS.schema)
    release = run(
        f"search --queries {queries_path} --candidates {candidates_path} --k 2 --scale 2"
    )
    assert sorted(release.read("neighbours").collect()) == [(1, 1, 3, 8), (1, 2, 2, 2)]


def test_rejects_table_without_text_column(stored, output, capsys):
    documents_path = stored([(1, "a")], "doc_id long, body string")
    assert (
        cli.main(["dedup-lines", "--documents", documents_path, "--output", output])
        == 1
    )
    assert "column text is missing" in capsys.readouterr().err
