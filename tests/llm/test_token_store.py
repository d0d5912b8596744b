"""Test lossless round trips through the token store's shard files and perfect hash index."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from tabflow.llm.perfect_hash import PerfectHash
from tabflow.llm.queries import token_store_round_trip
from tabflow.llm.token_store import TokenStore, write_token_store
from tabflow.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df
from tests.llm.test_bpe import make_edge_case_texts


def encode_document(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 2**40 - 2**50
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(size))
    assert 8 * len(serialized) < 4 * size + 1_000


def test_query_matches_reference_tokenizer(spark, data_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(
        support.read_sample_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = encode_document(tokenizer, text)
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert sorted(token_store_round_trip(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shards_are_contiguous_and_lookup_returns_only_existing_ids(
    spark, output, file
):
    vocabulary = Vocabulary.load(resolve_tokenizer_path(file))
    rows = [(3 * n - 90, text) for n, text in enumerate(make_edge_case_texts(300))]
    expected = {
        doc_id: encode_document(vocabulary.tokenizer, text) for doc_id, text in rows
    }
    size_options = {"shard_bytes": 12_000, "keys_per_index": 400}
    write_token_store(
        make_partitioned_df(spark, rows), output, vocabulary, end_id=1, **size_options
    )

    shards = sorted(Path(output).glob("v*/tokens/*"))
    stream = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 2 and stream.tolist() == [
        n for ids in expected.values() for n in ids
    ]
    store = TokenStore.open(spark, output)
    actual = store.lookup(spark.range(-100, 900), "id").collect()
    expected_matches = {doc_id: ids for doc_id, ids in expected.items() if doc_id < 900}
    assert {row.doc_id: unpack_token_ids(row) for row in actual} == expected_matches
    assert store.files.get(-87).tolist() == expected[-87]
    assert store.files.get(-86) is None


def test_edge_case_rows_and_conflicting_columns(spark, output, vocabulary, tokenizer):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [(4, prose(0, 100_000))]
    df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "id", "offset"
    )
    store = write_token_store(df, output, vocabulary, end_id=1, keys_per_index=1)
    actual = sorted(store.read_all().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [1, 2, 3, 3, 3, 4, None]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row)) for row in actual
    ) == sort_rows((doc_id, encode_document(tokenizer, text)) for doc_id, text in rows)
    assert store.lookup(df.filter("doc_id = 3 OR doc_id IS NULL")).collect() == [
        actual[2]
    ]


def test_empty_table(spark, output, vocabulary):
    store = write_token_store(
        make_partitioned_df(spark, []), output, vocabulary, end_id=1
    )
    assert store.read_all().collect() == []
    assert store.files.get(1) is None
