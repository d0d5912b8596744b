"""Test word-table BPE against the tokenizers library applied to whole texts."""

import hashlib
import random
import struct

import numpy as np
import pytest

from tabflow.errors import InputError
from tabflow.llm import arrays, bpe
from tabflow.llm.queries import bpe_round_trip
from tabflow.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from tests.llm import support
from tests.llm.support import sort_rows, prose, make_partitioned_df

# Synthetic fragments covering edge cases in lowercasing, Unicode composition and splitting.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ​\x00.,;!?'<|>",
    *[
        "Word",
        "it",
        "'s",
        "'RE",
        "É",
        "ß",
        "İ",
        "ǅ",
        "12",
        "½",
        "Ж",
        "ΟΔΟΣ",
        "日本",
        "😀",
        "J̌",
    ],
    *["é", "̸", "=", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "…", "’"],
]


def make_edge_case_texts(count=1_500):
    rng = random.Random(2)
    chars = [
        chr(code)
        for code in (*range(0x300), *range(0x400, 0x483), *range(0x2010, 0x205F))
    ]
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(count)
    ]
    return random_texts + [f"a{char}. {char},B" for char in chars]


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "rows", [[], [[]], [[0, 127], [], [128, 2**14 - 1, 2**14], [2**62]]]
)
def test_varint_packing_round_trips(rows):
    offsets = arrays.sizes_to_offsets(list(map(len, rows)))
    word_ids = np.array(sum(rows, []), np.int64)
    unpacked = arrays.unpack_varints(arrays.pack_varints(offsets, word_ids))
    assert [array.tolist() for array in unpacked] == [
        offsets.tolist(),
        word_ids.tolist(),
    ]


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_encode_matches_reference_for_both_join_strategies(
    spark, vocabulary, tokenizer, frequent_words
):
    rows = list(enumerate(make_edge_case_texts()))
    encoded_df = bpe.encode(
        make_partitioned_df(spark, rows), vocabulary, frequent_words=frequent_words
    )
    assert dict(encoded_df.collect()) == {
        n: reference_round_trip(tokenizer, text)[0] for n, text in rows
    }


def test_query_matches_reference(spark, data_dir, tokenizer):
    expected = []
    for doc_id, text in support.read_sample_rows(
        data_dir, "documents", "doc_id", "text"
    ):
        ids, decoded = reference_round_trip(tokenizer, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sort_rows(bpe_round_trip(spark, data_dir).collect()) == sort_rows(expected)


def test_edge_case_rows_and_conflicting_columns(spark, vocabulary, tokenizer):
    rows = [(None, "no id"), (None, "none either"), (1, None), (2, ""), (3, "Twice.")]
    rows += [(3, "Twice."), (3, "other"), (4, prose(0, 30_000)), (5, "x" * 20_000)]
    input_df = support.add_conflicting_columns(
        make_partitioned_df(spark, rows), "ids", "id", "piece", "joined"
    )
    encoded_df = bpe.encode(input_df, vocabulary, frequent_words=500)
    actual = bpe.decode(encoded_df, vocabulary).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert sort_rows((row.doc_id, row.ids, row.text) for row in actual) == sort_rows(
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, []), (3, [0, None, 10**6, 49407])]
    decoded_df = bpe.decode(
        make_partitioned_df(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert dict(decoded_df.drop("ids").collect()) == {
        1: "",
        2: "",
        3: "! <|endoftext|>",
    }


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_partitioned_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizers(spark):
    with pytest.raises(InputError, match="white space"):
        bpe.encode(
            make_partitioned_df(spark, []),
            Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json")),
        )
