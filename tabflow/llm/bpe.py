"""BPE encoding using a distinct-word lookup table, and decoding using a token lookup table.

Spark splits the texts into words and each distinct word is tokenized once. Token ids are joined
back in two ways. The most frequent short words use a size-bounded broadcast. All other words use a
shuffle join, salted for frequent long words, and are regrouped by document in position order.
Full texts are never shuffled: before the join with its rare words, each document is encoded as
indices into the broadcast word list, which take about two bytes per word.

The broadcast joins run on Arrow batches, because processing each document's hundreds of words and
ids as Spark rows costs several times more than the rest of the job.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.errors import InputError
from tabflow.llm import arrays
from tabflow.llm.frames import (
    attach,
    document_key,
    limit_arrow_batch_size,
    settle,
    settled,
    unique_column_name,
    with_struct_fields,
)
from tabflow.llm.hot_keys import salted_join
from tabflow.llm.tokenizer import Vocabulary, WordSplitter, encode_packed_ids

# These limits on word count and size keep the broadcast under 64 MB, including token ids.
MAX_FREQUENT_WORDS = 2**19
_MAX_FREQUENT_WORD_BYTES = 20


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Replace the text column with token ``ids``, without adding special tokens.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    Each input row is returned once with its other columns, even if its id is null or duplicated;
    an existing ``ids`` column is overwritten. Null and empty texts produce no ids, and long texts
    are never truncated. The tokenizer must discard whitespace between words.
    """
    splitter = vocabulary.splitter
    id_type = vocabulary.id_type
    if splitter is None:
        raise InputError(
            "a word table needs a tokenizer that drops white space between words"
        )
    limit_arrow_batch_size(documents)
    key = document_key(id_column, text_column)
    texts_df = documents.select(key.alias("document"), F.col(text_column).alias("text"))
    with settled(build_word_table(texts_df.select("text"), vocabulary)) as words_df:
        broadcast = documents.sparkSession.sparkContext.broadcast
        frequent_bc = broadcast(_collect_frequent_words(words_df, frequent_words))
        long_words_df = words_df.filter(
            F.octet_length("word") > _MAX_FREQUENT_WORD_BYTES
        )
        rare_ids_df = settle(
            salted_join(
                _find_rare_words(texts_df, splitter, frequent_bc),
                words_df,
                ["word"],
                long_words_df,
            )
            .groupBy("document")
            .agg(F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"])
        )

    @F.arrow_udf("binary")
    def index_words(batch: pa.Array) -> pa.Array:
        chunks = (splitter.split(batch[part]) for part in arrays.slice_texts(batch))
        return pa.concat_arrays(
            [_index_frequent_words(words, frequent_bc.value[0]) for words in chunks]
        )

    @F.arrow_udf("binary" if packed else "array<int>")
    def lookup_token_ids(word_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        parts = arrays.slice_texts(word_indices, arrays.CHUNK_BYTES // 8)
        chunks = (
            _assemble_token_ids(
                word_indices[p], frequent_bc.value[1], rare_ids[p], id_type
            )
            for p in parts
        )
        return pa.concat_arrays(
            [_pack_ids(chunk) if packed else chunk for chunk in chunks]
        )

    key_column, rare_column = (
        unique_column_name(documents, name) for name in ("document", "rare")
    )
    indexed_df = documents.withColumns(
        {key_column: key, text_column: index_words(text_column)}
    )
    joined_df = attach(indexed_df, F.col(key_column), rare_ids_df, rare_column)
    ids = lookup_token_ids(text_column, rare_column)
    return joined_df.withColumn("ids", ids).drop(text_column, key_column, rare_column)


def build_word_table(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count`` and packed ``ids``."""
    tokenizer_bc = texts_df.sparkSession.sparkContext.broadcast(vocabulary.tokenizer)
    splitter = vocabulary.splitter
    id_type = vocabulary.id_type

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            words = splitter.split(chunk["text"])
            columns = [words.vocabulary.cast(pa.string()), np.bincount(words.codes)]
            yield pa.record_batch(columns, ["word", "count"])

    @F.arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            encode_packed_ids(tokenizer_bc.value, words.to_pylist(), id_type),
            pa.binary(),
        )

    partial_counts_df = texts_df.mapInArrow(count_words, "word string, count long")
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    return word_counts_df.withColumn("ids", encode_words("word"))


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode packed or unpacked token ids into a ``text`` column using a broadcast lookup table.

    Tokens are joined with spaces, matching a tokenizer with no decoder, and special tokens are kept.
    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. Other
    columns pass through, but an existing ``text`` column is overwritten. No shuffle is required.
    """
    if vocabulary.has_decoder:
        raise InputError(
            "a table of pieces cannot stand for this tokenizer's own decoder"
        )
    limit_arrow_batch_size(encoded_df)
    token_to_id = vocabulary.tokenizer.get_vocab()
    columns = [
        pa.array(token_to_id.values(), pa.int32()),
        [f" {token}" for token in token_to_id],
    ]
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(
        pa.record_batch(columns, ["id", "piece"])
    )
    ids_type = encoded_df.schema[ids_column].dataType

    # Pass the ids through so Spark can run this UDF in the same worker that encoded them.
    @F.arrow_udf(StructType().add(ids_column, ids_type).add("text", "string"))
    def decode_ids(ids: pa.Array) -> pa.Array:
        id_lists = ids if pa.types.is_list(ids.type) else _unpack_ids(ids)
        parts = arrays.slice_by_size(
            8 * np.diff(arrays.list_offsets(id_lists)), arrays.CHUNK_BYTES
        )
        texts = pa.concat_arrays(
            [_join_pieces(id_lists[part], tokens_bc.value) for part in parts]
        )
        return arrays.make_struct_array(**{ids_column: ids}, text=texts)

    return with_struct_fields(encoded_df, decode_ids(ids_column), [ids_column, "text"])


def _pack_ids(id_lists: pa.Array) -> pa.Array:
    values = id_lists.flatten().to_numpy().astype("<u4")
    return arrays.make_binary_array(4 * arrays.list_offsets(id_lists), values)


def _unpack_ids(packed: pa.Array) -> pa.Array:
    offsets, data = arrays.get_binary_buffers(packed)
    return arrays.make_list_array(offsets // 4, data.view("<i4"))


def _collect_frequent_words(
    words_df: DataFrame, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Collect up to ``limit`` short words and their token ids, most frequent first.

    Uses a small histogram of word counts to avoid sorting the whole table.
    """
    short_words_df = words_df.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    binned_df = short_words_df.withColumn("bin", F.floor(8 * F.log2("count")))
    histogram = sorted(binned_df.groupBy("bin").count().collect(), reverse=True)
    cumulative_counts = accumulate(num_words for _, num_words in histogram)
    selected_bins = [
        row.bin for row, total in zip(histogram, cumulative_counts) if total <= limit
    ]
    selected_words = (
        binned_df.filter(F.col("bin").isin(selected_bins))
        .select("word", "ids", "bin")
        .toArrow()
    )
    words, ids, _ = selected_words.sort_by([("bin", "descending")]).columns
    return words.combine_chunks().cast(pa.large_string()), ids.combine_chunks()


def _find_rare_words(
    texts_df: DataFrame, splitter: WordSplitter, frequent_bc: Broadcast
) -> DataFrame:
    """Return the ``document`` and ``position`` of each ``word`` missing from the broadcast."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            words = splitter.split(chunk["text"])
            rare_indices = np.flatnonzero(words.coded_by(frequent_bc.value[0]) < 0)
            doc_indices = np.searchsorted(words.offsets, rare_indices, "right") - 1
            rare_words = words.vocabulary.take(words.codes[rare_indices]).cast(
                pa.string()
            )
            columns = [
                chunk["document"].take(doc_indices),
                rare_indices - words.offsets[doc_indices],
                rare_words,
            ]
            yield pa.record_batch(columns, ["document", "position", "word"])

    schema = (
        StructType([texts_df.schema["document"]])
        .add("position", "long")
        .add("word", "string")
    )
    return texts_df.mapInArrow(extract_rare_words, schema)


def _index_frequent_words(
    words: arrays.EncodedWords, frequent_words: pa.Array
) -> pa.Array:
    """Encode each text as 1-based varint indices into ``frequent_words``, with 0 for rare words."""
    return arrays.pack_varints(words.offsets, words.coded_by(frequent_words) + 1)


def _assemble_token_ids(
    word_indices: pa.Array, frequent_ids: pa.Array, rare_ids: pa.Array, id_type: str
) -> pa.Array:
    """Look up the token ids of frequent words and fill the other positions from ``rare_ids`` in order."""
    word_offsets, lookup_indices = arrays.unpack_varints(word_indices)
    lookup_indices -= 1
    lookup_indices[lookup_indices < 0] = len(frequent_ids) + np.arange(
        len(rare_ids.flatten())
    )
    ids_by_position = pa.concat_arrays([frequent_ids, rare_ids.flatten()]).take(
        lookup_indices
    )
    offsets, data = arrays.get_binary_buffers(ids_by_position)
    ids = data.view(id_type)
    return arrays.make_list_array(
        offsets[word_offsets] // ids.itemsize, ids.astype(np.int32)
    )


def _join_pieces(id_lists: pa.Array, token_lookup: pa.RecordBatch) -> pa.Array:
    tokens = token_lookup["piece"].take(
        pc.index_in(id_lists.flatten(), token_lookup["id"])
    )
    concatenated = arrays.concat_binary_ranges(tokens, arrays.list_offsets(id_lists))
    return pc.binary_replace_slice(concatenated, 0, 1, b"").view(pa.string())
