"""Find passages shared across documents, based on word count rather than byte length.

A *window* is a passage of the minimum length. One row per window would be many times the size of
the corpus, so windows are first filtered in *runs*:

1. A window's *anchor* is the minimum hash of its n-grams, where n is a third of the window size.
   Identical windows have the same anchor, and consecutive windows with the same anchor form a run.
2. A run is not shared if no other document has its anchor, and is fully shared if all runs with
   that anchor are identical.
3. The windows of the remaining runs are verified by counting them individually.

Words and windows are compared by hash. Hot keys are pre-aggregated before every shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.frames import document_key, limit_arrow_batch_size, settle, settled
from tabflow.llm.hot_keys import salted_join
from tabflow.llm.phrases import merge_spans

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18
_RUNS_SCHEMA = (
    "array<struct<start: int, stop: int, anchor: long, content: long, first: boolean>>"
)


def find_shared_passages(
    documents: DataFrame,
    min_words: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find passages of at least ``min_words`` consecutive words that also occur in another row.

    Returns a materialized DataFrame of candidate ``document`` keys, each with its maximal ``spans``
    (possibly none) as ``(start, stop)`` word offsets. Words are split on any ASCII whitespace.
    Duplicate rows count as matches, but repetition within a single row does not.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    limit_arrow_batch_size(documents)
    key = document_key(id_column, text_column)
    texts = documents.select(key.alias("document"), F.col(text_column).alias("text"))
    with settled(texts.select("document", _runs(min_words).alias("runs"))) as doc_runs:
        candidates = settle(
            _find_candidate_runs(doc_runs.select("document", F.inline("runs")))
        )
    hashed = texts.join(candidates.hint("merge"), "document").select(
        *candidates.columns, _hash_unverified_windows(min_words).alias("hashes")
    )
    with settled(
        hashed.withColumn("row", F.monotonically_increasing_id())
    ) as with_row_ids:
        return settle(_find_shared_spans(with_row_ids, min_words))


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's runs with a shared anchor, split into ``proven`` and ``doubtful``."""
    all_identical = (F.min("content") == F.max("content")).alias("alike")
    shared_anchors = settle(
        runs.groupBy("anchor")
        .agg(
            F.count_if("first").alias("rows"),
            all_identical,
            F.count("*").alias("count"),
        )
        .filter("rows > 1")
        .drop("rows")
    )
    run = F.struct("start", "stop")
    return (
        salted_join(runs.drop("content", "first"), shared_anchors, ["anchor"])
        .repartition("document")
        .groupBy("document")
        .agg(
            F.collect_set(F.when(F.col("alike"), run)).alias("proven"),
            F.collect_set(F.when(~F.col("alike"), run)).alias("doubtful"),
        )
    )


def _find_shared_spans(hashed: DataFrame, window_size: int) -> DataFrame:
    """Merge ``proven`` windows, and ``doubtful`` ones found in multiple rows, into word spans."""

    @F.arrow_udf("array<struct<start: long, stop: long>>")
    def build_spans(
        verified: pa.Array, unverified: pa.Array, hashes: pa.Array, unique: pa.Array
    ) -> pa.Array:
        offsets = np.arange(len(verified) + 1, dtype=np.int64) << 32
        is_unique = pc.is_in(hashes.flatten(), unique.flatten()).to_numpy(
            zero_copy_only=False
        )
        shared = merge_spans(
            _window_starts(unverified, offsets)[~is_unique, None] + [0, 1]
        )
        spans = merge_spans(
            np.vstack([_shift_runs(verified, offsets), shared]) + [0, window_size - 1]
        )
        start, stop = spans.T % 2**32
        entries = arrays.make_struct_array(start=start, stop=stop)
        return arrays.make_list_array(spans[:, 0].searchsorted(offsets), entries)

    unique_hashes = (
        hashed.select("row", F.explode(F.array_distinct("hashes")).alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("n"), F.max("row").alias("row"))
        .filter("n = 1")
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list("hash").alias("unique"))
    )
    return (
        hashed.join(unique_hashes.hint("merge"), "row", "left")
        .select(
            "document",
            build_spans("proven", "doubtful", "hashes", "unique").alias("spans"),
        )
        .distinct()
    )


def _runs(window_size: int) -> Column:
    """Split each text into runs (ranges of window starts), flagging one ``first`` per anchor."""

    def split_chunk(texts: pa.Array) -> pa.Array:
        word_offsets, anchors, hashes = _hash_word_windows(texts, window_size)
        window_counts = np.maximum(np.diff(word_offsets) - window_size + 1, 0)
        positions = arrays.expand_ranges(word_offsets[:-1], window_counts)
        anchors = anchors[positions]
        window_offsets = arrays.sizes_to_offsets(window_counts)
        is_run_start = arrays.run_start_mask(anchors)
        is_run_start[window_offsets[:-1][window_counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        row_ids = window_offsets.searchsorted(run_starts, "right") - 1
        start = positions[run_starts] - word_offsets[row_ids]
        anchors = anchors[run_starts]
        order = np.argsort(anchors, kind="stable")
        is_first = np.empty(len(run_starts), bool)
        is_first[order] = arrays.run_start_mask(anchors[order]) | arrays.run_start_mask(
            row_ids[order]
        )
        entries = arrays.make_struct_array(
            start=start.astype(np.int32),
            stop=(start + np.diff(run_starts, append=len(positions))).astype(np.int32),
            anchor=anchors,
            content=np.add.reduceat(hashes[positions], run_starts),
            first=is_first,
        )
        return arrays.make_list_array(run_starts.searchsorted(window_offsets), entries)

    @F.arrow_udf(_RUNS_SCHEMA)
    def split_into_runs(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_texts(texts, _CHUNK_BYTES)
        return pa.concat_arrays([split_chunk(texts[chunk]) for chunk in chunks])

    return split_into_runs("text")


def _hash_unverified_windows(window_size: int) -> Column:
    def hash_chunk(texts: pa.Array, runs: pa.Array) -> pa.Array:
        word_offsets, _, hashes = _hash_word_windows(texts, window_size)
        starts = _window_starts(runs, word_offsets)
        counts = np.bincount(
            word_offsets.searchsorted(starts, "right") - 1, minlength=len(texts)
        )
        return arrays.make_list_array(arrays.sizes_to_offsets(counts), hashes[starts])

    @F.arrow_udf("array<long>")
    def hash_windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
        chunks = arrays.slice_texts(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [hash_chunk(texts[chunk], runs[chunk]) for chunk in chunks]
        )

    return hash_windows("text", "doubtful")


def _shift_runs(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the runs as ``(start, stop)`` rows, each shifted by the offset of its text."""
    bounds = np.column_stack(
        [runs.flatten().field(name).to_numpy() for name in ("start", "stop")]
    )
    return bounds + np.repeat(offsets[:-1], np.diff(arrays.list_offsets(runs)))[:, None]


def _window_starts(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the start position of every window in the runs, after :func:`_shift_runs`."""
    starts, stops = _shift_runs(runs, offsets).T
    return arrays.expand_ranges(starts, stops - starts)


def _hash_word_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word offset, and the anchor and hash of every sliding window."""
    word_offsets, word_hashes = _hash_words(texts)
    ngram_size = max(window_size // 3, 1)
    ngram_hashes = _widen_windows(word_hashes, 1, ngram_size, _combine_hashes)
    anchors = _widen_windows(ngram_hashes, 1, window_size - ngram_size + 1, np.minimum)
    return (
        word_offsets,
        anchors.view(np.int64),
        _widen_windows(ngram_hashes, ngram_size, window_size, _combine_hashes).view(
            np.int64
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word offset and all word hashes. Only long words become Python objects."""
    encoded = arrays.encode_utf8(texts)
    padding = b" " * 7
    joined = b" ".join([padding, *encoded, padding]).translate(
        arrays.WHITESPACE_TO_SPACE
    )
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = boundaries[0::2], boundaries[1::2]
    lengths = (stops - starts).view(np.uint64)
    # A word of up to 16 bytes is uniquely identified by its length and its first and last 8 bytes.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    shift = 64 - 8 * np.minimum(lengths, 8)
    hashes = (
        _combine_hashes(uint64_view[starts] << shift, uint64_view[stops - 8] >> shift)
        + lengths
    )
    long_indices = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans), np.uint64
    )
    text_starts = (
        arrays.sizes_to_offsets([len(text) + 1 for text in encoded]) + len(padding) + 1
    )
    return starts.searchsorted(text_starts), hashes


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return arrays.mix64((left ^ (left >> 32)) * np.uint64(0x9E3779B97F4A7C15) + right)
