"""Benchmark contamination detection using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is read once and never
shuffled, so even a passage that appears in a third of all documents causes no task skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.arrays import LOWER_ALPHANUMERIC, EncodedWords, split_words
from tabflow.llm.frames import limit_arrow_batch_size, settle, unique_column_name

# Approximate size of each benchmark block sent to the tasks. Each block takes one corpus pass.
BENCHMARK_BLOCK_BYTES = 16 * 2**20

_LOCATION_BATCH_SIZE = 2**21
_NO_WORD = -1


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    shard_bytes: int = arrays.CHUNK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find exact matches between documents and a benchmark of ``(item_id, text)`` rows.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match must
    span at least ``window`` words, or all of a shorter item. Every row is returned with the
    following columns, which overwrite input columns of the same name:

    * ``matches``: all maximal matches, as ``start`` (0-based word offset in the document),
      ``length``, ``item_id`` and ``item_start``, sorted by start;
    * ``longest_match``, ``n_words``, and ``n_hit``, the number of words covered by any match;
    * ``item_ids``: the sorted distinct ids of the matched items.

    Null and empty texts have no words, in either input. Texts are never truncated, and a row's
    result depends only on its text, so null ids and duplicate rows need no special handling. Items
    with a null id still match but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    result_column = unique_column_name(documents, "found")
    annotated_df = _add_benchmark_matches(
        documents,
        result_column,
        benchmark,
        window,
        text_column,
        shard_bytes,
        block_bytes,
    )
    matches = F.col(result_column)["matches"]
    return annotated_df.withColumns(
        {
            "matches": F.sort_array(matches),
            "longest_match": F.coalesce(F.array_max(matches["length"]), F.lit(0)),
            "n_words": F.col(result_column)["n_words"],
            "n_hit": _count_covered_words(F.sort_array(matches)),
            "item_ids": F.sort_array(
                F.array_compact(F.array_distinct(matches["item_id"]))
            ),
        }
    ).drop(result_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    shard_bytes: int = arrays.CHUNK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_overlap` finds a match, leaving the rest unchanged."""
    result_column = unique_column_name(documents, "found")
    annotated_df = _add_benchmark_matches(
        documents,
        result_column,
        benchmark,
        window,
        text_column,
        shard_bytes,
        block_bytes,
    )
    return annotated_df.filter(F.size(F.col(result_column)["matches"]) == 0).drop(
        result_column
    )


def leaked_items(overlap_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return each ``item_id`` matched by :func:`find_benchmark_overlap` with its longest match.

    ``n_documents`` counts the distinct matching document ids, with null counted as one id. The
    longest match is reported as the document id, ``start``, ``length`` and ``item_start``. Ties are
    broken by smallest id (nulls first), then earliest start. Items with a null id form one group.
    """
    matches_df = overlap_df.select(
        F.col(id_column).alias("document"), F.inline("matches")
    )
    sort_key = F.struct(-F.col("length"), "document", "start", "length", "item_start")
    per_document_df = matches_df.groupBy("item_id", "document").agg(
        F.min(sort_key).alias("best")
    )
    per_item_df = per_document_df.groupBy("item_id").agg(
        F.count("*").alias("n_documents"), F.min("best").alias("best")
    )
    match_columns = (
        F.col("best.document").alias(id_column),
        "best.start",
        "best.length",
        "best.item_start",
    )
    return per_item_df.select("item_id", "n_documents", *match_columns)


def _add_benchmark_matches(
    documents: DataFrame,
    result_column: str,
    benchmark: DataFrame,
    window: int,
    text_column: str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column with ``n_words`` and the ``matches`` from all benchmark blocks."""
    if window < 1:
        raise ValueError("window must be at least one word")
    limit_arrow_batch_size(documents)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_df = None
    for items in _blocks(benchmark, block_bytes):
        block_result = _make_search_udf(items, id_type, window, shard_bytes)(
            text_column
        )
        if result_df is None:
            result_df = documents.withColumn(result_column, block_result)
        else:
            matches = F.concat(F.col(result_column)["matches"], block_result["matches"])
            result_df = settle(result_df).withColumn(
                result_column, F.col(result_column).withField("matches", matches)
            )
    return result_df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Measure the distinct benchmark items, then collect them one size-bounded block at a time."""
    items_df = settle(
        benchmark.select("item_id", "text").dropna(subset="text").distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    for block in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        stop = F.greatest(acc["stop"], match["start"] + match["length"])
        newly_covered = stop - F.greatest(acc["stop"], match["start"])
        return F.struct(
            (acc["words"] + newly_covered).alias("words"), stop.alias("stop")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("stop")), merge_match
    )["words"]


def _make_search_udf(
    items: pa.Table, id_type: str, window: int, shard_bytes: int
) -> Callable[[str], Column]:
    item_ids = items["item_id"].combine_chunks()
    item_words = split_words(items["text"].combine_chunks(), LOWER_ALPHANUMERIC)
    match_type = (
        f"struct<start: long, length: long, item_id: {id_type}, item_start: long>"
    )

    @F.arrow_udf(f"struct<n_words: long, matches: array<{match_type}>>")
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (texts[part] for part in arrays.slice_texts(texts, shard_bytes))
        return pa.concat_arrays(
            [_search_shard(shard, item_ids, item_words, window) for shard in shards]
        )

    return search_shards


def _search_shard(
    texts: pa.Array, item_ids: pa.Array, item_words: EncodedWords, window: int
) -> pa.Array:
    shard_words = split_words(texts, LOWER_ALPHANUMERIC)
    # Terminate each document with a unique sentinel, and each item with one that never matches.
    sentinels = len(shard_words.vocabulary) + np.arange(len(texts))
    corpus = np.insert(shard_words.codes, shard_words.offsets[1:], sentinels)
    query = np.insert(
        item_words.coded_by(shard_words.vocabulary), item_words.offsets[1:], _NO_WORD
    )
    text_starts = shard_words.offsets + np.arange(len(shard_words.offsets))
    item_starts = item_words.offsets + np.arange(len(item_words.offsets))
    item_sizes = np.diff(item_words.offsets)
    min_lengths = np.repeat(item_sizes.clip(1, window), item_sizes + 1)

    corpus_pos, query_pos, lengths = find_maximal_matches(
        corpus, build_suffix_array(corpus), query, min_lengths
    )
    text_indices = np.searchsorted(text_starts, corpus_pos, "right") - 1
    item_indices = np.searchsorted(item_starts, query_pos, "right") - 1
    matches = arrays.make_struct_array(
        start=corpus_pos - text_starts[text_indices],
        length=lengths,
        item_id=item_ids.take(item_indices),
        item_start=query_pos - item_starts[item_indices],
    )
    matches_per_text = arrays.make_list_array(
        np.searchsorted(corpus_pos, text_starts), matches
    )
    return arrays.make_struct_array(
        n_words=np.diff(shard_words.offsets), matches=matches_per_text
    )


def build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative ``codes``. The last code must be unique.

    Uses prefix doubling. The first sort compares as many codes as fit in one int64, and each later
    sort doubles the prefix length for the suffixes that are still tied.
    """
    size = len(codes)
    bits_per_code = max(int(codes.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_code, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_code
        keys[: size - shift] |= codes[shift:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_run_start = arrays.run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def find_maximal_matches(
    corpus: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Return all maximal matches as three rows: corpus positions, ``query`` positions and lengths.

    Each suffix of ``query`` narrows its suffix array range by one word per iteration. Positions
    that leave the range at a given depth match exactly that many words. They are kept if the match
    meets ``min_lengths`` and cannot be extended to the left. Matches are sorted by corpus position.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = corpus[suffix_array[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def emit_matches(starts: np.ndarray, stops: np.ndarray) -> Iterator[np.ndarray]:
        sizes = np.where(depth >= min_lengths[suffixes], stops - starts, 0)
        for part in arrays.slice_by_size(sizes, _LOCATION_BATCH_SIZE):
            corpus_pos = suffix_array[arrays.expand_ranges(starts[part], sizes[part])]
            query_pos = np.repeat(suffixes[part], sizes[part])
            candidates = np.stack(
                [corpus_pos, query_pos, np.full(len(query_pos), depth)]
            )
            yield candidates[:, corpus[corpus_pos - 1] != query[query_pos - 1]]

    match_batches = [np.empty((3, 0), np.int64)]
    suffixes = np.flatnonzero(query != _NO_WORD)
    low, high, depth = (
        np.zeros_like(suffixes),
        np.full_like(suffixes, len(suffix_array)),
        0,
    )
    while len(suffixes):
        next_codes = query[suffixes + depth]
        start = lower_bound(next_codes, low, high)
        stop = lower_bound(next_codes + 1, start, high)
        match_batches += [*emit_matches(low, start), *emit_matches(stop, high)]
        has_match = start < stop
        suffixes, low, high, depth = (
            suffixes[has_match],
            start[has_match],
            stop[has_match],
            depth + 1,
        )
    matches = np.concatenate(match_batches, axis=1)
    return matches[:, np.argsort(matches[0])]
