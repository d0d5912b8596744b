"""Exact substring deduplication: remove long repeated strings from a corpus using a suffix array.

A byte-level suffix array would be dozens of times the corpus size, so it is built over phrases:

1. Texts are split into content-defined phrases. A unique phrase cannot be part of a repeat, so only
   the *segments* between unique phrases are kept, and identical segments are deduplicated.
2. The difference-cover algorithm sorts the suffixes of these sequences of phrase ids. A suffix's
   longest common prefix (LCP) with an adjacent suffix confirms or rules out a repeat.
3. Repeats rarely end on phrase boundaries. Windows that extend past either end are verified
   exactly, by counting their occurrences among the windows with the same core.

Strings are compared by hash. Hot keys are pre-aggregated before every shuffle, and no task holds
more than one document or one bucket of suffixes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.frames import (
    attach,
    document_key,
    limit_arrow_batch_size,
    collect_ordered_lists,
    settle,
    unique_column_name,
    with_struct_fields,
)
from tabflow.llm.hot_keys import salted_join
from tabflow.llm.phrases import (
    DOUBTFUL,
    GRAM_BYTES,
    WITNESS,
    PhraseScheme,
    merge_spans,
    outside,
)
from tabflow.llm.shared_passages import find_shared_passages
from tabflow.llm.suffix_array import build_suffix_array

# Suffixes are sorted by this many leading phrases, about 1.5 windows. Affects only performance.
_SUFFIX_SORT_DEPTH = 9
_MIN_WINDOW_BYTES = 32
_SPAN_FIELDS = ("start", "stop")
_PHRASE_FIELDS = (*_SPAN_FIELDS, "name")
_FINDING_FIELDS = (*_SPAN_FIELDS, "kind", "core", "content")
_NO_LIMIT = 2**31 - 2


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Full texts are compared as UTF-8. Matches never cross document boundaries, but may occur within
    one document and overlap. They are computed on the input, so all occurrences are removed. Every
    row is returned with ``n_bytes``, the maximal ``removed`` spans as ``(start, stop)`` and the
    ``kept`` bytes, which may contain partial characters. These overwrite input columns of the same
    names.

    A passage of many short words may be under ``min_bytes`` and is then kept. ``report_words`` adds
    a ``shared`` column: the maximal spans, as word offsets into the input, of passages of at least
    that many words that also occur in another row, whether or not they were removed.

    Null texts are treated as empty. Ids may be null or non-unique, and duplicate rows count as
    repeats. Empty input gives empty output.
    """
    spans_column = unique_column_name(documents, "spans")
    shared = None
    if report_words is not None:
        # Run this first so its temporary files are freed before the suffix array needs the disk.
        shared = find_shared_passages(documents, report_words, id_column, text_column)
    marked = _mark_repeated_spans(
        documents, spans_column, min_bytes, id_column, text_column
    )
    if shared is not None:
        shared_column = unique_column_name(marked, "shared")
        marked = attach(
            marked, document_key(id_column, text_column), shared, shared_column
        )
        marked = marked.withColumn("shared", F.coalesce(shared_column, F.array())).drop(
            shared_column
        )
    return with_struct_fields(
        marked, _remove_spans(text_column, spans_column), ["n_bytes", "removed", "kept"]
    ).drop(spans_column)


def drop_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like :func:`remove_repeated_substrings`, but rewrite the texts without adding columns.

    A character is removed entirely if any of its bytes is. All rows are kept; null texts stay null.
    """

    @F.arrow_udf("string")
    def rewrite_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _lists_to_matrices(spans, _SPAN_FIELDS))
        return pa.array(
            [_remove_spans_from_text(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    spans_column = unique_column_name(documents, "spans")
    marked = _mark_repeated_spans(
        documents, spans_column, min_bytes, id_column, text_column
    )
    return marked.withColumn(
        text_column, rewrite_texts(text_column, spans_column)
    ).drop(spans_column)


def _mark_repeated_spans(
    documents: DataFrame,
    spans_column: str,
    min_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add a column of repeated byte spans, which may overlap, or null if there are none."""
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_WINDOW_BYTES}")
    limit_arrow_batch_size(documents)
    scheme = PhraseScheme(min_bytes)
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("document"), F.col(text_column).cast("binary").alias("data")
    )
    candidates = settle(
        _find_candidate_segments(texts.filter(F.length("data") >= min_bytes), scheme)
    )
    segments = settle(
        candidates.groupBy("data")
        .count()
        .withColumn("symbols", _split_phrases(scheme)["name"])
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    classified = settle(_classify_segments(segments, scheme))
    segment_spans = settle(
        _find_repeated_spans(
            classified, _find_unique_windows(classified, scheme), scheme
        )
    )

    document_span = F.struct(
        *((F.col(name) + F.col("offset")).alias(name) for name in _SPAN_FIELDS)
    )
    digests = candidates.select(
        "document", "offset", F.sha2("data", 256).alias("digest")
    )
    spans = (
        salted_join(digests, segment_spans, ["digest"])
        .select("document", "offset", F.inline("spans"))
        .groupBy("document")
        .agg(F.collect_set(document_span))
    )
    return attach(documents, key, settle(spans), spans_column)


def _find_candidate_segments(texts: DataFrame, scheme: PhraseScheme) -> DataFrame:
    """Return the text segments whose windows contain no unique phrase, each with its ``offset``."""
    key_fields = texts.schema["document"].dataType.names
    unique_phrases = (
        texts.select("document.*", F.inline(_split_phrases(scheme)))
        .groupBy("name")
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in (*key_fields, *_SPAN_FIELDS)),
        )
        .filter("n = 1")
        .select(
            F.struct(*key_fields).alias("document"),
            "start",
            F.struct(*_SPAN_FIELDS).alias("phrases"),
        )
    )

    def make_gap(prev_stop: Column, next_start: Column) -> Column:
        start = F.greatest(prev_stop - scheme.reach + 1, F.lit(0))
        stop = F.coalesce(next_start + scheme.reach + GRAM_BYTES - 1, F.lit(_NO_LIMIT))
        return F.struct(
            start.cast("int").alias("offset"), (stop - start).cast("int").alias("size")
        )

    gaps = F.zip_with(F.array_prepend("phrases.stop", 0), "phrases.start", make_gap)
    wide_gaps = F.filter(gaps, lambda gap: gap["size"] >= scheme.window)
    document_gaps = settle(
        collect_ordered_lists(unique_phrases, "document", "start", "phrases").select(
            "document", wide_gaps
        )
    )
    full_text_gap = F.array(make_gap(F.lit(0), F.lit(None).cast("long")))
    segment = F.substring("data", F.col("offset") + 1, "size")
    return (
        attach(texts, F.col("document"), document_gaps, "gaps")
        .select("document", "data", F.inline(F.coalesce("gaps", full_text_gap)))
        .select("document", "offset", segment.alias("data"))
        .filter(F.length("data") >= scheme.window)
    )


def _split_phrases(scheme: PhraseScheme) -> Column:
    @F.arrow_udf(_struct_array_type(_PHRASE_FIELDS))
    def split_into_phrases(texts: pa.Array) -> pa.Array:
        return _matrices_to_lists(
            [scheme.phrases(text.as_py()) for text in texts], _PHRASE_FIELDS
        )

    return split_into_phrases("data")


def _classify_segments(segments: DataFrame, scheme: PhraseScheme) -> DataFrame:
    @F.arrow_udf(_struct_array_type(_FINDING_FIELDS))
    def classify(texts: pa.Array, lcp: pa.Array, duplicated: pa.Array) -> pa.Array:
        lcp_lengths = lcp.flatten().to_numpy()
        is_duplicate = duplicated.to_numpy(zero_copy_only=False)
        findings = scheme.assess(
            texts.to_pylist(), lcp_lengths, _SUFFIX_SORT_DEPTH, is_duplicate
        )
        return _matrices_to_lists(findings, _FINDING_FIELDS)

    lcp_arrays = collect_ordered_lists(
        build_suffix_array(segments, _SUFFIX_SORT_DEPTH),
        "sequence",
        "position",
        "shared",
    )
    joined = segments.join(lcp_arrays.hint("merge"), "sequence")
    findings = classify("data", "shared", F.col("count") > 1).alias("findings")
    return joined.select("sequence", "data", "count", findings)


def _find_unique_windows(classified: DataFrame, scheme: PhraseScheme) -> DataFrame:
    """Return, per segment, the ``start`` of each unverified window that occurs only once."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slice_texts(batch["data"], arrays.CHUNK_BYTES // 8):
                yield _hash_windows(batch[chunk], scheme)

    runs = classified.select("sequence", F.inline("findings"))
    unverified_cores = settle(
        runs.filter(F.col("kind").isin(DOUBTFUL, WITNESS))
        .groupBy("core")
        .agg(
            F.bool_or(F.col("kind") == DOUBTFUL).alias("doubted"),
            F.count("*").alias("count"),
        )
        .filter("doubted")
        .drop("doubted")
    )
    distinct_witnesses = (
        runs.filter(F.col("kind") == WITNESS)
        .groupBy("core", "content")
        .agg(F.min(F.struct("sequence", *_SPAN_FIELDS)).alias("run"))
    )
    witnesses = (
        salted_join(distinct_witnesses, unverified_cores, ["core"])
        .groupBy("run.sequence")
        .agg(F.collect_list("run").alias("witnesses"))
    )
    unique_windows = (
        classified.join(witnesses.hint("merge"), "sequence", "left")
        .mapInArrow(hash_windows, "sequence long, start long, high long, low long")
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in ("sequence", "start")),
        )
        .filter("n = 1 AND start >= 0")
    )
    return collect_ordered_lists(unique_windows, "sequence", "start", "start")


def _hash_windows(batch: pa.RecordBatch, scheme: PhraseScheme) -> pa.RecordBatch:
    """Hash unverified and witness windows. Witnesses get -1 for ``sequence`` and ``start``."""
    findings = _flatten_with_list_index(batch["findings"], _FINDING_FIELDS)
    witnesses = _flatten_with_list_index(batch["witnesses"], _SPAN_FIELDS)
    unverified = findings[findings[:, 3] == DOUBTFUL, :3]
    row_ids, run_starts, run_stops = np.vstack([unverified, witnesses]).T
    run_lengths = run_stops - run_starts
    row_ids = np.repeat(row_ids, run_lengths)
    starts = arrays.expand_ranges(run_starts, run_lengths)
    offsets, data = arrays.get_binary_buffers(batch["data"])
    hashes = scheme.window_hashes(data.tobytes(), offsets[row_ids] + starts)
    locations = np.stack([batch["sequence"].to_numpy()[row_ids], starts])
    locations[:, run_lengths[: len(unverified)].sum() :] = -1
    return pa.record_batch(
        [*locations, *hashes.T], ["sequence", "start", "high", "low"]
    )


def _find_repeated_spans(
    classified: DataFrame, unique_windows: DataFrame, scheme: PhraseScheme
) -> DataFrame:
    @F.arrow_udf(_struct_array_type(_SPAN_FIELDS))
    def build_spans(findings: pa.Array, starts: pa.Array) -> pa.Array:
        inputs = _lists_to_matrices(findings, _FINDING_FIELDS), _split_by_list_offsets(
            starts, starts.flatten().to_numpy()
        )
        return _matrices_to_lists(
            list(map(scheme.repeated_spans, *inputs)), _SPAN_FIELDS
        )

    with_digest = classified.withColumn("digest", F.sha2("data", 256)).drop("data")
    spans = build_spans("findings", F.coalesce("start", F.array())).alias("spans")
    return with_digest.join(unique_windows.hint("merge"), "sequence", "left").select(
        "digest", "count", spans
    )


def _remove_spans(text_column: str, spans_column: str) -> Column:
    @F.arrow_udf(
        f"struct<n_bytes: long, removed: {_struct_array_type(_SPAN_FIELDS)}, kept: binary>"
    )
    def remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = arrays.encode_utf8(texts)
        removed = _lists_to_matrices(spans, _SPAN_FIELDS)
        sizes = np.array([len(text) for text in kept])
        for row in (row for row, row_spans in enumerate(removed) if len(row_spans)):
            removed[row] = merge_spans(removed[row])
            kept[row] = b"".join(outside(kept[row], removed[row]))
        return arrays.make_struct_array(
            n_bytes=sizes,
            removed=_matrices_to_lists(removed, _SPAN_FIELDS),
            kept=pa.array(kept, pa.binary()),
        )

    return remove_byte_spans(text_column, spans_column)


def _remove_spans_from_text(text: str | None, spans: np.ndarray) -> str | None:
    if not len(spans):
        return text
    return "".join(
        fragment.decode(errors="ignore")
        for fragment in outside(text.encode(), merge_spans(spans))
    )


def _struct_array_type(fields: tuple[str, ...]) -> str:
    return f"array<struct<{', '.join(f'{name}: long' for name in fields)}>>"


def _matrices_to_lists(matrices: list[np.ndarray], fields: tuple[str, ...]) -> pa.Array:
    entries = arrays.make_struct_array(**dict(zip(fields, np.concatenate(matrices).T)))
    return arrays.make_list_array(
        arrays.sizes_to_offsets([len(matrix) for matrix in matrices]), entries
    )


def _lists_to_matrices(lists: pa.Array, fields: tuple[str, ...]) -> list[np.ndarray]:
    return _split_by_list_offsets(lists, _flatten_with_list_index(lists, fields)[:, 1:])


def _flatten_with_list_index(lists: pa.Array, fields: tuple[str, ...]) -> np.ndarray:
    """Flatten lists of structs to one matrix row per entry: its list index, then its fields."""
    entries = lists.flatten()
    list_indices = np.repeat(np.arange(len(lists)), np.diff(arrays.list_offsets(lists)))
    return np.column_stack(
        [list_indices, *(entries.field(name).to_numpy() for name in fields)]
    )


def _split_by_list_offsets(lists: pa.Array, values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start:stop]
        for start, stop in pairwise(arrays.list_offsets(lists).tolist())
    ]
