"""Exact and near-duplicate line removal, keeping the first occurrence.

Implemented as a deletion-neighbourhood join using only DataFrame functions. A *variant* of a line
has one gap per allowed edit, and each gap deletes at most one character. Two lines are within the
maximum edit distance if and only if they share a variant. Variants encode their gap positions, so
all lines that share one are near-duplicates of each other. Each line is therefore verified only
against the earliest in its group, which avoids pairwise comparisons.

With ``max_edits=1``, candidates are pruned by deleting whole blocks before single characters: first
half of the line, then a short block of that half. A block whose context (the surrounding text) is
unique cannot contain the edit. Its variants would have no join match, so they are never generated.
This pruning causes no false negatives.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.frames import (
    attach,
    content_hash,
    document_key,
    settle,
    unique_column_name,
)
from tabflow.llm.hot_keys import salted_join

# Lengths are rounded down to a multiple of this so that near-duplicates share block boundaries.
_LENGTH_STEP = 8
_SHORT_BLOCK_CHARS = 16
_LINE_HASH_COLUMNS = ["hash_0", "hash_1"]
_TRIM_CHARS = " \t\r"


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line within edit distance ``max_edits`` of an earlier line in the input.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    They are ordered by document id, then line number. Blank lines are always kept, and lines shorter
    than ``min_near_chars`` only match exactly. A line of n characters has about
    ``(2n) ** max_edits`` variants, so values above 1 are best suited to corpora of short lines.

    Returns every row with its deduplicated text, ``n_lines`` (the original line count) and
    ``removed_lines`` (zero-based line numbers). Existing columns with those two names are
    overwritten and all others pass through. Null text stays null and has no lines, null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and get the same result. Texts are never truncated, and empty input yields
    empty output.
    """
    removed_column = unique_column_name(documents, "removed")
    marked = _mark_duplicate_lines(
        documents, removed_column, max_edits, min_near_chars, id_column, text_column
    )
    return marked.withColumns(
        {
            text_column: _remove_lines(text_column, removed_column),
            "n_lines": F.coalesce(F.array_size(F.split(text_column, "\n")), F.lit(0)),
            "removed_lines": F.coalesce(removed_column, F.array().cast("array<int>")),
        }
    ).drop(removed_column)


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but add no columns and drop documents left blank.

    Documents that were already null or blank have no lines removed, so they are kept.
    """
    removed_column = unique_column_name(documents, "removed")
    marked = _mark_duplicate_lines(
        documents, removed_column, max_edits, min_near_chars, id_column, text_column
    )
    non_blank_lines = F.filter(
        F.split(text_column, "\n"), lambda line: _trim_line(line) != ""
    )
    filtered = marked.filter(
        F.col(removed_column).isNull()
        | (F.size(removed_column) < F.size(non_blank_lines))
    )
    return filtered.withColumn(
        text_column, _remove_lines(text_column, removed_column)
    ).drop(removed_column)


def _mark_duplicate_lines(
    documents: DataFrame,
    output_column: str,
    max_edits: int,
    min_near_chars: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add ``output_column`` with the sorted line numbers to remove, or null if there are none."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    key = document_key(id_column, text_column)
    texts = documents.select(key.alias("document"), F.col(text_column).alias("text"))
    lines = _explode_lines(texts)

    blocking_keys = (
        _split_halves(F.col("line"), _context_hash)
        if max_edits == 1
        else F.array(F.lit(0))
    )
    distinct_lines = settle(
        lines.groupBy(
            *content_hash("line"),
            F.when(F.length("line") >= min_near_chars, blocking_keys).alias("outlines"),
        ).agg(F.min("place").alias("first"), F.count("*").alias("count"))
    )
    duplicate_hashes = distinct_lines.filter("count > 1").select(
        *_LINE_HASH_COLUMNS, "first", "count"
    )
    duplicate_positions = (
        salted_join(
            lines.select("place", *content_hash("line")),
            duplicate_hashes,
            _LINE_HASH_COLUMNS,
        )
        .filter("place != first")
        .select("place")
    )
    if max_edits:
        duplicate_positions = duplicate_positions.union(
            _find_near_duplicate_lines(texts, distinct_lines, max_edits)
        )
    line_numbers = duplicate_positions.groupBy("place.document").agg(
        F.sort_array(F.collect_set("place.number"))
    )
    return attach(documents, key, settle(line_numbers), output_column)


def _trim_line(line: Column) -> Column:
    """Trim a line. ``btrim`` scans the whole string, so it is only applied to padded lines."""
    padding_checks = (
        check(char)
        for check in (line.startswith, line.endswith)
        for char in _TRIM_CHARS
    )
    return F.when(
        reduce(or_, padding_checks), F.btrim(line, F.lit(_TRIM_CHARS))
    ).otherwise(line)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (``place``) and trimmed ``line``."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    position = F.struct("document", "number").alias("place")
    return lines.select(position, _trim_line(F.col("line")).alias("line")).filter(
        "line != ''"
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first position of each distinct line that has an earlier near-duplicate."""
    contexts = distinct_lines.select("first", F.explode("outlines").alias("context"))
    shared_contexts = _find_shared_contexts(contexts)
    candidates = _fetch_lines(
        texts, salted_join(contexts, shared_contexts, ["context"]).select("first.*")
    )
    if max_edits == 1:
        halves = candidates.select(
            "place", F.inline(_split_halves(F.col("line"), _block_with_context))
        )
        short_blocks = _blocks(F.col("context"), F.col("rest"), _short_block_count)
        blocks = settle(
            salted_join(halves, shared_contexts, ["context"]).select(
                "place", F.inline(short_blocks)
            )
        )
        segments = salted_join(blocks, _find_shared_contexts(blocks), ["context"])
    else:
        segments = candidates.select(
            "place", F.lit(0).alias("context"), F.col("line").alias("rest")
        )

    variants = _explode_variants(settle(segments), max_edits)
    first_occurrence = F.min(F.struct("place", "context", "rest")).alias("first")
    shared_variants = settle(
        variants.groupBy("variant")
        .agg(first_occurrence, F.count("*").alias("count"))
        .filter("count > 1")
    )
    distance = F.levenshtein("rest", "first.rest", max_edits)
    return (
        salted_join(variants, shared_variants, ["variant"])
        .filter("first.place < place AND first.context = context")
        .filter(distance.between(0, max_edits))
        .select("place")
    )


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the lines at ``positions`` in the source texts, as only hashes were shuffled so far."""
    line_numbers = positions.groupBy("document").agg(
        F.collect_set("number").alias("numbers")
    )
    joined = texts.join(line_numbers.hint("merge"), "document")
    split_texts = joined.select(
        "document", "numbers", F.split("text", "\n").alias("lines")
    )
    return split_texts.select(
        "document", "lines", F.explode("numbers").alias("number")
    ).select(
        F.struct("document", "number").alias("place"),
        _trim_line(F.get("lines", "number")).alias("line"),
    )


def _find_shared_contexts(df: DataFrame) -> DataFrame:
    return settle(df.groupBy("context").count().filter("count > 1"))


def _context_hash(
    context: Column, text: Column, before: Column, after: Column
) -> Column:
    """Hash the prefix and suffix around a block together with its parent context.

    The prefix is measured from the start of the text and the suffix from the end, so an insertion
    in the block changes neither.
    """
    return F.xxhash64(context, F.left(text, before), F.right(text, after))


def _block_with_context(
    context: Column, text: Column, before: Column, after: Column
) -> Column:
    """Return a struct of a block's context hash (``context``) and its text (``rest``)."""
    return F.struct(
        _context_hash(context, text, before, after).alias("context"),
        F.substring(text, before + 1, F.length(text) - before - after).alias("rest"),
    )


def _layout_lengths(text: Column) -> list[Column]:
    """Return the rounded-down lengths of a text and of a near-duplicate one character shorter."""
    lengths = (F.length(text), F.greatest(F.length(text) - 1, F.lit(0)))
    return [length - length % _LENGTH_STEP for length in lengths]


def _split_halves(
    line: Column, block_fn: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Apply ``block_fn`` to both halves of a line at each of its layout lengths.

    This runs on every line of the corpus, so it avoids Spark's higher-order functions, which do not
    support codegen.
    """
    zero = F.lit(0)

    def build_halves(length: Column) -> list[Column]:
        half = F.shiftright(length, 1)
        return [block_fn(zero, line, zero, half), block_fn(zero, line, half, zero)]

    rounded_length, shorter_length = _layout_lengths(line)
    all_halves = F.array(*build_halves(rounded_length), *build_halves(shorter_length))
    return F.when(
        rounded_length == shorter_length, F.array(*build_halves(rounded_length))
    ).otherwise(all_halves)


def _short_block_count(length: Column) -> Column:
    """Return the block count. Width grows as sqrt(length) to avoid quadratic cost on long lines."""
    width = F.greatest(F.lit(_SHORT_BLOCK_CHARS), F.sqrt(length))
    return F.greatest(F.ceil(length / width), F.lit(1))


def _blocks(
    context: Column, text: Column, block_count_fn: Callable[[Column], Column]
) -> Column:
    """Split a text into :func:`_block_with_context` structs at each of its layout lengths."""

    def build_blocks(length: Column) -> Column:
        n_blocks = block_count_fn(length)

        def build_block(index: Column) -> Column:
            before = F.floor(length * index / n_blocks).cast("int")
            after = (length - F.floor(length * (index + 1) / n_blocks)).cast("int")
            return _block_with_context(context, text, before, after)

        return F.transform(F.sequence(F.lit(0), n_blocks - 1), build_block)

    lengths = F.array(*_layout_lengths(text)).cast("array<long>")
    return F.flatten(F.transform(F.array_distinct(lengths), build_blocks))


def _explode_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Explode each segment into one row per hashed deletion ``variant`` of its ``rest`` column."""
    variants = segments.withColumns(
        {"variant": F.col("context"), "tail": F.col("rest")}
    )
    for _ in range(max_edits):
        gaps = variants.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), 2 * F.length("tail")))
        )
        prefix_length = F.shiftright("gap", 1)
        n_deleted = F.col("gap") % 2
        variants = gaps.withColumns(
            {
                "variant": F.xxhash64("variant", F.left("tail", prefix_length)),
                "tail": F.substr("tail", prefix_length + n_deleted + 1),
            }
        )
    return variants.select(
        "place", "context", "rest", F.xxhash64("variant", "tail").alias("variant")
    )


def _remove_lines(text: str, removed_column: str) -> Column:
    """Remove lines from a text in a single pass, given sorted line numbers in ``removed_column``."""

    def build_mask_segment(line_number: Column, index: Column) -> Column:
        n_retained = (
            line_number - F.coalesce(F.get(removed_column, index - 1), F.lit(-1)) - 1
        )
        return F.array_append(F.array_repeat(F.lit(False), n_retained), True)

    removal_mask = F.flatten(F.transform(removed_column, build_mask_segment))
    lines = F.zip_with(
        F.split(text, "\n"),
        removal_mask,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.when(F.col(removed_column).isNull(), F.col(text)).otherwise(
        F.array_join(lines, "\n")
    )
