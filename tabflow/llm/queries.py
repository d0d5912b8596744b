"""Queries that run each corpus operator on a data directory's full tables with production parameters.

For operators that produce texts, ids or files, the query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import bpe
from tabflow.llm.decontamination import find_benchmark_overlap
from tabflow.llm.html_extraction import extract_main_text, fit_block_classifier
from tabflow.llm.line_dedup import deduplicate_lines
from tabflow.llm.simhash import near_duplicate_groups
from tabflow.llm.substring_dedup import remove_repeated_substrings
from tabflow.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tabflow.llm.token_store import write_token_store
from tabflow.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from tabflow.llm.top_k import quantize, top_inner_products
from tabflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tabflow.llm.warc import read_warc, write_warc
from tabflow.session import make_scratch_path

TOXICITY_THRESHOLD = 0.3


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")


def _size(array_column: str) -> Column:
    return F.size(array_column).cast("long")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, across all documents."""
    return deduplicate_lines(_read_texts(spark, data_dir), max_edits=1).select(
        "doc_id", "text", "n_lines", _size("removed_lines").alias("n_removed")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path())
    encoded = bpe.encode(_read_texts(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, holding out a quarter of the labels by a hash of the document id."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_held_out())
    return fit_toxicity(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and three nearest labelled examples."""
    return score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(F.slice("evidence.id", 1, 3).cast("array<string>"), ",").alias(
            "evidence_ids"
        ),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 400+ bytes, and hash the remainder.

    ``n_shared_words`` counts the words in passages of over 50 words that also appear in another
    document, including passages below the byte threshold for removal.
    """
    texts = _read_texts(spark, data_dir)
    return remove_repeated_substrings(texts, min_bytes=400, report_words=51).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("shared").alias("n_shared_words"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's minimum id (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram shared with a benchmark item."""
    benchmark = BENCHMARK.read(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_overlap(
        _read_texts(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = PAGES.read(spark, data_dir)
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbours by inner product, quantizing to steps of 1/64."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = EMBEDDINGS.read(spark, data_dir).select("vec_id", vector)
    neighbours = top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back their record metadata."""
    output_dir = make_scratch_path(spark, "warc")
    write_warc(PAGES.read(spark, data_dir), output_dir, min_revisit_bytes=100)
    return read_warc(spark, output_dir, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their token ids through the index."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path())
    output_dir = make_scratch_path(spark, "tokens")
    store = write_token_store(
        _read_texts(spark, data_dir), output_dir, vocabulary, end_id=1
    )
    return store.read_all().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
