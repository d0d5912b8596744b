"""Extract, filter, deduplicate, tokenize, search and archive text corpora on Spark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.commands import CommandLine
from tabflow.llm import bpe, toxicity
from tabflow.llm.decontamination import find_benchmark_overlap, leaked_items
from tabflow.llm.html_extraction import extract_main_text, fit_block_classifier
from tabflow.llm.line_dedup import drop_repeated_lines
from tabflow.llm.simhash import drop_near_duplicates
from tabflow.llm.substring_dedup import drop_repeated_substrings
from tabflow.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    with_text_length,
)
from tabflow.llm.token_store import write_token_store
from tabflow.llm.tokenizer import Vocabulary
from tabflow.llm.top_k import quantize, top_inner_products
from tabflow.llm.warc import write_warc
from tabflow.sources.releases import Release, publish, publish_table

_OPTIONS = {
    "documents": {
        "help": "Parquet table of doc_id and text, and optionally lang and source"
    },
    "pages": {"help": "Parquet table of page_id, url and html"},
    "labels": {"help": "Parquet table of doc_id and toxic, for some of the documents"},
    "benchmark": {"help": "Parquet table of item_id and text"},
    "queries": {"help": "Parquet table of vec_id and embedding to search for"},
    "candidates": {"help": "Parquet table of vec_id and embedding to search in"},
    "tokenizer": {"help": "JSON file of the tokenizers library"},
    "output": {"help": "folder to publish to"},
    "date": {"help": "capture time of the pages, such as 2024-03-11T00:00:00Z"},
    "max_file_bytes": {
        "help": "compressed size at which a new file starts",
        "type": int,
    },
    "threshold": {"help": "probability from which a text is toxic", "type": float},
    "max_edits": {
        "help": "characters by which a repeated line may differ",
        "type": int,
    },
    "min_bytes": {
        "help": "length from which a repeated string is removed",
        "type": int,
    },
    "max_distance": {
        "help": "bits by which near duplicates' fingerprints may differ",
        "type": int,
    },
    "window": {"help": "consecutive words that count as quoting an item", "type": int},
    "end_id": {"help": "token id that ends each document", "type": int},
    "k": {"help": "results per query", "type": int},
    "scale": {
        "help": "components are compared in steps of one over this",
        "type": float,
    },
}

_CLI = CommandLine("tabflow.llm", __doc__, _OPTIONS)
_command, main = _CLI.command, _CLI.main


def _load_documents(spark: SparkSession, path: str) -> DataFrame:
    return DOCUMENTS.load(spark, path, optional=("lang", "source", "n_chars"))


def _write_kept_and_removed(
    release: Release,
    input_df: DataFrame,
    annotated_df: DataFrame,
    should_remove: Column,
) -> DataFrame:
    """Write retained rows to ``documents`` and annotated rejects to ``removed``; return the latter."""
    routed_df = annotated_df.withColumn(
        "table", F.when(should_remove, "removed").otherwise("documents")
    )
    return release.write_split(
        routed_df, {"documents": input_df.columns, "removed": annotated_df.columns}
    )[1]


@_command
def archive_pages(
    spark: SparkSession, pages: str, date: str, output: str, max_file_bytes: int = 10**9
) -> None:
    """Write pages as WARC files, deduplicating payloads."""
    write_warc(PAGES.load(spark, pages), output, date, max_file_bytes=max_file_bytes)


@_command
def extract_text(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of each page into a documents table."""
    pages_df = PAGES.load(spark, pages)
    texts_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    documents = texts_df.selectExpr("page_id AS doc_id", "text", "url AS source")
    publish_table(with_text_length(documents), output, "documents")


@_command
def filter_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = 0.3,
) -> None:
    """Filter out toxic documents, saving each with its score and nearest labelled examples."""
    documents_df = _load_documents(spark, documents)
    scored_df = toxicity.score_toxicity(
        documents_df, toxicity.fit_toxicity(documents_df, LABELS.load(spark, labels))
    )
    with publish(spark, output) as release:
        is_toxic = toxicity.is_toxic(F.col("score"), F.col("evidence"), threshold)
        _write_kept_and_removed(release, documents_df, scored_df, is_toxic)


@_command
def dedup_lines(
    spark: SparkSession, documents: str, output: str, max_edits: int = 1
) -> None:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    deduped_df = drop_repeated_lines(_load_documents(spark, documents), max_edits)
    publish_table(with_text_length(deduped_df), output, "documents")


@_command
def dedup_passages(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 400
) -> None:
    """Remove all occurrences of long duplicated substrings."""
    deduped_df = drop_repeated_substrings(_load_documents(spark, documents), min_bytes)
    publish_table(with_text_length(deduped_df), output, "documents")


@_command
def dedup_documents(
    spark: SparkSession, documents: str, output: str, max_distance: int = 4
) -> None:
    """Keep one document from each cluster of near duplicates."""
    deduped_df = drop_near_duplicates(
        _load_documents(spark, documents), max_distance=max_distance
    )
    publish_table(deduped_df, output, "documents")


@_command
def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str, window: int = 10
) -> None:
    """Move documents that overlap a benchmark to a separate table and report the leaked items."""
    documents_df = _load_documents(spark, documents)
    overlap_df = find_benchmark_overlap(
        documents_df, BENCHMARK.load(spark, benchmark), window
    )
    with publish(spark, output) as release:
        removed_df = _write_kept_and_removed(
            release, documents_df, overlap_df, F.col("n_hit") > 0
        )
        release.write("leaked_items", leaked_items(removed_df))


@_command
def encode(spark: SparkSession, documents: str, tokenizer: str, output: str) -> None:
    """Replace each text with its token ids and write the result as a Parquet table."""
    encoded_df = bpe.encode(
        _load_documents(spark, documents), Vocabulary.load(tokenizer)
    )
    publish_table(encoded_df, output, "token_ids")


@_command
def store_tokens(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write token ids as binary shards for training, indexed by document id."""
    write_token_store(
        _load_documents(spark, documents), output, Vocabulary.load(tokenizer), end_id
    )


@_command
def search(
    spark: SparkSession,
    queries: str,
    candidates: str,
    output: str,
    k: int = 20,
    scale: float = 64,
) -> None:
    """Find the top k candidates for each query by inner product, excluding the query's own id."""
    vector = quantize(F.col("embedding"), scale).alias("vector")
    embedding_dfs = (EMBEDDINGS.load(spark, path) for path in (queries, candidates))
    queries_df, candidates_df = (df.select("vec_id", vector) for df in embedding_dfs)
    publish_table(
        top_inner_products(queries_df, candidates_df, k), output, "neighbours"
    )
