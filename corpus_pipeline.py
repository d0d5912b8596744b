"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the labels and the benchmark. All stages but the last return the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import bpe
from tabflow.llm.decontamination import drop_contaminated
from tabflow.llm.line_dedup import drop_repeated_lines
from tabflow.llm.queries import TOXICITY_THRESHOLD, toxicity_model
from tabflow.llm.simhash import drop_near_duplicates
from tabflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS, with_text_length
from tabflow.llm.tokenizer import Vocabulary, resolve_tokenizer_path
from tabflow.llm.toxicity import drop_toxic
from tabflow.session import build_session, make_scratch_path
from tabflow.sources.releases import find_latest_release, publish
from tabflow.sources.storage import StoragePath


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``. Empty texts are kept."""
    return drop_toxic(
        DOCUMENTS.conform(docs), toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents that lose every line.

    ``n_chars`` is recomputed from the remaining text; null texts are kept, with a null length.
    """
    return with_text_length(drop_repeated_lines(DOCUMENTS.conform(docs), max_edits=1))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        DOCUMENTS.conform(docs), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain the whole item."""
    return drop_contaminated(
        DOCUMENTS.conform(docs), BENCHMARK.read(spark, sf_dir), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text.

    All rows are preserved; null and empty texts produce no token ids.
    """
    vocabulary = Vocabulary.load(resolve_tokenizer_path())
    decoded_df = bpe.decode(bpe.encode(DOCUMENTS.conform(docs), vocabulary), vocabulary)
    return decoded_df.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "decoded_sha256": F.sha2("text", 256)}
    ).drop("text")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on ``documents`` and publish each stage's output as a Parquet table.

    Each stage writes its ``documents`` and row count to ``<output_dir>/<stage>``. ``output_dir``
    defaults to a new path in the session's shared scratch directory. If the inputs are unchanged,
    an interrupted run resumes from the first incomplete stage.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    inputs = [
        StoragePath(spark, table.path(sf_dir))
        for table in (DOCUMENTS, LABELS, BENCHMARK)
    ]
    input_fingerprints = [path.fingerprint() for path in inputs if path.exists()]
    for name, stage in STAGES:
        release = find_latest_release(spark, f"{output_dir}/{name}")
        if release is None or release.facts.get("made_from") != input_fingerprints:
            with publish(spark, f"{output_dir}/{name}") as release:
                output_df = release.write("documents", stage(spark, docs, sf_dir))
                release.facts.update(
                    made_from=input_fingerprints, rows=output_df.count()
                )
        docs = release.read("documents")
        input_fingerprints = [
            StoragePath(spark, release.path("documents")).fingerprint()
        ]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder to publish to")
    options = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), options.data, options.output)
