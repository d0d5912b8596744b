"""Corpus table definitions and their schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")


def with_text_length(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has changed. A null text gives a null length."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))
