"""Toxicity scoring with exact k-nearest-neighbour search over TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would match on topic
rather than toxicity. Features are therefore limited to terms that are significantly more common in
toxic examples, with document frequencies computed over the whole corpus. A text's remaining words
are treated as one pseudo-term unique to that text, so a single matching term carries less weight
than several. Neighbour votes are distance-weighted and converted to a probability by Platt scaling
fitted on leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm import arrays
from tabflow.llm.block_max import BlockMaxIndex, SparseRows
from tabflow.llm.calibration import fit_logistic_regression, sigmoid
from tabflow.llm.frames import limit_arrow_batch_size, settle, with_struct_fields

# Model size limits, which bound the data collected to the driver and sent to executors.
MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_NUM_MINHASHES = 3
_MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier holding the indexed examples and Platt scaling coefficients."""

    terms: pa.Array
    idf: np.ndarray
    example_ids: pa.Array
    labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    calibration: np.ndarray

    def vote(self, example_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted toxic fraction, smoothed so distant neighbours have little effect."""
        weights = similarities / (1 - similarities + _MIN_DISTANCE)
        return (
            weights
            @ self.labels[example_indices]
            / (weights.sum() + self.neighbours / 3)
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``score`` and ``evidence`` for each text."""
        vectors = tf_idf(*count_terms(texts, self.terms), self.idf).each(len(texts))
        nearest = [self.index.nearest(*vector, self.neighbours) for vector in vectors]
        votes = np.array([self.vote(*matches) for matches in nearest])
        example_indices, similarities = map(np.concatenate, zip(*nearest))
        evidence = arrays.make_struct_array(
            id=self.example_ids.take(example_indices),
            similarity=similarities,
            toxic=self.labels[example_indices],
        )
        return arrays.make_struct_array(
            score=sigmoid(self.calibration[0] + self.calibration[1] * votes),
            evidence=arrays.make_list_array(
                arrays.sizes_to_offsets([len(indices) for indices, _ in nearest]),
                evidence,
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    false_discovery_rate: float = 0.25,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` must have the id column and ``toxic``. Null ids and labels other than 0 or 1 are
    ignored, and an id with conflicting labels is treated as toxic. If several texts share an id,
    the lexicographically greatest is used. Exact and near-duplicate examples are deduplicated so
    that one frequently repeated text does not make all its words look toxic. With no examples,
    every text scores 0.5 and has no evidence.
    """
    limit_arrow_batch_size(documents)
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    examples_df = _sample_examples(
        texts_df, labels.select(F.col(id_column).alias("id"), "toxic"), max_examples
    )
    terms = _select_significant_terms(examples_df, max_terms, false_discovery_rate)
    idf = _inverse_document_frequencies(texts_df, terms)

    @F.arrow_udf("struct<n_words: long, terms: array<struct<term: long, count: long>>>")
    def count_terms_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _term_counts_to_arrow(batch[chunk], terms)
                for chunk in arrays.slice_texts(batch)
            ]
        )

    counts_df = with_struct_fields(
        examples_df, count_terms_udf("text"), ["n_words", "terms"]
    ).drop("text")
    columns = counts_df.toArrow().sort_by("id").columns
    ids, toxic, n_words, term_lists = (column.combine_chunks() for column in columns)
    entries = [field.to_numpy() for field in term_lists.flatten().flatten()]
    counts = SparseRows(term_lists.value_parent_indices().to_numpy(), *entries)
    vectors = tf_idf(counts, n_words.to_numpy(), idf)
    index = BlockMaxIndex(vectors)
    initial_calibration = np.zeros(2)
    model = ToxicityModel(
        terms, idf, ids, toxic.to_numpy(), index, n_neighbours, initial_calibration
    )
    return replace(model, calibration=_calibrate(model, vectors))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``evidence`` columns.

    ``evidence`` lists the nearest examples as ``(id, similarity, toxic)``, breaking ties by smaller
    id. Texts with none of the model's terms, including null and empty texts, have no evidence and
    get the score for a zero vote. Scores depend only on the text, so null ids and duplicate rows
    need no special handling. Existing columns with these names are replaced. No shuffle is needed.
    """
    return with_struct_fields(
        documents, _score_texts(text_column, model), ["score", "evidence"]
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold`` or have no evidence. Columns are unchanged."""
    prediction = _score_texts(text_column, model)
    return documents.filter(
        ~is_toxic(prediction["score"], prediction["evidence"], threshold)
    )


def is_toxic(score: Column, evidence: Column, threshold: float) -> Column:
    """Return whether the score is at least ``threshold`` and the evidence is non-empty."""
    return (score >= threshold) & (F.size(evidence) > 0)


def _score_texts(text_column: str, model: ToxicityModel) -> Column:
    id_type = "long" if pa.types.is_integer(model.example_ids.type) else "string"
    evidence_type = f"array<struct<id: {id_type}, similarity: double, toxic: int>>"

    @F.arrow_udf(f"struct<score: double, evidence: {evidence_type}>")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.score(texts[chunk]) for chunk in arrays.slice_texts(texts)]
        )

    return score_udf(text_column)


def _tokenize(texts: pa.Array) -> arrays.EncodedWords:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return arrays.split_words(normalized, arrays.LOWER_ALPHANUMERIC)


def _to_sparse_counts(rows: np.ndarray, terms: np.ndarray) -> SparseRows:
    pairs, counts = np.unique(rows << 32 | terms, return_counts=True)
    return SparseRows(pairs >> 32, pairs & (2**32 - 1), counts)


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's term frequencies and word count. Words are runs of letters and digits."""
    words = _tokenize(texts)
    codes = words.coded_by(terms)
    return _to_sparse_counts(words.owners()[codes >= 0], codes[codes >= 0]), np.diff(
        words.offsets
    )


def tf_idf(counts: SparseRows, n_words: np.ndarray, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized ``(1 + log count) * idf`` vectors.

    The norm includes a pseudo-term representing each text's remaining words.
    """
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    squared_norms = np.bincount(counts.rows, np.square(weights), len(n_words))
    norms = np.sqrt(squared_norms + np.square(1 + np.log1p(n_words)))
    return counts._replace(values=weights / norms[counts.rows])


def _term_counts_to_arrow(texts: pa.Array, terms: pa.Array) -> pa.Array:
    counts, n_words = count_terms(texts, terms)
    entries = arrays.make_struct_array(term=counts.terms, count=counts.values)
    offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
    return arrays.make_struct_array(
        n_words=n_words, terms=arrays.make_list_array(offsets, entries)
    )


def _minhash_signature(text: bytes) -> list[int]:
    """Compute a MinHash signature over word trigrams for near-duplicate detection."""
    words = text.split()
    shingles = (
        map(b" ".join, zip(words, words[1:], words[2:])) if len(words) > 2 else [text]
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64)
    return [
        int(arrays.mix64(hashes, seed).min()) >> 1 for seed in range(_NUM_MINHASHES)
    ]


def _sample_examples(
    texts_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``(id, toxic, text)`` examples and remove near-duplicates within each class.

    An example is kept only if it has the smallest id in every one of its MinHash buckets.
    """

    @F.arrow_udf("array<long>")
    def minhash_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_minhash_signature, arrays.encode_utf8(batch)), pa.list_(pa.int64())
        )

    valid_labels_df = labels.filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull())
    # Downsample by hash first so the final limit, which runs in a single task, stays small.
    stride = (
        valid_labels_df.agg(F.approx_count_distinct("id")).first()[0]
        // (4 * max_examples)
        + 1
    )
    sampled_labels_df = (
        valid_labels_df.filter(F.pmod(F.xxhash64("id"), F.lit(stride)) == 0)
        .groupBy("id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "id")
    sample_df = settle(
        labelled_df.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    )
    deduplicated_ids_df = (
        sample_df.select("id", "toxic", F.posexplode(minhash_udf("text")))
        .groupBy("toxic", "pos", "col")
        .agg(F.min("id").alias("id"))
        .groupBy("id")
        .count()
        .filter(F.col("count") == _NUM_MINHASHES)
    )
    return sample_df.join(F.broadcast(settle(deduplicated_ids_df)), "id", "left_semi")


def _select_significant_terms(
    examples_df: DataFrame, max_terms: int, false_discovery_rate: float
) -> pa.Array:
    """Select terms overrepresented in toxic examples using the Benjamini-Hochberg procedure.

    The p-values are upper bounds, so the actual false discovery rate is well below the target.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            words = _tokenize(chunk["text"])
            postings = _to_sparse_counts(words.owners(), words.codes)
            toxic_counts = np.bincount(
                postings.terms, chunk["toxic"].to_numpy()[postings.rows]
            )
            terms = words.vocabulary.cast(pa.string())
            doc_freqs = np.bincount(postings.terms)
            yield pa.record_batch(
                {"term": terms, "texts": doc_freqs, "toxic": toxic_counts.astype(int)}
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("texts", "toxic")]
    counts_df = examples_df.mapInArrow(
        count_partition, "term string, texts long, toxic long"
    )
    candidate_terms_df = settle(
        counts_df.groupBy("term").agg(*sum_exprs).filter("texts >= 3")
    )
    n_tests, n_postings, n_toxic_postings = candidate_terms_df.agg(
        F.count("*"), *sum_exprs
    ).first()
    if not n_tests or n_toxic_postings in (0, n_postings):
        return pa.array([], pa.large_string())

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("texts") * expected_rate))
        ).otherwise(0)

    # By the Chernoff bound, the one-sided p-value is at most exp(-log_likelihood_ratio).
    base_rate = n_toxic_postings / n_postings
    toxic_count = F.col("toxic")
    log_likelihood_ratio = log_likelihood_term(
        toxic_count, base_rate
    ) + log_likelihood_term(F.col("texts") - toxic_count, 1 - base_rate)
    ranked_terms = (
        candidate_terms_df.filter(toxic_count > base_rate * F.col("texts"))
        .select("term", log_likelihood_ratio.alias("surprise"))
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
        .toArrow()
    )
    critical_values = (
        false_discovery_rate * np.arange(1, len(ranked_terms) + 1) / n_tests
    )
    significant = np.flatnonzero(
        np.exp(-ranked_terms["surprise"].to_numpy()) <= critical_values
    )
    return (
        ranked_terms["term"][: significant.max(initial=-1) + 1]
        .combine_chunks()
        .cast(pa.large_string())
    )


def _inverse_document_frequencies(texts_df: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. An extra last counter tracks the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for chunk in arrays.chunk_text_batches(batches):
            counts, _ = count_terms(chunk["text"], terms)
            doc_freqs += np.bincount(counts.terms, minlength=len(doc_freqs))
            doc_freqs[-1] += len(chunk)
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "texts"]
        )

    counts_df = texts_df.select("text").mapInArrow(
        count_partition, "term long, texts long"
    )
    doc_freqs = np.zeros(len(terms) + 1)
    for term, doc_freq in counts_df.groupBy("term").sum("texts").collect():
        doc_freqs[term] = doc_freq
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> np.ndarray:
    """Fit Platt scaling coefficients on the examples' leave-one-out votes."""
    votes = np.zeros(len(model.labels))
    for held_out, vector in enumerate(vectors.each(len(votes))):
        example_indices, similarities = model.index.nearest(
            *vector, model.neighbours + 1
        )
        others = np.flatnonzero(example_indices != held_out)[: model.neighbours]
        votes[held_out] = model.vote(example_indices[others], similarities[others])
    n_toxic = model.labels.sum()
    n_clean = (1 - model.labels).sum()
    targets = np.where(model.labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    return fit_logistic_regression(
        np.column_stack([np.ones_like(votes), votes]), targets, np.zeros(2), 1e-3
    )
