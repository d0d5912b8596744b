"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
    SELECT kind, id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           array_to_string(words[start : start + 9], ' ') AS content
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start)
    WHERE kind = 'item' AND len(words) > 0),
document_windows AS (
    SELECT text_number, start, size,
           array_to_string(words[start : start + size - 1], ' ') AS content
    FROM split, (SELECT DISTINCT size FROM item_windows),
         unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE kind = 'document'),
hits AS (
    SELECT text_number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM document_windows JOIN item_windows USING (size, content),
         unnest(range(start, start + size)) AS covered(word)
    GROUP BY text_number)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (text_number)
WHERE kind = 'document'
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

WARC_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER same > 1 AS revisits,
           first_value(page_id) OVER same AS original
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM ranked
"""
