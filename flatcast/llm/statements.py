"""DuckDB SQL reference implementations of selected corpus queries, over the same tables.

These use brute-force all-pairs comparisons, so they are intended for validating results on small tables.
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    WHERE vec_id NOT IN (SELECT vec_id FROM links WHERE partner < vec_id)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = lowest.vec_id) AS n_links,
       component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id) lowest
"""

# Every five hex digits of the digest encode to four Base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda n: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) & 31),
           1
       )), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(three_words) OVER (PARTITION BY doc_id, three_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + range) AS n_covered FROM repeated, range(3) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
