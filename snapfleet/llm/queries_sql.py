"""DuckDB equivalents of the queries in `queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS "rank", vec_id, score
FROM scores QUALIFY "rank" <= 5
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       NULL::VARCHAR AS error
FROM originals
"""

SPELLING_VARIANTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT translate(found, '{ascii_uppercase}', '{ascii_lowercase}') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS found FROM documents)
    WHERE length(found) >= 6 GROUP BY 1 HAVING n >= 5
), deletions AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), pairs AS (
    SELECT own.word, theirs.word AS other FROM deletions AS own JOIN deletions AS theirs USING (place, rest)
    WHERE own.word <> theirs.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
), near AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM pairs JOIN words ON words.word = other GROUP BY 1
), variants AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 5 * n THEN best END AS form, CASE WHEN best_n >= 5 * n THEN best_n END AS form_n
    FROM words LEFT JOIN near USING (word)
), rooted AS (
    SELECT word, word AS root FROM variants WHERE form IS NULL
    UNION ALL SELECT variants.word, root FROM variants JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM variants JOIN rooted USING (word)
"""
