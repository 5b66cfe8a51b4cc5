"""Brute-force DuckDB reference implementations of the predefined queries expressible in SQL."""

# Expects `ids (id)` and `links (a, b)`, with each link in both directions.
_COMPONENTS_CTE = """
reached (id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT links.b, reached.other FROM reached JOIN links ON links.a = reached.id
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id
)"""

JACCARD_CLUSTERS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
ids AS MATERIALIZED (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN ids x ON x.id = a JOIN ids y ON y.id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
),{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM ids JOIN classes USING (id)
"""

VECTOR_CLUSTERS_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id <> y.vec_id AND CASE WHEN len(x.vector) = len(y.vector)
        THEN list_cosine_similarity(x.vector, y.vector) >= 0.98 END
),{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
),
judged AS (SELECT *, payload_bytes >= 100 AND page_id > first_id AS is_revisit FROM measured)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""
