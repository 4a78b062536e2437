"""Brute-force DuckDB reference queries for the jobs expressible in SQL. Tests compare job output against them."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

TEXTS_WITHOUT_CROSS_SITE_LINES = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)
), boilerplate AS (
    SELECT content, min(first_id) AS first_id
    FROM (SELECT content, source, min(doc_id) AS first_id FROM lines WHERE content <> '' GROUP BY content, source)
    GROUP BY content HAVING count(*) >= 5
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(boilerplate.content) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (boilerplate.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content AND doc_id <> first_id
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
