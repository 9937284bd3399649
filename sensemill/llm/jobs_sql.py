"""DuckDB reference queries for testing the corpus jobs that can be expressed in plain SQL."""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS components
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, asked.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asking.components, asked.components)]), 0) AS score
    FROM vectors AS asking JOIN vectors AS asked ON asking.vec_id <> asked.vec_id WHERE asking.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scores QUALIFY rank <= 5
"""
