"""DuckDB reference queries for cross-checking the hard negative and top-scoring embedding jobs."""

_IS_FINITE = """
    embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"""

HARD_NEGATIVES_SQL = f"""
WITH usable AS (
    SELECT vec_id, if(vec_id % 7 = 0, (label + 1) % 10, label) AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS grid
    FROM embeddings
    WHERE label IS NOT NULL AND {_IS_FINITE}
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
           list_inner_product(a.grid, c.grid)::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5"""

TOP_SCORING_EMBEDDINGS_SQL = f"""
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS grid
    FROM embeddings
    WHERE {_IS_FINITE}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.grid, c.grid)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10"""
