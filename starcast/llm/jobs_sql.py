"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER () - sum(source_size) OVER later))
           / sum(weight) OVER later AS words_per_weight
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

_FINITE_VECTORS = """
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

_TOP_FIVE_TEMPLATE = """
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id ORDER BY {score} DESC, other.vec_id)::INTEGER AS rank,
       other.vec_id, {score} AS score
FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0 QUALIFY rank <= 5"""

NEAREST_NEIGHBOURS = f"""
WITH vectors AS ({_FINITE_VECTORS} AND len(list_filter(embedding, lambda x: x != 0)) > 0)
{_TOP_FIVE_TEMPLATE.format(score="list_cosine_similarity(query.vector, other.vector)")}"""

TOP_INNER_PRODUCTS = f"""
WITH vectors AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM ({_FINITE_VECTORS}))
{_TOP_FIVE_TEMPLATE.format(score="list_dot_product(query.vector, other.vector)::BIGINT")}"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding::DOUBLE[], lambda x: floor(256 * x)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id != other.vec_id WHERE anchor.vec_id % 100 = 0),
positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id)
           ::INTEGER AS rank,
       negative.vec_id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positives AS positive JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.is_alike AND 100 * negative.score BETWEEN 80 * positive.score AND 100 * positive.score
QUALIFY rank <= 5"""
