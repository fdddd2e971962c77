"""DuckDB reference queries for the search jobs, using brute-force scoring of all pairs."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.catalog_sql import PRICE_BUCKETS, PRODUCT_FEATURES
from shelfrank.plans.indexing_sql import REFRESHED_INDEX, TEXT_INDEX

_SIMILARITY_ORDER = "semantic_score DESC, parent_asin"

_ALL_SCORES = f"""(
    SELECT request_id, parent_asin, {sql.cosine("q.v", "p.v")} AS semantic_score
    FROM {sql.REQUEST_VECTORS} q, {sql.PRODUCT_VECTORS} p
)"""


def _build_text_search_query(index_query: str) -> str:
    return f"""
    SELECT request_id, {sql.rank("request_id", _SIMILARITY_ORDER)} AS rank, * EXCLUDE (request_id)
    FROM (
        SELECT request_id, parent_asin, title,
            {sql.cosine("q.embedding", "p.embedding")} AS semantic_score
        FROM {sql.hashed_vectors("search_requests", "query")} q, ({index_query}) p
    )
    QUALIFY rank <= 100"""


TEXT_MATCHES = _build_text_search_query(TEXT_INDEX)

REFRESHED_TEXT_MATCHES = _build_text_search_query(REFRESHED_INDEX)

NEAREST_PRODUCTS = f"""
SELECT request_id, rank, parent_asin, title, semantic_score
FROM (
    SELECT *, {sql.rank("request_id", _SIMILARITY_ORDER)} AS rank FROM {_ALL_SCORES}
    QUALIFY rank <= 100
) LEFT JOIN products USING (parent_asin)"""

SIMILAR_PRODUCTS = f"""
SELECT parent_asin, {sql.rank("parent_asin", "semantic_score DESC, similar_asin")} AS rank,
    similar_asin, semantic_score
FROM (
    SELECT a.parent_asin, b.parent_asin AS similar_asin,
        {sql.cosine("a.v", "b.v")} AS semantic_score
    FROM {sql.PRODUCT_VECTORS} a JOIN {sql.PRODUCT_VECTORS} b ON a.parent_asin <> b.parent_asin
)
QUALIFY rank <= 10"""

NEAREST_WITH_FEATURES = f"""
SELECT request_id, {sql.rank("request_id", _SIMILARITY_ORDER)} AS rank, parent_asin, semantic_score,
    required_features
FROM {_ALL_SCORES}
JOIN ({PRODUCT_FEATURES}) USING (parent_asin)
JOIN (
    SELECT request_id, {sql.features("lower(coalesce(query, ''))")} AS required_features
    FROM search_requests
) USING (request_id)
WHERE list_has_all(key_features, required_features)
QUALIFY rank <= 10"""

NEAREST_PER_PRICE_BUCKET = f"""
SELECT request_id, price_bucket, {sql.rank("request_id, price_bucket", _SIMILARITY_ORDER)} AS rank,
    parent_asin, semantic_score
FROM {_ALL_SCORES} JOIN ({PRICE_BUCKETS}) USING (parent_asin)
QUALIFY rank <= 3"""

RESCORED_HITS = f"""
WITH pairs AS (SELECT DISTINCT request_id, parent_asin FROM search_hits)
SELECT request_id, parent_asin, cosine,
    {sql.rank("request_id", "cosine DESC NULLS LAST, parent_asin")} AS rank
FROM pairs LEFT JOIN (
    SELECT request_id, parent_asin, {sql.cosine("q.v", "p.v")} AS cosine
    FROM pairs
    JOIN {sql.REQUEST_VECTORS} q USING (request_id)
    JOIN {sql.PRODUCT_VECTORS} p USING (parent_asin)
) USING (request_id, parent_asin)"""

SIMILARITY_PROFILE = f"""
SELECT request_id, count(semantic_score) AS scored_products,
    min(semantic_score) AS min_score, max(semantic_score) AS max_score,
    count(*) FILTER (semantic_score >= 0.6) AS close_products,
    count(*) FILTER (semantic_score >= 0.8) AS very_close_products
FROM {sql.REQUEST_VECTORS} LEFT JOIN {_ALL_SCORES} USING (request_id)
GROUP BY request_id"""

ENCODER_AGREEMENT = f"""
WITH t AS ({TEXT_MATCHES}), n AS ({NEAREST_PRODUCTS})
SELECT request_id, count(t.rank + n.rank)::INT AS shared_100,
    (count(*) FILTER (t.rank <= 10 AND n.rank <= 10))::INT AS shared_10,
    count(t.rank + n.rank) / count(*) AS jaccard_100,
    count(*) FILTER (t.rank = 1 AND n.rank = 1) = 1 AS same_first
FROM t FULL JOIN n USING (request_id, parent_asin)
GROUP BY request_id
HAVING count(t.rank) > 0 AND count(n.rank) > 0"""
