"""DuckDB reference queries for the monitoring jobs that produce exact results."""

from shelfrank.plans import expressions_sql as sql


def _key_exists_in(key: str, table: str) -> str:
    return f"{key} IN (SELECT {key} FROM {table})"


_CHECKS = (
    ("product_no_text", "products", "product_text <> ''"),
    ("product_no_vector", "products", _key_exists_in("parent_asin", "product_vectors")),
    ("vector_unusable", "product_vectors", sql.is_valid_vector("embedding", 64)),
    ("review_no_user", "reviews", "user_id <> ''"),
    ("review_bad_rating", "reviews", "rating BETWEEN 1 AND 5"),
    ("review_unknown_product", "reviews", _key_exists_in("parent_asin", "products")),
    (
        "request_unusable_vector",
        "search_requests",
        sql.is_valid_vector("query_embedding", 64),
    ),
    (
        "request_unknown_user",
        "search_requests",
        _key_exists_in("user_id", "user_model"),
    ),
    ("hit_bad_score", "search_hits", "isfinite(semantic_score)"),
    (
        "hit_unknown_request",
        "search_hits",
        _key_exists_in("request_id", "search_requests"),
    ),
)

VALIDATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS rows_checked,
        count(*) FILTER (passes IS NOT TRUE) AS rows_failed
    FROM (SELECT {condition} AS passes FROM {table})"""
    for name, table, condition in _CHECKS
)

DATASET_PROFILE = f"""
WITH pairs AS (SELECT DISTINCT user_id, parent_asin FROM {sql.VALID_REVIEWS})
SELECT (SELECT count(*) FROM products) AS catalog_products,
    (SELECT count(*) FROM reviews) AS review_rows,
    count(*) AS rated_pairs, count(DISTINCT user_id) AS users,
    count(DISTINCT parent_asin) AS rated_products,
    rated_pairs / nullif(users * rated_products, 0) AS density,
    coalesce(max(of_user), 0) AS max_per_user, coalesce(max(of_product), 0) AS max_per_product,
    (SELECT count(*) FROM products ANTI JOIN pairs USING (parent_asin)) AS unrated_products
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user,
        count(*) OVER (PARTITION BY parent_asin) AS of_product
    FROM pairs
)"""
