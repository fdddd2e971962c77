"""DuckDB reference queries for the indexing jobs."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.catalog_sql import MERGED_CATALOG

TEXT_INDEX = f"""
SELECT parent_asin, title, embedding FROM {sql.hashed_vectors("products", "product_text")}"""

REFRESHED_INDEX = f"""
SELECT merged.parent_asin, merged.title, embedding,
    products.parent_asin IS NULL
        OR coalesce(products.product_text, '') <> coalesce(merged.product_text, '') AS reembedded
FROM {sql.hashed_vectors(f"({MERGED_CATALOG})", "product_text")} merged
LEFT JOIN products ON merged.parent_asin = products.parent_asin"""

POOLED_TOKENS = """
WITH valid AS (
    SELECT parent_asin, len(token_vectors[1]) AS width,
        list_filter(token_vectors, lambda token, i: attention_mask[i] = 1) AS real_tokens
    FROM token_states
    WHERE len(token_vectors[1]) > 0 AND len(attention_mask) = len(token_vectors)
        AND len(list_filter(attention_mask, lambda m: m IN (0, 1))) = len(token_vectors)
        AND len(token_vectors) = len(list_filter(token_vectors, lambda token:
            len(token) = len(token_vectors[1])
            AND len(list_filter(token, lambda x: isfinite(x))) = len(token)))
), means AS (
    SELECT parent_asin, len(real_tokens)::INT AS token_count,
        list_transform(range(1, width + 1), lambda i:
            coalesce(list_avg(list_transform(real_tokens, lambda token: token[i]::DOUBLE)), 0)
        ) AS mean_vector
    FROM valid
)
SELECT parent_asin, token_count, mean_vector, list_transform(mean_vector, lambda x:
    x / greatest(sqrt(list_dot_product(mean_vector, mean_vector)), 1e-12)) AS embedding
FROM token_states LEFT JOIN means USING (parent_asin)"""

UNIT_VECTORS = f"""
SELECT parent_asin, norm, list_transform(v, lambda x: x / greatest(norm, 1e-12)) AS unit_vector
FROM product_vectors
LEFT JOIN (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM {sql.PRODUCT_VECTORS})
USING (parent_asin)"""
