"""DuckDB reference queries for the ranking jobs."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.feedback_sql import REVIEW_STATS
from shelfrank.plans.search_sql import NEAREST_PRODUCTS

_RANKING_ORDER = "final_score DESC NULLS LAST, parent_asin"


def _blend_scores(scores_query: str, partition_by: str = "request_id") -> str:
    return f"""(
        SELECT *, {sql.rank(partition_by, _RANKING_ORDER)} AS rank
        FROM (
            SELECT *, 0.7::DOUBLE * semantic_norm + 0.3::DOUBLE * als_norm AS final_score
            FROM (
                SELECT *, {sql.min_max_scale("semantic_score", partition_by)} AS semantic_norm,
                    {sql.min_max_scale("als_score", partition_by)} AS als_norm
                FROM ({scores_query})
            )
        )
    )"""


def _personalize(hits: str, join_type: str = "JOIN") -> str:
    return _blend_scores(f"""
        SELECT request_id, parent_asin, user_id, title, semantic_score,
            coalesce(list_dot_product(u.v, p.v), 0) AS als_score,
            u.v IS NULL OR p.v IS NULL AS is_cold
        FROM (SELECT DISTINCT * FROM {hits} WHERE isfinite(semantic_score))
        JOIN search_requests USING (request_id)
        {join_type} {sql.USER_FACTORS} u USING (user_id)
        {join_type} {sql.ITEM_FACTORS} p USING (parent_asin)""")


HYBRID_RANKING = f"SELECT * EXCLUDE (is_cold) FROM {_personalize('search_hits')}"

COLD_START_RANKING = f"""
SELECT request_id, parent_asin, is_cold, semantic_score, als_score, final_score, rank
FROM {_personalize("search_hits", "LEFT JOIN")}"""

PERSONALIZED_RESULTS = f"""
SELECT request_id, rank, parent_asin, title, semantic_score, als_score, final_score
FROM {_personalize(f"({NEAREST_PRODUCTS})")} WHERE rank <= 20"""


def enrich_ranking(ranking_query: str) -> str:
    return f"""
    SELECT request_id, parent_asin, rank, ranking.title, final_score, avg_rating, review_count,
        total_helpful_votes, verified_purchase_ratio, product_text, {sql.finite_or_null("price")} AS price
    FROM ({ranking_query}) ranking
    LEFT JOIN ({REVIEW_STATS}) USING (parent_asin)
    LEFT JOIN products USING (parent_asin)"""


ENRICHED_RESULTS = enrich_ranking(HYBRID_RANKING)

PREVIEW = f"""
SELECT request_id, {sql.rank("request_id", _RANKING_ORDER)} AS rank, * EXCLUDE (request_id)
FROM (
    SELECT DISTINCT request_id, parent_asin, title,
        {sql.finite_or_null("semantic_score")} AS semantic_score, {sql.finite_or_null("als_score")} AS als_score,
        {sql.finite_or_null("final_score")} AS final_score
    FROM archived_results
)
QUALIFY rank <= 20"""

_AUDIENCE_SCORES = f"""
SELECT user_id, query, parent_asin, semantic_score, list_dot_product(u.v, p.v) AS als_score
FROM (
    SELECT query, min(request_id) AS request_id FROM {sql.REQUEST_VECTORS}
    WHERE query IS NOT NULL GROUP BY query ORDER BY count(*) DESC, query LIMIT 1
)
JOIN ({NEAREST_PRODUCTS}) USING (request_id)
JOIN {sql.ITEM_FACTORS} p USING (parent_asin), {sql.USER_FACTORS} u"""

AUDIENCE_RANKING = f"""
SELECT user_id, rank, query, parent_asin, als_score, final_score
FROM {_blend_scores(_AUDIENCE_SCORES, "user_id")} WHERE rank <= 10"""


def _build_recommendations_query(exclusion_clause: str = "") -> str:
    return f"""
    SELECT user_id, {sql.rank("user_id", "als_score DESC, parent_asin")} AS rank,
        parent_asin, user_idx, item_idx, als_score
    FROM (
        SELECT user_id, user_idx, parent_asin, item_idx, list_dot_product(u.v, p.v) AS als_score
        FROM {sql.USER_FACTORS} u, {sql.ITEM_FACTORS} p
    ) {exclusion_clause}
    QUALIFY rank <= 10"""


RECOMMENDATIONS = _build_recommendations_query()

UNRATED_RECOMMENDATIONS = f"""
SELECT user_id, rank, parent_asin, als_score
FROM ({_build_recommendations_query("ANTI JOIN reviews USING (user_id, parent_asin)")})"""
