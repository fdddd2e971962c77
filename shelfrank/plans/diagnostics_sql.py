"""DuckDB reference queries for the diagnostic jobs that have exact results."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.explanations_sql import ANNOTATIONS
from shelfrank.plans.feedback_sql import REVIEW_STATS
from shelfrank.plans.ranking_sql import HYBRID_RANKING, RECOMMENDATIONS

SCORE_BOUNDS = f"""
SELECT request_id, min(semantic_score) AS semantic_min, max(semantic_score) AS semantic_max,
    min(als_score) AS als_min, max(als_score) AS als_max
FROM ({HYBRID_RANKING}) GROUP BY request_id"""

FEATURE_COUNTS = f"""
SELECT request_id, feature, count(*) AS product_count
FROM (SELECT request_id, unnest(key_features) AS feature FROM ({ANNOTATIONS}))
GROUP BY request_id, feature"""

RECOMMENDATION_REACH = f"""
WITH recommended AS ({RECOMMENDATIONS})
SELECT parent_asin, count(*) AS users,
    count(*) / (SELECT count(*) FROM {sql.USER_FACTORS}) AS user_share, avg(rank) AS mean_rank,
    coalesce(any_value(review_count), 0) AS review_count
FROM recommended LEFT JOIN ({REVIEW_STATS}) USING (parent_asin)
GROUP BY parent_asin"""
