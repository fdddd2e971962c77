"""DuckDB reference queries for the buyer feedback jobs."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.catalog_sql import PRICE_BUCKETS, PRODUCT_FEATURES

REVIEW_STATS = f"""
SELECT parent_asin, sum(rating) / count(*) AS avg_rating, count(*) AS review_count,
    sum(coalesce(helpful_vote, 0))::BIGINT AS total_helpful_votes,
    count(*) FILTER (verified_purchase) / count(*) AS verified_purchase_ratio
FROM {sql.COUNTABLE_REVIEWS} GROUP BY parent_asin"""

MONTHLY_REVIEW_STATS = f"""
WITH loaded AS (
    SELECT *, date_trunc('month', received_at)::DATE AS load_month FROM {sql.COUNTABLE_REVIEWS}
)
SELECT m.parent_asin, m.load_month,
    count(*) FILTER (r.load_month = m.load_month) AS new_reviews,
    count(*) AS review_count, avg(rating) AS avg_rating,
    sum(coalesce(helpful_vote, 0))::BIGINT AS total_helpful_votes,
    count(*) FILTER (verified_purchase) / count(*) AS verified_purchase_ratio
FROM (SELECT DISTINCT parent_asin, load_month FROM loaded) m
JOIN loaded r ON r.parent_asin = m.parent_asin AND r.load_month <= m.load_month
GROUP BY m.parent_asin, m.load_month"""

TRUST_LABELS = f"""
SELECT *, {sql.TRUST_LABEL} AS trust_label
FROM (
    SELECT parent_asin, coalesce(avg_rating, 0) AS avg_rating,
        coalesce(review_count, 0) AS review_count
    FROM products LEFT JOIN ({REVIEW_STATS}) USING (parent_asin)
)"""

DISPLAY_FACTS = f"""
SELECT parent_asin, printf('%.1f', avg_rating) AS rating_text,
    format('{{:,}}', review_count) AS count_text, {sql.FEATURE_TEXT} AS feature_text
FROM ({PRODUCT_FEATURES}) LEFT JOIN ({REVIEW_STATS}) USING (parent_asin)"""

FEATURE_LEADERS = f"""
SELECT feature, price_bucket,
    {sql.rank("feature, price_bucket", "avg_rating DESC, review_count DESC, parent_asin")} AS rank,
    parent_asin, avg_rating, review_count,
    count(*) OVER (PARTITION BY feature, price_bucket) AS eligible_products
FROM (SELECT parent_asin, unnest(key_features) AS feature FROM ({PRODUCT_FEATURES}))
JOIN ({PRICE_BUCKETS}) USING (parent_asin)
JOIN ({REVIEW_STATS}) USING (parent_asin)
WHERE review_count >= 10
QUALIFY rank <= 10"""
