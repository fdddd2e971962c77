"""DuckDB batch queries that compute the streaming jobs' final tables from the full input."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.catalog_sql import LATEST_CHANGES
from shelfrank.plans.feedback_sql import REVIEW_STATS

CLEAN_REVIEWS = f"""
SELECT user_id, parent_asin, rating, helpful_vote, verified_purchase, ts,
    min(received_at) AS first_received_at
FROM {sql.VALID_REVIEWS} GROUP BY ALL"""

LABELLED_REVIEW_STATS = (
    f"SELECT *, {sql.TRUST_LABEL} AS trust_label FROM ({REVIEW_STATS})"
)

WEEKLY_RATINGS = f"""
SELECT parent_asin, date_trunc('week', ts)::DATE AS week_start, count(*) AS review_count,
    avg(rating) AS avg_rating,
    count(*) FILTER (received_at > ts + INTERVAL 168 HOUR) AS late_reviews
FROM {sql.COUNTABLE_REVIEWS} WHERE ts IS NOT NULL GROUP BY ALL"""

FEED_INDEX = f"""
SELECT parent_asin, feed_id, title, embedding
FROM {sql.hashed_vectors(f"({LATEST_CHANGES})", "product_text")} WHERE NOT is_deleted"""
