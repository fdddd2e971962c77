"""DuckDB reference queries for the evaluation jobs."""

from shelfrank.plans import expressions_sql as sql
from shelfrank.plans.ranking_sql import HYBRID_RANKING
from shelfrank.plans.ratings_sql import LATEST_RATINGS, SPLIT_RATINGS

SCORED_PAIRS = f"""
SELECT user_id, parent_asin, rating, list_dot_product(u.v, p.v) AS prediction
FROM ({LATEST_RATINGS})
JOIN {sql.USER_FACTORS} u USING (user_id)
JOIN {sql.ITEM_FACTORS} p USING (parent_asin)"""

MONTHLY_ERRORS = f"""
WITH errors AS (
    SELECT coalesce(strftime(ts, '%Y-%m'), 'undated') AS period,
        prediction - latest.rating AS error
    FROM ({LATEST_RATINGS}) latest LEFT JOIN ({SCORED_PAIRS}) USING (user_id, parent_asin)
)
SELECT period, count(*) AS pairs, count(error) AS scored_pairs, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY period
UNION ALL
SELECT 'all', count(*), count(error), sqrt(avg(error * error)) FROM errors"""

BASELINE_ERRORS = f"""
WITH rated AS ({SPLIT_RATINGS}), train AS (SELECT * FROM rated WHERE split = 'train'), held_out AS (
    SELECT rating, user_mean, item_mean, (SELECT avg(rating) FROM train) AS global_mean
    FROM rated
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY 1) USING (user_id)
    JOIN (SELECT parent_asin, avg(rating) AS item_mean FROM train GROUP BY 1) USING (parent_asin)
    WHERE split = 'test'
)
SELECT unnest(['global_mean', 'user_mean', 'item_mean']) AS baseline, count(*) AS test_rows,
    unnest([
        sqrt(avg((rating - global_mean) ** 2)),
        sqrt(avg((rating - user_mean) ** 2)),
        sqrt(avg((rating - item_mean) ** 2))
    ]) AS rmse
FROM held_out"""

USER_NDCG = f"""
SELECT user_id, count(*) AS scored_pairs,
    sum(rating / log2(predicted_at + 1)) FILTER (predicted_at <= 10) AS dcg,
    sum(rating / log2(deserved_at + 1)) FILTER (deserved_at <= 10) AS ideal_dcg,
    dcg / ideal_dcg AS ndcg
FROM (
    SELECT *, {sql.rank("user_id", "prediction DESC, parent_asin")} AS predicted_at,
        {sql.rank("user_id", "rating DESC")} AS deserved_at
    FROM ({SCORED_PAIRS})
)
GROUP BY user_id HAVING count(*) >= 2"""

COLD_START_COVERAGE = f"""
WITH candidates AS (
    SELECT request_id, item_idx IS NULL AS unindexed, {sql.is_valid_vector("factors", 10)} AS trained
    FROM (SELECT DISTINCT request_id, parent_asin FROM search_hits WHERE isfinite(semantic_score))
    LEFT JOIN item_model USING (parent_asin)
), shoppers AS (
    SELECT request_id, CASE
        WHEN user_id IS NULL THEN 'guest' WHEN user_idx IS NULL THEN 'unknown'
        WHEN {sql.is_valid_vector("factors", 10)} THEN 'known' ELSE 'untrained' END AS user_status
    FROM search_requests LEFT JOIN user_model USING (user_id)
)
SELECT request_id, user_status, count(trained) AS hits,
    count(*) FILTER (unindexed) AS unindexed_hits,
    count(*) FILTER (NOT unindexed AND NOT trained) AS untrained_hits,
    count(*) FILTER (trained AND user_status = 'known') AS ranked_hits
FROM shoppers LEFT JOIN candidates USING (request_id)
GROUP BY request_id, user_status"""

PERSONALIZATION_SHIFT = f"""
SELECT request_id, count(*) AS candidates, avg(abs(place - rank)) AS mean_shift,
    max(place - rank) AS max_rise,
    (count(*) FILTER (place <= 10 AND rank <= 10))::INT AS shared_top_10,
    arg_min(parent_asin, place) <> arg_min(parent_asin, rank) AS first_changed
FROM (
    SELECT *, {sql.rank("request_id", "semantic_score DESC, parent_asin")} AS place
    FROM ({HYBRID_RANKING})
)
GROUP BY request_id"""

_BLENDED_SCORE = (
    "round(alpha_pct / 100 * semantic_norm + (1 - alpha_pct / 100) * als_norm, 9)"
)

WEIGHT_SWEEP = f"""
WITH weights AS (SELECT range::INT AS alpha_pct FROM range(0, 101, 10)), marked AS (
    SELECT shown.*, EXISTS (
        SELECT 1 FROM reviews r
        WHERE r.user_id = shown.user_id AND r.parent_asin = shown.parent_asin
            AND r.rating BETWEEN 4 AND 5 AND r.ts > requested_at
    ) AS relevant
    FROM ({HYBRID_RANKING}) shown JOIN search_requests USING (request_id)
), firsts AS (
    SELECT alpha_pct, min(place) AS place
    FROM (
        SELECT *, {sql.rank("alpha_pct, request_id", f"{_BLENDED_SCORE} DESC, parent_asin")} AS place
        FROM marked, weights
    )
    WHERE relevant GROUP BY alpha_pct, request_id
)
SELECT alpha_pct, count(place) AS judged_requests, avg(1 / place) AS mrr,
    avg((place <= 10)::INT) AS hit_rate_10
FROM weights LEFT JOIN firsts USING (alpha_pct) GROUP BY alpha_pct"""

BACKTEST_METRICS = f"""
WITH history AS (
    SELECT DISTINCT user_id, parent_asin FROM {sql.VALID_REVIEWS}
    WHERE ts IS NULL OR ts < TIMESTAMP '2024-10-01'
), candidates AS (
    SELECT user_id, parent_asin, list_dot_product(u.v, p.v) AS model,
        coalesce(reviewers, 0)::DOUBLE AS popular, coalesce(best >= 4, false) AS is_target
    FROM {sql.USER_FACTORS} u CROSS JOIN {sql.ITEM_FACTORS} p
    ANTI JOIN history USING (user_id, parent_asin)
    LEFT JOIN (SELECT parent_asin, count(*) AS reviewers FROM history GROUP BY ALL)
        USING (parent_asin)
    LEFT JOIN (
        SELECT user_id, parent_asin, max(rating) AS best FROM {sql.VALID_REVIEWS} GROUP BY ALL
    ) USING (user_id, parent_asin)
), lists AS (
    SELECT *, {sql.rank("method, user_id", "score DESC, parent_asin")} AS place,
        sum(is_target::INT) OVER (PARTITION BY method, user_id)::BIGINT AS targets
    FROM (UNPIVOT candidates ON model, popular INTO NAME method VALUE score)
    QUALIFY place <= 10 AND targets > 0
), users AS (
    SELECT method, sum(is_target::INT) AS hits, sum(is_target::INT) / targets AS recall,
        sum(is_target::INT / log2(place + 1)) / sum((place <= targets)::INT / log2(place + 1))
            AS ndcg
    FROM lists GROUP BY method, user_id, targets
)
SELECT method, count(hits) AS judged_users, coalesce(sum(hits), 0)::BIGINT AS hits,
    (SELECT count(DISTINCT parent_asin) FROM lists WHERE lists.method = methods.method)
        AS products_shown,
    avg(recall) AS recall_10, avg(ndcg) AS ndcg_10
FROM (VALUES ('model'), ('popular')) methods(method) LEFT JOIN users USING (method)
GROUP BY method"""
