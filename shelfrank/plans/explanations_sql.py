"""DuckDB reference queries for the explanation jobs, excluding their free-text output."""

from shelfrank.plans import expressions_sql as sql

SHORTLIST = f"""
SELECT request_id, rank,
    coalesce(first_value(query) OVER (PARTITION BY request_id ORDER BY rank), '') AS query,
    parent_asin, coalesce(title, '') AS title, coalesce(product_text, '') AS product_text,
    final_score, coalesce({sql.finite_or_null("avg_rating")}, 0) AS avg_rating,
    coalesce(review_count, 0) AS review_count,
    coalesce(total_helpful_votes, 0) AS total_helpful_votes,
    coalesce({sql.finite_or_null("verified_purchase_ratio")}, 0) AS verified_purchase_ratio,
    coalesce(price_bucket, {sql.PRICE_BUCKET}) AS price_bucket
FROM (
    SELECT *, {sql.rank("request_id", "final_score DESC NULLS LAST, parent_asin")} AS rank
    FROM (
        SELECT DISTINCT ON (request_id, parent_asin)
            * REPLACE ({sql.finite_or_null("final_score")} AS final_score)
        FROM archived_results
    )
)
WHERE rank <= 10"""

ANNOTATIONS = f"""
SELECT request_id, rank, parent_asin, {sql.SHORT_TITLE} AS short_title,
    short_title AS display_title, {sql.features(sql.LISTING_TEXT)} AS key_features,
    {sql.TRUST_LABEL} AS trust_label
FROM ({SHORTLIST})"""

_FEATURE_MENTIONS = f"""(
    SELECT request_id, rank, parent_asin, unnest(key_features) AS feature,
        generate_subscripts(key_features, 1) AS place
    FROM ({ANNOTATIONS})
)"""

TOP_ATTRIBUTES = f"""
SELECT request_id, {sql.rank("request_id", "count(*) DESC, min([rank, place])")} AS position,
    feature, count(*) AS product_count
FROM {_FEATURE_MENTIONS} GROUP BY request_id, feature
QUALIFY position <= 5"""

PRODUCT_FAMILIES = f"""
SELECT request_id, CASE
    WHEN regexp_matches(text, 'headphone|earbud|headset|earphone') THEN 'audio'
    WHEN regexp_matches(text, 'monitor|display|screen') THEN 'monitor'
    WHEN regexp_matches(text, '{sql.whole_word("mouse")}') THEN 'mouse'
    WHEN regexp_matches(text, 'laptop|notebook|ultrabook') THEN 'laptop'
    WHEN contains(text, 'keyboard') THEN 'keyboard' ELSE 'electronics' END AS product_family
FROM (
    SELECT request_id, lower(string_agg(query || ' ' || title, ' ')) AS text
    FROM ({SHORTLIST}) GROUP BY request_id
)"""


def _min_max_scale(column: str) -> str:
    min_expr, max_expr = (
        f"{agg}({column}) OVER (PARTITION BY request_id)" for agg in ("min", "max")
    )
    return f"({column} - {min_expr}) / ({max_expr} - {min_expr} + 1e-9)"


BEST_OVERALL = f"""
WITH scaled AS (
    SELECT request_id, parent_asin, rank, final_score, {_min_max_scale("avg_rating")} AS rating_norm,
        {_min_max_scale("review_count")} AS review_norm, {_min_max_scale("total_helpful_votes")} AS helpful_norm,
        verified_purchase_ratio AS verified_norm
    FROM ({SHORTLIST})
), scored AS (
    SELECT *, 0.50 * final_score + 0.20 * rating_norm + 0.15 * review_norm + 0.10 * verified_norm
        + 0.05 * helpful_norm AS explanation_rank
    FROM scaled
)
SELECT * EXCLUDE (final_score) FROM scored
QUALIFY {sql.rank("request_id", "explanation_rank DESC NULLS LAST, rank")} = 1"""

BEST_VALUE = f"""
WITH winners AS ({BEST_OVERALL}), scaled AS (
    SELECT request_id, parent_asin, rank, final_score, price_bucket,
        {sql.VALUE_BONUS} AS value_bonus, {_min_max_scale("avg_rating")} AS rating_norm,
        {_min_max_scale("review_count")} AS review_norm
    FROM ({SHORTLIST}) ANTI JOIN winners USING (request_id, parent_asin)
), scored AS (
    SELECT *, 0.65 * final_score + 0.20 * value_bonus + 0.10 * rating_norm + 0.05 * review_norm
        AS value_rank
    FROM scaled
)
SELECT * EXCLUDE (final_score) FROM scored
QUALIFY {sql.rank("request_id", "value_rank DESC NULLS LAST, rank")} = 1"""

_NON_WINNER_MENTIONS = f"""(
    SELECT * FROM {_FEATURE_MENTIONS}
    ANTI JOIN ({BEST_OVERALL}) USING (request_id, parent_asin)
    ANTI JOIN ({BEST_VALUE}) USING (request_id, parent_asin)
)"""

BEST_PER_FEATURE = f"""
SELECT request_id, feature, parent_asin, rank, final_score
FROM (SELECT request_id, feature, min(rank) AS rank FROM {_NON_WINNER_MENTIONS} GROUP BY 1, 2)
JOIN ({SHORTLIST}) USING (request_id, rank)"""

SLOT_PICKS = f"""
WITH RECURSIVE slots (slot_order, slot, feature) AS (
    VALUES (1, 'best_for_school', 'school-friendly'), (2, 'best_for_home_use', 'tv/home use'),
        (3, 'best_for_comfort', 'comfort'), (4, 'best_for_long_sessions', 'battery life'),
        (5, 'best_for_ergonomics', 'ergonomic'), (6, 'best_for_performance', 'high refresh rate')
), filling (request_id, done, offers, chosen) AS (
    SELECT request_id, 0, list({{'rank': rank, 'feature': feature}} ORDER BY rank), NULL::INT
    FROM {_NON_WINNER_MENTIONS} GROUP BY request_id
    UNION ALL
    SELECT request_id, slot_order, remaining,
        list_filter(remaining, lambda offer: offer.feature = feature)[1].rank
    FROM (
        SELECT *, list_filter(offers, lambda o: o.rank IS DISTINCT FROM chosen) AS remaining
        FROM filling
    ) JOIN slots ON slot_order = done + 1
)
SELECT request_id, slot, slot_order, parent_asin, rank
FROM (SELECT request_id, done AS slot_order, chosen AS rank FROM filling)
JOIN slots USING (slot_order)
JOIN ({SHORTLIST}) USING (request_id, rank)"""

PRODUCT_EXPOSURE = f"""
SELECT parent_asin, count(*) AS shortlisted, avg(listed.rank) AS mean_rank,
    count(*) / (SELECT count(DISTINCT request_id) FROM archived_results) AS request_share,
    count(overall.rank) AS overall_wins, count(thrifty.rank) AS value_wins,
    count(slot) AS slot_wins
FROM ({SHORTLIST}) listed
LEFT JOIN ({BEST_OVERALL}) overall USING (request_id, parent_asin)
LEFT JOIN ({BEST_VALUE}) thrifty USING (request_id, parent_asin)
LEFT JOIN ({SLOT_PICKS}) USING (request_id, parent_asin)
GROUP BY parent_asin"""

_WINNERS = f"""(
    SELECT *, avg_rating > 0 AND review_count > 0 AS is_rated,
        if(is_rated, printf('%.1f', avg_rating), NULL) AS rating_text,
        if(is_rated, format('{{:,}}', review_count), NULL) AS count_text
    FROM ({SHORTLIST})
    JOIN ({ANNOTATIONS}) USING (request_id, rank, parent_asin)
    SEMI JOIN ({BEST_OVERALL}) USING (request_id, rank)
)"""

OVERVIEW_FACTS = f"""
WITH picked AS (
    SELECT request_id, rank, -1 AS place, 'Best overall' AS label FROM ({BEST_OVERALL})
    UNION ALL SELECT request_id, rank, 0, 'Best value' FROM ({BEST_VALUE})
    UNION ALL SELECT request_id, rank, slot_order, array_to_string(
        list_transform(string_split(slot, '_'), lambda word: upper(word[1]) || word[2:]), ' ')
    FROM ({SLOT_PICKS})
), pick_lines AS (
    SELECT request_id,
        list('- ' || label || ': ' || display_title ORDER BY place)[1:5] AS quick_picks
    FROM picked JOIN ({ANNOTATIONS}) USING (request_id, rank) GROUP BY request_id
), attributes AS (
    SELECT request_id, string_agg(feature, ', ' ORDER BY position) AS attributes_text
    FROM ({TOP_ATTRIBUTES}) WHERE position <= 4 GROUP BY request_id
)
SELECT request_id, coalesce(attributes_text, '') AS attributes_text,
    if(is_rated, trust_label, NULL) AS trust_label, rating_text, count_text, quick_picks
FROM {_WINNERS} JOIN pick_lines USING (request_id) LEFT JOIN attributes USING (request_id)"""

WINNER_FACTS = f"""
SELECT request_id, parent_asin, display_title, {sql.FEATURE_TEXT} AS feature_text, rating_text,
    count_text, verified_purchase_ratio > 0 AS mentions_verified,
    nullif(price_bucket, 'unknown') AS price_segment
FROM {_WINNERS}"""

REPORT_FACTS = f"""
SELECT request_id, query, product_family, coalesce(attributes, []) AS top_attributes,
    overall.parent_asin AS best_overall, thrifty.parent_asin AS best_value,
    coalesce(slots, []) AS specialized_picks, top_results
FROM (
    SELECT request_id, query, list(parent_asin ORDER BY rank) AS top_results
    FROM ({SHORTLIST}) GROUP BY request_id, query
)
JOIN ({PRODUCT_FAMILIES}) USING (request_id)
JOIN ({BEST_OVERALL}) overall USING (request_id)
LEFT JOIN ({BEST_VALUE}) thrifty USING (request_id)
LEFT JOIN (
    SELECT request_id, list(feature ORDER BY position) AS attributes
    FROM ({TOP_ATTRIBUTES}) GROUP BY request_id
) USING (request_id)
LEFT JOIN (
    SELECT request_id,
        list({{'slot': slot, 'parent_asin': parent_asin}} ORDER BY slot_order) AS slots
    FROM ({SLOT_PICKS}) GROUP BY request_id
) USING (request_id)"""
