"""DuckDB reference queries for the catalog jobs."""

from shelfrank.plans import expressions_sql as sql


def _normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{sql.SPACE}+', ' ', 'g'), ' ')"


_ALL_TEXT = (
    "coalesce(array_to_string(list_concat([title], features, description), ' '), '')"
)

LATEST_CHANGES = rf"""
SELECT parent_asin, feed_id, is_deleted IS TRUE AS is_deleted,
    {_normalize_whitespace("coalesce(title, '')")} AS title,
    {_normalize_whitespace(_ALL_TEXT)} AS product_text,
    if(regexp_full_match(amount, '[0-9]+(\.[0-9]+)?'), try_cast(amount AS DOUBLE), NULL) AS price
FROM (
    SELECT *, regexp_replace({_normalize_whitespace("price_text")}, '[$,]', '', 'g') AS amount
    FROM product_feed
    WHERE parent_asin <> '' AND changed_at IS NOT NULL
    QUALIFY {sql.rank("parent_asin", "changed_at DESC, feed_id DESC")} = 1
)"""

PREPARED_PRODUCTS = f"""
SELECT parent_asin, title, product_text, price FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""

MERGED_CATALOG = f"""
WITH changes AS ({LATEST_CHANGES})
SELECT parent_asin, title, product_text, {sql.finite_or_null("price")} AS price, 'kept' AS action
FROM products WHERE parent_asin NOT IN (SELECT parent_asin FROM changes)
UNION ALL
SELECT parent_asin, title, product_text, price,
    if(parent_asin IN (SELECT parent_asin FROM products), 'updated', 'inserted')
FROM changes WHERE NOT is_deleted"""

SHORT_TITLES = f"SELECT parent_asin, {sql.SHORT_TITLE} AS short_title FROM products"

PRODUCT_FEATURES = f"""
SELECT parent_asin, {sql.features(sql.LISTING_TEXT)} AS key_features FROM products"""

RULE_TABLE_TAGS = rf"""
SELECT parent_asin, tag, list_sort(list(DISTINCT lower(phrase))) AS matched_phrases
FROM (SELECT parent_asin, {sql.LISTING_TEXT} AS text FROM products)
JOIN tag_rules ON contains(text, lower(phrase))
WHERE tag <> '' AND phrase <> '' AND (whole_word IS NOT TRUE OR len(list_filter(
    range(1, length(text) + 1),
    lambda i: substr(text, i, length(lower(phrase))) = lower(phrase) AND NOT regexp_matches(
        substr(' ' || text, i, 1) || substr(text, i + length(lower(phrase)), 1),
        '[\p{{L}}\p{{Nd}}_]')
)) > 0)
GROUP BY parent_asin, tag
HAVING NOT bool_or(is_veto IS TRUE)"""

PRICE_BUCKETS = f"""
SELECT *, {sql.VALUE_BONUS} AS value_bonus
FROM (SELECT parent_asin, {sql.PRICE_BUCKET} AS price_bucket FROM products)"""
