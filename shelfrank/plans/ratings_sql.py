"""DuckDB reference queries for the rating preparation jobs."""

from shelfrank.plans import expressions_sql as sql

LATEST_RATINGS = f"""
SELECT user_id, parent_asin, rating, ts FROM {sql.VALID_REVIEWS}
QUALIFY {sql.rank("user_id, parent_asin", "ts DESC NULLS LAST, rating DESC")} = 1"""

FILTERED_INTERACTIONS = f"""
SELECT * FROM ({LATEST_RATINGS})
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
    AND count(*) OVER (PARTITION BY parent_asin) >= 5"""

ENCODED_RATINGS = f"""
SELECT user_id, parent_asin, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
    dense_rank() OVER (ORDER BY parent_asin) - 1 AS item_idx, rating
FROM ({FILTERED_INTERACTIONS})"""

_SPLIT_HASH = sql.md5_number("'42|' || user_id || '|' || parent_asin")

SPLIT_RATINGS = f"""
SELECT user_id, parent_asin, rating, if({_SPLIT_HASH} % 100 < 80, 'train', 'test') AS split
FROM ({FILTERED_INTERACTIONS})"""

SAMPLED_USERS = f"""
SELECT user_id, user_idx, count(*) AS rating_count FROM ({ENCODED_RATINGS})
WHERE user_idx < 500 GROUP BY user_id, user_idx"""


def _extend_lookup(kind: str, id_col: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, {id_col} AS id, {kind}_idx AS idx, false AS is_new FROM {kind}_model
    UNION ALL
    SELECT '{kind}', {id_col}, row_number() OVER (ORDER BY {id_col})
        + (SELECT coalesce(max({kind}_idx), -1) FROM {kind}_model), true
    FROM (SELECT {id_col} FROM {sql.VALID_REVIEWS} EXCEPT SELECT {id_col} FROM {kind}_model)"""


EXTENDED_LOOKUPS = f"{_extend_lookup('user', 'user_id')} UNION ALL {_extend_lookup('item', 'parent_asin')}"
