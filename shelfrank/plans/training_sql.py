"""DuckDB SQL for the result of publishing a model. Fitting factors has no SQL equivalent."""

from shelfrank.plans import expressions_sql as sql

RESTORED_MODEL = f"""
SELECT kind, id, idx, if({sql.is_valid_vector("factors", 10)}, factors, NULL) AS factors,
    10 AS model_rank, 'drop' AS cold_start
FROM (
    SELECT 'user' AS kind, user_id AS id, user_idx AS idx, factors FROM user_model
    UNION ALL
    SELECT 'item', parent_asin, item_idx, factors FROM item_model
)"""
