"""Derive the current state of each product from the raw metadata change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, struct, when

from shelfrank.functions import text
from shelfrank.operators.screening import RowValidator
from shelfrank.operators.skew import top_k_per_group

PRODUCT_COLUMNS = ("parent_asin", "title", "product_text", "price")

# Changes to a product are ordered by these columns; the highest version takes precedence.
VERSION_COLUMNS = ("changed_at", "feed_id")

FEED_VALIDATOR = RowValidator(
    missing_key=lambda: text.is_non_empty(col("parent_asin")),
    missing_time=lambda: col("changed_at").isNotNull(),
)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each product.

    Deletions are kept as tombstones so that an older change cannot restore a deleted product.
    """
    newest_first = [desc(column) for column in VERSION_COLUMNS]
    return top_k_per_group(changes, ["parent_asin"], newest_first, 1, "_age").drop(
        "_age"
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each product's latest valid feed row in the catalog schema.

    The output also includes ``is_deleted`` and the version columns.
    """
    full_text = concat_ws(" ", "title", "features", "description")
    return latest_changes(FEED_VALIDATOR.passed(feed)).select(
        "parent_asin",
        text.collapse_spaces(text.or_empty(col("title"))).alias("title"),
        text.collapse_spaces(full_text).alias("product_text"),
        text.parse_price(col("price_text")).alias("price"),
        col("is_deleted").eqNullSafe(True).alias("is_deleted"),
        *VERSION_COLUMNS,
    )


def drop_deletions(changes: DataFrame) -> DataFrame:
    """Filter out deletions and drop the ``is_deleted`` column."""
    return changes.filter(~col("is_deleted")).drop("is_deleted")


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``changes`` that are newer than any already ``applied`` to the same product."""

    def get_version(alias: str) -> Column:
        return struct(*(col(f"{alias}.{column}") for column in VERSION_COLUMNS))

    same_product = col("new.parent_asin") == col("old.parent_asin")
    is_stale = same_product & (get_version("new") <= get_version("old"))
    return changes.alias("new").join(applied.alias("old"), is_stale, "anti")


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply full-row upserts and deletes, given one change per product.

    In both ``snapshot`` and the result, ``action`` is relative to the initial snapshot: ``kept``,
    ``updated``, ``deleted``, or ``inserted`` if the product was not in it. The wide rows are not
    shuffled as long as the set of changed keys is small enough for Spark to broadcast.
    """
    unchanged = snapshot.join(changes, "parent_asin", "anti")
    original_keys = snapshot.filter("action != 'inserted'").selectExpr(
        "parent_asin", "true AS _original"
    )
    is_deleted = col("is_deleted")
    matched_action = when(is_deleted, "deleted").otherwise("updated")
    action = when(col("_original"), matched_action).when(~is_deleted, "inserted")
    changed = changes.join(original_keys, "parent_asin", "left").withColumn(
        "action", action
    )
    return unchanged.unionByName(
        changed.dropna(subset="action").select(unchanged.columns)
    )
