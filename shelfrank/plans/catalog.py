"""Jobs that build and enrich the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions import labels, text
from shelfrank.operators import catalog, tagging
from shelfrank.operators.columns import null_non_finite
from shelfrank.rules import Rules
from shelfrank.session import run_concurrently
from shelfrank.sources.incremental import BatchTable, FeedTable
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace


def prepare_products(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Build a clean catalog from the metadata feed, with indexable text and numeric prices.

    Keeps the latest change per product and excludes deleted products. Writes the catalog to
    ``products`` and feed rows missing a key or timestamp to ``rejected_feed``.
    """
    workspace = Workspace(spark, data, out)
    feed = workspace.read("product_feed")
    products = catalog.drop_deletions(catalog.get_latest_changes(feed)).select(
        *catalog.PRODUCT_COLUMNS
    )
    stored_products, _ = workspace.store_all(
        products=products, rejected_feed=catalog.FEED_VALIDATOR.rejected(feed)
    )
    return stored_products


def catalog_upsert(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Merge a batch of the metadata feed into the stored catalog and return the updated catalog.

    The first run initializes ``catalog`` from ``products``. Batches may arrive out of order or be
    replayed. Invalid rows are deduplicated and appended to ``catalog_quarantine``.
    """
    workspace = Workspace(spark, data, out)
    products = null_non_finite(
        workspace.read("products").select(*catalog.PRODUCT_COLUMNS)
    )
    feed = workspace.read("product_feed")
    catalog_table = FeedTable(workspace.place("catalog"))
    quarantine_table = BatchTable(
        workspace.place("catalog_quarantine"), merge=DataFrame.distinct
    )
    run_concurrently(
        spark,
        lambda: catalog_table.start_from(products),
        lambda: catalog_table.apply(
            catalog_table.unapplied(catalog.get_latest_changes(feed))
        ),
        lambda: quarantine_table.append(
            catalog.FEED_VALIDATOR.rejected(feed).distinct()
        ),
    )
    catalog_table.fold()
    return catalog_table.read()


def short_title(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Shorten each catalog title to a concise product name."""
    short_title_col = text.short_title(col("title"), rules.title_words)
    products = Workspace(spark, data).read("products")
    return products.select("parent_asin", short_title_col.alias("short_title"))


def tag_features(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Tag each product with the standard features mentioned in its title and text."""
    products = spread(Workspace(spark, data).read("products"))
    return tagging.with_features(products, rules.features).select(
        "parent_asin", "key_features"
    )


def tag_by_rule_table(spark: SparkSession, data: Source) -> DataFrame:
    """Tag products using the phrase, whole-word and exclusion rules in ``tag_rules``."""
    workspace = Workspace(spark, data)
    return tagging.tag_by_rules(
        spread(workspace.read("products")), workspace.read("tag_rules")
    )


def price_bucket(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Assign each product a price bucket and the corresponding best-value bonus."""
    bucket = labels.price_bucket(col("price"), rules.price_segments)
    bonus = labels.value_bonus(col("price_bucket"), rules.price_segments)
    products = Workspace(spark, data).read("products")
    bucketed = products.select("parent_asin", bucket.alias("price_bucket"))
    return bucketed.withColumn("value_bonus", bonus)
