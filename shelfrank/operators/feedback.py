"""Per-product review statistics, stored as sums so that loads and batches can be merged."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    make_dt_interval,
    max_by,
    trunc,
)

from shelfrank.functions import labels
from shelfrank.functions.numeric import finite_or_null
from shelfrank.functions.text import is_non_empty
from shelfrank.operators.ratings import has_stars
from shelfrank.operators.skew import join_lookup, top_k_per_group
from shelfrank.operators.tagging import with_features
from shelfrank.rules import Rules
from shelfrank.session import MAX_BLOCK_ROWS_KEY, materialize, get_size_limit

REVIEW_STAT_COLUMNS = (
    "avg_rating",
    "review_count",
    "total_helpful_votes",
    "verified_purchase_ratio",
)
REVIEW_SUM_COLUMNS = (
    "rating_sum",
    "review_count",
    "total_helpful_votes",
    "verified_count",
)


def filter_countable_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a product id and a valid rating, including duplicate and anonymous ones."""
    return reviews.filter(is_non_empty(col("parent_asin")) & has_stars())


def review_sums(reviews: DataFrame, *periods: Column) -> DataFrame:
    """Compute ``REVIEW_SUM_COLUMNS`` per product and, optionally, per period."""
    return (
        filter_countable_reviews(reviews)
        .groupBy("parent_asin", *periods)
        .agg(
            F.sum("rating").alias("rating_sum"),
            count("*").alias("review_count"),
            F.sum(coalesce("helpful_vote", lit(0))).alias("total_helpful_votes"),
            count_if("verified_purchase").alias("verified_count"),
        )
    )


def add_up(sums: DataFrame, *periods: str) -> DataFrame:
    """Merge partial sums per product and optional period by summing every non-key column."""
    keys = ["parent_asin", *periods]
    return sums.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in sums.columns if c not in keys)
    )


def derive_stats_from_sums(sums: DataFrame) -> DataFrame:
    """Replace ``REVIEW_SUM_COLUMNS`` with the derived ``REVIEW_STAT_COLUMNS``."""
    return sums.select(
        *sums.drop(*REVIEW_SUM_COLUMNS).columns,
        (col("rating_sum") / col("review_count")).alias("avg_rating"),
        "review_count",
        "total_helpful_votes",
        (col("verified_count") / col("review_count")).alias("verified_purchase_ratio"),
    )


def compute_review_stats(reviews: DataFrame) -> DataFrame:
    """Compute ``REVIEW_STAT_COLUMNS`` for each product with at least one countable review."""
    return derive_stats_from_sums(review_sums(reviews))


def with_review_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``REVIEW_STAT_COLUMNS`` to a catalog; they are null for products without reviews."""
    return products.join(compute_review_stats(reviews), "parent_asin", "left")


def enrich(
    results: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Add review statistics, text and price to ranked results without adding or dropping rows.

    If the distinct product ids fit in one block, broadcast semi joins filter the products and
    reviews before any shuffle. Otherwise each text is shuffled once. ``hits`` is an optional
    source of product ids that is cheaper to read; it must cover every product in ``results``.
    """
    product_ids = materialize(
        (results if hits is None else hits).select("parent_asin").distinct()
    )
    if product_ids.count() <= get_size_limit(results.sparkSession, MAX_BLOCK_ROWS_KEY):
        reviews = reviews.join(broadcast(product_ids), "parent_asin", "semi")
        products = products.join(broadcast(product_ids), "parent_asin", "semi")
    details = products.select(
        "parent_asin", "product_text", finite_or_null(col("price")).alias("price")
    )
    with_stats = join_lookup(
        results, compute_review_stats(reviews), "parent_asin", "left"
    )
    enriched = join_lookup(with_stats, details, "parent_asin", "left")
    return enriched.select(
        *results.columns, *REVIEW_STAT_COLUMNS, "product_text", "price"
    )


def load_month() -> Column:
    """Return the first day of a review's ingestion month, regardless of its event time."""
    return trunc(col("received_at").cast("date"), "month").alias("load_month")


def received_since(start_date: datetime.date) -> Column:
    """Build a ``received_at`` predicate that can be pushed down to skip files of earlier loads."""
    return col("received_at") >= lit(start_date).cast("timestamp_ntz")


def compute_running_sums(
    reviews: DataFrame, previous_sums: DataFrame | None = None
) -> DataFrame:
    """Compute cumulative ``REVIEW_SUM_COLUMNS`` per product and load month with ``new_reviews``.

    ``previous_sums`` is this function's output for the months before those in ``reviews``.
    """
    monthly = review_sums(reviews, load_month()).withColumn(
        "new_reviews", col("review_count")
    )
    if previous_sums is not None:
        opening_totals = previous_sums.groupBy("parent_asin").agg(
            *(max_by(name, "load_month").alias(name) for name in REVIEW_SUM_COLUMNS)
        )
        monthly = monthly.unionByName(opening_totals, allowMissingColumns=True)
    window = Window.partitionBy("parent_asin").orderBy(asc_nulls_first("load_month"))
    running_sums = monthly.withColumns(
        {name: F.sum(name).over(window) for name in REVIEW_SUM_COLUMNS}
    )
    return running_sums.filter(col("load_month").isNotNull())


def weekly_sums(reviews: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Sum ratings per product and event week, and count late-arriving reviews."""
    week_start = trunc(col("ts").cast("date"), "week").alias("week_start")
    deadline = col("ts") + make_dt_interval(hours=lit(late_after_hours))
    return (
        filter_countable_reviews(reviews)
        .filter(col("ts").isNotNull())
        .groupBy("parent_asin", week_start)
        .agg(
            count("*").alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            count_if(col("received_at") > deadline).alias("late_reviews"),
        )
    )


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate reviews that differ only in ``first_received_at``, keeping the earliest."""
    dedup_keys = deliveries.drop("first_received_at").columns
    return deliveries.groupBy(*dedup_keys).agg(
        F.min("first_received_at").alias("first_received_at")
    )


def rank_products_per_feature(
    products: DataFrame,
    reviews: DataFrame,
    k: int,
    min_reviews: int,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return the ``k`` top-rated products and the eligible count per feature and price bucket."""
    group_keys = ["feature", "price_bucket"]
    eligible_stats = compute_review_stats(reviews).filter(
        col("review_count") >= min_reviews
    )
    tagged_products = with_features(products, rules.features).select(
        "parent_asin",
        "key_features",
        labels.price_bucket(col("price"), rules.price_segments).alias("price_bucket"),
    )
    candidates = materialize(
        tagged_products.join(eligible_stats, "parent_asin")
    ).withColumn("feature", explode("key_features"))
    sort_order = [desc("avg_rating"), desc("review_count"), "parent_asin"]
    group_counts = candidates.groupBy(*group_keys).agg(
        count("*").alias("eligible_products")
    )
    return (
        top_k_per_group(candidates, group_keys, sort_order, k)
        .join(broadcast(group_counts), group_keys)
        .select(
            *group_keys,
            "rank",
            "parent_asin",
            "avg_rating",
            "review_count",
            "eligible_products",
        )
    )
