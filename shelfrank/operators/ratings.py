"""Build the rating matrix for model training from raw reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, row_number, struct, when

from shelfrank.functions.numeric import stable_percentile
from shelfrank.functions.text import is_non_empty
from shelfrank.operators.screening import RowValidator
from shelfrank.operators.skew import exclude_keys
from shelfrank.session import materialize
from shelfrank.settings import MIN_RATINGS

PAIR_KEYS = ["user_id", "parent_asin"]


def has_stars() -> Column:
    """Check that the rating is between 1 and 5. NaN sorts above every number, so it also fails."""
    return col("rating").between(1, 5)


REVIEW_VALIDATOR = RowValidator(
    missing_user=lambda: is_non_empty(col("user_id")),
    missing_product=lambda: is_non_empty(col("parent_asin")),
    bad_rating=has_stars,
)


def newest_per_pair(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user-product pair.

    Null timestamps count as oldest, and ties go to the highest rating.
    """
    latest = ratings.groupBy(*PAIR_KEYS).agg(
        F.max(struct("ts", "rating")).alias("newest")
    )
    return latest.select(*PAIR_KEYS, "newest.rating", "newest.ts")


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-product pair."""
    return newest_per_pair(REVIEW_VALIDATOR.passed(reviews))


def _unpivot_ids(ratings: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the ``keys`` of each rating into rows of ``column`` and ``id``."""
    return ratings.unpivot([], list(keys), "column", "id")


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per product, in one table keyed by ``column`` and ``id``."""
    return _unpivot_ids(ratings, *PAIR_KEYS).groupBy("column", "id").count()


def _select_ids(counts: DataFrame, key: str) -> DataFrame:
    return counts.filter(col("column") == key).select(col("id").alias(key))


def drop_sparse(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Keep ratings whose user and product both have at least ``min_ratings`` before filtering."""
    filtered = materialize(ratings)
    counts = materialize(count_ratings_per_id(filtered))
    is_sparse = col("count") < min_ratings
    sparse = counts.filter(is_sparse)
    dense = counts.filter(~is_sparse)
    for key in PAIR_KEYS:
        filtered = exclude_keys(
            filtered, _select_ids(sparse, key), _select_ids(dense, key)
        )
    return filtered


def count_ratings_by(
    ratings: DataFrame, key: str, output_column: str = "rating_count"
) -> DataFrame:
    """Count ratings per user or per product."""
    return ratings.groupBy(key).agg(count("*").alias(output_column))


def with_split(
    ratings: DataFrame,
    train_percent: int = 80,
    seed: int = 42,
    pair: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), determined only by the seed and the pair."""
    hash_bucket = stable_percentile(concat_ws("|", lit(str(seed)), *pair))
    return ratings.withColumn(
        "split", when(hash_bucket < train_percent, "train").otherwise("test")
    )


def filter_split(ratings: DataFrame, split: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows from the output of ``with_split``."""
    return ratings.filter(col("split") == split).drop("split")


def get_first_users(ratings: DataFrame, num_users: int) -> DataFrame:
    """Return the ``num_users`` users with the lowest IDs, with their index and rating count."""
    first_users = (
        count_ratings_by(ratings, "user_id").orderBy("user_id").limit(num_users)
    )
    index = row_number().over(Window.orderBy("user_id")).cast("long") - 1
    return first_users.select("user_id", index.alias("user_idx"), "rating_count")
