"""Data quality counts and summary statistics for profiling data before a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    try_divide,
    when,
)

from shelfrank.functions.numeric import finite_or_null
from shelfrank.operators import ratings

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def _coalesce_zero(total: Column) -> Column:
    return coalesce(total, lit(0))


def count_failures(
    df: DataFrame,
    checks: dict[str, Column],
    link: tuple[str, str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its checked and failed row counts, using a single scan.

    ``checks`` maps each check name to the condition a valid row must meet. ``link`` adds a
    referential integrity check, given as name, join key and reference table. Rows are
    pre-aggregated by key before that join, so a hot key costs no more than any other.
    """
    failure_counts = [
        count_if(~condition.eqNullSafe(True)).alias(name)
        for name, condition in checks.items()
    ]
    counts = [count("*").alias("rows_checked"), *failure_counts]
    if link is None:
        totals = df.agg(*counts)
    else:
        name, key, reference = link
        reference_keys = reference.select(key, lit(0).alias(name))
        per_key = df.groupBy(key).agg(*counts).join(reference_keys, key, "left")
        per_key = per_key.withColumn(name, coalesce(name, "rows_checked")).drop(key)
        totals = per_key.agg(
            *(_coalesce_zero(F.sum(column)).alias(column) for column in per_key.columns)
        )
    results = totals.unpivot("rows_checked", None, "check_name", "rows_failed")
    return results.select("check_name", "rows_checked", "rows_failed")


def profile_rating_matrix(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize the size, sparsity and skew of the rating matrix in one row."""
    pairs = (
        ratings.REVIEW_VALIDATOR.passed(reviews).select(*ratings.PAIR_KEYS).distinct()
    )
    catalog = products.selectExpr(
        "'parent_asin' AS `column`", "parent_asin AS id", "1 AS listed"
    )
    per_user, per_product = (
        when(col("column") == key, col("count")) for key in ratings.PAIR_KEYS
    )
    matrix_size = count(per_user).cast("double") * count(per_product)
    return (
        ratings.count_ratings_per_id(pairs)
        .join(catalog, ["column", "id"], "full")
        .agg(
            count("listed").alias("catalog_products"),
            reviews.agg(count("*")).scalar().alias("review_rows"),
            _coalesce_zero(F.sum(per_user)).alias("rated_pairs"),
            count(per_user).alias("users"),
            count(per_product).alias("rated_products"),
            try_divide(F.sum(per_user), matrix_size).alias("density"),
            _coalesce_zero(F.max(per_user)).alias("max_per_user"),
            _coalesce_zero(F.max(per_product)).alias("max_per_product"),
            count_if(col("count").isNull()).alias("unrated_products"),
        )
    )


def estimate_monthly_activity(reviews: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of users and products.

    A single scan builds two HyperLogLog sketches per month; the running totals merge only those.
    """
    month = trunc(col("ts").cast("date"), "month").alias("month_start")
    sketches = (
        ratings.REVIEW_VALIDATOR.passed(reviews)
        .filter(col("ts").isNotNull())
        .groupBy(month)
        .agg(
            *(hll_sketch_agg(key, _SKETCH_BITS).alias(key) for key in ratings.PAIR_KEYS)
        )
    )

    def estimate_cumulative(key: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(key).over(Window.orderBy("month_start"))
        )

    return sketches.select(
        "month_start",
        hll_sketch_estimate("user_id").alias("active_users"),
        hll_sketch_estimate("parent_asin").alias("rated_products"),
        estimate_cumulative("user_id").alias("users_so_far"),
        estimate_cumulative("parent_asin").alias("products_so_far"),
    )


def estimate_quantiles(
    df: DataFrame, signals: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each signal's finite values in a single scan."""

    def summarize(signal: str) -> Column:
        value = finite_or_null(col(signal)).cast("double")
        scores = percentile_approx(
            value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        )
        return struct(
            lit(signal).alias("signal"),
            count(value).alias("value_count"),
            scores.alias("scores"),
        )

    return (
        df.agg(array(*map(summarize, signals)).alias("summaries"))
        .select(inline("summaries"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select("signal", "pct", "value_count", get("scores", "place").alias("score"))
    )
