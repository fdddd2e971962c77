"""Jobs that validate and profile the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions.numeric import is_finite
from shelfrank.functions.text import is_non_empty
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.operators import profiling
from shelfrank.operators.ranking import SCORE_COLUMNS
from shelfrank.operators.ratings import has_stars
from shelfrank.settings import VECTOR_SIZE
from shelfrank.sources.workspace import Source, Workspace


def validate_inputs(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Write counts of rows that downstream jobs would skip or fail to join to ``validation_report``.

    A missing table, missing column or wrong column type fails the job with an error naming it.
    """
    workspace = Workspace(spark, data, out)
    products = workspace.read("products")
    index = workspace.read("product_vectors")
    requests = workspace.read("search_requests", needs=["query_embedding"])
    checks = [
        profiling.count_failures(
            products,
            {"product_no_text": is_non_empty(col("product_text"))},
            link=("product_no_vector", "parent_asin", index),
        ),
        profiling.count_failures(
            index, {"vector_unusable": is_valid_vector(col("embedding"), size)}
        ),
        profiling.count_failures(
            workspace.read("reviews"),
            {
                "review_no_user": is_non_empty(col("user_id")),
                "review_bad_rating": has_stars(),
            },
            link=("review_unknown_product", "parent_asin", products),
        ),
        profiling.count_failures(
            requests,
            {"request_unusable_vector": is_valid_vector(col("query_embedding"), size)},
            link=("request_unknown_user", "user_id", workspace.model().users),
        ),
        profiling.count_failures(
            workspace.read("search_hits"),
            {"hit_bad_score": is_finite(col("semantic_score"))},
            link=("hit_unknown_request", "request_id", requests),
        ),
    ]
    return workspace.store(reduce(DataFrame.union, checks), "validation_report")


def dataset_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Return a one-row summary of the rating matrix's size, sparsity and skew."""
    workspace = Workspace(spark, data)
    return profiling.profile_rating_matrix(
        workspace.read("products"), workspace.read("reviews")
    )


def monthly_activity(spark: SparkSession, data: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct users and products, to forecast model growth."""
    return profiling.estimate_monthly_activity(Workspace(spark, data).read("reviews"))


def approx_score_quantiles(
    spark: SparkSession, data: Source, *, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the three ranking scores over all served results."""
    results = Workspace(spark, data).read("archived_results", needs=SCORE_COLUMNS)
    deduplicated = results.dropDuplicates(["request_id", "parent_asin"])
    return profiling.estimate_quantiles(deduplicated, SCORE_COLUMNS, percents)
