"""Streaming jobs that maintain tables derived from incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.functions import labels
from shelfrank.operators import feedback, ratings
from shelfrank.rules import Rules
from shelfrank.sources.workspace import Source, Workspace
from shelfrank.streaming.runner import Output, Pace, run_stream


def _clean_reviews(batch: DataFrame) -> DataFrame:
    renamed_df = batch.withColumnRenamed("received_at", "first_received_at")
    return feedback.first_deliveries(ratings.REVIEW_VALIDATOR.passed(renamed_df))


CLEAN_REVIEWS = Output("clean_reviews", _clean_reviews, feedback.first_deliveries)
REVIEW_QUARANTINE = Output("review_quarantine", ratings.REVIEW_VALIDATOR.rejected)
REVIEW_SUMS = Output("review_sums", feedback.review_sums, feedback.add_up)
LATEST_RATINGS = Output(
    "latest_ratings", ratings.latest_ratings, ratings.newest_per_pair
)
WEEKLY_SUMS = Output(
    "weekly_sums",
    feedback.weekly_sums,
    lambda sums_df: feedback.add_up(sums_df, "week_start"),
)


def stream_review_ingest(
    spark: SparkSession, data: Source, out: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Validate and deduplicate incoming reviews into ``clean_reviews``.

    Invalid rows are written to ``review_quarantine`` with a rejection reason.
    """
    return run_stream(
        Workspace(spark, data, out), "reviews", pace, CLEAN_REVIEWS, REVIEW_QUARANTINE
    )


def stream_review_stats(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    pace: Pace = Pace(),
    rules: Rules = Rules(),
) -> DataFrame:
    """Update ``review_sums`` and return each product's review statistics and trust label."""
    sums_df = run_stream(Workspace(spark, data, out), "reviews", pace, REVIEW_SUMS)
    label = labels.trust_label(
        col("avg_rating"), col("review_count"), rules.trust_tiers
    )
    return feedback.derive_stats_from_sums(sums_df).withColumn("trust_label", label)


def stream_latest_ratings(
    spark: SparkSession, data: Source, out: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest rating for each user and product in ``latest_ratings``."""
    return run_stream(Workspace(spark, data, out), "reviews", pace, LATEST_RATINGS)


def stream_weekly_ratings(
    spark: SparkSession, data: Source, out: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate ratings by product and event-time week in ``weekly_sums``, including late data."""
    sums_df = run_stream(Workspace(spark, data, out), "reviews", pace, WEEKLY_SUMS)
    avg_rating = (col("rating_sum") / col("review_count")).alias("avg_rating")
    return sums_df.select(
        "parent_asin", "week_start", "review_count", avg_rating, "late_reviews"
    )
