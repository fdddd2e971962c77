"""Backtest recommendations against the products users rated highly after a cutoff date."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    element_at,
    least,
    lit,
    some,
    try_divide,
)

from shelfrank.operators.lookups import ITEM, KINDS, USER
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.ratings import PAIR_KEYS, REVIEW_VALIDATOR, count_ratings_by
from shelfrank.operators.recommending import recommend
from shelfrank.operators.skew import join_lookup
from shelfrank.session import materialize, run_concurrently

_MIN_LIKED_RATING = 4


def popularity_model(model: RatingModel, history: DataFrame) -> RatingModel:
    """Build a baseline over the same users and products that scores by reviewer count."""
    items = model.trained(ITEM).join(
        count_ratings_by(history, ITEM.id), ITEM.id, "left"
    )
    reviewer_count = coalesce("rating_count", lit(0)).cast("double")
    return RatingModel(
        model.trained(USER).withColumn("factors", array(lit(1.0))),
        materialize(items.withColumn("factors", array(reviewer_count))),
        replace(model.settings, rank=1),
    )


def _aggregate_metrics(
    recs: DataFrame, targets: DataFrame, eval_users: DataFrame, k: int
) -> DataFrame:
    """Aggregate recall@k, NDCG@k and summary counts into a single row.

    Every evaluated user has at least one candidate, so counting rank-1 rows counts the users.
    """
    idcg_values = lit(list(accumulate(1 / log2(position + 2) for position in range(k))))
    idcg = element_at(idcg_values, least("targets", lit(k)).cast("int"))
    labeled = recs.join(targets.withColumn("hit", lit(1)), PAIR_KEYS, "left").fillna(
        {"hit": 0}
    )
    hit = col("hit")
    n_users = count_if(col("rank") == 1)
    return labeled.join(eval_users, "user_id").agg(
        n_users.alias("judged_users"),
        count_if(hit == 1).alias("hits"),
        count_distinct("parent_asin").alias("products_shown"),
        try_divide(F.sum(hit / col("targets")), n_users).alias(f"recall_{k}"),
        try_divide(F.sum(hit / F.log2(col("rank") + 1) / idcg), n_users).alias(
            f"ndcg_{k}"
        ),
    )


def backtest(reviews: DataFrame, model: RatingModel, cutoff: str, k: int) -> DataFrame:
    """Evaluate each user's top ``k`` recommendations from ``model`` and the ``popular`` baseline.

    Reviews before ``cutoff`` or with a null timestamp form a user's history, whose products are
    not recommended again. Targets are the model's other products that the user rated 4 or higher.
    """
    is_history = col("ts").isNull() | (col("ts") < lit(cutoff).cast("timestamp_ntz"))
    pairs = materialize(
        REVIEW_VALIDATOR.passed(reviews)
        .groupBy(*PAIR_KEYS)
        .agg(some(is_history).alias("is_history"), F.max("rating").alias("rating"))
    )
    history = pairs.filter("is_history")
    targets = pairs.filter(
        ~col("is_history") & (col("rating") >= _MIN_LIKED_RATING)
    ).select(*PAIR_KEYS)
    for kind in KINDS:
        targets = join_lookup(targets, model.trained(kind), kind.id, "semi")
    targets = materialize(targets)
    eval_users = materialize(count_ratings_by(targets, "user_id", "targets"))

    def evaluate(method: str, scorer: RatingModel) -> DataFrame:
        recs = recommend(scorer, k, users=eval_users, seen=history)
        return _aggregate_metrics(recs, targets, eval_users, k).select(
            lit(method).alias("method"), "*"
        )

    model_metrics, baseline_metrics = run_concurrently(
        reviews.sparkSession,
        lambda: evaluate("model", model),
        lambda: evaluate("popular", popularity_model(model, history)),
    )
    return model_metrics.union(baseline_metrics)
