"""Offline evaluation metrics for the rating model and personalized rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    date_format,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.functions import vectors
from shelfrank.functions.labels import first_matching_case
from shelfrank.functions.numeric import is_finite, rmse, weighted_sum
from shelfrank.operators import feedback, ratings
from shelfrank.operators.lookups import ITEM, KINDS, USER, EntityKind
from shelfrank.operators.ranking import (
    ranking_order,
    score_bound_aggregates,
    score_hits,
)
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.skew import Groups, join_lookup

_FIRST_PAGE_SIZE = 10
_POSITIVE_RATINGS = (4, 5)


def prediction_rmse(prediction_column: str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE of a prediction column against ``rating``."""
    return rmse(col(prediction_column), col("rating"))


def evaluate_on_split(split_df: DataFrame, models: Sequence[RatingModel]) -> DataFrame:
    """Compute the scorable test row count and the train and test RMSE of each model, in order.

    The ratings must be encoded with lookups shared by all models. The factors are combined into
    wide tables, so the ratings are joined to them once regardless of the number of models.
    """
    for kind in (USER, ITEM):
        factor_tables = (
            model.table(kind).select(
                kind.idx,
                when(model.is_trained(), col("factors")).alias(f"{kind.name}_{n}"),
            )
            for n, model in enumerate(models)
        )
        split_df = join_lookup(
            split_df,
            reduce(lambda acc, df: acc.join(df, kind.idx), factor_tables),
            kind.idx,
        )

    def build_metrics(n: int, model: RatingModel) -> Column:
        prediction = vectors.fixed_size_dot(
            f"user_{n}", f"item_{n}", model.settings.rank
        )
        train, test = (
            when(col("split") == name, prediction) for name in ("train", "test")
        )
        return struct(
            F.count(test).alias("test_rows"),
            rmse(train, col("rating")).alias("train_rmse"),
            rmse(test, col("rating")).alias("test_rmse"),
        )

    metrics = (build_metrics(n, model) for n, model in enumerate(models))
    return split_df.agg(array(*metrics).alias("rows")).select(inline("rows"))


def compare_models(test: DataFrame, models: Mapping[str, RatingModel]) -> DataFrame:
    """Compute each model's coverage, and its RMSE on the ratings that every model can score."""
    for name, model in models.items():
        test = model.predict(test, keep_cold=True).withColumnRenamed("prediction", name)
    scored_by_all = size(array_compact(array(*models))) == len(models)
    metrics = (
        struct(
            lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            F.count(name).alias("scored_rows"),
            count_if(scored_by_all).alias("shared_rows"),
            rmse(when(scored_by_all, col(name)), col("rating")).alias("rmse"),
        )
        for name in models
    )
    return test.agg(array(*metrics).alias("rows")).select(inline("rows"))


def compute_monthly_errors(latest_ratings: DataFrame, model: RatingModel) -> DataFrame:
    """Compute coverage and RMSE per event month, for ``undated`` ratings, and over ``all``."""
    month = coalesce(date_format(col("ts").cast("date"), "yyyy-MM"), lit("undated"))
    error = col("prediction") - col("rating")
    per_month = (
        model.predict(latest_ratings, keep_cold=True)
        .groupBy(month)
        .agg(F.count("*"), F.count("prediction"), F.sum(error * error))
        .toDF("period", "pairs", "scored_pairs", "squares")
    )
    with_rollup = per_month.withColumn("period", explode(array("period", lit("all"))))
    default_total_row = latest_ratings.sparkSession.sql(
        "SELECT 'all', 0L, 0L, double(NULL)"
    )
    return (
        with_rollup.union(default_total_row)
        .groupBy("period")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("scored_pairs").alias("scored_pairs"),
            sqrt(try_divide(F.sum("squares"), F.sum("scored_pairs"))).alias("rmse"),
        )
    )


def compute_baseline_errors(split_df: DataFrame) -> DataFrame:
    """Compute the test RMSE of predicting the global, per-user and per-item mean train rating."""
    train = ratings.filter_split(split_df, "train")
    scored = ratings.filter_split(split_df, "test")
    for kind in KINDS:
        means = train.groupBy(kind.id).agg(avg("rating").alias(f"{kind.name}_mean"))
        scored = join_lookup(scored, means, kind.id)
    scored = scored.withColumn("global_mean", train.agg(avg("rating")).scalar())
    baselines = ["global_mean", "user_mean", "item_mean"]
    errors = scored.agg(
        F.count("*").alias("test_rows"),
        *(prediction_rmse(name).alias(name) for name in baselines),
    )
    unpivoted = errors.unpivot("test_rows", baselines, "baseline", "rmse")
    return unpivoted.select("baseline", "test_rows", "rmse")


def compute_ndcg(
    scored: DataFrame, user_groups: Groups, k: int = _FIRST_PAGE_SIZE
) -> DataFrame:
    """Compute NDCG@k for each user with at least two scored ratings."""

    def compute_dcg(rank_column: str) -> Column:
        discounted_gain = col("rating") / log2(col(rank_column) + 1)
        return F.sum(when(col(rank_column) <= k, discounted_gain))

    ranked = user_groups.with_rank(scored, "predicted_at", *ranking_order("prediction"))
    ranked = user_groups.with_rank(
        ranked, "deserved_at", desc("rating"), "predicted_at"
    )
    return (
        ranked.groupBy("user_id")
        .agg(
            F.count("*").alias("scored_pairs"),
            compute_dcg("predicted_at").alias("dcg"),
            compute_dcg("deserved_at").alias("ideal_dcg"),
        )
        .filter(col("scored_pairs") >= 2)
        .withColumn("ndcg", col("dcg") / col("ideal_dcg"))
    )


def compute_cold_start_coverage(
    hits: DataFrame, requests: DataFrame, model: RatingModel
) -> DataFrame:
    """Per request, count the candidates the model cannot score and report the user's status."""

    def with_trained_flag(df: DataFrame, kind: EntityKind) -> DataFrame:
        """Add the ``trained`` flag, which is null for unindexed ids."""
        flags = model.table(kind).select(kind.id, model.is_trained().alias("trained"))
        return join_lookup(df, flags, kind.id, "left")

    trained = col("trained")
    candidates = hits.filter(is_finite(col("semantic_score"))).select(
        "request_id", "parent_asin"
    )
    counts = {
        "hits": F.count("*"),
        "unindexed_hits": count_if(trained.isNull()),
        "untrained_hits": count_if(~trained),
        "ranked_hits": count_if(trained),
    }
    coverage = (
        with_trained_flag(candidates.distinct(), ITEM)
        .groupBy("request_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = first_matching_case(
        [
            (col("user_id").isNull(), "guest"),
            (trained, "known"),
            (~trained, "untrained"),
        ],
        "unknown",
    )
    return (
        with_trained_flag(requests.select("request_id", "user_id"), USER)
        .join(coverage, "request_id", "left")
        .withColumn("ranked_hits", when(trained, col("ranked_hits")))
        .select("request_id", status.alias("user_status"), *counts)
        .fillna(0, list(counts))
    )


def compute_score_bounds(
    hits: DataFrame, requests: DataFrame, model: RatingModel
) -> DataFrame:
    """Compute the min and max of both raw scores over each request's scorable candidates."""
    scored = score_hits(hits, requests, model, Groups.measure(hits, "request_id"))
    return scored.groupBy("request_id").agg(
        *(bound.alias(name) for name, bound in score_bound_aggregates().items())
    )


def reach(
    recommendations: DataFrame, model: RatingModel, reviews: DataFrame
) -> DataFrame:
    """Count the users each product is recommended to, alongside its review count."""
    total_users = model.trained(USER).agg(F.count("*")).scalar()
    product_reach = recommendations.groupBy("parent_asin").agg(
        F.count("*").alias("users"),
        (F.count("*") / total_users).alias("user_share"),
        avg("rank").alias("mean_rank"),
    )
    with_stats = feedback.with_review_stats(product_reach, reviews)
    return with_stats.select(*product_reach.columns, "review_count").fillna(
        {"review_count": 0}
    )


def compute_personalization_shift(
    ranked: DataFrame, request_groups: Groups
) -> DataFrame:
    """Measure how much each request's personalized ranking differs from its semantic ranking."""
    with_semantic_rank = request_groups.with_rank(
        ranked, "position", *ranking_order("semantic_score")
    )
    rank_gain = col("position") - col("rank")
    on_both_first_pages = greatest("position", "rank") <= _FIRST_PAGE_SIZE
    return with_semantic_rank.groupBy("request_id").agg(
        F.count("*").alias("candidates"),
        avg(F.abs(rank_gain)).alias("mean_shift"),
        F.max(rank_gain).alias("max_rise"),
        count_if(on_both_first_pages).cast("int").alias("shared_top_10"),
        bool_or((col("rank") == 1) & (rank_gain != 0)).alias("first_changed"),
    )


def get_relevant_pairs(
    candidates: DataFrame, requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the distinct request-product pairs that the user rated positively after searching."""
    request_users = requests.select("request_id", "user_id", "requested_at")
    positive_reviews = reviews.filter(col("rating").between(*_POSITIVE_RATINGS))
    positive_pairs = (
        join_lookup(
            positive_reviews, request_users.select("user_id").distinct(), "user_id"
        )
        .groupBy(struct(*ratings.PAIR_KEYS).alias("pair"))
        .agg(F.max("ts").alias("liked_at"))
    )
    impressions = join_lookup(
        candidates.select("request_id", "parent_asin"), request_users, "request_id"
    )
    return (
        join_lookup(
            impressions.withColumn("pair", struct(*ratings.PAIR_KEYS)),
            positive_pairs,
            "pair",
        )
        .filter(col("liked_at") > col("requested_at"))
        .select("request_id", "parent_asin")
        .distinct()
    )


def sweep_blend_weights(
    ranked: DataFrame,
    relevant: DataFrame,
    request_groups: Groups,
    alpha_pcts: Sequence[int],
) -> DataFrame:
    """Compute MRR and hit rate@10 for each semantic weight, given as a percentage.

    The rank of the first ``relevant`` product is the count of rows ahead of it plus one, which
    avoids a full sort.
    """

    def sort_key(alpha_pct: int) -> Column:
        weight = alpha_pct / 100
        blended = weighted_sum(
            [(col("semantic_norm"), weight), (col("als_norm"), 1 - weight)]
        )
        return struct((-F.round(blended, 9)).alias("score"), "parent_asin")

    def first_relevant_rank(alpha_pct: int) -> Column:
        return count_if(col(f"key_{alpha_pct}") < col(f"first_{alpha_pct}")) + 1

    def build_metrics(alpha_pct: int) -> Column:
        rank = col(f"position_{alpha_pct}")
        return struct(
            lit(alpha_pct).alias("alpha_pct"),
            F.count("*").alias("judged_requests"),
            avg(1 / rank).alias("mrr"),
            avg((rank <= _FIRST_PAGE_SIZE).cast("double")).alias("hit_rate_10"),
        )

    relevance_labels = relevant.withColumn("relevant", lit(True))
    labeled = ranked.join(relevance_labels, ["request_id", "parent_asin"], "left")
    labeled = labeled.select(
        "request_id", "relevant", *(sort_key(p).alias(f"key_{p}") for p in alpha_pcts)
    )
    first_relevant_keys = {
        f"first_{p}": F.min(when(col("relevant"), col(f"key_{p}"))) for p in alpha_pcts
    }
    ranks = (first_relevant_rank(p).alias(f"position_{p}") for p in alpha_pcts)
    return (
        request_groups.with_totals(labeled, **first_relevant_keys)
        .groupBy("request_id")
        .agg(bool_or("relevant").alias("judged"), *ranks)
        .filter("judged")
        .agg(array(*map(build_metrics, alpha_pcts)).alias("sweep"))
        .select(inline("sweep"))
    )
