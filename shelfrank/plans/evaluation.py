"""Jobs that evaluate the rating model and the effect of personalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import evaluation, ranking, ratings
from shelfrank.operators.backtest import backtest
from shelfrank.operators.skew import Groups
from shelfrank.plans import steps
from shelfrank.session import materialize, run_concurrently
from shelfrank.settings import MIN_RATINGS, RankingSettings
from shelfrank.sources.workspace import Source, Workspace


def score_pairs(spark: SparkSession, data: Source) -> DataFrame:
    """Return the latest and predicted rating for each user-product pair the model can score."""
    workspace = Workspace(spark, data)
    return workspace.model().predict(steps.latest_ratings(workspace).drop("ts"))


def saved_model_rmse(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the saved model's monthly RMSE and coverage to detect model drift."""
    workspace = Workspace(spark, data)
    return evaluation.compute_monthly_errors(
        steps.latest_ratings(workspace), workspace.model()
    )


def baseline_rmse(
    spark: SparkSession, data: Source, *, minimum: int = MIN_RATINGS
) -> DataFrame:
    """Compute the held-out RMSE of mean-rating baselines for comparison with a trained model."""
    filtered_ratings = ratings.drop_sparse(
        steps.latest_ratings(Workspace(spark, data)).drop("ts"), minimum
    )
    return evaluation.compute_baseline_errors(
        materialize(ratings.with_split(filtered_ratings))
    )


def user_ndcg(spark: SparkSession, data: Source, *, depth: int = 10) -> DataFrame:
    """Compute each user's NDCG over the products they rated, ranked by predicted rating."""
    workspace = Workspace(spark, data)
    predictions = workspace.model().predict(steps.latest_ratings(workspace).drop("ts"))
    return evaluation.compute_ndcg(
        predictions, Groups.measure(workspace.read("reviews"), "user_id"), depth
    )


def recommendation_backtest(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    cutoff: str = "2024-10-01",
    k: int = 10,
) -> DataFrame:
    """Backtest the model's top ``k`` recommendations against a popularity baseline.

    Reviews on or after ``cutoff`` are held out. Writes one row per method to ``backtest_report``.
    """
    workspace = Workspace(spark, data, out)
    return workspace.store(
        backtest(workspace.read("reviews"), workspace.model(), cutoff, k),
        "backtest_report",
    )


def cold_start_coverage(spark: SparkSession, data: Source) -> DataFrame:
    """Count the candidates per request that personalization drops due to cold start."""
    workspace = Workspace(spark, data)
    hits = workspace.read("search_hits")
    requests = workspace.read("search_requests")
    return evaluation.compute_cold_start_coverage(hits, requests, workspace.model())


def personalization_shift(
    spark: SparkSession, data: Source, *, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Compare each request's personalized ranking with its semantic-only ranking."""
    workspace = Workspace(spark, data)
    hits = workspace.read("search_hits").drop("title")
    requests = workspace.read("search_requests")
    aggregator = Groups.measure(hits, "request_id")
    ranked_hits = ranking.personalize(
        hits, requests, workspace.model(), settings, groups=aggregator
    )
    return evaluation.compute_personalization_shift(ranked_hits, aggregator)


def blend_weight_sweep(
    spark: SparkSession, data: Source, *, percents: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Evaluate semantic weights on past searches, treating later positive reviews as relevant."""
    workspace = Workspace(spark, data)
    hits = workspace.read("search_hits").drop("title")
    reviews = workspace.read("reviews")
    requests = workspace.read("search_requests", needs=["requested_at"])
    model = workspace.model()
    relevant_pairs, aggregator = run_concurrently(
        spark,
        lambda: materialize(evaluation.get_relevant_pairs(hits, requests, reviews)),
        lambda: Groups.measure(hits, "request_id"),
    )
    judged_requests = requests.join(
        relevant_pairs.select("request_id").distinct(), "request_id"
    )
    ranked_hits = ranking.personalize(hits, judged_requests, model, groups=aggregator)
    return evaluation.sweep_blend_weights(
        ranked_hits, relevant_pairs, aggregator, percents
    )
