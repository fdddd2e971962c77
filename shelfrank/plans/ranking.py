"""Jobs that rank products for users."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import feedback, lookups, ranking
from shelfrank.operators.recommending import recommend
from shelfrank.operators.search import Retriever
from shelfrank.session import materialize
from shelfrank.settings import VECTOR_SIZE, RankingSettings
from shelfrank.sources.formats import write_csv
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace


def personalized_search(
    spark: SparkSession,
    data: Source,
    *,
    settings: RankingSettings = RankingSettings(),
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Retrieve the nearest products for each search request and rerank them by user preference."""
    workspace = Workspace(spark, data)
    requests = workspace.read("search_requests", needs=["query_embedding"])
    retriever = Retriever(
        workspace.read("product_vectors"), settings.candidates, size, settings.recall
    )
    products = workspace.read("products")
    return ranking.personalized_search(
        requests, retriever, products, workspace.model(), settings
    )


def _personalize_hits(
    workspace: Workspace, settings: RankingSettings, **options
) -> DataFrame:
    hits = workspace.read("search_hits")
    requests = workspace.read("search_requests")
    return ranking.personalize(hits, requests, workspace.model(), settings, **options)


def hybrid_rank(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Rerank the given candidates by a weighted blend of relevance and predicted rating.

    Writes ``hybrid_results``.
    """
    workspace = Workspace(spark, data, out)
    ranked = _personalize_hits(workspace, settings).select(*ranking.HYBRID_COLUMNS)
    return workspace.store(ranked, "hybrid_results")


def imported_model_rank(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Rank like ``hybrid_rank``, adding the user and item indexes of an externally trained model.

    Pass the saved MLlib directory as the model, and its lookup tables as ``user_lookup`` and
    ``item_lookup``; none of these inputs is modified. Writes ``hybrid_results``.
    """
    workspace = Workspace(spark, data, out)
    ranked = _personalize_hits(workspace, settings, keep_cold=False).select(
        *ranking.HYBRID_COLUMNS
    )
    lookup_tables = (
        workspace.read(f"{kind.name}_lookup").select(kind.id, kind.idx)
        for kind in lookups.KINDS
    )
    indexed = lookups.with_indexes(ranked, *lookup_tables)
    key_cols = ("request_id", "parent_asin", "user_id")
    return workspace.store(
        indexed.select(*key_cols, *indexed.drop(*key_cols).columns), "hybrid_results"
    )


def hybrid_rank_cold_start(
    spark: SparkSession, data: Source, *, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Rank like ``hybrid_rank``, keeping guests and cold-start users and products (ALS score 0)."""
    ranked = _personalize_hits(Workspace(spark, data), settings, keep_cold=True)
    return ranked.select(
        "request_id", "parent_asin", "is_cold", *ranking.SCORE_COLUMNS, "rank"
    )


def enrich_results(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Enrich the personalized ranking with the query, review stats, text and price for explanations.

    Writes ``enriched_results`` and a CSV copy, ``enriched_results_csv``.
    """
    workspace = Workspace(spark, data, out)
    hits = workspace.read("search_hits")
    requests = workspace.read("search_requests")
    reviews = workspace.read("reviews")
    products = workspace.read("products")
    ranked = ranking.personalize(hits, requests, workspace.model(), settings)
    ranked = ranked.select(*ranking.HYBRID_COLUMNS, "query")
    enriched = workspace.store(
        feedback.enrich(ranked, reviews, products, hits), "enriched_results"
    )
    write_csv(enriched, workspace.path("enriched_results_csv"))
    ranking_cols = ["request_id", "parent_asin", "rank", "title", "final_score"]
    return enriched.select(
        *ranking_cols, *feedback.REVIEW_STAT_COLUMNS, "product_text", "price"
    )


def preview_csv(
    spark: SparkSession, data: Source, out: str | None = None, *, k: int = 20
) -> DataFrame:
    """Export the top ``k`` results per request as CSV to ``preview`` and read them back."""
    workspace = Workspace(spark, data, out)
    results = workspace.read("archived_results", needs=ranking.SCORE_COLUMNS)
    return write_csv(ranking.build_preview(results, k), workspace.path("preview"))


def audience_rank(
    spark: SparkSession,
    data: Source,
    *,
    settings: RankingSettings = RankingSettings(results=10),
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Precompute every known user's personalized results for the most frequent query."""
    workspace = Workspace(spark, data)
    requests = workspace.read("search_requests", needs=["query_embedding"])
    index = workspace.read("product_vectors")
    model = workspace.model()
    top_request = materialize(ranking.get_most_popular_request(requests, size))
    hits = Retriever(index, settings.candidates, size).nearest(top_request)
    query = top_request.select("query").scalar().alias("query")
    ranked = ranking.rank_for_audience(
        hits, replace(model, users=spread(model.users)), settings
    )
    return ranked.select(
        "user_id", "rank", query, "parent_asin", "als_score", "final_score"
    )


def recommend_for_users(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    k: int = 10,
    users: DataFrame | list[str] | None = None,
) -> DataFrame:
    """Write each user's top ``k`` products by predicted rating to ``recommendations``.

    Pass ``users``, a list of IDs or a DataFrame with a ``user_id`` column, to score only those users.
    """
    workspace = Workspace(spark, data, out)
    if isinstance(users, list):
        users = spark.createDataFrame(
            [(user_id,) for user_id in users], "user_id string"
        )
    return workspace.store(recommend(workspace.model(), k, users), "recommendations")


def recommend_unrated(spark: SparkSession, data: Source, *, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` products per user, excluding those the user has already reviewed."""
    workspace = Workspace(spark, data)
    return recommend(workspace.model(), k, seen=workspace.read("reviews")).drop(
        "user_idx", "item_idx"
    )
