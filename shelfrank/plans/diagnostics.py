"""Diagnostic jobs for inspecting intermediate search, ranking and explanation results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from shelfrank.operators import evaluation, picks, reports, search
from shelfrank.operators.recommending import recommend
from shelfrank.rules import Rules
from shelfrank.session import run_concurrently
from shelfrank.settings import TARGET_RECALL, VECTOR_SIZE
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace


def score_bounds(spark: SparkSession, data: Source) -> DataFrame:
    """Return raw score ranges per request. Min-max scaling maps even a narrow range to [0, 1]."""
    workspace = Workspace(spark, data)
    hits = workspace.read("search_hits")
    requests = workspace.read("search_requests")
    return evaluation.compute_score_bounds(hits, requests, workspace.model())


def feature_counts(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Count each request's shortlisted products per feature, including features a report omits."""
    results = spread(Workspace(spark, data).read("archived_results"), by=["request_id"])
    shortlists = picks.nest_by_request(
        picks.annotate(picks.build_shortlist(results, rules), rules), ["key_features"]
    )
    counts_col = reports.common_features(
        replace(rules, top_attributes=len(rules.features))
    )
    return shortlists.select("request_id", inline(counts_col))


def approx_search_recall(
    spark: SparkSession,
    data: Source,
    *,
    k: int = 100,
    recall: float = TARGET_RECALL,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Compute per-request recall@k of approximate search against exact search."""
    workspace = Workspace(spark, data)
    requests = workspace.read("search_requests", needs=["query_embedding"])
    product_vectors = workspace.read("product_vectors")
    approx_hits, exact_hits = run_concurrently(
        spark,
        lambda: search.Retriever(spread(product_vectors), k, size, recall).nearest(
            requests
        ),
        lambda: search.Retriever(product_vectors, k, size).nearest(requests),
    )
    return search.compute_recall(approx_hits, exact_hits)


def recommendation_reach(
    spark: SparkSession, data: Source, *, k: int = 10
) -> DataFrame:
    """Count the users that each product is recommended to, as a measure of popularity bias."""
    workspace = Workspace(spark, data)
    model = workspace.model()
    return evaluation.reach(recommend(model, k), model, workspace.read("reviews"))
