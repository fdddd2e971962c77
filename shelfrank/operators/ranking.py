"""Personalized ranking: rerank semantic candidates using the user's predicted ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    lit,
    rank,
    row_number,
)
from pyspark.sql.types import StructType

from shelfrank.functions import matrices, vectors
from shelfrank.functions.numeric import is_finite, min_max, weighted_sum
from shelfrank.operators.columns import null_non_finite
from shelfrank.operators.lookups import ITEM, USER
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.search import Retriever, with_titles
from shelfrank.operators.skew import Groups
from shelfrank.operators.tiles import TiledComparison, TileLayout
from shelfrank.settings import VECTOR_SIZE, RankingSettings

SCORE_COLUMNS = ("semantic_score", "als_score", "final_score")
HYBRID_COLUMNS = (
    "request_id",
    "parent_asin",
    "user_id",
    "title",
    "semantic_score",
    "als_score",
    "semantic_norm",
    "als_norm",
    "final_score",
    "rank",
)

_AUDIENCE_BATCH_SIZE = 5_000
_AUDIENCE_SCHEMA = (
    "user_id string, rank int, parent_asin string, als_score double, final_score double"
)


def ranking_order(score_column: str = "final_score") -> list[Column | str]:
    """Return the sort order for all rankings: score descending, nulls last, ties by lowest key."""
    return [desc_nulls_last(score_column), "parent_asin"]


def score_bound_aggregates() -> dict[str, Column]:
    """Return min and max aggregate expressions for both raw scores."""
    return {
        f"{signal}_{suffix}": agg_fn(f"{signal}_score")
        for signal in ("semantic", "als")
        for suffix, agg_fn in (("min", F.min), ("max", F.max))
    }


def blend_scores(
    scored: DataFrame, groups: Groups, settings: RankingSettings
) -> DataFrame:
    """Min-max scale both scores within each group and rank by their weighted sum."""

    def normalize(signal: str) -> Column:
        return min_max(
            col(f"{signal}_score"), col(f"{signal}_min"), col(f"{signal}_max")
        )

    norm_columns = {
        "semantic_norm": normalize("semantic"),
        "als_norm": normalize("als"),
    }
    final_score = weighted_sum(
        zip(map(col, norm_columns), (settings.semantic_weight, settings.als_weight))
    )
    normalized = groups.with_totals(scored, **score_bound_aggregates()).withColumns(
        norm_columns
    )
    blended = normalized.select(
        *scored.columns, *norm_columns, final_score.alias("final_score")
    )
    return groups.with_rank(blended, "rank", *ranking_order())


def score_hits(
    hits: DataFrame,
    requests: DataFrame,
    model: RatingModel,
    groups: Groups,
    keep_cold: bool = False,
) -> DataFrame:
    """Keep hits with a finite score and add the request's user, its query and ``als_score``."""
    request_users = requests.select("request_id", "user_id", "query")
    request_factors = model.with_factors(request_users, USER, keep_cold)
    candidates = model.with_factors(
        hits.filter(is_finite(col("semantic_score"))), ITEM, keep_cold
    )
    return model.score(groups.join(candidates, request_factors), "als_score")


def personalize(
    hits: DataFrame,
    requests: DataFrame,
    model: RatingModel,
    settings: RankingSettings = RankingSettings(),
    *,
    keep_cold: bool | None = None,
    groups: Groups | None = None,
) -> DataFrame:
    """Deduplicate each request's candidates and rank them for its user.

    Cold-start pairs are dropped before the scores are scaled. With ``keep_cold`` they are kept with
    ``als_score`` 0 and flagged ``is_cold``; the default follows the model's cold-start setting.
    Pass ``groups`` if the number of hits per request is already known.
    """
    if keep_cold is None:
        keep_cold = model.settings.cold_start == "zero"
    groups = groups or Groups.measure(hits, "request_id")
    dedup_keys = ["request_id", "parent_asin"]
    if groups.oversized is None:
        # Duplicates are rare, so defer deduplication to the shuffle that ranking already needs.
        scored = score_hits(hits, requests, model, groups, keep_cold)
        scored = scored.repartition("request_id").dropDuplicates(dedup_keys)
    else:
        scored = score_hits(
            hits.dropDuplicates(dedup_keys), requests, model, groups, keep_cold
        )
    filled = scored.withColumns(
        {
            "is_cold": col("als_score").isNull(),
            "als_score": coalesce("als_score", lit(0.0)),
        }
    )
    return blend_scores(filled, groups, settings)


def personalized_search(
    requests: DataFrame,
    retriever: Retriever,
    products: DataFrame,
    model: RatingModel,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Retrieve each request's candidates, rerank them for its user and keep the top results."""
    eligible_requests = requests
    if model.settings.cold_start == "drop":
        eligible_requests = model.with_factors(requests, USER)
    hits = retriever.nearest(eligible_requests).drop("rank")
    ranked = personalize(hits, requests, model, settings, groups=Groups("request_id"))
    top_results = ranked.filter(col("rank") <= settings.results)
    return with_titles(
        top_results.select("request_id", "rank", "parent_asin", *SCORE_COLUMNS),
        products,
    )


def top_results(results: DataFrame, k: int) -> DataFrame:
    """Rank each request's top ``k`` stored results, removing duplicates and treating NaN as null.

    Duplicates tie on every sort key, so they share a dense rank. Spark applies the rank limit to
    each partition before the shuffle, and only the first row of each tie is kept.
    """
    window = Window.partitionBy("request_id").orderBy(*ranking_order())
    is_first = row_number().over(window) == rank().over(window)
    rank_columns = {"rank": dense_rank().over(window), "_is_first": is_first}
    ranked = null_non_finite(results).withColumns(rank_columns)
    return ranked.filter((col("rank") <= k) & col("_is_first")).drop("_is_first")


def build_preview(results: DataFrame, k: int) -> DataFrame:
    """Return the top results for export, partitioned by request and sorted by rank."""
    preview = top_results(results, k).select(
        "request_id", "rank", "parent_asin", "title", *SCORE_COLUMNS
    )
    return preview.repartition("request_id").sortWithinPartitions("request_id", "rank")


def get_most_popular_request(requests: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return the first request for the most frequent query, among requests with a valid vector."""
    is_valid = col("query").isNotNull() & vectors.is_valid_vector(
        col("query_embedding"), size
    )
    top_query = (
        requests.filter(is_valid)
        .groupBy("query")
        .agg(count("*").alias("times"), F.min("request_id").alias("request_id"))
        .orderBy(desc("times"), "query")
        .limit(1)
    )
    return requests.join(broadcast(top_query), "request_id", "semi")


def rank_for_audience(
    hits: DataFrame, model: RatingModel, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Rank the hits of one search for every trained user, using the same scoring as ``personalize``.

    The hits, at most ``settings.candidates``, are broadcast. Each user's ranking is computed
    within that user's partition, and only the top results are emitted as rows.
    """
    num_factors = model.settings.rank

    def normalize(scores: np.ndarray) -> np.ndarray:
        low = scores.min(axis=-1, keepdims=True)
        return (scores - low) / matrices.replace_zero_divisors(
            scores.max(axis=-1, keepdims=True) - low
        )

    def kernel(candidates: pa.Table, users: pa.Table) -> dict:
        candidates = candidates.sort_by("parent_asin")
        user_factors = matrices.to_matrix(users["factors"], num_factors)
        item_factors = matrices.to_matrix(candidates["item_factors"], num_factors)
        als_scores = matrices.paired_dots(user_factors[:, None, :], item_factors)
        semantic_norm = normalize(candidates["semantic_score"].to_numpy())
        final_scores = (
            settings.semantic_weight * semantic_norm
            + settings.als_weight * normalize(als_scores)
        )
        top_idx = np.argsort(-final_scores, axis=1, kind="stable")[
            :, : settings.results
        ]
        user_idx, position = np.indices(top_idx.shape).reshape(2, -1)
        item_idx = top_idx.ravel()
        return {
            "user_id": users["user_id"].take(user_idx),
            "rank": position + 1,
            "parent_asin": candidates["parent_asin"].take(item_idx),
            "als_score": als_scores[user_idx, item_idx],
            "final_score": final_scores[user_idx, item_idx],
        }

    schema = StructType.fromDDL(_AUDIENCE_SCHEMA)
    return TiledComparison(
        kernel, schema, settings.candidates, _AUDIENCE_BATCH_SIZE
    ).run(
        model.with_factors(hits.select("parent_asin", "semantic_score"), ITEM),
        model.trained(USER).select("user_id", "factors"),
        TileLayout("left"),
    )
