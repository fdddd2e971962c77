"""Persisted pipeline steps shared by multiple jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from shelfrank.models.batching import TextModel
from shelfrank.models.encoders import Encoder
from shelfrank.operators import (
    embedding,
    evaluation,
    lookups,
    ratings,
    rewriting,
    search,
    training,
)
from shelfrank.operators.rating_model import RatingModel
from shelfrank.session import run_concurrently
from shelfrank.settings import AlsSettings
from shelfrank.sources.formats import write_lines
from shelfrank.sources.indexes import load_index, write_index
from shelfrank.sources.layout import spread
from shelfrank.sources.model_store import load_model, save_model
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Workspace

_log = logging.getLogger(__name__)


class RatingMatrix(NamedTuple):
    """Ratings keyed by ID, the user and item lookups, and the index-encoded ratings."""

    ratings: DataFrame
    users: DataFrame
    items: DataFrame
    coded: DataFrame

    def fit(self, settings: AlsSettings) -> RatingModel:
        """Fit a model on the training split, or on all ratings if there is no split."""
        train_ratings = (
            ratings.filter_split(self.coded, "train")
            if "split" in self.coded.columns
            else self.coded
        )
        return training.fit_als(train_ratings, self.users, self.items, settings)


def latest_ratings(workspace: Workspace) -> DataFrame:
    """Read the latest rating for each user-product pair from the ``reviews`` table."""
    reviews = workspace.read(
        "reviews", unused=["helpful_vote", "verified_purchase", "received_at"]
    )
    return ratings.latest_ratings(spread(reviews, by=ratings.PAIR_KEYS))


def write_ratings_and_lookups(
    stages: StageTracker,
    latest_ratings: DataFrame,
    min_ratings: int,
    hold_out: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the filtered ratings and both lookups; ``hold_out`` adds a ``split`` to the ratings."""

    def build_interactions() -> DataFrame:
        filtered = ratings.drop_sparse(latest_ratings, min_ratings)
        return ratings.with_split(filtered) if hold_out else filtered

    def write_lookup(kind: lookups.EntityKind) -> DataFrame:
        build = partial(lookups.build_lookup, interactions, kind)
        return stages.table(f"{kind.name}_lookup", build, after=["interactions"])

    interactions = stages.table(
        "interactions", build_interactions, ["reviews"], (min_ratings, hold_out)
    ).drop("ts")
    users, items = run_concurrently(
        stages.spark, *(partial(write_lookup, kind) for kind in lookups.KINDS)
    )
    return interactions, users, items


def write_rating_matrix(
    stages: StageTracker,
    latest_ratings: DataFrame,
    min_ratings: int,
    hold_out: bool = False,
) -> RatingMatrix:
    """Write the outputs of ``write_ratings_and_lookups`` plus the encoded ratings."""
    interactions, users, items = write_ratings_and_lookups(
        stages, latest_ratings, min_ratings, hold_out
    )
    encode = partial(lookups.encode, interactions, users, items)
    encoded_ratings = stages.table(
        "encoded_ratings", encode, after=["user_lookup", "item_lookup"]
    )
    return RatingMatrix(interactions, users, items, encoded_ratings)


def fit_and_save_model(
    stages: StageTracker, matrix: RatingMatrix, settings: AlsSettings
) -> RatingModel:
    """Fit the model, save it to ``model`` and return the reloaded copy."""

    def fit_and_save(path: str) -> None:
        save_model(matrix.fit(settings), path)

    path = stages.folder(
        "model", fit_and_save, after=["encoded_ratings"], settings=settings
    )
    return load_model(stages.spark, path)


def evaluate_on_test_set(
    stages: StageTracker, matrix: RatingMatrix, model: RatingModel
) -> DataFrame:
    """Write ``test_predictions`` and ``model_metrics``; return the predictions with ``rmse``."""
    predict = partial(model.predict, ratings.filter_split(matrix.ratings, "test"))
    predictions = stages.table("test_predictions", predict, after=["model"])
    rmse = evaluation.prediction_rmse().alias("rmse")
    compute_metrics = partial(predictions.agg, count("*").alias("test_rows"), rmse)
    metrics = stages.table(
        "model_metrics", compute_metrics, after=["test_predictions"]
    ).first()
    _log.info("Held-out RMSE over %d ratings: %s", metrics.test_rows, metrics.rmse)
    return predictions.withColumn("rmse", lit(metrics.rmse).cast("double"))


def write_text_index(
    stages: StageTracker, products: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed the catalog text and write it to ``index``."""
    write = partial(write_index, embedding.build_index(products, encoder), encoder)
    path = stages.folder("index", write, after=["products"], settings=encoder)
    return load_index(stages.spark, path, encoder)


def search_texts(
    index: DataFrame, requests: DataFrame, encoder: Encoder, k: int, recall: float
) -> DataFrame:
    """Embed the queries and find their nearest products in an index built with the same encoder."""
    query_embeddings = embedding.embed_queries(requests, encoder)
    nearest = search.Retriever(index, k, encoder.size, recall).nearest(query_embeddings)
    return search.with_titles(nearest, index)


def run_text_search(
    stages: StageTracker,
    products: DataFrame,
    requests: DataFrame,
    encoder: Encoder,
    k: int,
    recall: float,
) -> DataFrame:
    """Write the ``index``, search it using the same encoder, and write the results."""
    index = write_text_index(stages, products, encoder)
    run_search = partial(search_texts, index, requests, encoder, k, recall)
    return stages.table(
        "semantic_results", run_search, ["index", "search_requests"], (k, recall)
    )


def polished_reports(
    stages: StageTracker,
    drafts: DataFrame,
    generator: TextModel | None,
    after: Iterable[str] = (),
) -> DataFrame:
    """Write ``polished_reports``. Expensive completions are persisted first, in their own stage."""
    valid_drafts = rewriting.get_valid_drafts(drafts)
    if generator is not None:
        generate_completions = partial(
            rewriting.with_completion, valid_drafts, generator
        )
        valid_drafts = stages.table(
            "completions", generate_completions, after, generator
        )
        after = ["completions"]
    polished = rewriting.with_polished_texts(valid_drafts)
    documents = rewriting.serialize_polished_reports(polished)
    stages.folder("polished_reports", partial(write_lines, documents), after)
    return polished.select(
        "report_id", "query", *rewriting.POLISHED_TEXT_FIELDS, "polished"
    )
