"""Streaming jobs that update the search index and process incoming search requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.encoders import Encoder, HashingEncoder
from shelfrank.operators import catalog, embedding, ranking
from shelfrank.operators.search import Retriever
from shelfrank.settings import VECTOR_SIZE, RankingSettings
from shelfrank.sources.indexes import ENCODER_METADATA_FILE
from shelfrank.sources.workspace import Source, Workspace
from shelfrank.streaming.runner import Output, Pace, run_stream

# These two outputs have of_batch set at runtime because it depends on the job's encoder or model.
STREAMED_INDEX = Output("streamed_index", merge=catalog.latest_changes)
ANSWERS = Output(
    "answers",
    schema="request_id long, rank int, parent_asin string, title string, "
    "semantic_score double, als_score double, final_score double",
)
FEED_QUARANTINE = Output("feed_quarantine", catalog.FEED_VALIDATOR.rejected)


def stream_index_updates(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    pace: Pace = Pace(),
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Apply the product change feed, including deletes and late updates, to ``streamed_index``.

    Rows missing a key or timestamp go to ``feed_quarantine``. All runs must use the same encoder.
    """

    def embed_batch(batch: DataFrame) -> DataFrame:
        return embedding.embed_changes(catalog.get_latest_changes(batch), encoder)

    workspace = Workspace(spark, data, out)
    workspace.pin(f"{STREAMED_INDEX.name}/{ENCODER_METADATA_FILE}", encoder)
    index_output = replace(STREAMED_INDEX, of_batch=embed_batch)
    changes = run_stream(workspace, "product_feed", pace, index_output, FEED_QUARANTINE)
    return catalog.drop_deletions(changes).select(
        "parent_asin", "feed_id", "title", "embedding"
    )


def stream_personalized_search(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    pace: Pace = Pace(),
    settings: RankingSettings = RankingSettings(),
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Run ``personalized_search`` on each batch of requests and append results to ``answers``."""
    workspace = Workspace(spark, data, out)
    retriever = Retriever(
        workspace.read("product_vectors"), settings.candidates, size, settings.recall
    )
    products = workspace.read("products")
    model = workspace.model()

    def search_batch(batch: DataFrame) -> DataFrame:
        return ranking.personalized_search(batch, retriever, products, model, settings)

    return run_stream(
        workspace, "search_requests", pace, replace(ANSWERS, of_batch=search_batch)
    )
