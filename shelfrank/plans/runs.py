"""Multi-stage pipeline jobs that skip completed stages when restarted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from shelfrank.functions.labels import first_matching_case
from shelfrank.functions.vectors import is_valid_vector
from shelfrank.models.batching import TextModel
from shelfrank.models.encoders import Encoder, HashingEncoder
from shelfrank.operators import feedback, ranking, reports, search
from shelfrank.operators.lookups import USER
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.skew import Groups
from shelfrank.plans import steps
from shelfrank.rules import Rules
from shelfrank.session import run_concurrently
from shelfrank.settings import MIN_RATINGS, VECTOR_SIZE, AlsSettings, RankingSettings
from shelfrank.sources.formats import read_json, write_csv, write_json
from shelfrank.sources.layout import spread
from shelfrank.sources.schemas import conform_to_schema
from shelfrank.sources.shards import load_drafts
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Source, Workspace


def _build_hybrid_results(
    semantic: DataFrame,
    requests: DataFrame,
    model: RatingModel,
    settings: RankingSettings,
) -> DataFrame:
    aggregator = Groups("request_id")
    ranked = ranking.personalize(
        semantic.drop("rank"), requests, model, settings, groups=aggregator
    )
    return ranked.select(*ranking.HYBRID_COLUMNS, "query")


def _write_reports(
    stages: StageTracker,
    top_results: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    rules: Rules,
) -> DataFrame:
    enrich = partial(feedback.enrich, top_results, reviews, products)
    enriched = stages.table(
        "enriched_results", enrich, ["hybrid_results", "reviews", "products"]
    )
    results = conform_to_schema(spread(enriched, by=["request_id"]), "archived_results")
    reports_df = reports.build_reports(results, rules)
    path = stages.folder(
        "reports", partial(write_json, reports_df), ["enriched_results"], rules
    )
    return read_json(stages.spark, path, reports_df.schema)


def _write_unanswered_requests(
    stages: StageTracker,
    requests: DataFrame,
    hybrid: DataFrame,
    model: RatingModel,
    searchable: Column,
) -> None:
    reason_cases = [
        (~searchable, "unusable_vector"),
        (col("user_factors").isNull(), "no_user_factors"),
    ]
    reason = first_matching_case(reason_cases, "no_scorable_candidate").alias("reason")
    unanswered = requests.join(hybrid.filter(col("rank") == 1), "request_id", "anti")
    with_user_factors = model.with_factors(unanswered, USER, keep_cold=True)
    select_unanswered = partial(
        with_user_factors.select, "request_id", "query", "user_id", reason
    )
    stages.table("unanswered_requests", select_unanswered, after=["hybrid_results"])


def search_to_report(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    settings: RankingSettings = RankingSettings(),
    rules: Rules = Rules(),
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Run the pipeline from query embeddings to reports, using the existing index and model.

    Writes ``semantic_results``, ``hybrid_results``, ``enriched_results``, ``reports`` and
    ``unanswered_requests``. Rerun with the same ``out`` to resume.
    """
    workspace = Workspace(spark, data, out)
    requests = workspace.read("search_requests", needs=["query_embedding"])
    index = workspace.read("product_vectors")
    products = workspace.read("products")
    reviews = workspace.read("reviews")
    model = workspace.model()
    stages = StageTracker(workspace)

    def retrieve() -> DataFrame:
        retriever = search.Retriever(index, settings.candidates, size, settings.recall)
        return search.with_titles(retriever.nearest(requests), products)

    retrieval_inputs = ["search_requests", "product_vectors", "products"]
    retrieval_params = (settings.candidates, size, settings.recall)
    semantic = stages.table(
        "semantic_results", retrieve, retrieval_inputs, retrieval_params
    )
    personalize = partial(_build_hybrid_results, semantic, requests, model, settings)
    hybrid_inputs = ["semantic_results", "user_model", "item_model"]
    hybrid = stages.table("hybrid_results", personalize, hybrid_inputs, settings)
    top_results = hybrid.filter(col("rank") <= settings.results)
    searchable = is_valid_vector(col("query_embedding"), size)
    reports_df, _ = run_concurrently(
        spark,
        lambda: _write_reports(stages, top_results, reviews, products, rules),
        lambda: _write_unanswered_requests(stages, requests, hybrid, model, searchable),
    )
    return reports.summarize_reports(reports_df)


def discovery_full_run(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    settings: RankingSettings = RankingSettings(),
    rules: Rules = Rules(),
    minimum: int = MIN_RATINGS,
    encoder: Encoder = HashingEncoder(),
    generator: TextModel | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from catalog, reviews and query texts to polished reports.

    Writes the training and ``text_search`` outputs, then ``hybrid_results``, ``preview``,
    ``enriched_results``, ``reports``, ``polished_reports`` and ``unanswered_requests``, and returns
    one row per report result. Rerun with the same ``out`` to resume, or to process new requests
    with the same index and model.
    """
    workspace = Workspace(spark, data, out)
    products = workspace.read("products")
    reviews = workspace.read("reviews")
    requests = workspace.read("search_requests")
    stages = StageTracker(workspace)

    def train() -> tuple[steps.RatingMatrix, RatingModel]:
        matrix = steps.write_rating_matrix(
            stages, steps.latest_ratings(workspace), minimum, hold_out=True
        )
        return matrix, steps.fit_and_save_model(stages, matrix, als)

    def retrieve() -> DataFrame:
        k, recall = settings.candidates, settings.recall
        return steps.run_text_search(
            stages, spread(products), requests, encoder, k, recall
        )

    def write_and_polish_reports(results: DataFrame) -> DataFrame:
        reports_df = _write_reports(stages, results, reviews, products, rules)
        drafts = conform_to_schema(
            load_drafts(spark, workspace.path("reports")), "report_drafts"
        )
        steps.polished_reports(stages, drafts, generator, after=["reports"])
        return reports_df

    (matrix, model), semantic = run_concurrently(spark, train, retrieve)
    personalize = partial(_build_hybrid_results, semantic, requests, model, settings)
    hybrid = stages.table(
        "hybrid_results", personalize, ["semantic_results", "model"], settings
    )
    top_results = hybrid.filter(col("rank") <= settings.results)
    write_preview = partial(
        write_csv, ranking.build_preview(top_results, settings.results)
    )
    reports_df, *_ = run_concurrently(
        spark,
        lambda: write_and_polish_reports(top_results),
        lambda: stages.folder("preview", write_preview, after=["hybrid_results"]),
        lambda: steps.evaluate_on_test_set(stages, matrix, model),
        lambda: _write_unanswered_requests(
            stages, requests, hybrid, model, searchable=lit(True)
        ),
    )
    is_best_overall = col("parent_asin") == col("best_overall.parent_asin")
    ranking_cols = [
        "request_id",
        "rank",
        "user_id",
        "parent_asin",
        *ranking.SCORE_COLUMNS,
    ]
    results = reports_df.select("request_id", "best_overall", inline("top_results"))
    return results.select(*ranking_cols, is_best_overall.alias("is_best_overall"))
