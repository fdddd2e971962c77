"""Jobs for a single query and user, whose files have no request or query column.

The query and the user are passed as options. Ranking, preview and explanation can also run
standalone on an export provided as the ``search_hits`` or ``archived_results`` table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct

from shelfrank.functions.labels import first_matching_case
from shelfrank.models.encoders import Encoder, HashingEncoder
from shelfrank.operators import embedding, feedback, picks, ranking, reports, search
from shelfrank.operators.lookups import USER
from shelfrank.plans import steps
from shelfrank.rules import Rules
from shelfrank.session import run_concurrently
from shelfrank.settings import RankingSettings
from shelfrank.sources.formats import write_csv, write_json_document
from shelfrank.sources.layout import spread
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Inputs, Source, Workspace

EXAMPLE_QUERY = "wireless headphones for studying"

_REQUEST_ID = 0
_REQUEST_ID_DEFAULTS = {"request_id": _REQUEST_ID}


def _build_request(
    spark: SparkSession, query: str | None, user: str | None
) -> DataFrame:
    columns = {"query": lit(query).cast("string"), "user_id": lit(user).cast("string")}
    return (
        spark.range(_REQUEST_ID, _REQUEST_ID + 1, 1, 1)
        .toDF("request_id")
        .withColumns(columns)
    )


def rank_export(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    user: str | None,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Rerank one query's exported candidates for ``user`` and write ``hybrid_results``."""
    workspace = Workspace(spark, data, out)
    hits = workspace.read("search_hits", fixed=_REQUEST_ID_DEFAULTS)
    hits = hits.select("request_id", "parent_asin", "title", "semantic_score")
    ranked = ranking.personalize(
        hits, _build_request(spark, None, user), workspace.model(), settings
    )
    return workspace.store(
        ranked.select(*ranking.HYBRID_COLUMNS).drop("request_id"), "hybrid_results"
    )


def preview_export(
    spark: SparkSession, data: Source, out: str | None = None, *, k: int = 20
) -> DataFrame:
    """Write one query's top ``k`` exported results to ``preview`` as a single sorted CSV file."""
    workspace = Workspace(spark, data, out)
    results = workspace.read(
        "archived_results", needs=ranking.SCORE_COLUMNS, fixed=_REQUEST_ID_DEFAULTS
    )
    preview = ranking.build_preview(results, k).drop("request_id")
    return write_csv(
        preview.coalesce(1).sortWithinPartitions("rank"), workspace.path("preview")
    )


def explain_export(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    query: str,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write a pretty-printed ``report.json`` explaining the exported results for ``query``."""
    workspace = Workspace(spark, data, out)
    results = workspace.read(
        "archived_results", fixed={**_REQUEST_ID_DEFAULTS, "query": str(query)}
    )
    report = reports.build_reports(results, rules).drop("request_id")
    return write_json_document(report, workspace.path("report.json"))


def single_query_report(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    query: str = EXAMPLE_QUERY,
    user: str | None = None,
    settings: RankingSettings = RankingSettings(),
    rules: Rules = Rules(),
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Search, rank and explain ``query`` for ``user`` (default: the lowest trained user ID).

    Writes ``index``, ``semantic_results``, ``hybrid_results``, ``enriched_results``, ``preview``
    and ``report.json``, and returns the preview rows enriched with their report fields.
    """
    workspace = Workspace(spark, data, out)
    products = workspace.read("products")
    reviews = workspace.read("reviews")
    if user is None:
        user = workspace.model().trained(USER).agg(F.min("user_id")).first()[0]

    def override_input(table: str, output_name: str) -> Inputs:
        return replace(
            workspace.inputs,
            paths={**workspace.inputs.paths, table: workspace.path(output_name)},
        )

    index = steps.write_text_index(StageTracker(workspace), spread(products), encoder)
    retriever = search.Retriever(
        index, settings.candidates, encoder.size, settings.recall
    )
    nearest = retriever.nearest(
        embedding.embed_queries(_build_request(spark, query, user), encoder)
    )
    workspace.store(
        search.with_titles(nearest, index).drop("request_id"), "semantic_results"
    )
    ranking_inputs = override_input("search_hits", "semantic_results")
    hybrid_results = rank_export(
        spark, ranking_inputs, workspace.out, user=user, settings=settings
    )
    workspace.store(
        feedback.enrich(hybrid_results, reviews, products), "enriched_results"
    )
    report_inputs = override_input("archived_results", "enriched_results")
    preview, report = run_concurrently(
        spark,
        lambda: preview_export(spark, report_inputs, workspace.out, k=settings.results),
        lambda: explain_export(
            spark, report_inputs, workspace.out, query=query, rules=rules
        ),
    )

    report_col = col("report")
    entry = get(report_col["top_results"], col("rank") - 1)
    picks_by_role = {
        role: report_col[role] for role in (picks.BEST_OVERALL, picks.BEST_VALUE)
    }
    picks_by_role |= {
        slot.name: report_col["specialized_picks"][slot.name]
        for slot in rules.pick_slots
    }
    role_cases = [
        (pick["parent_asin"] == col("parent_asin"), role)
        for role, pick in picks_by_role.items()
    ]
    return preview.withColumn("report", report.select(struct("*")).scalar()).select(
        "rank",
        "report.query",
        lit(user).cast("string").alias("user_id"),
        *preview.drop("rank").columns,
        *(
            entry[name].alias(name)
            for name in ("display_title", "key_features", "trust_label")
        ),
        first_matching_case(role_cases, None).alias("pick_role"),
        "report.overview",
        "report.why_best_overall",
    )
