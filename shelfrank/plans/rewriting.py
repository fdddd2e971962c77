"""Jobs that read generated reports and rewrite them with a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.batching import TextModel
from shelfrank.operators import rewriting
from shelfrank.plans import steps
from shelfrank.session import run_concurrently
from shelfrank.sources.layout import spread
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Source, Workspace


def _read_drafts(workspace: Workspace, *needs: str) -> DataFrame:
    return spread(workspace.read("report_drafts", needs=needs))


def polish_reports(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    generator: TextModel | None = None,
) -> DataFrame:
    """Add rewritten text to each report, falling back to the draft if the completion is invalid.

    Uses ``generator`` if given, otherwise the ``completion`` column. Writes JSON Lines to
    ``polished_reports``, and invalid report documents to ``rejected_drafts``.
    """
    workspace = Workspace(spark, data, out)
    drafts = _read_drafts(workspace)
    stages = StageTracker(workspace, resume=False)
    polished, _ = run_concurrently(
        spark,
        lambda: steps.polished_reports(stages, drafts, generator),
        lambda: workspace.store(
            rewriting.get_invalid_drafts(drafts), "rejected_drafts"
        ),
    )
    return polished


def read_reports(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Flatten JSON reports to one row per result; write invalid ones to ``rejected_drafts``."""
    workspace = Workspace(spark, data, out)
    drafts = _read_drafts(workspace).drop("completion")
    workspace.store(rewriting.get_invalid_drafts(drafts), "rejected_drafts")
    return rewriting.explode_report_results(drafts)


def rewrite_prompt(
    spark: SparkSession, data: Source, *, template: str = rewriting.PROMPT
) -> DataFrame:
    """Build the language model rewrite prompt for each valid report."""
    valid_drafts = rewriting.get_valid_drafts(_read_drafts(Workspace(spark, data)))
    prompts = rewriting.with_prompt(valid_drafts, template)
    return prompts.select("report_id", *rewriting.DRAFT_FIELDS, "prompt")


def generate_completions(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    generator: TextModel,
    template: str = rewriting.PROMPT,
) -> DataFrame:
    """Generate a completion for each rewrite prompt with the given language model.

    Writes drafts and completions to ``report_drafts``, in the schema ``polish_reports`` expects.
    """
    workspace = Workspace(spark, data, out)
    completions = rewriting.with_completion(
        rewriting.get_valid_drafts(_read_drafts(workspace)), generator, template
    )
    stored = workspace.store(
        completions.select("report_id", "report_json", "completion"), "report_drafts"
    )
    return stored.drop("report_json")


def extract_json_object(spark: SparkSession, data: Source) -> DataFrame:
    """Extract the JSON object from each completion, with a status giving any failure reason."""
    parsed = rewriting.parse_completions(
        _read_drafts(Workspace(spark, data), "completion")
    )
    return parsed.select("report_id", "json_text", "status")


def rewrite_fact_check(spark: SparkSession, data: Source) -> DataFrame:
    """Check accepted rewrites for hallucinated numbers and mentions of ranking internals."""
    valid_drafts = rewriting.get_valid_drafts(
        _read_drafts(Workspace(spark, data), "completion")
    )
    return rewriting.fact_check(rewriting.with_polished_texts(valid_drafts))
