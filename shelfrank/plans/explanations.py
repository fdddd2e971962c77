"""Jobs that select top picks from archived rankings and generate explanations for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    explode,
    inline,
    lit,
    posexplode,
)

from shelfrank.functions import narrative
from shelfrank.operators import picks, reports
from shelfrank.operators.feedback import REVIEW_STAT_COLUMNS
from shelfrank.rules import Rules
from shelfrank.sources.formats import write_json
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace

_SCORING_FIELDS = ("parent_asin", "final_score", *REVIEW_STAT_COLUMNS, "price_bucket")
_DISPLAY_FIELDS = (*_SCORING_FIELDS, "display_title", "key_features", "trust_label")


def _read_archived_results(spark: SparkSession, data: Source) -> DataFrame:
    return spread(Workspace(spark, data).read("archived_results"), by=["request_id"])


def _build_annotated_shortlist(results: DataFrame, rules: Rules) -> DataFrame:
    return picks.annotate(picks.build_shortlist(results, rules), rules)


def _build_nested_shortlist(
    results: DataFrame, rules: Rules, *fields: str
) -> DataFrame:
    """Nest each request's shortlist with only ``fields``, so Spark can prune unused columns."""
    return picks.nest_by_request(_build_annotated_shortlist(results, rules), fields)


def _fields(struct_name: str, *field_names: str) -> list[str]:
    return [f"{struct_name}.{name}" for name in field_names]


def _select_facts(payloads: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return payloads.select(
        "request_id", *(col.alias(name) for name, col in columns.items())
    )


def explain_results(
    spark: SparkSession, data: Source, out: str | None = None, *, rules: Rules = Rules()
) -> DataFrame:
    """Write one nested JSON report per request to ``reports``, and return a summary of each."""
    request_reports = reports.build_reports(_read_archived_results(spark, data), rules)
    return reports.summarize_reports(
        write_json(request_reports, Workspace(spark, data, out).path("reports"))
    )


def shortlist(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Return the top results used in each request's report, with defaults for missing values."""
    product_columns = [
        "parent_asin",
        "title",
        "product_text",
        "final_score",
        *REVIEW_STAT_COLUMNS,
        "price_bucket",
    ]
    shortlisted = picks.build_shortlist(_read_archived_results(spark, data), rules)
    return shortlisted.select("request_id", "rank", "query", *product_columns)


def annotate(spark: SparkSession, data: Source, *, rules: Rules = Rules()) -> DataFrame:
    """Annotate each shortlisted product with a display title, key features and a trust label."""
    annotation_columns = ["short_title", "display_title", "key_features", "trust_label"]
    annotated = _build_annotated_shortlist(_read_archived_results(spark, data), rules)
    return annotated.select("request_id", "rank", "parent_asin", *annotation_columns)


def top_attributes(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Return the most frequent features among each request's shortlisted products."""
    shortlists = _build_nested_shortlist(
        _read_archived_results(spark, data), rules, "key_features"
    )
    exploded = shortlists.select(
        "request_id", posexplode(reports.common_features(rules))
    )
    return exploded.select("request_id", (F.col("pos") + 1).alias("position"), "col.*")


def product_family(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Classify each request into a product family based on its query and shortlisted titles."""
    shortlists = _build_nested_shortlist(
        _read_archived_results(spark, data), rules, "title"
    )
    return reports.with_product_family(shortlists, rules).select(
        "request_id", "product_family"
    )


def best_overall(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Return each request's best product by ranking score and reviews, with score components."""
    request_picks = picks.with_best_overall(
        _build_nested_shortlist(
            _read_archived_results(spark, data), rules, *_SCORING_FIELDS
        ),
        rules,
    )
    score_columns = [
        "rating_norm",
        "review_norm",
        "helpful_norm",
        "verified_norm",
        "explanation_rank",
    ]
    return request_picks.select(
        "request_id",
        *_fields(picks.BEST_OVERALL, "parent_asin", "rank", *score_columns),
    )


def best_value(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Return each request's best-value product, excluding the best-overall pick."""
    request_picks = picks.with_winners(
        _build_nested_shortlist(
            _read_archived_results(spark, data), rules, *_SCORING_FIELDS
        ),
        rules,
    )
    non_null_pick = inline(array_compact(array(picks.BEST_VALUE)))
    score_columns = [
        "price_bucket",
        "value_bonus",
        "rating_norm",
        "review_norm",
        "value_rank",
    ]
    return request_picks.select("request_id", non_null_pick).select(
        "request_id", "parent_asin", "rank", *score_columns
    )


def best_for_feature(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Return the top product per request and feature, excluding best overall and best value."""
    shortlists = _build_nested_shortlist(
        _read_archived_results(spark, data), rules, *_SCORING_FIELDS, "key_features"
    )
    product_columns = _fields("alternative", "parent_asin", "rank", "final_score")
    return picks.get_best_per_feature(shortlists, rules).select(
        "request_id", "feature", *product_columns
    )


def assign_picks(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Greedily assign distinct products to each request's "best for" slots, in slot order."""
    shortlists = _build_nested_shortlist(
        _read_archived_results(spark, data), rules, *_SCORING_FIELDS, "key_features"
    )
    exploded_picks = explode("specialized_picks").alias("slot", "pick")
    slot_order = array_position(
        lit([slot.name for slot in rules.pick_slots]), F.col("slot")
    )
    return (
        picks.with_picks(shortlists, rules)
        .select("request_id", exploded_picks)
        .withColumn("slot_order", slot_order.cast("int"))
        .select("request_id", "slot", "slot_order", "pick.parent_asin", "pick.rank")
    )


def product_exposure(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Count how often each product is shortlisted and picked, to detect overexposure."""
    results = _read_archived_results(spark, data)
    request_picks = picks.with_picks(
        _build_nested_shortlist(results, rules, *_SCORING_FIELDS, "key_features"), rules
    )
    return picks.compute_exposure(request_picks, results)


def overview_text(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Generate each request's buying summary, along with its supporting facts."""
    payloads = reports.build_payloads(
        _build_nested_shortlist(
            _read_archived_results(spark, data), rules, *_DISPLAY_FIELDS
        ),
        rules,
    )
    return _select_facts(payloads, narrative.overview_columns())


def why_best_text(
    spark: SparkSession, data: Source, *, rules: Rules = Rules()
) -> DataFrame:
    """Generate an explanation of each request's best-overall pick, with its supporting facts."""
    request_picks = picks.with_best_overall(
        _build_nested_shortlist(
            _read_archived_results(spark, data), rules, *_DISPLAY_FIELDS
        ),
        rules,
    )
    return _select_facts(
        request_picks, narrative.why_best_columns(rules.verified_share_above)
    )
