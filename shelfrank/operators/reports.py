"""Build one nested report per request with its results, picks and explanatory text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    flatten,
    lower,
    map_entries,
    struct,
    transform,
)

from shelfrank.functions import labels, narrative
from shelfrank.operators import picks
from shelfrank.rules import Rules


def with_product_family(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``product_family``, inferred from the query and the shortlisted titles."""
    combined_text = lower(concat_ws(" ", "query", "top_results.title"))
    family = labels.product_family(col("_wording"), rules.families).alias(
        "product_family"
    )
    return nested.withColumn("_wording", combined_text).select(*nested.columns, family)


def common_features(rules: Rules = Rules()) -> Column:
    """Return the most frequent features in the shortlist as ``(feature, product_count)``."""
    all_features = flatten("top_results.key_features")
    return F.slice(labels.count_features(all_features), 1, rules.top_attributes)


def build_payloads(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add the picks and top attributes used in report text to annotated, nested shortlists."""
    attributes = common_features(rules)["feature"]
    return picks.with_picks(nested, rules).withColumn("top_attributes", attributes)


def build_reports(results: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Build reports from enriched rankings. Records keep all input columns, even unknown ones."""
    nested = picks.nest_by_request(
        picks.annotate(picks.build_shortlist(results, rules), rules)
    )
    why_best = narrative.why_best_columns(rules.verified_share_above)[
        "why_best_overall"
    ]
    return build_payloads(with_product_family(nested, rules), rules).select(
        "request_id",
        "query",
        "product_family",
        "top_attributes",
        picks.BEST_OVERALL,
        picks.BEST_VALUE,
        "specialized_picks",
        "top_results",
        narrative.overview_columns()["overview"].alias("overview"),
        why_best.alias("why_best_overall"),
    )


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Replace each nested product record with its ``parent_asin``."""

    def summarize_slot(entry: Column) -> Column:
        parent_asin = entry["value"]["parent_asin"]
        return struct(entry["key"].alias("slot"), parent_asin.alias("parent_asin"))

    product_keys = {
        name: col(name)["parent_asin"]
        for name in (picks.BEST_OVERALL, picks.BEST_VALUE, "top_results")
    }
    slots = transform(map_entries("specialized_picks"), summarize_slot)
    return reports.withColumns({**product_keys, "specialized_picks": slots})
