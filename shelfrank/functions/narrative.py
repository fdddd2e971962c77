"""Build a report's overview, top-pick explanation and supporting fields from its nested columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    lit,
    map_entries,
    nullif,
    transform,
    translate,
    when,
)

from shelfrank.functions import text
from shelfrank.rules import UNKNOWN_PRICE

ATTRIBUTES_SHOWN = 4
QUICK_PICKS_SHOWN = 5

_MATCHES_TEMPLATE = "Among the best matches for '{}', these features come up most: {}."
_MATCHES_FALLBACK_TEMPLATE = (
    "The best matches for '{}' each have strengths of their own."
)
_RANKING_METHOD_TEXT = (
    "Their order reflects relevance to your search, personalization and buyer feedback."
)
_TOP_PICK_TEMPLATE = (
    "Our first choice is {}: buyers give it {} stars across {} reviews."
)
_TOP_PICK_FALLBACK_TEXT = (
    "Our first choice earns its place by how well it fits the search."
)
_QUICK_PICKS_HEADING = "Quick picks:"
_QUICK_PICK_TEMPLATE = "- {}: {}"

_WINNER_TEMPLATE = "{} comes out on top, with this in its favour: {}."
_RATING_TEMPLATE = "Buyers give it {} stars across {} reviews."
_VERIFIED_TEXT = "Its feedback is backed by verified purchases."
_PRICE_TEMPLATE = "Its price puts it among the {} products."


def fill_template(template: str, *values: Column) -> Column:
    """Substitute ``values`` verbatim into the ``{}`` placeholders; null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, lit(literal)]
    return concat(*parts)


def _format_review_stats(top_pick: Column) -> dict[str, Column]:
    """Format the top pick's review statistics; null unless it has both a rating and reviews."""
    is_rated = (top_pick["avg_rating"] > 0) & (top_pick["review_count"] > 0)
    return {
        "trust_label": when(is_rated, top_pick["trust_label"]),
        "rating_text": when(is_rated, text.rating_text(top_pick["avg_rating"])),
        "count_text": when(is_rated, text.count_text(top_pick["review_count"])),
    }


def _quick_picks() -> Column:
    def format_pick(entry: Column) -> Column:
        label = initcap(translate(entry["key"], "_", " "))
        return fill_template(
            _QUICK_PICK_TEMPLATE, label, entry["value"]["display_title"]
        )

    main_picks = array(
        fill_template(
            _QUICK_PICK_TEMPLATE, lit("Best overall"), col("best_overall.display_title")
        ),
        fill_template(
            _QUICK_PICK_TEMPLATE, lit("Best value"), col("best_value.display_title")
        ),
    )
    specialized_picks = transform(map_entries("specialized_picks"), format_pick)
    return F.slice(
        concat(array_compact(main_picks), specialized_picks), 1, QUICK_PICKS_SHOWN
    )


def overview_columns() -> dict[str, Column]:
    """Return the supporting columns followed by ``overview``, the four-paragraph buying summary."""
    attributes = text.join_first_n(col("top_attributes"), ATTRIBUTES_SHOWN)
    review_stats = _format_review_stats(col("best_overall"))
    quick_picks = _quick_picks()
    matches = fill_template(
        _MATCHES_TEMPLATE, col("query"), nullif(attributes, lit(""))
    )
    paragraphs = [
        coalesce(matches, fill_template(_MATCHES_FALLBACK_TEMPLATE, col("query"))),
        lit(_RANKING_METHOD_TEXT),
        coalesce(
            fill_template(_TOP_PICK_TEMPLATE, *review_stats.values()),
            lit(_TOP_PICK_FALLBACK_TEXT),
        ),
        concat_ws("\n", lit(_QUICK_PICKS_HEADING), quick_picks),
    ]
    return {
        "attributes_text": attributes,
        **review_stats,
        "quick_picks": quick_picks,
        "overview": concat_ws("\n\n", *paragraphs),
    }


def why_best_columns(verified_ratio_threshold: float) -> dict[str, Column]:
    """Return the supporting columns followed by ``why_best_overall``, the top-pick explanation."""
    top_pick = col("best_overall")
    review_stats = _format_review_stats(top_pick)
    features = text.feature_text(top_pick["key_features"])
    is_verified = top_pick["verified_purchase_ratio"] > verified_ratio_threshold
    segment = nullif(top_pick["price_bucket"], lit(UNKNOWN_PRICE))
    sentences = [
        fill_template(_WINNER_TEMPLATE, top_pick["display_title"], features),
        fill_template(
            _RATING_TEMPLATE, review_stats["rating_text"], review_stats["count_text"]
        ),
        when(is_verified, _VERIFIED_TEXT),
        fill_template(_PRICE_TEMPLATE, segment),
    ]
    return {
        "parent_asin": top_pick["parent_asin"],
        "display_title": top_pick["display_title"],
        "feature_text": features,
        "rating_text": review_stats["rating_text"],
        "count_text": review_stats["count_text"],
        "mentions_verified": is_verified,
        "price_segment": segment,
        "why_best_overall": concat_ws(" ", *sentences),
    }
