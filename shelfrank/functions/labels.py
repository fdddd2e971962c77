"""Column expressions that apply the rule tables in ``shelfrank.rules``."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfrank import rules
from shelfrank.functions.numeric import finite_or_null
from shelfrank.functions.text import has_whole_word, or_empty
from shelfrank.rules import KeywordRule, PriceSegment, TrustTier


def first_matching_case(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value paired with the first true condition, or ``default`` if none matches."""
    return coalesce(
        *(when(condition, value) for condition, value in cases), lit(default)
    )


def listing_text(title: Column, product_text: Column) -> Column:
    """Concatenate and lowercase the title and product text for keyword matching."""
    return lower(concat_ws(" ", or_empty(title), or_empty(product_text)))


def _matches_keywords(text: Column, rule: KeywordRule) -> Column:
    # The substring check short-circuits the much slower word-boundary regex for most rows.
    conditions = [text.contains(fragment) for fragment in rule.fragments]
    conditions += [
        text.contains(word) & has_whole_word(text, [word]) for word in rule.words
    ]
    return reduce(operator.or_, conditions, lit(False))


def extract_features(
    text: Column, features: Sequence[KeywordRule] = rules.FEATURES
) -> Column:
    """Return the feature labels that match lowercase ``text``, in rule order."""
    labels = (
        when(_matches_keywords(text, feature), feature.label).otherwise("")
        for feature in features
    )
    return array_remove(array(*labels), "")


def product_family(
    text: Column, families: Sequence[KeywordRule] = rules.FAMILIES
) -> Column:
    """Return the first product family whose keywords match lowercase ``text``."""
    cases = ((_matches_keywords(text, family), family.label) for family in families)
    return first_matching_case(cases, rules.DEFAULT_FAMILY)


def trust_label(
    rating: Column, reviews: Column, tiers: Sequence[TrustTier] = rules.TRUST_TIERS
) -> Column:
    """Return the first tier whose thresholds the unrounded mean rating and review count meet."""
    cases = (
        ((rating >= t.min_rating) & (reviews >= t.min_reviews), t.label) for t in tiers
    )
    return first_matching_case(cases, rules.DEFAULT_TRUST_LABEL)


def price_bucket(
    price: Column, segments: Sequence[PriceSegment] = rules.PRICE_SEGMENTS
) -> Column:
    """Return the price segment label; null and non-finite prices map to unknown."""
    finite_price = finite_or_null(price)
    cases = ((finite_price < segment.below, segment.label) for segment in segments)
    return first_matching_case(cases, rules.UNKNOWN_PRICE)


def value_bonus(
    bucket: Column, segments: Sequence[PriceSegment] = rules.PRICE_SEGMENTS
) -> Column:
    """Return the best-value score bonus for a price bucket, or 0 for an unrecognized bucket."""
    bonuses = {segment.label: segment.value_bonus for segment in segments}
    bonuses[rules.UNKNOWN_PRICE] = rules.UNKNOWN_PRICE_BONUS
    return first_matching_case(
        ((bucket == name, bonus) for name, bonus in bonuses.items()), 0.0
    )


def count_features(features: Column) -> Column:
    """Count an array's labels as ``(feature, product_count)`` structs.

    Results are sorted by descending count, with ties broken by first occurrence.
    """

    def to_sort_key(feature: Column, index: Column) -> Column:
        neg_count = size(array_remove(features, feature)) - size(features)
        return struct(
            neg_count.alias("order"), index.alias("seen"), feature.alias("feature")
        )

    def to_result(entry: Column) -> Column:
        count = (-entry["order"]).cast("long")
        return struct(entry["feature"].alias("feature"), count.alias("product_count"))

    return transform(
        sort_array(transform(array_distinct(features), to_sort_key)), to_result
    )
