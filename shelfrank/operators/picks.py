"""Shortlisting a ranking and choosing its winners.

After the cut a request has at most ``Rules.shortlist_size`` rows, and they lie in one partition.
They are nested into one array, ``top_results``, and every choice is an expression on that array.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    map_values,
    min_by,
    struct,
    transform,
    when,
    zip_with,
)

from shelfrank.functions import labels, text
from shelfrank.functions.numeric import padded_min_max, weighted_sum
from shelfrank.operators.columns import column_named, compute_once
from shelfrank.operators.feedback import REVIEW_STAT_COLUMNS
from shelfrank.operators.ranking import top_results
from shelfrank.operators.tagging import with_features
from shelfrank.rules import Rules

BEST_OVERALL = "best_overall"
BEST_VALUE = "best_value"


def fill_defaults(results: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Make missing text empty and missing figures 0; a missing bucket follows from the price."""
    bucket = coalesce(
        "price_bucket", labels.price_bucket(col("price"), rules.price_segments)
    )
    defaults = dict.fromkeys(("query", "title", "product_text"), "") | dict.fromkeys(
        REVIEW_STAT_COLUMNS, 0
    )
    return results.fillna(defaults).withColumn("price_bucket", bucket)


def build_shortlist(results: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The ranked rows that explanations see, with defaults filled and the first row's query."""
    best = top_results(results, rules.shortlist_size)
    first_query = min_by("query", "rank").over(Window.partitionBy("request_id"))
    return fill_defaults(best.withColumn("query", first_query), rules)


def annotate(shortlisted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add display titles, feature tags and the trust label."""
    short_title = text.short_title(col("title"), rules.title_words)
    trust = labels.trust_label(
        col("avg_rating"), col("review_count"), rules.trust_tiers
    )
    tagged = with_features(
        shortlisted.withColumn("short_title", short_title), rules.features
    )
    return tagged.withColumns(
        {"display_title": col("short_title"), "trust_label": trust}
    )


def nest_by_request(
    shortlisted: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """One row per request, with records of ``rank`` and ``fields`` as ``top_results``, in order.

    By default the records carry every column.
    """
    names = [
        n
        for n in fields or shortlisted.columns
        if n not in ("request_id", "query", "rank")
    ]
    records = collect_list(struct("rank", *map(column_named, names)))
    in_order = array_sort(records, lambda first, second: first["rank"] - second["rank"])
    return shortlisted.groupBy("request_id", "query").agg(in_order.alias("top_results"))


def _min_max_scale(record: Column, figure: str) -> Column:
    figures = col("_rivals")[figure]
    low, high = (bound(figures).cast("double") for bound in (array_min, array_max))
    return padded_min_max(record[figure], low, high)


def _with_winner(
    nested: DataFrame,
    name: str,
    rivals: Column,
    signals_of: Callable[[Column], dict[str, Column]],
    weights: Sequence[tuple[str, float]],
    total: str,
) -> DataFrame:
    """Add the rival with the highest weighted ``total``, as its record plus its signals.

    A null total loses and ties go to the better rank. Without rivals the winner is null.
    """

    def entry(record: Column) -> Column:
        signals = signals_of(record)
        merit = weighted_sum(
            (signals.get(term, record[term]), weight) for term, weight in weights
        )
        shown = (value.alias(signal) for signal, value in signals.items())
        return struct(merit.alias(total), (-record["rank"]).alias("_seniority"), *shown)

    best = array_max(transform("_rivals", entry))
    contested = compute_once(nested.withColumn("_rivals", rivals), _best=best)
    winner = get("top_results", -col("_best._seniority") - 1)
    _, _, *signals = contested.schema["_best"].dataType.names
    for score in [*signals, total]:
        winner = winner.withField(score, col("_best")[score])
    return compute_once(contested, **{name: winner}).drop("_rivals", "_best")


def with_best_overall(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``best_overall``: the product that best combines ranking score and buyer feedback."""

    def signals(record: Column) -> dict[str, Column]:
        return {
            "rating_norm": _min_max_scale(record, "avg_rating"),
            "review_norm": _min_max_scale(record, "review_count"),
            "helpful_norm": _min_max_scale(record, "total_helpful_votes"),
            "verified_norm": record["verified_purchase_ratio"],
        }

    everyone = col("top_results")
    weights = rules.overall_weights
    return _with_winner(
        nested, BEST_OVERALL, everyone, signals, weights, "explanation_rank"
    )


def with_winners(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add ``best_overall``, and then ``best_value`` among the rest, scaled without the former."""

    def signals(record: Column) -> dict[str, Column]:
        return {
            "value_bonus": labels.value_bonus(
                record["price_bucket"], rules.price_segments
            ),
            "rating_norm": _min_max_scale(record, "avg_rating"),
            "review_norm": _min_max_scale(record, "review_count"),
        }

    rest = F.filter(
        "top_results", lambda record: record["rank"] != col("best_overall.rank")
    )
    with_first = with_best_overall(nested, rules)
    return _with_winner(
        with_first, BEST_VALUE, rest, signals, rules.value_weights, "value_rank"
    )


def _winning_ranks() -> Column:
    return array("best_overall.rank", coalesce("best_value.rank", lit(0)))


def _first_available_record(feature: Column, taken: Column) -> Column:
    """The best-ranked record with ``feature`` whose rank is not among those ``taken``."""

    def is_open(record: Column) -> Column:
        has_feature = array_contains(record["key_features"], feature)
        return has_feature & ~array_contains(taken, record["rank"])

    return get(F.filter("top_results", is_open), 0)


def with_picks(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add both winners and ``specialized_picks``, a map from slot to record in slot order.

    Each slot in turn takes the best product with its feature that nothing has taken before.
    """

    def fill(taken: Column, feature: Column) -> Column:
        return array_append(
            taken, coalesce(_first_available_record(feature, taken)["rank"], lit(0))
        )

    def pick(slot: Column, rank: Column) -> Column:
        return when(rank > 0, struct(slot, get("top_results", rank - 1)))

    names = lit([slot.name for slot in rules.pick_slots]).cast("array<string>")
    features = lit([slot.feature for slot in rules.pick_slots]).cast("array<string>")
    ranks = F.slice(
        aggregate(features, _winning_ranks(), fill), 3, len(rules.pick_slots)
    )
    filled = map_from_entries(array_compact(zip_with(names, ranks, pick)))
    return compute_once(with_winners(nested, rules), specialized_picks=filled)


def get_best_per_feature(nested: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per request and ``feature``, the best ``alternative`` to the two winners that has it."""

    def offer(feature: Column) -> Column:
        alternative = _first_available_record(feature, _winning_ranks())
        return struct(feature.alias("feature"), alternative.alias("alternative"))

    offers = transform(array_distinct(flatten("top_results.key_features")), offer)
    made = F.filter(offers, lambda entry: entry["alternative"].isNotNull())
    return with_winners(nested, rules).select("request_id", inline(made))


def compute_exposure(picked: DataFrame, results: DataFrame) -> DataFrame:
    """How often each product is shortlisted and picked, among all requests of ``results``."""
    rank = col("record.rank")
    requests = results.agg(count_distinct("request_id")).scalar()
    ranks_picked = picked.select(
        "top_results",
        col("best_overall.rank").alias("overall"),
        col("best_value.rank").alias("value"),
        map_values("specialized_picks")["rank"].alias("slots"),
    )
    return (
        ranks_picked.withColumn("record", explode("top_results"))
        .groupBy("record.parent_asin")
        .agg(
            count("*").alias("shortlisted"),
            avg(rank).alias("mean_rank"),
            (count("*") / requests).alias("request_share"),
            count_if(rank == col("overall")).alias("overall_wins"),
            count_if(rank == col("value")).alias("value_wins"),
            count_if(array_contains("slots", rank)).alias("slot_wins"),
        )
    )
