"""Each user's exact best products under the rating model.

A score is at most the product of the two factors' lengths (Teflioudi et al., 2015). So a large
catalog is searched in bands: the longest products give each user a score to beat, and a user meets
a shorter band only if it could still beat that.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfrank.functions import vectors
from shelfrank.operators.lookups import KINDS
from shelfrank.operators.neighbors import EXCLUDED, VECTOR, Search, block_rows
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.ratings import PAIR_KEYS
from shelfrank.operators.skew import broadcast_if_small, join_lookup
from shelfrank.operators.tiles import CELL, has_at_most_rows
from shelfrank.session import materialize

_BAND_GROWTH = 4


def _vector_norm() -> Column:
    return vectors.l2_norm(col(VECTOR))


def _compute_norm_boundaries(items: DataFrame, size: int) -> list[float]:
    """Falling lengths that cut the items into ever larger bands; none if they fit one block."""
    block = block_rows(items, size)
    if has_at_most_rows(items, block):
        return []
    first_share = block / 2 / items.count()
    bands = math.ceil(math.log(1 / first_share, _BAND_GROWTH))
    quantiles = [
        max(0.0, 1 - first_share * _BAND_GROWTH**band) for band in range(bands)
    ]
    lengths = items.select(_vector_norm().alias("length"))
    return sorted(
        set(lengths.approxQuantile("length", quantiles, first_share / 4)), reverse=True
    )


def get_tile_candidates(
    search: Search, queries: DataFrame, items: DataFrame, seen: DataFrame | None
) -> DataFrame:
    """At most ``k`` products per user and tile, none of them among the distinct pairs ``seen``.

    A seen pair goes only to the tile in which its user meets its product, and is masked there.
    """
    if seen is None:
        return search.candidates(queries, items)
    count = items.count()
    blocks = max(1, math.ceil(count / block_rows(items, search.size)))
    block = pmod(xxhash64("parent_asin"), lit(blocks)).alias(CELL)
    known = join_lookup(seen, items.select("parent_asin"), "parent_asin", "semi")
    lists = known.groupBy("user_id", block).agg(
        collect_list("parent_asin").alias(EXCLUDED)
    )
    everywhere = queries.withColumn(CELL, explode(sequence(lit(0), lit(blocks - 1))))
    visitors = everywhere.join(lists, ["user_id", CELL], "left")
    if blocks == 1:
        return search.candidates(visitors.drop(CELL), items)
    counts = dict.fromkeys(range(blocks), (queries.count(), count // blocks))
    comparison = search.comparison(queries, items)
    return comparison.within_cells(visitors, items.select("*", block), counts)


def _search_remaining_bands(
    search: Search,
    queries: DataFrame,
    items: DataFrame,
    seen: DataFrame | None,
    leading: DataFrame,
    cuts: list[float],
) -> DataFrame:
    """Candidates from the shorter bands, for the users whose ``leading`` list they could enter."""
    to_beat = leading.filter(col("rank") == search.k).select("user_id", search.score)
    askers = materialize(
        queries.join(to_beat, "user_id", "left").fillna({search.score: -math.inf})
    )

    def from_band(upper: float, lower: float) -> DataFrame:
        in_reach = _vector_norm() * upper * (1 + 1e-9) >= col(search.score)
        band = items.filter((_vector_norm() >= lower) & (_vector_norm() < upper))
        return get_tile_candidates(
            search, askers.filter(in_reach).drop(search.score), band, seen
        )

    return reduce(DataFrame.unionByName, map(from_band, cuts, [*cuts[1:], 0.0]))


def recommend(
    model: RatingModel,
    k: int,
    users: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Rank each trained user's ``k`` best products by ``als_score``.

    ``users`` narrows the result to some ``user_id`` values. Pairs in ``seen`` are passed over
    before the cut, so ``k`` products remain.
    """
    search = Search(k, model.settings.rank, "als_score", cosine=False)
    queries, items = (
        model.trained(kind).withColumnRenamed("factors", VECTOR) for kind in KINDS
    )
    if users is not None:
        chosen = materialize(users.select("user_id").distinct())
        queries = materialize(
            queries.join(broadcast_if_small(chosen, chosen.count()), "user_id")
        )
    if seen is not None:
        seen = materialize(seen.select(*PAIR_KEYS).distinct())

    cuts = _compute_norm_boundaries(items, search.size)
    longest = items.filter(_vector_norm() >= cuts[0]) if cuts else items
    if seen is None:
        ranked = search.top(queries, longest)
    else:
        ranked = search.rank(
            get_tile_candidates(search, queries, longest, seen), *PAIR_KEYS
        )
    if cuts:
        ranked = materialize(ranked)
        challengers = _search_remaining_bands(
            search, queries, items, seen, ranked, cuts
        )
        ranked = search.rank(ranked.unionByName(challengers), *PAIR_KEYS)
    return ranked.select(
        "user_id", "rank", "parent_asin", "user_idx", "item_idx", "als_score"
    )
