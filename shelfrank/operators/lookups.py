"""Lookup tables that map user and product ids to integer indexes for matrix factorization."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
)

from shelfrank.operators.skew import (
    broadcast_if_small,
    join_lookup,
    with_global_row_number,
)
from shelfrank.session import materialize


class EntityKind(NamedTuple):
    """An entity type in the rating matrix (user or item) and its column names."""

    name: str
    id: str
    idx: str


USER = EntityKind("user", "user_id", "user_idx")
ITEM = EntityKind("item", "parent_asin", "item_idx")
KINDS = (USER, ITEM)


def build_lookup(ratings: DataFrame, kind: EntityKind) -> DataFrame:
    """Assign zero-based indexes to the distinct ids in code point order."""
    return with_global_row_number(
        ratings.select(kind.id).distinct(), [kind.id], kind.idx
    )


def build_new_lookup_entries(
    ratings: DataFrame, lookup: DataFrame, kind: EntityKind
) -> DataFrame:
    """Assign indexes to ids missing from ``lookup``, starting after its highest index."""
    new_ids = ratings.select(kind.id).distinct().join(lookup, kind.id, "anti")
    offset = lookup.agg(coalesce(F.max(kind.idx) + 1, lit(0))).scalar()
    return with_global_row_number(new_ids, [kind.id], kind.idx).withColumn(
        kind.idx, col(kind.idx) + offset
    )


def with_indexes(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add user and item indexes after the id columns, dropping ratings with an unmatched id."""
    indexed = join_lookup(join_lookup(ratings, users, USER.id), items, ITEM.id)
    other_columns = ratings.drop(USER.id, ITEM.id).columns
    return indexed.select(USER.id, ITEM.id, USER.idx, ITEM.idx, *other_columns)


def encode(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace user and item ids with their indexes."""
    return with_indexes(ratings, users, items).drop(USER.id, ITEM.id)


def encode_integers(
    ratings: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Like ``encode``, for integer ids and lookups from ``build_lookup``.

    These lookups index ids in sorted order, so each range of 64 ids compresses to one row: a bitmap
    of the ids present and the index of the first. Ratings are shuffled only if the compressed
    lookup still exceeds one block.
    """
    encoded = ratings
    for kind, lookup in zip(KINDS, (users, items)):
        word_idx = shiftright(kind.id, 6).alias("_word")
        bit_mask = expr(f"shiftleft(1L, int({kind.id} & 63))")
        lower_bits = expr(f"~shiftleft(-1L, int({kind.id} & 63))")
        bitmaps = materialize(
            lookup.groupBy(word_idx).agg(
                bit_or(bit_mask).alias("_bits"), F.min(kind.idx).alias("_first")
            )
        )
        index = col("_first") + bit_count(col("_bits").bitwiseAND(lower_bits))
        encoded = (
            join_lookup(
                encoded.select("*", word_idx),
                broadcast_if_small(bitmaps, bitmaps.count()),
                "_word",
            )
            .filter(col("_bits").bitwiseAND(bit_mask) != 0)
            .select(*encoded.columns, index.alias(kind.idx))
        )
    return encoded.select(USER.idx, ITEM.idx, *ratings.drop(USER.id, ITEM.id).columns)


def decode(encoded: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Prepend the user and item id columns; an unmatched index yields a null id."""
    decoded = join_lookup(
        join_lookup(encoded, users, USER.idx, "left"), items, ITEM.idx, "left"
    )
    return decoded.select(USER.id, ITEM.id, *encoded.columns)


def union_kinds(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union the user and item tables, with columns ``kind``, ``id`` and, if present, ``idx``."""
    user_df, item_df = (
        df.select(lit(kind.name).alias("kind"), "*").withColumnsRenamed(
            {kind.id: "id", kind.idx: "idx"}
        )
        for kind, df in zip(KINDS, (users, items))
    )
    return user_df.unionByName(item_df)


def select_kind(combined: DataFrame, kind: EntityKind) -> DataFrame:
    """Select one entity kind from the output of ``union_kinds`` and restore its column names."""
    filtered = combined.filter(col("kind") == kind.name).drop("kind")
    return filtered.withColumnsRenamed({"id": kind.id, "idx": kind.idx})
