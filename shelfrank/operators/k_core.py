"""K-core filtering: prune ratings until every user and product meets a minimum rating count."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    pmod,
    struct,
)

from shelfrank.operators.ratings import PAIR_KEYS, count_ratings_by
from shelfrank.operators.skew import broadcast_if_small, join_lookup
from shelfrank.session import materialize, new_checkpoint_path
from shelfrank.settings import MIN_RATINGS

COUNT_COLUMNS = dict(zip(PAIR_KEYS, ("user_ratings", "item_ratings")))

# A full rewrite is only worthwhile if the pass drops at least this fraction of the ratings.
_REWRITE_THRESHOLD = 0.1
_MIN_BUCKETS = 16


def _with_counts(ratings: DataFrame) -> DataFrame:
    ratings = with_counts = materialize(ratings.drop(*COUNT_COLUMNS.values()))
    for key, count_column in COUNT_COLUMNS.items():
        with_counts = join_lookup(
            with_counts, count_ratings_by(ratings, key, count_column), key
        )
    return materialize(with_counts.select(*ratings.columns, *COUNT_COLUMNS.values()))


def _node_id(key: str) -> Column:
    """Build a prefixed node id so that user and product ids cannot collide."""
    return concat(lit(key[0]), key)


class _Links:
    """Ratings stored as ``node`` to ``other`` edges in both directions, bucketed by ``node``."""

    def __init__(self, ratings: DataFrame, total: int) -> None:
        self._bucket = pmod(F.hash("node"), lit(max(_MIN_BUCKETS, isqrt(total) // 100)))
        edge_structs = (
            struct(
                _node_id(src).alias("node"),
                _node_id(dst).alias("other"),
                col(COUNT_COLUMNS[dst]).alias("had"),
            )
            for src, dst in (PAIR_KEYS, PAIR_KEYS[::-1])
        )
        edges = ratings.select(inline(array(*edge_structs))).withColumn(
            "bucket", self._bucket
        )
        path = new_checkpoint_path(ratings.sparkSession)
        edges.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        self._stored = ratings.sparkSession.read.schema(edges.schema).parquet(path)

    def leaving(self, nodes: DataFrame) -> DataFrame | None:
        """Return the outgoing edges of ``nodes``, scanning only their buckets; None if no nodes."""
        bucket_counts = dict(nodes.groupBy(self._bucket).count().collect())
        if not bucket_counts:
            return None
        candidate_edges = self._stored.filter(col("bucket").isin(list(bucket_counts)))
        node_ids = broadcast_if_small(nodes.select("node"), sum(bucket_counts.values()))
        return join_lookup(candidate_edges, node_ids, "node", "semi")


def _prune_incrementally(ratings: DataFrame, total: int, min_ratings: int) -> DataFrame:
    """Remove nodes with degree below ``min_ratings``, cascading to their neighbors.

    Each iteration reads only the edges of newly removed nodes, and rewrites only the degrees of
    nodes that have lost an edge.
    """
    edges = _Links(ratings, total)
    users, items = (
        ratings.filter(col(count_column) < min_ratings).select(
            _node_id(key).alias("node")
        )
        for key, count_column in COUNT_COLUMNS.items()
    )
    degrees = frontier = materialize(
        users.union(items).distinct().withColumn("has", lit(0))
    )
    while (removed_edges := edges.leaving(frontier)) is not None:
        updates = degrees.selectExpr("node", "has AS had", "0 AS lost").unionByName(
            removed_edges.selectExpr("other AS node", "had", "1 AS lost")
        )
        degree_aggs = F.min("had").alias("had"), (F.min("had") - F.sum("lost")).alias(
            "has"
        )
        degrees = materialize(updates.groupBy("node").agg(*degree_aggs))
        frontier = degrees.filter(
            (col("has") < min_ratings) & (col("had") >= min_ratings)
        )
    for key in PAIR_KEYS:
        removed_nodes = degrees.filter(col("has") < min_ratings).select("node")
        ratings = join_lookup(
            ratings.withColumn("node", _node_id(key)), removed_nodes, "node", "anti"
        )
    return ratings.drop("node")


def k_core(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Prune until every user and product has at least ``min_ratings``, and add ``COUNT_COLUMNS``.

    Passes that drop many ratings rewrite the whole table. The long tail of iterations that each
    drop a few ids runs incrementally on stored edges. There is no iteration limit.
    """
    is_below_min = least(*COUNT_COLUMNS.values()) < min_ratings
    while True:
        with_counts = _with_counts(ratings)
        total, num_below_min = with_counts.agg(
            count("*"), count_if(is_below_min)
        ).first()
        if not num_below_min:
            return with_counts
        if num_below_min >= _REWRITE_THRESHOLD * total:
            ratings = with_counts.filter(~is_below_min)
        else:
            ratings = _prune_incrementally(with_counts, total, min_ratings)
