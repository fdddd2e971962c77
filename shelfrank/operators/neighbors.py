"""Exact nearest neighbours between a table of query vectors and a table of item vectors.

Both tables start with a unique key and hold usable vectors in ``VECTOR``. Their other columns are
copied to the result, except for these optional ones:

- ``EXCLUDED`` (queries): a list of the item keys that this query passes over;
- ``FLOOR`` (queries): matches that score less are not wanted;
- ``REQUIRED`` (queries) and ``LABELS`` (items): bit sets; an item must have all required bits;
- ``VISITS`` (queries) and ``FILED`` (items): packed bits, and the number of the one that a query
  needs to look at the item.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from shelfrank.functions import matrices
from shelfrank.functions.top_k import ItemBlock
from shelfrank.functions.vectors import COSINE_DECIMALS
from shelfrank.operators.skew import join_lookup, top_k_per_group
from shelfrank.operators.tiles import TiledComparison, TileLayout, has_at_most_rows
from shelfrank.session import MAX_BLOCK_ROWS_KEY, materialize, get_size_limit

VECTOR = "_vector"
EXCLUDED = "_excluded"
MIN_SCORE = "_floor"
REQUIRED_LABELS = "_required"
LABELS = "_labels"
PROBED_CELLS = "_visits"
ASSIGNED_CELLS = "_filed"

_MAX_BLOCK_VALUES = 2**23
_MAX_TILE_RESULTS = 2_000_000
_MATCH_BATCH_SIZE = 2**17
_ITEMS_PER_MATCH = 32
_PROFILE_CHUNK_SHAPE = (128, 1024)

_Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def block_rows(vectors: DataFrame, size: int) -> int:
    """The most vectors that one side of a tile holds: 64 MB of doubles at any vector size."""
    return min(
        get_size_limit(vectors.sparkSession, MAX_BLOCK_ROWS_KEY),
        _MAX_BLOCK_VALUES // size,
    )


def search_distinct_queries(
    queries: DataFrame, answer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Have one of each set of equal queries answered, and give its rows to all of them."""
    key = queries.columns[0]
    asking = [name for name in (VECTOR, REQUIRED_LABELS) if name in queries.columns]
    asked = materialize(queries.withColumn("_asked", struct(*asking)).drop(*asking))
    distinct = materialize(asked.groupBy("_asked").agg(F.min(key).alias("_first")))
    answers = answer(
        distinct.select("_first", "_asked.*").withColumnRenamed("_first", key)
    )
    members = join_lookup(asked, distinct, "_asked").drop("_asked")
    return join_lookup(
        members, answers.withColumnRenamed(key, "_first"), "_first"
    ).drop("_first")


@dataclass(frozen=True)
class Search:
    """The ``k`` best items per query by cosine or dot product, ties going to the lower key."""

    k: int
    size: int
    score: str = "semantic_score"
    cosine: bool = True

    def top(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Each query's best ``k`` items with their ``rank``."""
        keys = queries.columns[0], items.columns[0]
        comparison = self.comparison(queries, items)
        layout = comparison.choose_layout(queries, items)
        # A block's share of a query's best items is about Poisson, and rarely exceeds this.
        share = self.k / (layout.right_blocks or 1)
        likely_most = math.ceil(share + 5 * math.sqrt(share) + 4)
        if 2 * likely_most <= self.k:
            return self._top_of_shallow_tiles(queries, items, layout, likely_most)
        found = comparison.run(queries, items, layout)
        return found if layout.broadcast == "right" else self.rank(found, *keys)

    def _top_of_shallow_tiles(
        self, queries: DataFrame, items: DataFrame, layout: TileLayout, depth: int
    ) -> DataFrame:
        """Take only ``depth`` matches from each tile, as hashing scatters the best items evenly.

        If the last match of some tile makes a query's top ``k``, that tile may hold more of them.
        Such a query is searched again at full depth, so the result stays exact.
        """
        keys = queries.columns[0], items.columns[0]
        deep, shallow = (
            replace(self, k=k).comparison(queries, items) for k in (self.k, depth)
        )
        # With fewer results each, a tile takes more queries, and the items are copied less often.
        fewer = math.ceil(layout.left_blocks * deep.left_rows / shallow.left_rows)
        if (
            fewer * layout.right_blocks
            >= 2 * queries.sparkSession.sparkContext.defaultParallelism
        ):
            layout = layout._replace(left_blocks=fewer)
        found = shallow.run(queries, items, layout)
        best = materialize(
            self.rank(found.withColumn("_last", col("rank") == depth), *keys)
        )
        in_doubt = best.filter("_last").select(keys[0]).distinct()
        if in_doubt.isEmpty():
            return best.drop("_last")
        again = self.rank(
            self.candidates(queries.join(in_doubt, keys[0]), items), *keys
        )
        return best.drop("_last").join(in_doubt, keys[0], "anti").unionByName(again)

    def candidates(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Each query's best items of every block, ranked within the block only."""
        return self.comparison(queries, items).run(queries, items)

    def rank(self, candidates: DataFrame, query_key: str, item_key: str) -> DataFrame:
        """Merge the candidates of all blocks into each query's best ``k``."""
        return top_k_per_group(
            candidates, [query_key], [desc(self.score), item_key], self.k
        )

    def comparison(self, queries: DataFrame, items: DataFrame) -> TiledComparison:
        """The kernel of this search, with blocks sized so that a tile's result stays small."""
        steering = (
            VECTOR,
            EXCLUDED,
            MIN_SCORE,
            REQUIRED_LABELS,
            LABELS,
            PROBED_CELLS,
            ASSIGNED_CELLS,
        )
        query_fields = [field for field in queries.schema if field.name not in steering]
        item_fields = [field for field in items.schema if field.name not in steering]

        def kernel(query_block: pa.Table, item_block: pa.Table) -> Iterator[dict]:
            item_block = item_block.sort_by(item_fields[0].name)
            match = self._matcher(item_block)
            for portion in self._portions(query_block):
                query, item, score = match(portion)
                yield {
                    **{
                        field.name: portion[field.name].take(query)
                        for field in query_fields
                    },
                    **{
                        field.name: item_block[field.name].take(item)
                        for field in item_fields
                    },
                    self.score: score,
                    "rank": matrices.positions_in_runs(query) + 1,
                }

        added = [
            StructField(self.score, DoubleType()),
            StructField("rank", IntegerType()),
        ]
        schema = StructType(query_fields + item_fields + added)
        rows = block_rows(items, self.size)
        query_rows = max(1, min(rows, _MAX_TILE_RESULTS // self.k))
        return TiledComparison(
            kernel, schema.toNullable(), query_rows, rows, _ITEMS_PER_MATCH * self.k
        )

    def _portions(self, queries: pa.Table) -> Iterator[pa.Table]:
        """Stretches of queries whose matches, with those to be passed over, take little memory."""
        depth = np.full(queries.num_rows, self.k)
        if EXCLUDED in queries.column_names:
            depth += pc.list_value_length(queries[EXCLUDED]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(depth.cumsum() // _MATCH_BATCH_SIZE, prepend=-1)
        )
        return (
            queries[start:end] for start, end in pairwise([*starts, queries.num_rows])
        )

    def _matcher(self, items: pa.Table) -> Callable[[pa.Table], _Matches]:
        """Prepare a tile's items once, for all portions of its queries."""
        if ASSIGNED_CELLS in items.column_names:
            return self._cell_matcher(
                items.drop_columns(ASSIGNED_CELLS), items[ASSIGNED_CELLS].to_numpy()
            )
        block = ItemBlock(
            matrices.to_matrix(items[VECTOR], self.size), cosine=self.cosine
        )
        return partial(self._match, block, items)

    def _cell_matcher(
        self, items: pa.Table, filed: np.ndarray
    ) -> Callable[[pa.Table], _Matches]:
        """Search each cell of a tile for its own visitors, and keep the best of all cells."""
        members = {
            cell: np.flatnonzero(filed == cell) for cell in np.unique(filed).tolist()
        }
        matchers = {
            cell: self._matcher(items.take(rows)) for cell, rows in members.items()
        }

        def match(queries: pa.Table) -> _Matches:
            visits = matrices.to_matrix(
                queries[PROBED_CELLS], len(queries[PROBED_CELLS][0])
            )
            queries = queries.drop_columns(PROBED_CELLS).combine_chunks()
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for cell, rows in members.items():
                visitors = np.flatnonzero(visits[:, cell // 8] >> cell % 8 & 1)
                if len(visitors):
                    query, item, score = matchers[cell](queries.take(visitors))
                    found.append((visitors[query], rows[item], score))
            query, item, score = map(np.concatenate, zip(*found))
            order = np.lexsort((item, -score, query))
            best = order[matrices.positions_in_runs(query[order]) < self.k]
            return query[best], item[best], score[best]

        return match

    def _match(self, block: ItemBlock, items: pa.Table, queries: pa.Table) -> _Matches:
        """Row numbers and scores of one tile's matches. Queries with like needs share a search."""

        def optional(table: pa.Table, name: str, default: float) -> np.ndarray:
            present = name in table.column_names
            return (
                table[name].to_numpy() if present else np.full(table.num_rows, default)
            )

        vectors = matrices.to_matrix(queries[VECTOR], self.size)
        labels = optional(items, LABELS, 0)
        required = optional(queries, REQUIRED_LABELS, 0)
        floors = optional(queries, MIN_SCORE, -math.inf)
        excluding, excluded = _excluded_pairs(queries, items)
        depth = self.k + np.bincount(excluding, minlength=queries.num_rows)
        magnitude = np.log2(depth).astype(np.int64)
        found = []
        for bits, level in np.unique(np.column_stack([required, magnitude]), axis=0):
            alike = np.flatnonzero((required == bits) & (magnitude == level))
            eligible = labels & bits == bits
            item, score = block.search(
                vectors[alike], depth[alike].max(), eligible, floors[alike]
            )
            wanted = np.arange(item.shape[1]) < depth[alike, None]
            found.append(
                (np.repeat(alike, wanted.sum(axis=1)), item[wanted], score[wanted])
            )
        query, item, score = map(np.concatenate, zip(*found))
        kept = np.flatnonzero(score >= floors[query])
        if len(excluded):
            kept = kept[
                ~np.isin(query[kept] << 32 | item[kept], excluding << 32 | excluded)
            ]
            kept = kept[matrices.positions_in_runs(query[kept]) < self.k]
        return query[kept], item[kept], score[kept]


def _excluded_pairs(
    queries: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the queries and of the items of this tile that they pass over."""
    if EXCLUDED not in queries.column_names:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lists = queries[EXCLUDED].combine_chunks()
    query = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0))
    item = (
        pc.index_in(lists.flatten(), items[0].combine_chunks()).fill_null(-1).to_numpy()
    )
    return query[item >= 0], item[item >= 0]


def compute_cosine_profile(
    queries: DataFrame, items: DataFrame, size: int, thresholds: dict[str, float]
) -> DataFrame:
    """Summarize each query's cosines with all items: number, range and a count per threshold."""
    key = queries.columns[0]
    half_a_step = 0.5 * 10.0**-COSINE_DECIMALS

    def kernel(query_block: pa.Table, item_block: pa.Table) -> dict:
        left = matrices.normalize_rows(matrices.to_matrix(query_block[VECTOR], size))
        right = matrices.normalize_rows(matrices.to_matrix(item_block[VECTOR], size))
        low = np.full(len(left), np.inf)
        high = np.full(len(left), -np.inf)
        counts = {name: np.zeros(len(left), np.int64) for name in thresholds}
        height, width = _PROFILE_CHUNK_SHAPE
        for top in range(0, len(left), height):
            rows = slice(top, top + height)
            for start in range(0, len(right), width):
                cosines = left[rows] @ right[start : start + width].T
                low[rows] = np.minimum(low[rows], cosines.min(axis=1))
                high[rows] = np.maximum(high[rows], cosines.max(axis=1))
                for name, threshold in thresholds.items():
                    counts[name][rows] += (cosines >= threshold - half_a_step).sum(
                        1, np.uint16
                    )
        return {
            key: query_block[key],
            "scored_products": np.full(len(left), len(right)),
            "min_score": pa.array(matrices.round_cosines(low), mask=np.isinf(low)),
            "max_score": pa.array(matrices.round_cosines(high), mask=np.isinf(high)),
            **counts,
        }

    merge = {"scored_products": F.sum, "min_score": F.min, "max_score": F.max}
    merge |= dict.fromkeys(thresholds, F.sum)
    fields = [
        StructField(n, LongType() if f is F.sum else DoubleType())
        for n, f in merge.items()
    ]
    schema = StructType([queries.schema[key], *fields]).toNullable()
    rows = block_rows(items, size)
    totals = [combine(name).alias(name) for name, combine in merge.items()]
    zeros = [lit(0).alias(name) for name, combine in merge.items() if combine is F.sum]

    def profile(asking: DataFrame) -> DataFrame:
        per_tile = TiledComparison(kernel, schema, rows, rows).run(asking, items)
        even_without_items = asking.select(key, *zeros)
        both = per_tile.unionByName(even_without_items, allowMissingColumns=True)
        return both.groupBy(key).agg(*totals)

    return (
        profile(queries)
        if has_at_most_rows(queries, rows)
        else search_distinct_queries(queries, profile)
    )
