"""Cosine search that visits only the part of an index where a query's best items can lie.

Items are filed in cells around k-means centres (Jégou et al., 2011). A query first searches its
nearest cells, which gives it a score to beat, and then only the cells that can reach that score.
Like cells share a shelf, so that a query travels once to all of those it needs there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    xxhash64,
)

from shelfrank.functions import matrices, vectors
from shelfrank.functions.cells import Cells, nearest_cells, batch_slices
from shelfrank.operators.neighbors import (
    ASSIGNED_CELLS,
    MIN_SCORE,
    LABELS,
    VECTOR,
    PROBED_CELLS,
    Search,
    block_rows,
    search_distinct_queries,
)
from shelfrank.operators.skew import top_k_per_group
from shelfrank.operators.tiles import CELL, has_at_most_rows
from shelfrank.session import materialize

_MIN_CELLS = 16
_ITERATIONS = 3

# Members are added up as whole multiples of this, so that a sum does not depend on its order.
_QUANTIZATION_STEP = 2.0**-20

# Sending a query to a cell costs as much as scoring thousands of items, and making the cells takes
# several passes. With fewer blocks of items or queries than this, scoring every pair is faster.
_MIN_ITEM_BLOCKS = 4
_MIN_QUERY_BLOCKS = 1 / 8

# Rather than shuffle a vector more often than this, tasks read blocks that are stored once.
_MAX_COPIES = 3

# Setting equal queries aside shuffles all vectors and results again, which a few do not repay.
_MIN_DUPLICATE_FRACTION = 0.2

_HOME = "_home"
_ROUTE_SCHEMA = f"{PROBED_CELLS} array<tinyint>, {CELL} array<long>, _pairs long"


def _to_unit_matrix(column: pa.Array, size: int) -> np.ndarray:
    return matrices.normalize_rows(matrices.to_matrix(column, size))


def _cell_sizes(rows: DataFrame, cells: int) -> np.ndarray:
    counted = rows.groupBy(CELL).count().toArrow()
    sizes = np.zeros(cells, np.int64)
    sizes[counted[CELL].to_numpy()] = counted["count"].to_numpy()
    return sizes


def _compute_cell_stats(items: DataFrame, centres: np.ndarray) -> Cells:
    """Describe the cells of these centres in one pass. A task sends on one row per cell."""
    count, size = centres.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)
        sizes = np.zeros(count, np.int64)
        radii = np.zeros(count)
        for batch in batches:
            units = _to_unit_matrix(batch[VECTOR], size)
            cells = nearest_cells(units, centres)
            closeness = np.where(
                cells == 0, 1, matrices.paired_dots(units, centres[cells])
            )
            sizes += np.bincount(cells, minlength=count)
            np.add.at(sums, cells, np.rint(units / _QUANTIZATION_STEP).astype(np.int64))
            np.maximum.at(radii, cells, np.arccos(closeness.clip(-1, 1)))
        totals = {"size": sizes, "sums": matrices.to_vectors(sums), "radius": radii}
        yield pa.record_batch({"cell": np.arange(count), **totals}).filter(sizes > 0)

    sums = expr(f"array({', '.join(f'sum(sums[{i}])' for i in range(size))})")
    merged = (
        items.select(VECTOR)
        .mapInArrow(add_up, "cell long, size long, sums array<long>, radius double")
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            sums.alias("sums"),
            F.max("radius").alias("radius"),
        )
        .toArrow()
    )
    cells = Cells(
        centres, np.zeros(count, np.int64), np.zeros(centres.shape), np.zeros(count)
    )
    filled = merged["cell"].to_numpy()
    cells.sizes[filled], cells.radii[filled] = merged["size"], merged["radius"]
    cells.means[filled] = _QUANTIZATION_STEP * matrices.to_matrix(merged["sums"], size)
    cells.means[filled] /= cells.sizes[filled, None]
    return cells


def _fit_cells(items: DataFrame, size: int) -> Cells:
    """Run k-means over all items, starting from those whose keys hash lowest.

    The number of cells grows with the root of the number of items; a trillion make 250,000.
    """
    wanted = max(math.isqrt(items.count()) // 4, _MIN_CELLS)
    nonzero = items.filter(~vectors.is_zero(col(VECTOR)))
    drawn = nonzero.select(xxhash64(items.columns[0]).alias("draw"), VECTOR)
    seeds = materialize(drawn.orderBy("draw").limit(wanted)).toArrow().sort_by("draw")
    means = np.unique(_to_unit_matrix(seeds[VECTOR], size), axis=0)
    for _ in range(_ITERATIONS + 1):
        cells = _compute_cell_stats(
            items, np.vstack([np.zeros(size), matrices.normalize_rows(means)])
        )
        means = cells.means[1:][cells.sizes[1:] > 0]
    return cells


def _mostly_distinct(queries: DataFrame) -> bool:
    """Whether each query has a key of its own, and few share their vector."""
    kinds = approx_count_distinct(xxhash64(VECTOR))
    count, distinct = queries.agg(F.count("*"), kinds).first()
    if distinct < (1 - _MIN_DUPLICATE_FRACTION) * count:
        return False
    return queries.agg(count_distinct(queries.columns[0])).first()[0] == count


def _mask_to_indices(marks: np.ndarray) -> pa.ListArray:
    """The numbers of each row's marked columns."""
    offsets = np.append(0, marks.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(marks)[1])


def _map_queries(
    plan: Callable[..., pa.Array], kind: str, cells: Cells, *columns: str
) -> Column:
    """What ``plan`` makes of each query, given its unit vector and ``columns``."""
    count, size = cells.centres.shape

    @arrow_udf(kind)
    def planned(vector: pa.Array, *others: pa.Array) -> pa.Array:
        parts = [
            plan(
                _to_unit_matrix(vector[some], size),
                *(column[some] for column in others),
            )
            for some in batch_slices(len(vector), count)
        ]
        return pa.concat_arrays(parts)

    return planned(VECTOR, *columns)


@dataclass(frozen=True)
class CosineIndex:
    """Items to be searched by cosine. Their cells are made when first needed, and then kept."""

    search: Search
    items: DataFrame

    def top(self, queries: DataFrame, recall: float = 1.0) -> DataFrame:
        """Like ``Search.top``; with a ``recall`` below 1, only about that share of it is found.

        A query's answer depends on that query and the items alone, never on the other queries.
        """
        block = block_rows(queries, self.search.size)
        sides = ((queries, _MIN_QUERY_BLOCKS), (self.items, _MIN_ITEM_BLOCKS))
        if recall >= 1 and any(
            has_at_most_rows(side, int(blocks * block)) for side, blocks in sides
        ):
            return self.search.top(queries, self.items)
        if _mostly_distinct(queries):
            return self._top_by_cells(queries, recall)
        return search_distinct_queries(
            queries, lambda distinct: self._top_by_cells(distinct, recall)
        )

    @cached_property
    def _filed(self) -> tuple[Cells, DataFrame]:
        items = materialize(self.items)
        cells = _fit_cells(items, self.search.size)
        size = self.search.size

        @arrow_udf("long")
        def cell_of(column: pa.Array) -> pa.Array:
            return pa.array(nearest_cells(_to_unit_matrix(column, size), cells.centres))

        if cells.sizes.max() > max(block_rows(items, size), 4 * cells.sizes.mean()):
            # No centre can part copies of a vector, but only the first k of them can be a result.
            copies = [
                xxhash64(VECTOR),
                *(n for n in (VECTOR, LABELS) if n in items.columns),
            ]
            items = top_k_per_group(
                items, copies, items.columns[:1], self.search.k
            ).drop("rank")
        filed = materialize(items.withColumn(CELL, cell_of(VECTOR)))
        return cells._replace(sizes=_cell_sizes(filed, len(cells.sizes))), filed

    def _top_by_cells(self, queries: DataFrame, recall: float) -> DataFrame:
        (cells, filed), search = self._filed, self.search
        keys = queries.columns[0], self.items.columns[0]
        share_of_a_core = (
            cells.sizes.sum() // queries.sparkSession.sparkContext.defaultParallelism
        )
        block = block_rows(queries, search.size)
        shelf_of = cells.shelves(min(block, share_of_a_core))
        shelf_sizes = np.bincount(shelf_of, cells.sizes).astype(np.int64)

        def meet(
            visitors: DataFrame, members: DataFrame, sizes: np.ndarray
        ) -> DataFrame:
            counts = zip(_cell_sizes(visitors, len(sizes)).tolist(), sizes.tolist())
            comparison = search.comparison(visitors.drop(CELL), self.items)
            return comparison.within_cells(visitors, members, dict(enumerate(counts)))

        def route(units: np.ndarray, home: pa.Array, floors: pa.Array) -> pa.Array:
            visited = np.zeros((len(units), len(cells.sizes)), bool)
            owners = np.repeat(np.arange(len(units)), pc.list_value_length(home))
            visited[owners, home.flatten().to_numpy()] = True
            marks = cells.rivals(
                units, visited, floors.to_numpy(), max(1 - recall, 0) * search.k
            )
            query, cell = np.nonzero(marks)
            shelves = np.zeros((len(units), len(shelf_sizes)), bool)
            shelves[query, shelf_of[cell]] = True
            bits = matrices.to_vectors(
                np.packbits(marks, axis=1, bitorder="little").view(np.int8)
            )
            fields = {
                PROBED_CELLS: bits,
                CELL: _mask_to_indices(shelves),
                "_pairs": marks @ cells.sizes,
            }
            return pa.record_batch(fields).to_struct_array()

        @arrow_udf("long")
        def shelf(cell: pa.Array) -> pa.Array:
            return pa.array(shelf_of[cell.to_numpy()])

        home = _map_queries(
            lambda units: _mask_to_indices(cells.home(units, search.k)),
            "array<long>",
            cells,
        )
        routed = materialize(queries.withColumn(_HOME, home))
        nearby = meet(
            routed.withColumn(CELL, explode(_HOME)).drop(_HOME), filed, cells.sizes
        )
        leading = materialize(search.rank(nearby, *keys))

        last = leading.filter(col("rank") == search.k)
        floors = last.select(keys[0], col(search.score).alias(MIN_SCORE))
        routed = routed.join(floors, keys[0], "left").fillna({MIN_SCORE: -math.inf})
        routed = routed.withColumn(
            "_route", _map_queries(route, _ROUTE_SCHEMA, cells, _HOME, MIN_SCORE)
        )
        routed = materialize(routed.select(*queries.columns, MIN_SCORE, "_route.*"))
        totals = routed.agg(F.count("*"), F.sum("_pairs"), F.sum(F.size(CELL)))
        count, pairs, copies = totals.fillna(0).first()
        is_few = count <= _MAX_COPIES * block
        if recall >= 1 and is_few and 2 * pairs > count * int(cells.sizes.sum()):
            # The bounds spare under half of the pairs, so large plain tiles are the cheaper way.
            return search.top(
                routed.select(*queries.columns, MIN_SCORE), filed.drop(CELL)
            )
        visitors = routed.drop("_pairs")
        shelved = filed.withColumns({ASSIGNED_CELLS: col(CELL), CELL: shelf(CELL)})
        if copies <= _MAX_COPIES * count:
            further = meet(
                visitors.withColumn(CELL, explode(CELL)), shelved, shelf_sizes
            )
        else:
            further = search.comparison(queries, self.items).across_cells(
                visitors.drop(CELL), shelved, count, shelf_sizes.tolist()
            )
        return search.rank(leading.unionByName(further), *keys)
