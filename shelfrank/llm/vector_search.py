"""Exact top-k search by inner product over a vector-approximation file (Weber et al., 1998).

Each dimension is split into roughly equal-frequency cells, and each vector is quantized to one cell
per dimension. The cells give lower and upper bounds on its score. Exact vectors are then scored in
descending order of upper bound, until no remaining candidate can enter the top k.

Vectors are hash-partitioned into pages. Each query scans the cells of every page (one byte per
component), but reads exact vectors only from the few pages that may contain one of its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfrank.llm.arrays import binary_column, raw_bytes
from shelfrank.llm.frames import map_column, stored
from shelfrank.operators.skew import join_lookup, top_k_per_group
from shelfrank.operators.tiles import TiledComparison
from shelfrank.session import MAX_BLOCK_ROWS_KEY, get_size_limit

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_BOUND_SCHEMA = "query_id long, page long, bound double"
_LONG = np.iinfo(np.int64)
_PAGE_ELEMENTS = 2**18
_QUERY_BLOCK_ELEMENTS = 2**20
_PAGES_PER_BLOCK = 32
_BOUNDS_PER_BATCH = 2**20
_INITIAL_READ_SIZE = 16
_ROUNDING_MARGIN = 1e-12


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(scale * x).

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Duplicate
    IDs keep the lexicographically smallest vector. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Return one row per vector, truncated or zero-padded to ``n_dims`` components."""
    vectors = pc.list_slice(vectors, 0, max(n_dims, 1))
    matrix = np.zeros((len(vectors), max(n_dims, 1)), np.int64)
    has_value = (
        np.arange(matrix.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :n_dims]


def assign_cells(vectors: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Assign each component x to a cell c with ``marks[dim, c] <= x <= marks[dim, c + 1]``."""
    cells = np.empty(vectors.shape, np.uint8)
    for dim, edges in enumerate(marks):
        cells[:, dim] = np.searchsorted(edges[1:-1], vectors[:, dim], "right")
    return cells


class CellBounds:
    """The bounding box of each vector in a block, stored as midpoints and half-widths."""

    def __init__(self, cells: np.ndarray, marks: np.ndarray) -> None:
        low = marks[:, :-1].astype(np.float64)
        high = marks[:, 1:].astype(np.float64)
        half_widths = (high - low) / 2 + _ROUNDING_MARGIN * np.maximum(
            np.abs(low), np.abs(high)
        )
        cell_index = np.arange(len(marks)), cells
        self._middles = ((low + high) / 2)[cell_index]
        self._halves = half_widths[cell_index]

    def of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query-vector pair."""
        queries = queries.astype(np.float64)
        center = queries @ self._middles.T
        radius = np.abs(queries) @ self._halves.T
        lower = np.ceil(center - radius)
        upper = np.floor(center + radius)
        return lower.clip(max=float(_LONG.max)), upper.clip(min=float(_LONG.min))


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max() < 2**62:
        return (vectors @ query).tolist()
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(_LONG.min, _LONG.max)
        .tolist()
    )


def refine(
    query: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    vectors: np.ndarray,
    k: int,
) -> tuple[list[tuple[int, int]], int]:
    """Return the top ``k`` ``(row, score)`` pairs and the number of vectors read.

    Ties are broken by lowest row index. Rows with bounds of ``-inf`` are excluded.
    """
    lower, upper = bounds
    threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    top_k, n_read = [], 0
    while n_read < len(candidates):
        next_row = int(candidates[n_read])
        if len(top_k) == k and top_k[-1] < (-float(upper[next_row]), next_row):
            break
        rows = candidates[n_read : max(2 * n_read, _INITIAL_READ_SIZE)]
        neg_scores = [-score for score in _exact_scores(vectors[rows], query)]
        scored = zip(neg_scores, rows.tolist(), strict=True)
        top_k, n_read = sorted([*top_k, *scored])[:k], n_read + len(rows)
    return [(row, -neg_score) for neg_score, row in top_k], n_read


def _page_bounds(
    queries: pa.Table, ids: np.ndarray, cells: pa.Array, marks: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice and score bounds for one page. Self-matches get ``-inf``."""
    cell_bounds = CellBounds(raw_bytes(cells)[0].reshape(len(ids), len(marks)), marks)
    batch_size = max(1, _BOUNDS_PER_BATCH // max(1, len(ids)))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        lower, upper = cell_bounds.of(
            _to_padded_matrix(queries["vector"][batch], len(marks))
        )
        is_self_match = queries["query_id"][batch].to_numpy()[:, None] == ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        yield batch, lower, upper


def _scan_cells(queries: pa.Table, pages: pa.Table, marks: np.ndarray, k: int) -> dict:
    """Return each query's top ``k`` lower bounds and the upper bound of each candidate page.

    Pages whose upper bound is below the k-th lower bound are pruned. Lower-bound rows have a null
    ``page``.
    """
    top_lower = np.full((len(queries), k), -np.inf)
    page_upper = np.empty((len(queries), len(pages)))
    for page_index, members in enumerate(pages["members"]):
        ids, cells = members.values.flatten()
        for batch, lower, upper in _page_bounds(queries, ids.to_numpy(), cells, marks):
            top_lower[batch] = np.partition(np.hstack([top_lower[batch], lower]), -k)[
                :, -k:
            ]
            page_upper[batch, page_index] = upper.max(axis=1)
    bounds = np.hstack([page_upper, top_lower])
    query_indices, col_indices = np.nonzero(
        bounds >= top_lower.min(axis=1, keepdims=True)
    )
    return {
        "query_id": queries["query_id"].take(query_indices),
        "page": pages["page"].take(
            pa.array(col_indices, mask=col_indices >= len(pages))
        ),
        "bound": bounds[query_indices, col_indices],
    }


def _search_page(
    queries: pa.Table, page: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    """Return each query's exact top ``k`` on a page, pruning vectors that can't reach ``floor``."""
    page = page.sort_by("vec_id")
    ids = page["vec_id"].to_numpy()
    vectors = _to_padded_matrix(page["vector"], len(marks))
    matches = []
    for batch, lower, upper in _page_bounds(
        queries, ids, page["cells"].combine_chunks(), marks
    ):
        query_batch = queries[batch]
        upper[upper < query_batch["floor"].to_numpy()[:, None]] = -np.inf
        query_ids = query_batch["query_id"].to_numpy()
        query_vectors = _to_padded_matrix(query_batch["vector"], len(marks))
        for query_id, query, *bounds in zip(
            query_ids, query_vectors, lower, upper, strict=True
        ):
            top_k, _ = refine(query, bounds, vectors, k)
            matches += [(query_id, ids[row], score) for row, score in top_k]
    columns = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _compute_cell_edges(vectors: DataFrame, bits: int) -> np.ndarray:
    """Compute ``2 ** bits + 1`` cell edges per dimension from quantiles over all vectors."""
    quantiles = [cell / 2**bits for cell in range(1, 2**bits)]
    components = vectors.select(posexplode("vector").alias("dimension", "x"))
    dimension_stats = components.groupBy("dimension").agg(
        F.min("x"), percentile_approx("x", quantiles, 1000), F.max("x")
    )
    # The range must include zero because shorter vectors are zero-padded.
    edges = [
        sorted([min(min_value, 0), *inner_edges, max(max_value, 0)])
        for _, min_value, inner_edges, max_value in sorted(dimension_stats.collect())
    ]
    return np.array(edges, np.int64).reshape(-1, 2**bits + 1)


def _rows_per_block(max_elements: int, vectors: DataFrame, n_dims: int) -> int:
    return min(
        get_size_limit(vectors.sparkSession, MAX_BLOCK_ROWS_KEY),
        max(1, max_elements // max(1, n_dims)),
    )


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: the cell edges of each dimension (``marks``) and two materialized tables.

    ``pages`` has one row per ``page``, with the IDs and cells of its ``members``. ``rows`` has one
    row per ``vec_id``, with its ``page``, ``cells`` and exact ``vector``.
    """

    marks: np.ndarray
    pages: DataFrame
    rows: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 8) -> ApproximationFile:
        """Index the output of ``quantize_embeddings``, with ``2 ** bits`` cells per dimension."""
        if not 1 <= bits <= 8:
            raise ValueError("A cell number takes 1 to 8 bits")
        marks = _compute_cell_edges(vectors, bits)

        def encode_cells(column: pa.Array) -> pa.Array:
            cells = assign_cells(_to_padded_matrix(column, len(marks)), marks)
            return binary_column(cells.ravel(), np.arange(len(cells) + 1) * len(marks))

        n_pages = ceil(
            vectors.count() / _rows_per_block(_PAGE_ELEMENTS, vectors, len(marks))
        )
        page = pmod(xxhash64("vec_id"), lit(max(1, n_pages))).alias("page")
        cells = map_column(encode_cells, "vector", "binary").alias("cells")
        rows = stored(vectors.select("vec_id", page, cells, "vector"))
        members = collect_list(struct("vec_id", "cells")).alias("members")
        return cls(marks, stored(rows.groupBy("page").agg(members)), rows)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches per ``query_id``.

        ``queries`` has one ``vector`` per ``query_id``; the indexed vector with the same ID is
        excluded. Ties are broken by lowest ``vec_id``. If there are fewer than ``k`` candidates,
        all are returned. Shorter vectors are zero-padded, and scores are clamped to int64.
        """
        queries = queries.select("query_id", "vector")
        matches = self._read(stored(self.pages_to_read(queries, k)), queries, k)
        top_k = top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def pages_to_read(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per ``query_id`` and candidate ``page``.

        ``floor`` is a lower bound on the query's k-th score; pages that cannot reach it are pruned.
        Queries and pages are compared in blocks, without reading the index's exact vectors.
        """
        kernel = partial(_scan_cells, marks=self.marks, k=k)
        scan = TiledComparison(
            kernel,
            StructType.fromDDL(_BOUND_SCHEMA),
            self._query_rows,
            _PAGES_PER_BLOCK,
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        grid = scan.grid(queries.count(), self.pages.count(), cores)
        bounds = stored(scan.run(queries, self.pages, grid))
        lower_bounds = top_k_per_group(
            bounds.filter("page IS NULL"), ["query_id"], [desc("bound")], k
        )
        thresholds = lower_bounds.filter(col("rank") == k).selectExpr(
            "query_id", "bound AS floor"
        )
        upper_bounds = bounds.filter("page IS NOT NULL")
        return (
            join_lookup(upper_bounds, thresholds, "query_id")
            .filter("bound >= floor")
            .drop("bound")
        )

    @property
    def _query_rows(self) -> int:
        return _rows_per_block(_QUERY_BLOCK_ELEMENTS, self.rows, len(self.marks))

    def _read(
        self, candidate_pages: DataFrame, queries: DataFrame, k: int
    ) -> DataFrame:
        """Cogroup queries with their candidate pages and compute exact scores.

        To limit skew, queries are salted and hot pages are replicated once per query block.
        """
        replica_counts = candidate_pages.groupBy("page").agg(
            F.ceil(count("*") / self._query_rows).alias("copies")
        )
        salted_queries = join_lookup(
            join_lookup(candidate_pages, replica_counts, "page"), queries, "query_id"
        ).selectExpr(
            "page",
            "pmod(xxhash64(query_id), copies) AS copy",
            "query_id",
            "vector",
            "floor",
        )
        replicated_pages = self.rows.join(replica_counts, "page").selectExpr(
            "page",
            "explode(sequence(0, copies - 1)) AS copy",
            "vec_id",
            "cells",
            "vector",
        )
        search_page = partial(_search_page, marks=self.marks, k=k)
        cogrouped = salted_queries.groupBy("page", "copy").cogroup(
            replicated_pages.groupBy("page", "copy")
        )
        return cogrouped.applyInArrow(
            lambda query_block, page: search_page(query_block, page), _MATCH_SCHEMA
        )
