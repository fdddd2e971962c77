"""Connected components for edge DataFrames on Spark and for bounded graphs within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from shelfrank.operators.skew import join_lookup
from shelfrank.session import MAX_BLOCK_ROWS_KEY, materialize, get_size_limit

LINK_SCHEMA = "doc_id long, root long"


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each vertex's component.

    ``adjacency`` must be a symmetric matrix with a true diagonal.
    """
    roots = adjacency.argmax(axis=1).astype(np.int32)
    while roots.any():
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if np.array_equal(min_roots, roots):
            break
        roots = min_roots[min_roots]
    return roots


def to_star_links(pairs: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array to one link from each non-root id to its component's minimum id."""
    ids, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"doc_id": ids, "root": ids[roots]}).filter(
        ids != ids[roots]
    )


def _block_to_star_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pairs := [np.stack(batch.columns) for batch in batches]:
        yield to_star_links(np.concatenate(pairs, axis=1))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every vertex has at most one root and that no root has a root of its own."""
    roles = links.selectExpr("stack(2, doc_id, 1, 0, root, 0, 1) AS (id, below, above)")
    counts = roles.groupBy("id").agg((F.sum("below") + F.max("above")).alias("roles"))
    return not counts.filter("roles > 1").count()


def _min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("doc_id").agg(F.min("root").alias("lowest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its component's minimum id as ``root``; roots get no row.

    ``links`` has the same two columns and may contain duplicates and edges in either direction.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a star
    forest, which takes a logarithmic number of rounds in practice. Both use only aggregations and
    joins, so no task holds an adjacency list, and the edge count never grows. Once the count is
    within the block limit, a single task completes the computation to save several more rounds.
    """

    def deduplicate_and_materialize(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.filter("doc_id != root").distinct())

    id_cols = ("doc_id", "root")
    links = deduplicate_and_materialize(
        links.select(greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("root"))
    )
    while links.count() > get_size_limit(links.sparkSession, MAX_BLOCK_ROWS_KEY):
        if _is_star_forest(links):
            return links
        root_parents = _min_roots(links).withColumnRenamed("doc_id", "root")
        large_star_links = join_lookup(links, root_parents, "root", "left")
        large_star_links = large_star_links.select(
            "doc_id", coalesce("lowest", "root").alias("root")
        )
        with_min_roots = join_lookup(
            large_star_links, _min_roots(large_star_links), "doc_id"
        )
        links = deduplicate_and_materialize(
            with_min_roots.selectExpr(
                "IF(root = lowest, doc_id, root) AS doc_id", "lowest AS root"
            )
        )
    return materialize(links.coalesce(1).mapInArrow(_block_to_star_links, LINK_SCHEMA))
