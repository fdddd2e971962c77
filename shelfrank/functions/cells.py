"""Cell assignment and probe selection for an inverted file (IVF) vector index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.functions import matrices

_COSINES_PER_BATCH = 2**20

# Larger than the rounding error in the scores and in the angles that bound them.
_BOUND_MARGIN = 1e-6

# With this slope the logistic function approximates the normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


def batch_slices(num_rows: int, num_cells: int) -> Iterator[slice]:
    """Split rows into batches to limit the memory used by the vector-centroid cosine matrix."""
    batch_size = max(1, _COSINES_PER_BATCH // num_cells)
    return (
        slice(start, start + batch_size)
        for start in range(0, max(num_rows, 1), batch_size)
    )


def nearest_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assign unit vectors to their nearest cell. Cell 0 (zero centroid) holds only zero vectors."""
    cell_ids = np.zeros(len(unit_vectors), np.int64)
    if len(centroids) > 1:
        for batch in batch_slices(len(unit_vectors), len(centroids)):
            cell_ids[batch] = 1 + (unit_vectors[batch] @ centroids[1:].T).argmax(axis=1)
    return cell_ids * unit_vectors.any(axis=1)


def _unsort_mask(order: np.ndarray, sorted_mask: np.ndarray) -> np.ndarray:
    """Restore a mask sorted by each row's ``order`` to the original cell order."""
    mask = np.empty_like(sorted_mask)
    np.put_along_axis(mask, order, sorted_mask, axis=1)
    return mask


class Cells(NamedTuple):
    """Per-cell statistics: centroid, item count, mean vector and angular radius."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    radii: np.ndarray

    def home(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of the nearest cells needed to cover ``k`` items per normalized query."""
        similarities = matrices.round_cosines(queries @ self.centres.T)
        order = np.argsort(-similarities, axis=1, kind="stable")
        items_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        return _unsort_mask(order, items_before < k) & (self.sizes > 0)

    def rivals(
        self,
        queries: np.ndarray,
        visited: np.ndarray,
        thresholds: np.ndarray,
        miss_budget: float,
    ) -> np.ndarray:
        """Return a mask of the unvisited cells where an item could reach a query's score threshold.

        The angle to any item is at least the angle to its centroid minus the cell radius, so this
        pruning is lossless. A nonzero ``miss_budget`` also prunes the least promising cells, as
        long as the total expected number of missed items stays within the budget. The estimate
        assumes that items are distributed isotropically around the cell mean.
        """
        angles = np.arccos((queries @ self.centres.T).clip(-1, 1))
        upper_bounds = np.cos(np.maximum(angles - self.radii, 0)) + _BOUND_MARGIN
        mask = (upper_bounds >= thresholds[:, None]) & (self.sizes > 0) & ~visited
        if not miss_budget:
            return mask
        variances = (1 - np.square(self.means).sum(axis=1)).clip(1e-12) / queries.shape[
            1
        ]
        z_scores = (queries @ self.means.T - thresholds[:, None]) / np.sqrt(variances)
        expected_hits = (
            mask * self.sizes * (1 + np.tanh(_NORMAL_SLOPE * z_scores / 2)) / 2
        )
        order = np.argsort(expected_hits, axis=1, kind="stable")
        pruned = (
            np.take_along_axis(expected_hits, order, axis=1).cumsum(axis=1)
            <= miss_budget
        )
        return mask & ~(_unsort_mask(order, pruned) & np.isfinite(thresholds)[:, None])

    def shelves(self, max_rows: int) -> np.ndarray:
        """Return each cell's shard id, packing similar cells into shards of ``max_rows`` or fewer.

        A cell with more than ``max_rows`` items gets its own shard.
        """
        shard_ids = np.zeros(len(self.sizes), np.int64)
        pending, shard_id = np.arange(len(self.sizes)), 0
        while len(pending):
            if self.sizes[pending[0]] < max_rows:
                pending = pending[
                    np.argsort(
                        -self.centres[pending] @ self.centres[pending[0]], kind="stable"
                    )
                ]
                num_cells = max(
                    1, np.searchsorted(self.sizes[pending].cumsum(), max_rows, "right")
                )
            else:
                num_cells = 1
            shard_ids[pending[:num_cells]] = shard_id
            pending = pending[num_cells:]
            shard_id = shard_id + 1
        return shard_ids
