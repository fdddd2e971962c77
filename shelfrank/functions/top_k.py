"""Exact top-k search for a block of query vectors against a block of item vectors."""

from __future__ import annotations

import numpy as np

from shelfrank.functions import matrices

# The search is tiled. Each tile covers _LAYERS layers of at least _MIN_WIDTH items, with the
# query batch sized so that the tile's scores fit in one core's cache.
_LAYERS = 8
_MIN_WIDTH = 64
_SCORES_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 1024

_EPSILON = np.finfo(np.float32).eps
_TINY = np.finfo(np.float32).tiny
_LOWEST = np.finfo(np.float32).min


class ItemBlock:
    """Item vectors prepared for cosine or dot-product search. Ties are broken by input order.

    A single-precision matrix product prunes all pairs except those within its error bound of the
    top k. These candidates are rescored in double precision, so results match brute-force search.
    """

    def __init__(self, vectors: np.ndarray, *, cosine: bool) -> None:
        self._vectors = vectors
        self._cosine = cosine
        self._lengths = matrices.row_norms(vectors)
        scale = matrices.replace_zero_divisors(
            self._lengths if cosine else self._lengths.max(initial=0.0)
        )
        self._coarse = np.empty(vectors.shape, np.float32)
        np.divide(vectors, np.reshape(scale, (-1, 1)), out=self._coarse)
        self._reach = self._lengths / scale
        self._error_per_length = (vectors.shape[1] + 4) * _EPSILON
        self._copy_group = matrices.duplicate_group_ids(vectors)
        self._longest_first = np.lexsort((self._copy_group, -self._reach))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        eligible: np.ndarray | None = None,
        thresholds: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` eligible items for each query.

        Results with a cosine below the query's threshold may hold a lower-ranked item or ``-inf``.
        """
        candidates = self._contenders(k, eligible)
        k = min(k, len(candidates))
        group_ids = matrices.duplicate_group_ids(queries)
        unique_queries = queries[np.unique(group_ids, return_index=True)[1]]
        min_scores = np.full(len(unique_queries), np.inf)
        np.minimum.at(min_scores, group_ids, thresholds if self._cosine else -np.inf)
        min_scores = np.maximum(min_scores - 2 * _EPSILON, _LOWEST).astype(np.float32)
        indices = np.zeros((len(unique_queries), k), np.int64)
        scores = np.full((len(unique_queries), k), -np.inf)
        width = max(_MIN_WIDTH, 3 * k)
        tiles = [
            (self._coarse[tile], self._reach[tile[0]], self._reach[tile[-1]])
            for tile in np.split(
                candidates, range(0, len(candidates), _LAYERS * width)
            )[1:]
        ]
        batch_size = max(1, _SCORES_PER_BATCH // (_LAYERS * width))
        for start in range(0, len(unique_queries) if k else 0, batch_size):
            batch = slice(start, start + batch_size)
            query_idx, candidate_idx = self._screen(
                unique_queries[batch], min_scores[batch], tiles, k, width
            )
            item_idx = candidates[candidate_idx]
            pair_scores = self._score(unique_queries[batch], query_idx, item_idx)
            order = np.lexsort((item_idx, -pair_scores, query_idx))
            ranks = matrices.positions_in_runs(query_idx[order])
            top_pairs = order[ranks < k]
            output_idx = start + query_idx[top_pairs], ranks[ranks < k]
            indices[output_idx], scores[output_idx] = (
                item_idx[top_pairs],
                pair_scores[top_pairs],
            )
        return indices[group_ids], scores[group_ids]

    def _contenders(self, k: int, eligible: np.ndarray | None) -> np.ndarray:
        """Return eligible item indices by descending scaled norm.

        Only the first ``k`` copies of a vector are kept, since the rest cannot rank in the top k.
        """
        order = self._longest_first
        if eligible is not None:
            order = order[eligible[order]]
        return order[matrices.positions_in_runs(self._copy_group[order]) < k]

    def _screen(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        tiles: list[tuple],
        k: int,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all (query, item) pairs that may rank in the top ``k`` and reach ``min_scores``.

        Each tile's scores are grouped into ``width`` buckets, and ``lower_bounds`` tracks a lower
        bound on each bucket's best score. Buckets hold disjoint items, so the k-th largest bound is
        a lower bound on the k-th best score, and only buckets that may reach this threshold are
        scanned. A query terminates early once the remaining item norms are below its threshold.
        """
        unit_queries = matrices.normalize_rows(queries).astype(np.float32).T
        active = np.arange(len(queries))
        lower_bounds = np.tile(min_scores, (width, 1))
        thresholds = np.empty(len(queries), np.float32)
        candidates = []
        for tile_idx, (items, max_norm, min_norm) in enumerate(tiles):
            error = np.float32(self._error_per_length * max_norm + _TINY)
            scores = np.empty((_LAYERS * width, len(active)), np.float32)
            np.matmul(items, unit_queries, out=scores[: len(items)])
            scores[len(items) :] = -np.inf
            buckets = scores.reshape(_LAYERS, width, -1)
            bucket_max = buckets.max(axis=0)
            np.maximum(lower_bounds, bucket_max - error, out=lower_bounds)
            if tile_idx.bit_count() <= 1 or tile_idx == len(tiles) - 1:
                thresholds[active] = np.partition(lower_bounds, -k, axis=0)[-k]
            hits = np.flatnonzero(bucket_max >= thresholds[active] - error)
            bucket, column = np.divmod(hits, len(active))
            upper_bounds = buckets[:, bucket, column].T + error
            candidates.append(
                (active[column], tile_idx * _LAYERS * width + bucket, upper_bounds)
            )
            still_active = thresholds[active] <= min_norm
            if not still_active.any():
                break
            if not still_active.all():
                active = active[still_active]
                unit_queries = unit_queries[:, still_active]
                lower_bounds = lower_bounds[:, still_active]
        query_idx, bucket, upper_bounds = map(np.concatenate, zip(*candidates))
        selected, layer = np.nonzero(upper_bounds >= thresholds[query_idx, None])
        return query_idx[selected], bucket[selected] + layer * width

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        dots = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            dots[batch] = matrices.paired_dots(
                queries[query_idx[batch]], self._vectors[item_idx[batch]]
            )
        if not self._cosine:
            return dots
        norm_products = matrices.row_norms(queries)[query_idx] * self._lengths[item_idx]
        return matrices.round_cosines(
            dots / matrices.replace_zero_divisors(norm_products)
        )
