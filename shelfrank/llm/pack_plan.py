"""Plan which piece lengths to pack into each sequence, using only the length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Input size and cost
depend on the window length, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_ROUNDS = 300
_STEPS_PER_ROUND = 40
_TOLERANCE = 1e-3
_ROUNDING_SLACK = 0.01


class Pattern(NamedTuple):
    """A layout for ``repeats`` sequences, each with ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def enumerate_exact_fills(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to ``window``, one per column.

    Each column is in descending order, with 0 marking an unused slot.
    """
    available = np.zeros(window + 1, bool)
    available[[0, *lengths]] = True
    fills = [np.empty((3, 0), np.int64)]
    for longest in lengths:
        remaining = window - longest
        second = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        second = second[available[second] & available[remaining - second]]
        fills.append(
            np.stack([np.full_like(second, longest), second, remaining - second])
        )
    return np.concatenate(fills, axis=1)


def _residual_counts(
    fills: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the piece count left per length after applying the fills; negative is a shortfall."""
    residual = counts - np.bincount(fills.ravel(), np.tile(repeats, 3), len(counts))
    residual[0] = 0
    return residual


def _select_disjoint_fills(
    fills: np.ndarray, gains: np.ndarray, tolerance: float, max_candidates: int
) -> list[int]:
    """Select high-gain fills with disjoint lengths, so that they do not compete for pieces."""
    candidates = np.argpartition(-gains, min(max_candidates, len(gains) - 1))[
        :max_candidates
    ]
    candidates = candidates[gains[candidates] > tolerance]
    candidates = candidates[np.lexsort((candidates, -gains[candidates]))]
    selected, used_lengths = [], set()
    for fill, lengths in zip(
        candidates.tolist(), fills[:, candidates].T.tolist(), strict=True
    ):
        if used_lengths.isdisjoint(lengths):
            selected.append(fill)
            used_lengths.update(filter(None, lengths))
    return selected


def solve_repeats(fills: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each fill to ``counts`` by non-negative least squares.

    Each round adds fills to the active set by gradient, runs accelerated projected gradient steps
    on that set, and drops fills that reach zero. This keeps the solution sparse enough to round.
    """
    tolerance = _TOLERANCE * counts.sum() / max(1, np.count_nonzero(counts))
    repeats = np.zeros(fills.shape[1])
    active = np.empty(0, np.int64)
    for _ in range(_MAX_ROUNDS):
        gains = _residual_counts(fills[:, active], repeats[active], counts)[fills].sum(
            axis=0
        )
        if max(gains.max(initial=0), -gains[active].min(initial=0)) <= tolerance:
            break
        entering = np.array(
            _select_disjoint_fills(fills, gains, tolerance, 2 * len(counts)), np.int64
        )
        active = np.union1d(active, entering)
        active_fills = fills[:, active]
        usage_counts = -_residual_counts(
            active_fills, np.ones(len(active)), np.zeros(len(counts))
        )
        step_sizes = 1 / usage_counts[active_fills].sum(axis=0)
        current = lookahead = repeats[active]
        for step in range(_STEPS_PER_ROUND):
            gradient = _residual_counts(active_fills, lookahead, counts)[
                active_fills
            ].sum(axis=0)
            previous = current
            current = np.maximum(lookahead + step_sizes * gradient, 0)
            lookahead = current + step / (step + 3) * (current - previous)
        repeats[active] = current
        active = active[current > 0]
    return repeats


def _allocate_pattern(
    pieces: Counter[int], max_repeats: int, available: Counter[int]
) -> Pattern:
    """Allocate a pattern up to ``max_repeats`` times, deducting its pieces from ``available``."""
    repeats = min(
        max_repeats, *(available[length] // copies for length, copies in pieces.items())
    )
    available.subtract({length: copies * repeats for length, copies in pieces.items()})
    return Pattern(pieces, repeats)


def _longest_first(available: Counter[int], window: int) -> Iterator[Pattern]:
    """Consume ``available``, greedily filling each sequence with the longest pieces that fit."""
    while lengths := sorted(+available):
        pieces = Counter()
        capacity = window
        end = len(lengths)
        while end := bisect_right(lengths, capacity, hi=end):
            end -= 1
            length = lengths[end]
            pieces[length] = min(available[length], capacity // length)
            capacity -= pieces[length] * length
        yield _allocate_pattern(pieces, available[lengths[-1]], available)


def plan_sequences(histogram: Mapping[int, int], window: int) -> list[Pattern]:
    """Return patterns packing exactly ``histogram[length]`` pieces of each length up to ``window``.

    The least-squares repeat counts are rounded down and capped by the available pieces, and the
    remainder is packed greedily. Rounding up would consume the short pieces that the greedy step
    needs to fill gaps.
    """
    if not all(length is not None and 0 < length <= window for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {window}")
    counts = np.array(
        [histogram.get(length, 0) for length in range(window)], np.float64
    )
    fills = enumerate_exact_fills(np.flatnonzero(counts), window)
    repeats = solve_repeats(fills, counts)
    rounded = np.floor(repeats + _ROUNDING_SLACK)
    available = Counter(histogram)
    patterns = [
        _allocate_pattern(
            Counter(filter(None, fills[:, fill].tolist())),
            int(rounded[fill]),
            available,
        )
        for fill in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]
    ]
    return [
        pattern
        for pattern in [*patterns, *_longest_first(available, window)]
        if pattern.repeats
    ]
