"""Tests that compare the NumPy routines with brute-force implementations."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.matrices import solve_nonnegative
from shelfrank.functions.top_k import ItemBlock

MATRIX_GENERATORS = {
    "spread": lambda rng, num_rows: rng.normal(size=(num_rows, 6)),
    "many ties": lambda rng, num_rows: rng.integers(-1, 2, (num_rows, 6)),
    "near copies": lambda rng, num_rows: 1 + rng.normal(size=(num_rows, 6)) * 1e-4,
    "wild lengths": lambda rng, num_rows: 10
    ** (rng.random((num_rows, 6)) + rng.uniform(-30, 30, (num_rows, 1))),
    "mostly zero": lambda rng, num_rows: rng.normal(size=(num_rows, 6))
    * (rng.random((num_rows, 1)) < 0.1),
}


def compute_pairwise_scores(
    queries: np.ndarray, items: np.ndarray, cosine: bool
) -> np.ndarray:
    queries, items = queries.astype(float), items.astype(float)
    dot_products = sum(
        np.outer(queries[:, i], items[:, i]) for i in range(queries.shape[1])
    )
    if not cosine:
        return dot_products
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    )
    return np.round(
        np.divide(
            dot_products,
            norm_products,
            out=np.zeros_like(dot_products),
            where=norm_products > 0,
        ),
        9,
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    shapes=st.tuples(
        st.sampled_from(sorted(MATRIX_GENERATORS)),
        st.sampled_from(sorted(MATRIX_GENERATORS)),
    ),
    rows=st.tuples(
        st.sampled_from([1, 20, 300]), st.sampled_from([0, 1, 7, 1024, 3500])
    ),
    k=st.sampled_from([1, 10, 400]),
    cosine=st.booleans(),
    eligible_share=st.sampled_from([0.02, 0.6, 1.0]),
)
def test_block_search_matches_brute_force(
    seed, shapes, rows, k, cosine, eligible_share
):
    rng = np.random.default_rng(seed)
    queries, items = (
        MATRIX_GENERATORS[s](rng, n).astype(np.float32) for s, n in zip(shapes, rows)
    )
    eligible = rng.random(len(items)) < eligible_share

    positions, scores = ItemBlock(items, cosine=cosine).search(queries, k, eligible)

    expected = compute_pairwise_scores(queries, items[eligible], cosine)
    top_k_positions = np.argsort(-expected, axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(positions, np.flatnonzero(eligible)[top_k_positions])
    np.testing.assert_array_equal(
        scores, np.take_along_axis(expected, top_k_positions, axis=1)
    )


def test_nonnegative_solver_minimizes_loss_over_all_supports():
    rng = np.random.default_rng(3)
    inputs = rng.normal(size=(60, 4, 5)) * (rng.random((60, 1, 5)) < 0.8)
    grams = inputs.transpose(0, 2, 1) @ inputs + 0.1 * np.eye(5)
    targets = np.einsum("nri,nr->ni", inputs, rng.integers(0, 6, (60, 4)))

    for gram, target, solution in zip(
        grams, targets, solve_nonnegative(grams, targets)
    ):
        losses = [0.0]
        for support in map(np.flatnonzero, itertools.product([0, 1], repeat=5)):
            x = np.linalg.solve(gram[np.ix_(support, support)], target[support])
            if (x >= 0).all():
                losses.append(-target[support] @ x)
        assert (solution >= 0).all()
        assert solution @ gram @ solution - 2 * target @ solution == pytest.approx(
            min(losses), abs=1e-9
        )


@pytest.mark.parametrize("magnitude", [1e-30, 1e9, 1e30])
def test_nonnegative_solver_handles_extreme_magnitudes(magnitude):
    inputs = np.random.default_rng(5).random((200, 1, 10)) * magnitude
    grams = inputs.transpose(0, 2, 1) @ inputs + 0.1 * np.eye(10)
    solutions = solve_nonnegative(grams, 4 * inputs[:, 0])
    predicted = (inputs[:, 0] * solutions).sum(axis=1)
    np.testing.assert_allclose(predicted, 4 if magnitude > 1 else 0, atol=1e-6)
