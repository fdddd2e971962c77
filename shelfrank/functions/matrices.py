"""NumPy operations on batches of vectors inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.vectors import COSINE_DECIMALS

_VALUES_PER_BATCH = 2**18


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of valid vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_norms(matrix: np.ndarray) -> np.ndarray:
    batches = np.array_split(matrix, 1 + matrix.size // _VALUES_PER_BATCH)
    return np.sqrt(
        np.concatenate([np.square(rows, dtype=np.float64).sum(1) for rows in batches])
    )


def replace_zero_divisors(divisors: np.ndarray) -> np.ndarray:
    """Replace zeros with ones so that a zero vector divided by its norm stays zero."""
    return np.where(divisors == 0, 1.0, divisors)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision; zero rows stay zero."""
    return matrix / replace_zero_divisors(row_norms(matrix))[:, None]


def paired_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, accumulating sequentially in double precision.

    BLAS results can differ in the last bit depending on block shape. A fixed summation order is
    deterministic, so identical vectors tie exactly and scores match the column expression.
    """
    total = np.zeros(np.broadcast_shapes(left.shape, right.shape)[:-1])
    for i in range(left.shape[-1]):
        total += np.multiply(left[..., i], right[..., i], dtype=np.float64)
    return total


def round_cosines(cosines: np.ndarray) -> np.ndarray:
    """Round to nine decimal places. Adding zero normalizes -0.0 to 0.0."""
    return np.round(cosines, COSINE_DECIMALS) + 0.0


def duplicate_group_ids(matrix: np.ndarray) -> np.ndarray:
    """Return a group id per row, shared by duplicates and assigned in order of first occurrence."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix + 0.0))]
    rows = pa.Array.from_buffers(row_type, len(matrix), buffers)
    return rows.dictionary_encode().indices.to_numpy()


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal, non-negative values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * (np.diff(values, prepend=-1) != 0))


def solve_nonnegative(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize ``x'Ax - 2b'x`` subject to ``x >= 0`` for a batch of positive definite systems.

    Uses principal pivoting with the least-index rule (Murty, 1974), which terminates at the exact
    optimum: solve for the free variables, then pivot on the first that violates the KKT conditions.
    Scaling to a unit diagonal, a small ridge term and a gradually relaxed tolerance prevent one
    badly scaled system from failing or stalling the whole batch.
    """
    scale = np.sqrt(np.einsum("nii->ni", grams))
    identity = np.eye(grams.shape[1])
    grams = grams / scale[:, :, None] / scale[:, None, :] + 1e-14 * identity
    targets = targets / scale
    solutions = np.zeros_like(targets)
    free_mask = targets > 0
    tolerance = 1e-14 * np.abs(targets).max(axis=1, keepdims=True)
    pending = np.arange(len(targets))
    while len(pending):
        gram = grams[pending]
        target = targets[pending]
        is_free = free_mask[pending]
        system = np.where(is_free[:, :, None] & is_free[:, None, :], gram, identity)
        x = np.linalg.solve(system, (target * is_free)[..., None])[..., 0]
        solutions[pending] = np.maximum(x, 0.0)
        gradient = np.einsum("nij,nj->ni", gram, x) - target
        violations = np.where(is_free, x, gradient) < -tolerance[pending]
        unsolved = violations.any(axis=1)
        pending = pending[unsolved]
        free_mask[pending, violations[unsolved].argmax(axis=1)] ^= True
        tolerance *= 1.05
    return solutions / scale
