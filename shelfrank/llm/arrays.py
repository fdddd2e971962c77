"""Conversions between Arrow columns and flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*span) for span in pairwise([0, *boundaries.tolist(), len(values)])
        )


def batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a column of strings or lists of 32-bit values into row slices of a few megabytes."""
    if pa.types.is_list(values.type):
        row_bytes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
    return run_slices(lengths_to_offsets(row_bytes)[:-1] // _BATCH_BYTES)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat data and element offsets, without copying contiguous data."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat data and element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def python_values(values: pa.Array) -> list:
    """Convert strings or bytes to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
