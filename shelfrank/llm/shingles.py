"""Task-local computation of word shingle sets, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfrank.llm.arrays import (
    list_column,
    mix64,
    lengths_to_offsets,
    python_values,
    run_slices,
)

SIGNATURE_TOKENS = 128
SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<short>"
HOLDER_SCHEMA = "shingle long, holder long, n_shingles long"

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, python_values(encoded.dictionary)), np.uint64
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    hashes, offsets = _word_hashes(texts)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        n_shingles = max(end - start - shingle_size + 1, min(end - start, 1))
        shingles = hashes[start : start + n_shingles].copy()
        for word_offset in range(start + 1, min(start + shingle_size, end)):
            shingles *= _WORD_MULTIPLIER
            shingles += hashes[word_offset : word_offset + n_shingles]
        shingles.sort()
        is_first = np.ones(n_shingles, bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        sets.append(shingles[is_first])
    return sets


def compute_sketches(texts: pa.Array, shingle_size: int) -> pa.StructArray:
    """Compute each text's shingle count, digest and 16-bit MinHash tokens (``SKETCH_SCHEMA``).

    The probability that two sets match on a token is their Jaccard similarity.
    """
    sets = shingle_sets(texts, shingle_size)
    multipliers = (mix64(np.arange(1, SIGNATURE_TOKENS + 1)).astype(np.uint32) | 1)[
        :, None
    ]
    min_hashes = np.full((len(sets), SIGNATURE_TOKENS), 2**32 - 1, np.uint32)
    for shingles, signature in zip(sets, min_hashes, strict=True):
        keys = (shingles >> 32).astype(np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            permuted_keys = multipliers * keys[start : start + _SHINGLES_PER_BATCH]
            np.minimum(signature, permuted_keys.min(axis=1), out=signature)
    columns = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "signature": list_column(
            min_hashes.astype(np.int16).ravel(),
            np.arange(len(sets) + 1) * SIGNATURE_TOKENS,
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def find_unique_holders(
    texts: pa.Array, keys: pa.Array, shingle_size: int
) -> pa.RecordBatch:
    """Return each distinct shingle with its text's key and shingle count, or nulls if shared."""
    sets = shingle_sets(texts, shingle_size)
    sizes = np.fromiter(map(len, sets), np.int64)
    shingles, first_indices, counts = np.unique(
        np.concatenate(sets), return_index=True, return_counts=True
    )
    rows = pa.array(
        np.repeat(np.arange(len(sets)), sizes)[first_indices], mask=counts > 1
    )
    holder_columns = {
        "holder": keys.take(rows),
        "n_shingles": pa.array(sizes).take(rows),
    }
    return pa.record_batch({"shingle": shingles.view(np.int64), **holder_columns})


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes using matrix products over the shared shingles."""
    sizes = [len(shingles) for shingles in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for batch_slice in run_slices(columns // _SHINGLES_PER_BATCH):
        batch_columns = columns[batch_slice] % _SHINGLES_PER_BATCH
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_ids[batch_slice], batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
