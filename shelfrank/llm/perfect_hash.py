"""A minimal perfect hash function mapping n known keys to slots 0 to n - 1 without collisions.

Implements hash and displace (Belazzougui et al., 2009). Keys are hashed into small buckets, and
each bucket stores a *pilot*: the seed of a second hash that maps all its keys to free slots. A
negative pilot directly encodes the slot of a single-key bucket. A lookup reads one pilot. Keys must
be well-mixed 64-bit values.
"""

from __future__ import annotations

import numpy as np

from shelfrank.llm.arrays import mix64, lengths_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def bucket_indices(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket (pilot index) in a hash function over ``n_keys`` keys."""
    return (hashes % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    rehashed = (mix64(hashes ^ mix64(pilots)) % np.uint64(n_keys)).astype(np.int64)
    return np.where(pilots < 0, ~pilots, rehashed)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket, largest first, processing equal-sized buckets as a batch."""
    n_keys = len(hashes)
    if (np.diff(np.sort(hashes)) == 0).any():
        raise ValueError("A perfect hash function needs distinct keys")
    buckets = bucket_indices(hashes, n_keys)
    hashes_by_bucket = hashes[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            keys = hashes_by_bucket[offsets[pending, None] + np.arange(bucket_size)]
            slots = slot_indices(keys, pilots[pending, None], n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            occupied[slots[placed]] = True
            pending = pending[~placed]
            pilots[pending] += 1

    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
