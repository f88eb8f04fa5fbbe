"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger 2009).

Keys are pairs of 64-bit hashes, assigned to buckets of about two keys each. Each bucket stores a
*pilot*: a seed that maps its keys to free slots or, for a single-key bucket, the bitwise complement
of the slot. The ``n`` keys fill slots 0 to ``n - 1``, and a lookup reads one pilot regardless of
``n``.
"""

from itertools import count

import numpy as np

from linemine.llm import arrays

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n: int) -> int:
    return n // 2 + 1


def compute_buckets(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys[..., 0] >> np.uint64(32)) % np.uint64(bucket_count(n))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys collide with a known key."""
    hashes = arrays.hash_columns([pilots.astype(np.uint64), keys[..., 0], keys[..., 1]])
    return np.where(pilots < 0, ~pilots, (hashes % np.uint64(n)).astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys, placing buckets largest first in batches of equal size."""
    n = len(keys)
    sorted_keys = keys[np.lexsort(keys.T)]
    if (sorted_keys[1:] == sorted_keys[:-1]).all(axis=1).any():
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(keys, n)
    sizes = np.bincount(buckets, minlength=bucket_count(n))
    keys = keys[np.argsort(buckets)]
    starts = arrays.sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count()
        while len(pending):
            pilots[pending] = next(seeds)
            bucket_keys = keys[starts[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, pilots[pending, None], n)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros((len(candidates), size), bool)
            is_first_occurrence.flat[
                np.unique(slots[candidates], return_index=True)[1]
            ] = True
            placed = candidates[is_first_occurrence.all(axis=1)]
            occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
