"""Sorted arrays of hashes with a row of counts each, written by tasks and memory-mapped by tasks.

A hash's high bits choose a shard file and a bucket in it, and its low 32 bits are stored, in order.
Rows of counts repeat, so an entry holds only the number of its row, and the entries that have the
commonest row are kept apart and hold nothing. That makes under five bytes an entry. About one
search in 130 million for an absent hash finds a wrong entry, unless hashes are stored ``whole``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linemine.llm import arrays
from linemine.llm.arrays import narrowed
from linemine.llm.mapped import mmap_arrays, write_arrays

_BUCKET_ENTRIES = 16
# A process may usually hold about 65,000 mappings, for all its readers together.
_MAX_MAPPED_SHARDS = 10_000
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShardedHashTable:
    """The files ``<prefix>-<shard>.arrow``."""

    prefix: str
    shards: int
    whole: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> _HALF) * np.uint64(self.shards) >> _HALF

    def _bucket_of(self, hashes: np.ndarray, buckets: int) -> np.ndarray:
        within_shard = (hashes >> _HALF) * np.uint64(self.shards) & _LOW_HALF
        return within_shard * np.uint64(buckets) >> _HALF

    def _remainders(self, hashes: np.ndarray) -> np.ndarray:
        return hashes if self.whole else hashes.astype(np.uint32)

    def _file(self, shard: int) -> str:
        return f"{self.prefix}-{shard:06d}.arrow"

    def _sorted(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each bucket starts, the hashes' remainders, and the order that they were put in."""
        buckets = 1 + len(hashes) // _BUCKET_ENTRIES
        homes = self._bucket_of(hashes, buckets)
        order = np.argsort(
            hashes if self.whole else homes << _HALF | hashes & _LOW_HALF
        )
        starts = arrays.sizes_to_offsets(
            np.bincount(homes.view(np.int64), minlength=buckets)
        )
        return starts, self._remainders(hashes)[order], order

    def _search(
        self, starts: np.ndarray, remainders: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Each hash's place among the remainders, counted from 1, or 0 if it is absent."""
        if not len(remainders):
            return np.zeros(len(hashes), np.int64)
        homes = self._bucket_of(hashes, len(starts) - 1)
        wanted = self._remainders(hashes)
        at, end = (
            starts.take(homes.view(np.int64) + i).astype(np.int32) for i in (0, 1)
        )
        for power in reversed(range(int((end - at).max(initial=0)).bit_length())):
            probe = np.minimum(at + (1 << power), end - 1)
            np.maximum(
                at, probe * (remainders.take(probe, mode="clip") <= wanted), out=at
            )
        return (at + 1) * ((at < end) & (remainders.take(at, mode="clip") == wanted))

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Store a shard of distinct hashes."""
        kinds = (
            pa.array(arrays.hash_columns(columns))
            .dictionary_encode()
            .indices.to_numpy()
        )
        ranks = np.argsort(np.argsort(-np.bincount(kinds, minlength=1), kind="stable"))
        codes = ranks[kinds] + 1
        rows = np.zeros((len(ranks) + 1, len(columns)), np.uint64)
        for index, column in enumerate(columns):
            rows[codes, index] = column
        *usual, _ = self._sorted(hashes[codes == 1])
        *other, order = self._sorted(hashes[codes > 1])
        parts = (*usual, *other, np.append(0, codes[codes > 1][order]), rows)
        write_arrays(self._file(shard), map(narrowed, parts))

    def reader(self, decode: Callable = np.asarray, keep: bool = True) -> Callable:
        """A function from one or more hashes to their decoded rows. An absent one's row is zeros.

        Shards are mapped when first needed. Unless it is to ``keep`` them, it holds one at a time.
        """
        opened: dict[int, tuple] = {}

        def search(shard: int, hashes: np.ndarray) -> np.ndarray:
            if shard not in opened:
                if len(opened) == (_MAX_MAPPED_SHARDS if keep else 1):
                    opened.popitem()
                *index, rows = mmap_arrays(self._file(shard), keep)
                opened[shard] = (*index, decode(rows))
            *index, codes, rows = opened[shard]
            found = codes.take(self._search(*index[2:], hashes))
            rest = np.flatnonzero(found == 0)
            found[rest] = self._search(*index[:2], hashes[rest]) > 0
            return rows.take(found, axis=0)

        def read(hashes: np.ndarray) -> np.ndarray:
            shards = narrowed(self.shard_of(hashes))
            order = np.argsort(shards, kind="stable")
            shards, hashes, back = shards[order], hashes[order], np.empty_like(order)
            back[order] = np.arange(len(order))
            cuts = arrays.run_offsets(shards)
            found = [
                search(int(shards[a]), hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])
            ]
            return np.concatenate(found).take(back, axis=0)

        return read
