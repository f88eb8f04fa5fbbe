"""b-bit MinHash (Li and König 2010): shingle set sketches and pairwise similarity checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa

from linemine.llm import arrays
from linemine.llm.texts import Terms, words

SKETCH_SCHEMA = (
    "n_shingles long, content array<long>, signature array<long>, bands array<long>"
)

_SHINGLES_AT_ONCE = 4096


def _build_inverted_index(shingle_sets: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in ascending order, and the index of the set each belongs to."""
    order = np.argsort(shingle_sets.hashes)
    return (
        shingle_sets.hashes[order],
        arrays.offsets_to_run_ids(shingle_sets.offsets)[order],
    )


def intersection_sizes(left: Terms, right: Terms) -> np.ndarray:
    """Return the exact number of shingles shared by each pair of left and right sets."""
    indexes = _build_inverted_index(left), _build_inverted_index(right)
    distinct = (hashes[arrays.run_offsets(hashes)[:-1]] for hashes, _ in indexes)
    common = np.intersect1d(*distinct, assume_unique=True)
    sizes = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(common), _SHINGLES_AT_ONCE):
        chunk = common[start : start + _SHINGLES_AT_ONCE]
        indicators = []
        for (hashes, set_ids), num_sets in zip(indexes, sizes.shape):
            in_range = slice(
                hashes.searchsorted(chunk[0]), hashes.searchsorted(chunk[-1], "right")
            )
            columns = chunk.searchsorted(hashes[in_range])
            is_match = chunk[columns] == hashes[in_range]
            indicators.append(np.zeros((num_sets, len(chunk)), np.float32))
            indicators[-1][set_ids[in_range][is_match], columns[is_match]] = 1
        sizes += (indicators[0] @ indicators[1].T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class MinHash:
    """The near-duplicate threshold and the MinHash LSH parameters for finding candidate pairs.

    With the defaults, a pair exactly at the threshold shares no band three times in a million, and
    its similarity is underestimated by more than ``margin`` standard deviations about ten times in
    a million. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    band_minima: int = 6
    bits: int = 2
    margin: float = 4.5

    def __post_init__(self) -> None:
        if self.minima % 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "minima must be a multiple of 64, and threshold must lie in (0, 1]"
            )

    def sets(self, texts: pa.Array) -> Terms:
        """Return each text's distinct shingles as 64-bit hashes.

        A text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        return words(texts).shingles(self.shingle_words, keep_short=True).as_sets()

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns: set size, 128-bit hash, signature, band keys."""
        shingle_sets = self.sets(texts)
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        values = shingle_sets.hashes.astype(np.uint32)
        seeds = arrays.hash_columns([np.arange(self.minima, dtype=np.uint64)])
        min_hashes, permuted = np.zeros(
            (self.minima, len(texts)), np.uint32
        ), np.empty_like(values)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # Rehash the minima because a product's low bits depend only on its factors' low bits.
        min_hashes = arrays.hash_columns([min_hashes.T], seeds)
        low_bits = np.stack(
            [min_hashes >> bit & 1 for bit in range(self.bits)], axis=1
        ).astype(bool)
        signature = (
            np.packbits(low_bits.ravel()).view(np.uint64).reshape(len(texts), -1)
        )
        num_bands = self.minima // self.band_minima
        band_rows = np.split(
            min_hashes[:, : num_bands * self.band_minima], self.band_minima, axis=1
        )
        hash_halves = shingle_sets.hashes, arrays.mix64(shingle_sets.hashes)
        checksums = [
            arrays.sum_by_run(hashes, shingle_sets.offsets) for hashes in hash_halves
        ]
        matrices = (
            np.column_stack(checksums),
            signature,
            arrays.hash_columns(band_rows, seeds[:num_bands]),
        )
        return [
            shingle_sets.sizes,
            *(
                arrays.matrix_to_list_array(matrix.view(np.int64))
                for matrix in matrices
            ),
        ]

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, corrected for random collisions."""
        shape = (-1, self.bits, self.minima // 64)
        left, right = (side.view(np.uint64).reshape(shape) for side in (left, right))
        mismatches = np.zeros((len(left), len(right)), np.uint16)
        for word in range(shape[-1]):
            bit_diffs = (
                left[:, None, bit, word] ^ right[:, bit, word]
                for bit in range(self.bits)
            )
            mismatches += np.bitwise_count(reduce(np.bitwise_or, bit_diffs))
        match_rate = 1 - mismatches / self.minima
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is worth verifying."""
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = math.sqrt(match_rate * (1 - match_rate) / self.minima) / (
            1 - collision_prob
        )
        return self.threshold - self.margin * std_dev

    def least_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of sizes ``a`` and ``b`` to reach the threshold.

        Uses exact integer arithmetic.
        """
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return -(-ratio.numerator * (a + b) // (ratio.numerator + ratio.denominator))
