"""SimHash fingerprints of sliding windows, and exhaustive search within a Hamming radius.

A fingerprint is a row of 64-bit words. Lower similarity thresholds require more words.
"""

import math
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

from linemine.llm import arrays

_BLOCK_BITS = 16
_BLOCK_RADIUS = 2
_KEYS_PER_BLOCK = 1 << _BLOCK_BITS
_BLOCKS_PER_WORD = 64 // _BLOCK_BITS


class Search(NamedTuple):
    """Search parameters: the fingerprint width in ``words`` and the Hamming distance thresholds.

    All fingerprints within ``radius`` bits are guaranteed to be found. More distant candidates are
    also kept if they are within ``reach`` bits overall and within ``word_reach`` bits in the word
    that is compared first.
    """

    words: int
    radius: int
    reach: int
    word_reach: int

    @classmethod
    def for_similarity(cls, jaccard: float, recall: float) -> "Search":
        """Return the smallest parameters that achieve ``recall`` at the given Jaccard similarity.

        Each bit differs with probability theta / pi, where theta is the angle between the two sets
        (Charikar 2002).
        """
        if not (0 < jaccard <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity must lie in (0, 1], and the recall in (0, 1)"
            )
        p_flip = math.acos(2 * jaccard / (1 + jaccard)) / math.pi

        def binomial_cdf(bits: int) -> np.ndarray:
            return np.cumsum(
                np.polynomial.polynomial.polypow([1 - p_flip, p_flip], bits, bits)
            )

        p_block_miss = 1 - binomial_cdf(_BLOCK_BITS).take(_BLOCK_RADIUS, mode="clip")
        num_words, max_miss_rate = 1, 1 - recall
        while p_block_miss ** (num_words * _BLOCKS_PER_WORD) > 0.8 * max_miss_rate:
            num_words += 1
        radius = num_words * _BLOCKS_PER_WORD * (_BLOCK_RADIUS + 1) - 1
        max_distance = int(
            binomial_cdf(64 * num_words).searchsorted(1 - max_miss_rate / 10)
        )
        max_distance_outside_block = int(
            binomial_cdf(64 - _BLOCK_BITS).searchsorted(1 - max_miss_rate)
        )
        max_word_distance = max(
            _BLOCK_RADIUS + max_distance_outside_block, radius // num_words
        )
        return cls(num_words, radius, max(radius, max_distance), max_word_distance)


def expand_hashes(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Expand each hash into a row of independent hashes. Zero, the padding value, stays zero."""
    multipliers = arrays.hash_columns(
        [np.arange(num_words, dtype=np.uint64)]
    ) | np.uint64(1)
    return arrays.mix64(hashes[:, None] * multipliers)


def cumulative_bit_counts(
    hashes: np.ndarray, max_window_size: int, stride: int = 1
) -> np.ndarray:
    """Compute per-bit prefix sums over rows of hashes, sampled every ``stride`` rows.

    The counters are just wide enough for a window of ``max_window_size`` hashes and are summed one
    machine word at a time. Overflow carries into adjacent counters, but cancels out when two rows
    are subtracted.
    """
    num_steps = len(hashes) // stride
    num_bits = 64 * hashes.shape[1]
    counts = np.zeros((num_steps + 1, num_bits), np.min_scalar_type(max_window_size))
    for offset in range(stride):
        strided_hashes = np.ascontiguousarray(
            hashes[offset : num_steps * stride : stride]
        )
        counts[1:] += np.unpackbits(strided_hashes.view(np.uint8)).reshape(-1, num_bits)
    np.cumsum(counts.view(np.uint64), axis=0, out=counts.view(np.uint64))
    return counts


def majority_bits(
    start_counts: np.ndarray, end_counts: np.ndarray, sizes: int | np.ndarray
) -> np.ndarray:
    """Return the bitwise majority of the hashes between two rows of cumulative bit counts."""
    counts = (end_counts.view(np.uint64) - start_counts.view(np.uint64)).view(
        end_counts.dtype
    )
    return (
        np.packbits(counts > sizes // 2)
        .view(np.uint64)
        .reshape(-1, end_counts.shape[1] // 64)
    )


def window_fingerprints(
    prefix_counts: np.ndarray, size: int, stride: int = 1
) -> np.ndarray:
    """Fingerprint every ``stride``-th window. ``size`` must be a multiple of ``stride``."""
    return majority_bits(
        prefix_counts[: -(size // stride)], prefix_counts[size // stride :], size
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for valid indices. Bounds checks would take 20% of the runtime."""
    return values.take(indices, mode="wrap")


class HammingIndex(NamedTuple):
    """Multi-index hashing (Norouzi et al. 2012) of fingerprints in blocks of 16 bits.

    By the pigeonhole principle, two fingerprints within a radius have a word with at most its
    proportional share of the differing bits, and that word has a block with at most its share. Each
    fingerprint is indexed under all keys within that distance of each of its blocks, so one exact
    probe per block has no false negatives.

    For each block, ``ranks`` orders the keys by descending bucket size. Its ``entries`` are stored
    in jagged diagonal format, with the layer sizes in ``layers``: the first entry of every bucket,
    then the second, and so on. With queries sorted by rank, each layer applies to a prefix of the
    queries, so a probe never compares more pairs at once than there are queries, regardless of
    bucket skew.
    """

    words: np.ndarray
    ranks: np.ndarray
    layers: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        keys = np.arange(_KEYS_PER_BLOCK, dtype=np.uint16)
        blocks = fingerprints.view(np.uint16).T
        flip_masks = keys[np.bitwise_count(keys) <= radius // len(blocks)]
        ranks = np.empty((len(blocks), _KEYS_PER_BLOCK), np.uint16)
        layers = []
        entries = []
        for block, key_ranks in zip(blocks, ranks):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_KEYS_PER_BLOCK)
            keys_by_size = np.argsort(-bucket_sizes, kind="stable")
            key_ranks[keys_by_size] = keys
            layer_ids = arrays.narrowed(
                arrays.concat_ranges(
                    np.zeros_like(bucket_sizes), bucket_sizes[keys_by_size]
                )
            )
            order = np.argsort(key_ranks[bucket_keys], kind="stable")[
                np.argsort(layer_ids, kind="stable")
            ]
            entries.append(arrays.narrowed(order // len(flip_masks)))
            layers.append(np.bincount(layer_ids))
        layers = np.array(list(zip_longest(*layers, fillvalue=0))).T
        return cls(fingerprints.T.copy(), ranks, layers, np.array(entries))

    def _probe(
        self, block: int, query_words: np.ndarray, max_distance: int
    ) -> Iterator[tuple]:
        """Yield query and candidate indices for one block, filtered by distance in its word."""
        word_idx, block_in_word = divmod(block, _BLOCKS_PER_WORD)
        ranks = _take_unchecked(
            self.ranks[block],
            query_words[word_idx].view(np.uint16)[block_in_word::_BLOCKS_PER_WORD],
        )
        layers = self.layers[block]
        entries = self.entries[block]
        indexed_word = self.words[word_idx]
        (query_ids,) = (ranks < int(layers[0])).nonzero()
        query_ids = _take_unchecked(
            query_ids, _take_unchecked(ranks, query_ids).argsort(kind="stable")
        )
        ranks = _take_unchecked(ranks, query_ids).astype(np.intp)
        query_word = _take_unchecked(query_words[word_idx], query_ids)
        for layer_size, n in zip(
            layers, filter(None, ranks.searchsorted(layers).tolist())
        ):
            candidate_ids = _take_unchecked(entries, ranks[:n])
            entries = entries[layer_size:]
            (matches,) = (
                np.bitwise_count(
                    query_word[:n] ^ _take_unchecked(indexed_word, candidate_ids)
                )
                <= max_distance
            ).nonzero()
            yield query_ids[matches], candidate_ids[matches]

    def search(
        self, queries: np.ndarray, params: Search
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching (query, fingerprint) pairs, possibly with duplicates."""
        query_words = queries.T.copy()
        pairs = [np.empty((2, 0), np.intp)]
        for block in range(len(self.ranks)):
            pairs += self._probe(block, query_words, params.word_reach)
        query_ids, candidate_ids = map(np.concatenate, zip(*pairs))
        distances = np.zeros(len(query_ids), np.uint16)
        for query_word, indexed_word in zip(query_words, self.words):
            distances += np.bitwise_count(
                _take_unchecked(query_word, query_ids)
                ^ _take_unchecked(indexed_word, candidate_ids)
            )
        return (
            query_ids[distances <= params.reach],
            candidate_ids[distances <= params.reach],
        )
