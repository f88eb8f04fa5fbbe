"""Realign a batch of lines using learned character edit costs, vectorized across lines."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby

import numpy as np

from linemine.functions.alignment import GAP
from linemine.functions.edits import code_points

# Defaults for character pairs with no learned cost. A negative cost is evidence for a match.
_EQUAL, _UNEQUAL, _GAPPED = -2.0, 2.0, 4.0

# Maximum number of DP table cells held in memory at once for traceback.
_MAX_DP_CELLS = 1 << 23

_TAKES_SRC, _TAKES_DST = 1, 2

Costs = Mapping[tuple[str, str], float]


def _build_cost_matrix(alphabet: np.ndarray, costs: Costs) -> np.ndarray:
    chars = [" " if char.isspace() else char for char in map(chr, alphabet)]
    unique_codes, inverse = np.unique(code_points("".join(chars)), return_inverse=True)
    char_to_index = {chr(code): i for i, code in enumerate(unique_codes)}
    matrix = np.where(np.eye(len(unique_codes), dtype=bool), _EQUAL, _UNEQUAL)
    matrix[char_to_index[GAP], :] = matrix[:, char_to_index[GAP]] = _GAPPED
    for (src, dst), cost in costs.items():
        if src in char_to_index and dst in char_to_index:
            matrix[char_to_index[src], char_to_index[dst]] = cost
    return matrix[np.ix_(inverse, inverse)]


def _encode_and_pad(
    texts: Sequence[str], alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded rows of alphabet indexes with a leading gap, and their lengths."""
    lengths = np.array([len(text) for text in texts])
    joined = "".join(GAP + text.ljust(lengths.max(), GAP) for text in texts)
    return (
        np.searchsorted(alphabet, code_points(joined)).reshape(len(texts), -1),
        lengths,
    )


class _DPTables:
    """Dynamic programming cost tables for a batch of text pairs, vectorized across pairs."""

    def __init__(self, pairs: Sequence[tuple[str, str]], costs: Costs):
        self.alphabet = np.unique(
            code_points(GAP + "".join(src + dst for src, dst in pairs))
        )
        self.matrix = _build_cost_matrix(self.alphabet, costs)
        self.gap = np.searchsorted(self.alphabet, ord(GAP))
        encoded = (_encode_and_pad(texts, self.alphabet) for texts in zip(*pairs))
        (self.src, self.rows), (self.dst, self.columns) = encoded

    def fill(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each cell's minimum cost and traceback move, one column at a time."""
        matrix, src, gap = self.matrix, self.src, self.gap
        min_cost = cum_delete_cost = np.cumsum(matrix[src, gap], axis=1)
        yield min_cost, np.broadcast_to(
            np.arange(src.shape[1]) > 0, src.shape
        ) * _TAKES_SRC
        for dst_chars in self.dst.T[1:, :, None]:
            insert_cost = min_cost + matrix[gap, dst_chars]
            step_cost = insert_cost.copy()
            np.minimum(
                min_cost[:, :-1] + matrix[src[:, 1:], dst_chars],
                insert_cost[:, 1:],
                step_cost[:, 1:],
            )
            adjusted_cost = step_cost - cum_delete_cost
            running_min = np.minimum.accumulate(adjusted_cost, axis=1)
            min_cost = running_min + cum_delete_cost
            yield min_cost, np.where(
                running_min < adjusted_cost,
                _TAKES_SRC,
                _TAKES_DST + (step_cost < insert_cost),
            )

    def cheapest_paths(self) -> Iterator[tuple[str, str, float]]:
        moves = np.array([move.astype(np.uint8) for _, move in self.fill()])
        pair_ids = np.arange(len(self.src))
        row = self.rows
        column = self.columns
        steps = [np.full((2, len(pair_ids)), self.gap)]
        while (move := moves[column, pair_ids, row]).any():
            consumed = move & _TAKES_SRC > 0, move & _TAKES_DST > 0
            steps.append(
                np.where(
                    consumed,
                    [self.src[pair_ids, row], self.dst[pair_ids, column]],
                    self.gap,
                )
            )
            row = row - consumed[0]
            column = column - consumed[1]
        for path in np.stack(steps[::-1], axis=-1).swapaxes(0, 1):
            path = path[:, (path != self.gap).any(axis=0)]
            aligned_src, aligned_dst = (
                self.alphabet[side].tobytes().decode("utf-32-le") for side in path
            )
            yield aligned_src, aligned_dst, float(self.matrix[path[0], path[1]].sum())


def _hirschberg_split(src: str, dst: str, costs: Costs) -> list[tuple[str, str]]:
    """Recursively split a pair whose DP table is too large, on an optimal path (Hirschberg 1975)."""
    if len(src) * len(dst) <= _MAX_DP_CELLS or len(dst) < 2:
        return [(src, dst)]
    mid = len(dst) // 2
    forward_costs, backward_costs = (
        deque(_DPTables([pair], costs).fill(), maxlen=1)[0][0][0]
        for pair in ((src, dst[:mid]), (src[::-1], dst[mid:][::-1]))
    )
    row = int(np.argmin(forward_costs + backward_costs[::-1]))
    return _hirschberg_split(src[:row], dst[:mid], costs) + _hirschberg_split(
        src[row:], dst[mid:], costs
    )


def realign(
    alignments: Sequence[tuple[str, str]], costs: Costs
) -> list[tuple[str, str, float]]:
    """Return the minimum-cost global alignment and its cost for each pair of aligned texts."""

    def max_length(pair: tuple[str, str]) -> int:
        return max(map(len, pair))

    pairs_per_line = [
        _hirschberg_split(*(side.replace(GAP, "") for side in sides), costs)
        for sides in alignments
    ]
    unique_pairs = sorted(
        dict.fromkeys(pair for pairs in pairs_per_line for pair in pairs),
        key=max_length,
    )
    results_by_pair = {}
    for length_bits, bucket in groupby(
        unique_pairs, lambda pair: max_length(pair).bit_length()
    ):
        for batch in batched(bucket, max(_MAX_DP_CELLS >> 2 * length_bits, 1)):
            results_by_pair.update(zip(batch, _DPTables(batch, costs).cheapest_paths()))
    line_results = (zip(*map(results_by_pair.get, pairs)) for pairs in pairs_per_line)
    return [
        ("".join(src_parts), "".join(dst_parts), sum(part_costs))
        for src_parts, dst_parts, part_costs in line_results
    ]
