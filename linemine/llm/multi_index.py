"""An inverted multi-index (Babenko and Lempitsky 2012) for cosine nearest-neighbour search.

Each half of a unit vector is quantized with its own codebook, and the pair of codes identifies a
grid cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from linemine.llm import arrays

_KMEANS_STEPS = 10
_TUNING_TRIALS = 4000
_CODE_BITS = 128
_BATCH_ROWS = 2048


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. All-zero rows stay zero."""
    min_scale = np.finfo(float).smallest_subnormal
    scaled = vectors / np.abs(vectors.astype(float)).max(
        axis=1, keepdims=True, initial=min_scale
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _project_to_width(vectors: pa.Array, width: int) -> np.ndarray:
    """Project variable-length vectors to fixed-width unit rows, for candidate generation only.

    Entries beyond ``width`` are added to pseudorandom positions with pseudorandom signs (feature
    hashing), which approximately preserves angles.
    """
    values, offsets = arrays.flatten_list_array(vectors)
    row_ids = arrays.offsets_to_run_ids(offsets)
    positions = np.arange(len(values)) - offsets[row_ids]
    values = (
        values
        / np.maximum.reduceat(np.abs(values.astype(float)), offsets[:-1])[row_ids]
    )
    overflow = np.flatnonzero(positions >= width)
    hashes = arrays.hash_columns([positions[overflow].view(np.uint64)]).view(np.int64)
    positions[overflow], values[overflow] = hashes % width, values[overflow] * np.sign(
        hashes
    )
    rows = np.bincount(row_ids * width + positions, values, len(vectors) * width)
    return normalize_rows(rows.reshape(-1, width))


def hamming_radius(cosine: float) -> int:
    """Return the 99.9th percentile Hamming distance between codes of vectors with this cosine."""
    flip_prob = math.acos(cosine) / math.pi
    pmf = np.polynomial.polynomial.polypow(
        [1 - flip_prob, flip_prob], _CODE_BITS, _CODE_BITS
    )
    return int(np.cumsum(pmf).searchsorted(0.999))


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codebook entries, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    codebook = points[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = _relative_squared_distances(points, codebook).argmin(axis=1)
        for code in np.unique(assignments):
            codebook[code] = points[assignments == code].mean(axis=0)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells probed per vector, and the measured recall."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1
    recall: float = 0.0

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's nearest cell, then its second nearest, and so on.

        This is a vectorized multi-sequence algorithm: with the codes of both halves sorted by
        distance, the next cell is the nearest among the first unvisited cells of the grid's rows.
        """
        codebook_size = len(self.first)
        vector_ids = np.arange(len(vectors))
        halves = np.split(vectors, [self.first.shape[1]], axis=1)
        distances = [
            _relative_squared_distances(*pair)
            for pair in zip(halves, (self.first, self.second))
        ]
        row_codes, column_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_dists, column_dists = (np.sort(half, axis=1) for half in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, int)
        for step in range(codebook_size * codebook_size):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_ids, row]
            yield row_codes[vector_ids, row] * codebook_size + column_codes[
                vector_ids, column
            ]
            next_column[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )

    def describe(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's ``cells`` to probe, nearest first, and its SimHash code.

        The code is split into ``high`` and ``low``. Each bit records which side of a random
        hyperplane the vector lies on.
        """
        width = self.first.shape[1] + self.second.shape[1]
        cells = []
        codes = []
        hyperplanes = np.random.default_rng(0).standard_normal((width, _CODE_BITS))
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = _project_to_width(vectors[start : start + _BATCH_ROWS], width)
            cells.append(
                np.column_stack(list(islice(self.traverse(batch), self.visits)))
            )
            codes.append(np.packbits(batch @ hyperplanes > 0, axis=1).view(np.int64))
        columns = [
            arrays.matrix_to_list_array(np.concatenate(cells)),
            *np.concatenate(codes).T,
        ]
        return pa.StructArray.from_arrays(columns, ["cells", "high", "low"])


def fit_multi_index(
    sample: pa.Array, codebook_size: int, cosine: float, target_recall: float
) -> MultiIndex:
    """Fit codebooks of up to ``codebook_size`` codes on half of a sample, and tune on the rest.

    Each tuning vector is rotated towards another to create a synthetic neighbour with a similarity
    of exactly ``cosine``, the worst case. The number of probed cells is increased until recall on
    these neighbours reaches ``target_recall``.
    """
    if len(sample) < 2:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)), 1, 1.0)
    points = _project_to_width(
        sample, max(2, int(np.median(sample.value_lengths().to_numpy())))
    )
    train, holdout = points[::2], points[1::2]
    codebook_size = max(1, min(codebook_size, len(train) // 8))
    first, second = (
        _fit_kmeans(half, codebook_size) for half in np.array_split(train, 2, axis=1)
    )
    rng = np.random.default_rng(0)
    queries, targets = (
        holdout[rng.integers(len(holdout), size=_TUNING_TRIALS)] for _ in range(2)
    )
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = normalize_rows(
        targets - (targets * queries).sum(axis=1, keepdims=True) * queries
    )
    index = MultiIndex(first, second)
    neighbour_cells = next(
        index.traverse(cosine * queries + math.sqrt(1 - cosine**2) * orthogonal)
    )
    hits = np.zeros(_TUNING_TRIALS, bool)
    num_probes = 0
    for num_probes, cells in enumerate(index.traverse(queries), 1):
        hits |= cells == neighbour_cells
        if hits.mean() >= target_recall:
            break
    return MultiIndex(first, second, num_probes, float(hits.mean()))
