"""Sum arrays over all rows of a DataFrame, e.g. for Gram matrices, gradients and centroids."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linemine.session import repartition_fixed

_BLOCK_SIZE = 1 << 14
_PARTIAL_SUM_SCHEMA = "block long, places binary, values binary"


def _to_sparse_blocks(dense: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode the nonzero entries of a flat array as one row per block."""
    rows = []
    for start in range(0, len(dense), _BLOCK_SIZE):
        indices = np.flatnonzero(dense[start : start + _BLOCK_SIZE])
        if len(indices):
            values = dense[start + indices].tobytes()
            rows.append((start, indices.astype(np.uint16).tobytes(), values))
    if rows:
        yield pa.record_batch(list(zip(*rows)), ["block", "places", "values"])


def _sum_sparse_blocks(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros(size)
    for batch in batches:
        for start, indices, values in zip(*batch.to_pydict().values()):
            total[start:][np.frombuffer(indices, np.uint16)] += np.frombuffer(values)
    return total


def accumulate_in_tasks(
    df: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], object],
    shape: int | tuple[int, ...],
    few_tasks: bool = False,
) -> np.ndarray:
    """Aggregate ``df`` into an array of ``shape``, with ``update_fn`` adding each batch in place.

    Each task computes a partial sum. Unless ``few_tasks`` is set, a second stage merges the partial
    sums by block, so the driver collects each entry only once.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            update_fn(batch, total)
        return _to_sparse_blocks(total.ravel())

    partial_sums = df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    if not few_tasks:
        partial_sums = repartition_fixed(partial_sums, "block").mapInArrow(
            lambda batches: _to_sparse_blocks(_sum_sparse_blocks(batches, size)),
            _PARTIAL_SUM_SCHEMA,
        )
    return _sum_sparse_blocks(partial_sums.toArrow().to_batches(), size).reshape(shape)


def sum_in_tasks(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: int | tuple[int, ...],
    few_tasks: bool = False,
) -> np.ndarray:
    """Apply ``map_fn`` to each record batch and sum the resulting arrays."""

    def add_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total += map_fn(batch)

    return accumulate_in_tasks(df, add_batch, shape, few_tasks)
