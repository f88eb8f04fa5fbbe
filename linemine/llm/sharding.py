"""Hilbert curve sharding over multiple metadata columns.

Each column is quantized into approximately equal-frequency buckets. Rows are sorted by the Hilbert
index of their grid cell and split into equal-sized ranges. Each range covers a compact region, so
per-file min/max statistics enable data skipping for filters on any column, not only the first.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.groups import with_global_row_number
from linemine.session import get_parallelism


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert indices of grid cells with ``bits``-bit coordinates (Skilling 2004)."""
    axes = [np.array(coord, np.int64) for coord in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            index = index << 1 | parity
    return index


def _exact_quantiles(df: DataFrame, num_buckets: int) -> list:
    """Return the ``num_buckets - 1`` exact quantiles that split the ``value`` column evenly.

    Duplicate values are aggregated before sorting, and only the row counts of the range partitions
    are shuffled to a single task.
    """
    counts = df.dropna().groupBy("value").count()
    partitioned = counts.repartitionByRange(get_parallelism(df.sparkSession), "value")
    with storage.materialized(
        partitioned.withColumn("range", F.spark_partition_id()), "values"
    ) as value_counts:
        partition_sizes = value_counts.groupBy("range").agg(
            F.sum("count").alias("rows")
        )
        partition_offsets = partition_sizes.selectExpr(
            "range",
            "sum(rows) OVER (ORDER BY range) - rows AS start",
            "sum(rows) OVER () AS total",
        )
        running_count = F.col("start") + F.sum("count").over(
            Window.partitionBy("range").orderBy("value")
        )
        cumulative = value_counts.join(
            F.broadcast(partition_offsets), "range"
        ).withColumn("end", running_count)
        num_crossed = F.expr(
            f"end * {num_buckets} DIV total - (end - count) * {num_buckets} DIV total AS passed"
        )
        boundaries = (
            cumulative.select("end", "value", num_crossed)
            .filter("passed > 0")
            .collect()
        )
    return [row.value for row in sorted(boundaries) for _ in range(row.passed)][:-1]


def _quantize(value: Column, quantiles: Column, bits: int) -> Column:
    """Find the middle bucket of those a value spans, by binary search. Nulls map to bucket 0."""

    def count_quantiles(predicate) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return F.when(
                predicate(F.get(quantiles, acc + step - 1)), acc + step
            ).otherwise(acc)

        return F.aggregate(
            F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), advance
        )

    return F.shiftright(
        count_quantiles(lambda q: q < value) + count_quantiles(lambda q: q <= value), 1
    )


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    key: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``curve`` index, ``shard`` and ``slot``.

    Shards are numbered from 0 in curve order, and their sizes differ by at most one row; with fewer
    rows than shards, some are empty. ``slot`` is the zero-based position within a shard.
    ``dimensions`` may have any orderable type, and nulls map to the lowest bucket. Rows in the same
    cell are ordered by ``key``, nulls first, and a skewed cell can span multiple shards. Duplicate
    rows get separate slots. Nesting the input in ``row`` avoids column name collisions, and empty
    input produces an empty result.
    """
    if not 0 < bits * len(dimensions) < 64 or num_shards < 1:
        raise ValueError("there must be a shard, and 1 to 63 bits over all dimensions")
    bucket_cols = []
    for name in dimensions:
        data_type = df.schema[name].dataType
        quantiles = _exact_quantiles(
            df.select(F.col(name).alias("value")), 1 << bits
        ) or [None]
        bucket_cols.append(
            _quantize(
                F.col(name),
                F.array(*(F.lit(q).cast(data_type) for q in quantiles)),
                bits,
            )
        )

    @F.arrow_udf("long")
    def hilbert_udf(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([coord.to_numpy() for coord in coordinates], bits)
        )

    indexed = df.select(
        F.struct("*").alias("row"), hilbert_udf(*bucket_cols).alias("curve")
    )
    numbered = with_global_row_number(indexed, ["curve", F.col("row")[key]])
    num_rows = max(1, numbered.count())
    shard_expr = f"(position - 1) * {num_shards} DIV {num_rows}"
    slot_expr = f"position - 1 - (({shard_expr}) * {num_rows} + {num_shards - 1}) DIV {num_shards}"
    return numbered.selectExpr(
        "row", "curve", f"int({shard_expr}) AS shard", f"{slot_expr} AS slot"
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each dimension's ``least`` and ``greatest`` value per ``shard``."""

    def aggregate_dimensions(agg_func) -> Column:
        return F.struct(
            *(agg_func(F.col("row")[name]).alias(name) for name in dimensions)
        )

    bounds = aggregate_dimensions(F.min).alias("least"), aggregate_dimensions(
        F.max
    ).alias("greatest")
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def write_shards(
    sharded: DataFrame, folder: str, *, rows_per_file: int = 1_000_000
) -> None:
    """Write the original columns to a new folder as Parquet, in ``shard=<n>`` partitions.

    Rows are written in curve order, and large shards are split across multiple tasks. If the data
    already has a ``shard`` column, underscores are appended to the partition column name until it
    is unique.
    """
    partition_col = "shard"
    existing_cols = {name.lower() for name in sharded.select("row.*").columns}
    while partition_col in existing_cols:
        partition_col += "_"
    partitioned = sharded.repartition("shard", F.expr(f"slot DIV {rows_per_file}"))
    ordered = partitioned.sortWithinPartitions("shard", "slot")
    ordered.select("row.*", F.col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(folder)
