"""Split skewed groups into bounded slices and tiles, so no task holds or compares a large group."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.llm import arrays
from linemine.operators.joins import lookup
from linemine.session import repartition_fixed

TileSide = dict[str, np.ndarray]

_OUTPUT_BATCH_ROWS = 1 << 16


def assign_slices(df: DataFrame, group_col: str, slice_rows: int) -> DataFrame:
    """Salt groups into slices of about ``slice_rows``, adding count ``slices`` and id ``slice``."""
    slice_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    with_counts = lookup(df, slice_counts.filter("slices > 1"), group_col).fillna(
        1, ["slices"]
    )
    return with_counts.withColumn(
        "slice", F.pmod(F.xxhash64(*df.columns), F.col("slices"))
    )


def _unpack_sides(members: pa.Array) -> Iterator[TileSide]:
    """Yield each list of structs as one flat array per field, concatenating list-typed fields."""
    structs, fields = members.flatten(), []
    row_offsets = arrays.sizes_to_offsets(members.value_lengths().to_numpy())
    for field, column in zip(structs.type, structs.flatten()):
        if pa.types.is_list(field.type):
            values, offsets = arrays.flatten_list_array(column)
            fields.append((field.name, values, offsets[row_offsets].tolist()))
        else:
            fields.append((field.name, np.asarray(column), row_offsets.tolist()))
    for row in range(len(members)):
        yield {
            name: values[bounds[row] : bounds[row + 1]]
            for name, values, bounds in fields
        }


def compare_in_tiles(
    df: DataFrame,
    compare_fn: Callable[[TileSide, TileSide], Sequence[np.ndarray]],
    output_cols: Sequence[str],
    tile_size: int,
    node_attrs: DataFrame | None = None,
    weight_expr: str = "1",
) -> DataFrame:
    """Compare the left (``is_left``) and right rows of each ``group``, each pair in exactly one tile.

    A tile has at most about ``tile_size`` rows per side, with each row weighted by the SQL
    expression ``weight_expr``. ``compare_fn`` receives each side's ``node``, its other columns and
    any ``node_attrs`` joined on ``node``, and returns the integer columns ``output_cols``.
    """
    slice_counts = df.groupBy("group").agg(
        F.expr(f"ceil(sum(if(is_left, {weight_expr}, 0)) / {tile_size}) AS lefts"),
        F.expr(f"ceil(sum(if(is_left, 0, {weight_expr})) / {tile_size}) AS rights"),
    )
    df = lookup(df, slice_counts.filter("lefts > 1 OR rights > 1"), "group")
    df = df.fillna(1, ["lefts", "rights"]).filter("lefts > 0 AND rights > 0")
    if node_attrs is not None:
        df = df.join(node_attrs.hint("merge"), "node")
    member = F.struct(*df.drop("group", "is_left", "lefts", "rights").columns)
    replicated = df.withColumn("member", member).selectExpr(
        "*",
        "pmod(xxhash64(group, node), if(is_left, lefts, rights)) AS own",
        "explode(sequence(0, if(is_left, rights, lefts) - 1)) AS other",
    )
    tile_key = [
        "group",
        "if(is_left, own, other) AS row",
        "if(is_left, other, own) AS column",
    ]
    partitioned = repartition_fixed(
        replicated.selectExpr(*tile_key, "is_left", "member"), "group", "row", "column"
    )
    tiles = partitioned.groupBy("group", "row", "column").agg(
        F.expr("collect_list(member) FILTER (WHERE is_left) AS left"),
        F.expr("collect_list(member) FILTER (WHERE NOT is_left) AS right"),
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_rows = [], 0
            for tile_num, sides in enumerate(
                zip(_unpack_sides(batch["left"]), _unpack_sides(batch["right"])), 1
            ):
                buffer.append(compare_fn(*sides))
                buffered_rows += len(buffer[-1][0])
                if buffered_rows > _OUTPUT_BATCH_ROWS or tile_num == len(batch):
                    columns = [
                        np.concatenate(chunks, dtype=np.int64)
                        for chunks in zip(*buffer)
                    ]
                    yield pa.record_batch(columns, list(output_cols))
                    buffer, buffered_rows = [], 0

    nonempty_tiles = tiles.select("left", "right").filter(
        "size(left) > 0 AND size(right) > 0"
    )
    return nonempty_tiles.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in output_cols)
    )
