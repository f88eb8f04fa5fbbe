"""Find duplicates of a physical line that survive pooling because the box or offset shifted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.geometry import Box, mostly_overlap
from linemine.operators.selection import BOX_KEY, PAGE_KEY, deduplicate_by_box
from linemine.session import repartition_fixed

_GEOMETRY_KEY = (*PAGE_KEY, "x", "y", "w", "h")
_GRID_CELL_KEY = (*PAGE_KEY, "across", "down")
_BOXES_PER_SHARD = 256


def _grid_level(size: str) -> str:
    """Return SQL for a box size's grid level, whose cell length ``4 << 2 * level`` exceeds it."""
    return f"int((length(bin({size})) - 1) div 2)"


def _center_cell(start: str, size: str) -> str:
    """Return SQL for the cell containing a box's centre along one axis, at its own grid level."""
    index = f"shiftright(bigint({start}) + {size} div 2, 2 * {_grid_level(size)} + 2)"
    return f"struct({_grid_level(size)} AS level, {index} AS index)"


def _covered_cells(start: str, size: str) -> str:
    """Return SQL for the cells a box covers on one axis, at levels for half to twice its size."""
    levels = f"sequence({_grid_level(f'({size} + 1L) div 2')}, {_grid_level(f'{size} * 2L')})"
    edges = (f"bigint({start})", f"bigint({start}) + {size}")
    first, last = (f"shiftright({edge}, 2 * level + 2)" for edge in edges)
    cells = f"transform(sequence({first}, {last}), index -> struct(level AS level, index AS index))"
    return f"flatten(transform({levels}, level -> {cells}))"


def find_overlapping_boxes(lines: DataFrame) -> DataFrame:
    """Count each labelled box's overlapping boxes (``rivals``) and flag whether it ranks ``best``.

    Boxes overlap if they are on the same page and their intersection over union is at least 0.5.
    Such boxes are within a factor of two in size and contain each other's centre, so a spatial join
    on grid cells finds them all without comparing every pair on a page. Identical boxes are
    compared once, and skewed cells are sharded across tasks.
    """
    rank_expr = "struct(matchRate, srcText, begin, x, y, w, h) AS rank"
    labels = storage.materialize(
        deduplicate_by_box(lines).selectExpr(*BOX_KEY, rank_expr), "boxes"
    )
    distinct_boxes = (
        labels.filter("w > 0 AND h > 0")
        .groupBy(*_GEOMETRY_KEY)
        .agg(F.count("*").alias("copies"), F.max("rank").alias("rank"))
    )
    centers = distinct_boxes.selectExpr(
        *PAGE_KEY,
        f"{_center_cell('x', 'w')} AS across",
        f"{_center_cell('y', 'h')} AS down",
        "struct(x, y, w, h, copies, rank) AS other",
    )
    probes = distinct_boxes.selectExpr(
        *_GEOMETRY_KEY,
        f"explode({_covered_cells('x', 'w')}) AS across",
        f"explode({_covered_cells('y', 'h')}) AS down",
    )
    num_shards = F.expr(f"int(ceil(count(*) / {_BOXES_PER_SHARD})) AS shards")
    skewed_cells = centers.groupBy(*_GRID_CELL_KEY).agg(num_shards).filter("shards > 1")

    def assign_shards(df: DataFrame, shard_expr: str) -> DataFrame:
        with_counts = df.join(skewed_cells, list(_GRID_CELL_KEY), "left").fillna(
            1, "shards"
        )
        return repartition_fixed(
            with_counts.selectExpr("* EXCEPT (shards)", f"{shard_expr} AS shard"),
            *_GRID_CELL_KEY,
            "shard",
        )

    pairs = assign_shards(probes, "explode(sequence(0, shards - 1))").join(
        assign_shards(centers, "pmod(hash(other), shards)").hint("merge"),
        [*_GRID_CELL_KEY, "shard"],
    )
    overlap_stats = (
        pairs.filter(mostly_overlap(Box.of(), Box.of("other.")))
        .groupBy(*_GEOMETRY_KEY)
        .agg(
            F.expr("sum(other.copies) - 1 AS rivals"), F.max("other.rank").alias("top")
        )
    )
    return labels.join(overlap_stats, list(_GEOMETRY_KEY), "left").selectExpr(
        *BOX_KEY, "coalesce(rivals, 0) AS rivals", "coalesce(rank = top, true) AS best"
    )
