"""Skew-safe ranking and aggregation that never shuffle a whole group or table into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.session import get_parallelism

_NUM_SALTS = 256
_SMALL_N_THRESHOLD = 100


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank as ``place``.

    Spark limits each input partition to its own top ``n`` before the shuffle. For a large ``n`` that
    is still too much for one task, so salted subgroups are ranked first.
    """

    def rank_and_limit(df: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", rank).filter(f"place <= {n}")

    if n > _SMALL_N_THRESHOLD:
        salted = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        df = rank_and_limit(salted, *keys, "_salt").drop("_salt", "place")
    return rank_and_limit(df, *keys)


def with_group_counts(df: DataFrame, key: str, **conditions: str) -> DataFrame:
    """Add a column per named SQL condition, counting the rows with the same ``key`` that satisfy it.

    Salted subgroups are counted separately, then each is joined to its own copy of the group totals.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS)))
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    totals = (f"sum({name}) OVER (PARTITION BY {key}) AS {name}" for name in conditions)
    salted_totals = (
        salted.groupBy(key, "_salt").agg(*counts).selectExpr(key, "_salt", *totals)
    )
    return salted.join(salted_totals.hint("merge"), [key, "_salt"]).drop("_salt")


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number, ``position``, in the given order.

    Rows are range-partitioned and numbered within each partition. Only partition sizes and starting
    IDs are collected. Breaking ties by input partition lets many equal rows span several partitions.
    """
    sorted_df = (
        df.withColumn("_salt", F.spark_partition_id())
        .orderBy(*order, "_salt")
        .drop("_salt")
    )
    numbered = storage.materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _row"
        ),
        "ranges",
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, position = {0: 0}, 1
    for partition_id, first_row_id, size in partition_stats:
        offsets[partition_id] = position - first_row_id
        position += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return numbered.select(
        F.expr(f"_row + array({offsets_sql})[_range] AS position"), *df.columns
    )


def with_running_totals(
    df: DataFrame, key: str, order: Sequence[Column | str], **amounts: str
) -> DataFrame:
    """Add a column per named SQL expression, summing it over preceding rows with the same ``key``.

    Rows are range-partitioned, so a large group spans many partitions. Each partition sums its own
    rows, and only the partition totals are accumulated per group. ``key`` must not be null, and
    ``order`` must have no ties.
    """
    partitioned = df.repartitionByRange(get_parallelism(df.sparkSession), key, *order)
    partitioned = storage.materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = partitioned.groupBy(key, "_range").agg(
        *(F.expr(f"sum({amount}) AS {name}") for name, amount in amounts.items())
    )
    over_clause = f"OVER (PARTITION BY {key} ORDER BY _range)"
    offsets = totals.selectExpr(
        key, "_range", *(f"sum({n}) {over_clause} - {n} _{n}" for n in amounts)
    )
    partition_window = Window.partitionBy(key, "_range").orderBy(*order)
    running_totals = {
        name: F.col(f"_{name}")
        + F.sum(F.expr(amount)).over(partition_window)
        - F.expr(amount)
        for name, amount in amounts.items()
    }
    joined = partitioned.join(offsets.hint("merge"), [key, "_range"])
    return joined.withColumns(running_totals).select(*df.columns, *amounts)
