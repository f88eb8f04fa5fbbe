"""Join helpers that broadcast only tables measured to be small, and salt skewed keys otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.bundles import bundled_join
from linemine.session import get_input_bytes, get_parallelism

BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20


def _fits_broadcast(df: DataFrame) -> bool:
    return get_input_bytes(df) <= MAX_BROADCAST_BYTES and df.count() <= BROADCAST_ROWS


def _salt(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(df.sparkSession)))


def measured(df: DataFrame) -> DataFrame:
    """Materialize a table of narrow rows and hint a broadcast join if small, else a merge join."""
    materialized = storage.materialize(df, "measured")
    return (
        F.broadcast(materialized)
        if _fits_broadcast(materialized)
        else materialized.hint("merge")
    )


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a lookup table that is unique on ``key``, salting to handle skew.

    There are as many salt values as tasks, and each lookup row is replicated only for the salts
    that occur with its key. ``df`` is read twice, so it should be cheap to compute.
    """
    salted = df.withColumn("_salt", _salt(df))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("_salt").alias("_salt"))
    replicated = salts_by_key.join(lookup_df.hint("merge"), key).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table of narrow rows, by broadcast if small, else with ``salted_join``."""
    materialized = storage.materialize(lookup_df, "lookup")
    if _fits_broadcast(materialized):
        return df.join(F.broadcast(materialized), key, "left")
    return salted_join(df, materialized, key)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, num_buckets: int | None = None
) -> DataFrame:
    """Inner-join, spreading each key's output over all tasks even if both sides are skewed.

    ``left`` is salted, and ``right`` is replicated for the salts that occur with its key. Both are
    read twice. If no key has many rows in ``right``, pass ``num_buckets``: both sides are then
    shuffled only once, using ``bundled_join``, and each key is joined by a single task.
    """
    if num_buckets:
        return bundled_join(left, right, [key], num_buckets)
    salted = left.withColumn("_slice", _salt(left))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("_slice").alias("_slice"))
    replicated = salted_join(right, salts_by_key, key).withColumn(
        "_slice", F.explode("_slice")
    )
    return salted.join(replicated.hint("merge"), [key, "_slice"]).drop("_slice")
