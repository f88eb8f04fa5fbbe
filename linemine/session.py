"""SparkSession defaults and partitioning helpers for CPU-bound stages."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every OCR generation reuses the same few hundred codegen classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE gives identical stages different IDs, and each distinct class name would be recompiled.
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Broadcast based on runtime statistics only. Static estimates ignore row growth from explode.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16MB",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_SPLIT_BYTES = 4 << 20


def get_session(
    app_name: str = "linemine", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``DEFAULT_SETTINGS`` for keys not set by caller or cluster."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured.

    By default, shuffle files remain until garbage collection, so they accumulate over a long
    chain of stages.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or at least one per core if it is unset."""
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    if configured_partitions:
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def repartition_fixed(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition into a fixed number of partitions, by ``keys`` or round-robin if none are given.

    AQE sizes partitions by bytes. It would coalesce rows that are small but expensive to process,
    such as paths of files to read or passages to align, into too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def colocate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``key_hash`` and repartition by it, so a per-partition map sees all rows of a key.

    Calling ``repartition_fixed`` on the keys is not enough. Spark removes that shuffle if a join
    has already partitioned by the same keys, and may later convert the join to a broadcast join,
    losing the partitioning that the map relies on.
    """
    return repartition_fixed(df.withColumn("key_hash", F.xxhash64(*keys)), "key_hash")


def get_input_bytes(scan_df: DataFrame) -> int:
    """Return the input file size, in bytes, of an untransformed table scan."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small_table(scan_df: DataFrame) -> bool:
    """Return whether an untransformed table scan is too small for one input split per core."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return get_input_bytes(scan_df) < num_cores * _SMALL_SPLIT_BYTES


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Return a large table without shuffling it."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(num_cores) if is_small_table(scan_df) else scan_df
