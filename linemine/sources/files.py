"""Read whole files as rows of ``path``, ``modificationTime`` and ``content``.

A file source is either a directory tree or a packed source: a Parquet table of such rows whose name
ends in ``.parquet``. Mounted directories are listed and read on the executors, while other stores
use paginated listing; see ``stores``. Given a whole tree, Spark's ``binaryFile`` source would hold
every file name on the driver and skip the empty files left by an interrupted OCR batch.
"""

import os
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from linemine import schemas, storage
from linemine.functions.paths import extract_generation, is_ocr_file, relative_id
from linemine.session import repartition_fixed, repartition_if_small
from linemine.sources import stores
from linemine.sources.tables import read_table
from linemine.storage import task_filesystem

MAX_GENERATIONS = 1000

_DIR_ENTRY_SCHEMA = "name string, is_folder boolean"
_FILE_STATUS_SCHEMA = "name string, modificationTime timestamp, length bigint"
_SHARED_LEVELS = 2
_ENTRIES_AT_ONCE = 10_000
_BATCH_BYTES = 16 << 20


def is_packed(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _read_packed_files(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, schemas.FILE_SCHEMA, "parquet")


def _list_directory(folder: str) -> Iterator[tuple[str, bool]]:
    """Lazily yield ``(name, is_dir)`` for each entry in a mounted directory."""
    with os.scandir(folder) as entries:
        yield from ((entry.name, entry.is_dir()) for entry in entries)


def _expand_directories(
    batches: Iterable[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[tuple]:
    """Expand directories into their entries: fully if ``recursive``, else to the first branch."""
    _, base_path = task_filesystem(root)

    def expand(folder: str) -> Iterator[tuple[str, bool]]:
        first_subdir, subdir_count = None, 0
        for child, is_dir in _list_directory(posixpath.join(base_path, folder)):
            name = posixpath.join(folder, child)
            subdir_count = subdir_count + is_dir
            if is_dir and recursive:
                yield from expand(name)
            elif is_dir and subdir_count == 1:
                first_subdir = name
            else:
                yield name, is_dir
        if first_subdir:
            yield from (
                expand(first_subdir) if subdir_count == 1 else [(first_subdir, True)]
            )

    for batch in batches:
        for name, is_dir in zip(*batch.to_pydict().values()):
            yield from expand(name) if is_dir else [(name, False)]


def _walk(spark: SparkSession, root: str) -> DataFrame:
    """List all files as ``_FILE_STATUS_SCHEMA`` rows, repartitioning where the tree branches."""

    def expand_level(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(
            _expand_directories(batches, root, False), _ENTRIES_AT_ONCE
        ):
            yield pa.record_batch(list(zip(*entries)), ["name", "is_folder"])

    def list_leaf_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = task_filesystem(root)
        for entries in batched(
            _expand_directories(batches, root, True), _ENTRIES_AT_ONCE
        ):
            names = [name for name, _ in entries]
            infos = fs.get_file_info(
                [posixpath.join(base_path, name) for name in names]
            )
            mtimes = pa.array([info.mtime for info in infos], pa.timestamp("us", "UTC"))
            lengths = pa.array([info.size for info in infos], pa.int64())
            status = pa.record_batch(
                {"name": names, "modificationTime": mtimes, "length": lengths}
            )
            yield status.filter([info.is_file for info in infos])

    # Start from an RDD: given a literal row, Spark would consider the listing small enough to broadcast.
    entries_df = spark.createDataFrame(
        spark.sparkContext.parallelize([("", True)], 1), _DIR_ENTRY_SCHEMA
    )
    for _ in range(_SHARED_LEVELS):
        entries_df = repartition_fixed(
            entries_df.mapInArrow(expand_level, _DIR_ENTRY_SCHEMA), "name"
        )
    return entries_df.mapInArrow(list_leaf_files, _FILE_STATUS_SCHEMA)


def list_files(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Recursively list the files in a directory, with their ``modificationTime`` and ``length``.

    ``name`` is relative to ``folder``, and ``path`` to ``work_dir``, which defaults to ``folder``.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(folder)
    root = storage.qualify_path(spark, folder)
    uri_col = F.concat(F.lit(f"{root.rstrip('/')}/"), "name")
    path_col = relative_id(uri_col, storage.qualify_path(spark, work_dir or folder))
    listing_df = (_walk if stores.is_mounted(root) else stores.list_tree)(spark, root)
    return listing_df.select(
        path_col.alias("path"), "modificationTime", "length", "name"
    )


def with_content(files_df: DataFrame, folder: str, name: str = "name") -> DataFrame:
    """Add each file's ``content``. The ``name`` column holds paths relative to ``folder``."""
    root = storage.qualify_path(files_df.sparkSession, folder)
    if not stores.tasks_can_open(files_df.sparkSession, root):
        contents_df = stores.read_contents(files_df.select(name).toDF("name"), root)
        return (
            repartition_fixed(files_df, name)
            .join(contents_df.toDF(name, "content").hint("merge"), name)
            .select(*files_df.columns, "content")
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = task_filesystem(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, relative_path in enumerate(batch[name].to_pylist(), 1):
                with fs.open_input_file(f"{base_path}/{relative_path}") as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                    rows = batch.slice(num_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    schema = StructType([*files_df.schema, StructField("content", BinaryType())])
    return repartition_fixed(files_df, name).mapInArrow(read_partition, schema)


def read_files(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a source's files. Those excluded by ``where``, a filter on ``path``, are not opened."""
    path_filter = F.lit(True) if where is None else where
    if is_packed(source):
        return repartition_if_small(_read_packed_files(spark, source)).filter(
            path_filter
        )
    listing_df = list_files(spark, source, work_dir).filter(path_filter)
    return with_content(listing_df, source).drop("length", "name")


def read_named_files(
    paths_df: DataFrame, source: str, work_dir: str | None = None
) -> DataFrame:
    """Read the files of a source whose ``path`` is in ``paths_df``. Other files are not opened."""
    spark = paths_df.sparkSession
    if is_packed(source):
        return read_files(spark, source).join(paths_df, "path", "left_semi")
    listing_df = list_files(spark, source, work_dir).join(paths_df, "path", "left_semi")
    return with_content(listing_df, source).drop("length", "name")


def file_status(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Return each file's ``path``, ``modificationTime`` and ``length`` without opening it."""
    if is_packed(source):
        files_df = _read_packed_files(spark, source)
        return files_df.withColumn("length", F.length("content")).drop("content")
    return list_files(spark, source, work_dir).drop("name")


def get_file_versions(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    by_content: bool = False,
) -> DataFrame:
    """Return each file's ``path`` and a ``version`` hash that changes with its mtime or length.

    For a packed source, or with ``by_content``, the hash also covers the file's content.
    """
    read_fn = read_files if by_content or is_packed(source) else file_status
    files_df = read_fn(spark, source, work_dir)
    return files_df.select("path", F.xxhash64(*files_df.columns).alias("version"))


def fingerprint(df: DataFrame) -> int | None:
    """Return an order-independent hash of the rows, which must be distinct, or None if empty."""
    return df.agg(F.bit_xor(F.xxhash64(*df.columns))).first()[0]


def compute_table_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Compute a fingerprint from the paths, modification times and lengths of a table's files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return fingerprint(files_df.drop("content"))


def compute_generation_fingerprints(
    spark: SparkSession,
    source: str,
    generations: Sequence[str] | None = None,
    by_content: bool = False,
) -> dict[str, int | None]:
    """Compute a fingerprint of the files in each generation.

    If ``generations`` is None, every top-level directory containing OCR files is included, and OCR
    files directly under the source root are grouped under the empty string.
    """
    folders = (
        [source]
        if not generations or is_packed(source)
        else [f"{source}/{g}" for g in generations]
    )
    versions_df = reduce(
        DataFrame.union,
        (get_file_versions(spark, f, source, by_content) for f in folders),
    )
    generation_col = F.when(
        F.contains("path", F.lit("/")), extract_generation("path")
    ).otherwise("")
    fingerprints_df = versions_df.groupBy(generation_col).agg(
        F.bit_xor("version"), F.bool_or(is_ocr_file("path"))
    )
    fingerprints_df = fingerprints_df.toDF("name", "fingerprint", "has_ocr")
    generation_filter = (
        F.col("has_ocr") if generations is None else F.col("name").isin(*generations)
    )
    fingerprints = dict(
        fingerprints_df.filter(generation_filter)
        .drop("has_ocr")
        .take(MAX_GENERATIONS + 1)
    )
    if len(fingerprints) > MAX_GENERATIONS:
        raise ValueError(
            f"{source} should hold one folder per OCR pass, not one per book or page"
        )
    return {
        name: fingerprints.get(name)
        for name in (sorted(fingerprints) if generations is None else generations)
    }


def read_generation(spark: SparkSession, source: str, generation: str) -> DataFrame:
    """Read the OCR files of one generation, with paths prefixed by the generation name."""
    path_filter = is_ocr_file("path") & F.startswith("path", F.lit(f"{generation}/"))
    folder = source if is_packed(source) else f"{source}/{generation}"
    return read_files(spark, folder, source, path_filter)
