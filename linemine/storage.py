"""Shared storage utilities: scratch directories, completion markers and output backups.

This module only deletes paths that it created. Previous output is moved to ``_replaced``.
"""

import re
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from linemine.session import is_local

COMPLETE_MARKER = "_SUCCESS"
BACKUP_DIR = "_replaced"
SCHEMA_FILE = "_SCHEMA"

_URI_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)

# Scratch directories created in each thread's active ``scratch_scope``, keyed by thread ID.
_INTERMEDIATE_TABLES: dict[int, list[str]] = {}


def get_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves the same way on every cluster node."""
    fs, hadoop_path = get_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split_uri(uri: str) -> tuple[str, str]:
    """Split a fully qualified URI into its ``scheme://authority`` prefix and absolute path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    return f"{scheme}://{authority or ''}", path


def task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified URI with PyArrow, as Hadoop classes are unavailable in tasks."""
    base_uri, path = split_uri(uri)
    if base_uri == "file://":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", base_uri) + quote(path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    fs, hadoop_path = get_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a path or glob pattern. Intended for a small number of matches."""
    fs, hadoop_path = get_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker."""
    fs, hadoop_path = get_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = get_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it is missing."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_text_file(spark, f"{folder}/{COMPLETE_MARKER}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def generate_unique_name(label: str) -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{label}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into a sibling ``_replaced`` directory.

    This prevents data loss from a mistyped output path or a bad rerun.
    """
    fs, hadoop_path = get_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return
    hadoop_path = fs.makeQualified(hadoop_path)
    backup_dir = f"{hadoop_path.getParent().toString()}/{BACKUP_DIR}"
    make_dir(spark, backup_dir)
    _, backup_path = get_filesystem(
        spark, f"{backup_dir}/{generate_unique_name(hadoop_path.getName())}"
    )
    if not fs.rename(hadoop_path, backup_path):
        raise OSError(f"cannot move the earlier output {path} to {backup_dir}")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory, which all tasks must be able to access.

    This is ``spark.checkpoint.dir``. In local mode it may be unset, in which case the
    application's directory under ``spark.local.dir`` is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    name = generate_unique_name(f"linemine-{label}")
    fs, hadoop_path = get_filesystem(spark, f"{_get_scratch_root(spark)}/{name}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _remove_scratch_dir(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_filesystem(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def create_scratch_table_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that the enclosing ``scratch_scope``, if any, deletes on exit."""
    folder = create_scratch_dir(spark, label)
    _INTERMEDIATE_TABLES.get(threading.get_ident(), []).append(folder)
    return folder


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once into a scratch table that truncates lineage and survives executor loss."""
    return _write_and_reload(create_scratch_table_dir(rows.sparkSession, label), rows)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a ``with`` block, then delete the scratch table."""
    folder = create_scratch_dir(rows.sparkSession, label)
    try:
        yield _write_and_reload(folder, rows)
    finally:
        _remove_scratch_dir(rows.sparkSession, folder)


@contextmanager
def _track_intermediate_tables(scratch_dirs: list[str]) -> Iterator[None]:
    thread_id = threading.get_ident()
    outer_dirs, _INTERMEDIATE_TABLES[thread_id] = (
        _INTERMEDIATE_TABLES.get(thread_id),
        scratch_dirs,
    )
    try:
        yield
    finally:
        del _INTERMEDIATE_TABLES[thread_id]
        if outer_dirs is not None:
            _INTERMEDIATE_TABLES[thread_id] = outer_dirs


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block when it exits, even on failure."""
    scratch_dirs = []
    try:
        with _track_intermediate_tables(scratch_dirs):
            yield
    finally:
        for scratch_dir in scratch_dirs:
            _remove_scratch_dir(spark, scratch_dir)


def stored(label: str) -> Callable:
    """Decorate an operator to materialize its result and delete its intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
            folder = create_scratch_table_dir(rows.sparkSession, label)
            with scratch_scope(rows.sparkSession):
                return _write_and_reload(folder, operator(rows, *args, **kwargs))

        return wrapper

    return decorator


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scratch scope.

    Spark stores a running query's ID and settings in thread-local properties. Each job gets its
    own copy, because threads that share them would overwrite each other's values.
    """

    def __init__(self, spark: SparkSession, max_workers: int | None = None):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        scratch_dirs = _INTERMEDIATE_TABLES.get(threading.get_ident(), [])

        @inheritable_thread_target(self._spark)
        def run_job() -> object:
            with _track_intermediate_tables(scratch_dirs):
                return job(*args, **kwargs)

        return super().submit(run_job)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results.

    All jobs finish before any error is raised.
    """
    with JobPool(spark, len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
