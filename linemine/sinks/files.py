"""A sink that writes named files, for tools that expect one file per page."""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import is_unsafe
from linemine.functions.rowwise import iter_row_chunks
from linemine.session import colocate_by_key, repartition_fixed
from linemine.storage import task_filesystem

TEMP_FILE_SUFFIX = ".linemine-draft"

_BUFFER_BYTES = 1 << 16
_DIGEST_BATCH_SIZE = 10_000


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for chunk in iter_row_chunks(batch.columns)
        for row in chunk
    )


def _sort_file_parts(files_df: DataFrame) -> DataFrame:
    sort_columns = ["path", "part"] if "part" in files_df.columns else ["path"]
    sorted_df = colocate_by_key(files_df, "path").sortWithinPartitions(*sort_columns)
    return sorted_df.selectExpr("path", "binary(content) AS content")


def _foreach_partition_with_fs(
    rows: DataFrame,
    folder: str,
    func: Callable[[FileSystem, str, Iterator[tuple]], None],
) -> None:
    """Call ``func`` on each partition with the folder's file system, its path and the rows."""
    root = storage.qualify_path(rows.sparkSession, folder)
    unsafe_path_error = F.raise_error(
        F.concat(F.lit(f"not a path within {folder}: "), "path")
    )
    validated_df = rows.withColumn(
        "path", F.when(is_unsafe("path"), unsafe_path_error).otherwise(F.col("path"))
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(*task_filesystem(root), _iter_rows(batches))
        yield from ()

    validated_df.mapInArrow(process_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write(fs: FileSystem, base: str, rows: Iterator[tuple[str, bytes]]) -> None:
    attempt_id = uuid.uuid4().hex
    last_created_folder = None
    for path, parts in groupby(rows, itemgetter(0)):
        target_path = f"{base}/{path}"
        folder = posixpath.dirname(target_path)
        if folder != last_created_folder:
            fs.create_dir(folder)
            last_created_folder = folder
        temp_path = f"{folder}/.{attempt_id}{TEMP_FILE_SUFFIX}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for _, content in parts:
                stream.write(content)
        fs.move(temp_path, target_path)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``content`` (bytes, or text as UTF-8) to its ``path`` under a folder.

    With a ``part`` column, the rows for a path are concatenated in ``part`` order. They are
    streamed to the file, so no file has to fit in memory. Without one, a duplicate path is an
    error.

    Each file is written to a temporary path and renamed once complete, so failed, retried or
    speculative tasks never leave a partial file at the target path.
    """
    has_parts = "part" in files_df.columns

    def require_unique_paths(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, group in groupby(rows, itemgetter(0)):
            first_row = next(group)
            if next(group, None):
                raise ValueError(f"two files would be written to {path}")
            yield first_row

    storage.make_dir(files_df.sparkSession, folder)
    _foreach_partition_with_fs(
        _sort_file_parts(files_df),
        folder,
        lambda fs, base, rows: _write(
            fs, base, rows if has_parts else require_unique_paths(rows)
        ),
    )


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each file that ``write_files`` would write."""

    def hash_parts(parts: Iterable[tuple[str, bytes]]) -> str:
        hasher = hashlib.sha256()
        for _, content in parts:
            hasher.update(content)
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_by_path = groupby(_iter_rows(batches), itemgetter(0))
        rows = (
            {"path": path, "digest": hash_parts(parts)} for path, parts in parts_by_path
        )
        while chunk := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    return _sort_file_parts(files_df).mapInArrow(
        hash_partition, "path string, digest string"
    )


def archive_files(files_df: DataFrame, folder: str) -> None:
    """Move the files listed in ``path`` from a folder into its sibling ``_replaced`` directory."""
    folder_name = posixpath.basename(
        storage.qualify_path(files_df.sparkSession, folder)
    )
    archive_dir = f"{storage.BACKUP_DIR}/{storage.generate_unique_name(folder_name)}"

    def archive_partition(
        fs: FileSystem, base: str, rows: Iterator[tuple[str]]
    ) -> None:
        for (path,) in rows:
            if fs.get_file_info(f"{base}/{path}").type == FileType.File:
                target_path = f"{posixpath.dirname(base)}/{archive_dir}/{path}"
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(f"{base}/{path}", target_path)

    _foreach_partition_with_fs(
        repartition_fixed(files_df.select("path"), "path"), folder, archive_partition
    )
