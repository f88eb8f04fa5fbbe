"""List and read directory trees on any store, using the session's configuration and credentials.

Python tasks cannot call the Hadoop FileSystem API. The driver therefore lists a tree one page at a
time and writes each page out immediately, and Spark's own reader then fetches the files on the
executors. Memory use is bounded by the page size, regardless of directory size.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import relative_id
from linemine.functions.rowwise import make_row_udf
from linemine.storage import task_filesystem

_PAGE = 5_000
_LISTING_PAGES_PER_BATCH = 4
_DRIVER_READ_BYTES = 16 << 20
_CONTENT_SCHEMA = "name string, content binary"


def is_mounted(root: str) -> bool:
    """Return whether a fully qualified URI points to a locally mounted file system."""
    return storage.split_uri(root)[0] == "file://"


def _opens(root: str) -> bool:
    try:
        fs, path = task_filesystem(root)
        return fs.get_file_info(path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def tasks_can_open(spark: SparkSession, root: str) -> bool:
    """Return whether Python tasks can access a directory without the session's credentials."""
    if is_mounted(root):
        return True
    return (
        spark.range(1).select(make_row_udf(_opens, "boolean")(F.lit(root))).first()[0]
    )


def _paged(
    spark: SparkSession,
    items: Iterable,
    store: Callable[[tuple, str], None],
    schema: str,
) -> DataFrame:
    """Write each page of items to its own Parquet directory via ``store``, then read all pages."""
    scratch_dir = storage.create_scratch_table_dir(spark, "pages")
    with storage.JobPool(spark, _LISTING_PAGES_PER_BATCH) as pool:
        futures = []
        for page_index, page in enumerate(batched(items, _PAGE)):
            if len(futures) == _LISTING_PAGES_PER_BATCH:
                futures.pop(0).result()
            futures.append(pool.submit(store, page, f"{scratch_dir}/{page_index}"))
        for future in futures:
            future.result()
    return spark.read.schema(schema).parquet(scratch_dir, recursiveFileLookup=True)


def _list_file_statuses(
    spark: SparkSession, root: str
) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, mtime in milliseconds and length, using the store's pagination."""
    fs, root_path = storage.get_filesystem(spark, root)
    dir_stack = [("", fs.listStatusIterator(root_path))]
    while dir_stack:
        prefix, entries = dir_stack[-1]
        if not entries.hasNext():
            dir_stack.pop()
            continue
        status = entries.next()
        path = status.getPath()
        if status.isDirectory():
            dir_stack.append(
                (f"{prefix}{path.getName()}/", fs.listStatusIterator(path))
            )
        else:
            yield prefix + path.getName(), status.getModificationTime(), status.getLen()


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List ``name``, ``modificationTime`` and ``length`` of all files, even if hidden or empty."""

    def write_page(page: tuple, page_dir: str) -> None:
        table = pa.table(list(zip(*page)), ["name", "time", "length"])
        spark.createDataFrame(table).coalesce(1).write.parquet(page_dir)

    listing_df = _paged(
        spark,
        _list_file_statuses(spark, root),
        write_page,
        "name string, time long, length long",
    )
    return listing_df.selectExpr(
        "name", "timestamp_millis(time) AS modificationTime", "length"
    )


def read_contents(names_df: DataFrame, root: str) -> DataFrame:
    """Read the ``content`` of each distinct file ``name`` under ``root``.

    Spark's reader skips empty and hidden files, so those are read on the driver.
    """
    spark = names_df.sparkSession

    def write_page(page: tuple, page_dir: str) -> None:
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{root}/{name}") for (name,) in page
        ]
        files_df = spark.read.load(
            escaped_paths, "binaryFile", recursiveFileLookup=True
        )
        files_df.select(
            relative_id("path", root).alias("name"), "content"
        ).write.parquet(page_dir)
        loaded_names = (
            spark.read.schema(_CONTENT_SCHEMA)
            .parquet(page_dir)
            .select("name")
            .collect()
        )
        contents = {}
        buffered_bytes = 0
        skipped_names = sorted(set(page) - set(loaded_names))
        for num_read, (name,) in enumerate(skipped_names, 1):
            contents[name] = storage.read_bytes(spark, f"{root}/{name}")
            buffered_bytes += len(contents[name])
            if buffered_bytes >= _DRIVER_READ_BYTES or num_read == len(skipped_names):
                table = pa.table(
                    {"name": list(contents), "content": list(contents.values())}
                )
                spark.createDataFrame(table).coalesce(1).write.parquet(
                    f"{page_dir}/{num_read}"
                )
                contents, buffered_bytes = {}, 0

    return _paged(
        spark,
        names_df.select("name").distinct().toLocalIterator(),
        write_page,
        _CONTENT_SCHEMA,
    )
