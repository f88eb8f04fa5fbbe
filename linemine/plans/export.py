"""Jobs that export scored lines as training data.

A training folder contains ALTO files at their paths, plus three metadata tables: ``manifest.txt``
lists the files, ``pages.parquet`` has per-page label counts and ``rejected.json`` records why
pages were rejected.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators import training
from linemine.operators.dataset import DEFAULT_WEIGHTS, line_table
from linemine.operators.patching import patch_alto, build_patch_sets
from linemine.operators.selection import (
    DEFAULT_FILTER,
    LINE_KEY,
    LINE_ORDER,
    drop_unidentified,
    filter_by_quality,
    select_lines,
)
from linemine.sinks.files import (
    TEMP_FILE_SUFFIX,
    compute_file_digests,
    archive_files,
    write_files,
)
from linemine.sinks.keyed import KeyedTable
from linemine.sinks.tables import write_jsonl, write_manifest, write_table
from linemine.sources.alto import parse_labelled_lines
from linemine.sources.files import list_files, with_content
from linemine.sources.tables import read_manifest, read_table

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.txt"
PAGE_REPORT_FILE = "pages.parquet"
REJECTED_FILE = "rejected.json"

PAGE_REPORT_SCHEMA = (
    "path string, n_lines int, n_written int, n_cleared int, problem string"
)
LINE_TABLE_SCHEMA = (
    "path string, seq int, image string, x int, y int, w int, h int, "
    "content string, label string, split string"
)
LABEL_SCHEMA = "img string, lineID string, id string, matchRate double, srcText string"


@dataclass(frozen=True)
class Export:
    """Export options for line selection, image paths and folder layout."""

    predicate: str = DEFAULT_FILTER
    per_book: int | None = None
    """Maximum number of lines per book. None or 0 means no limit."""
    base: str = ""
    """Prefix prepended verbatim to each image name, so a folder needs a trailing slash."""
    by_generation: bool = False
    """Write each generation to its own subfolder instead of combining them."""


@dataclass(frozen=True)
class ExportStats:
    """Export counts. ``labels`` includes blank and unmatched labels; ``written`` excludes them."""

    files: int
    labels: int
    written: int
    rejected: int


def read_page_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, f"{folder}/{PAGE_REPORT_FILE}", PAGE_REPORT_SCHEMA, "parquet"
    )


def read_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read exactly the files listed in a training folder's manifest."""
    return with_content(
        read_manifest(spark, f"{folder}/{MANIFEST_FILE}"), folder, "path"
    )


def _write_page_report(pages: DataFrame, folder: str) -> ExportStats:
    write_table(pages, f"{folder}/{PAGE_REPORT_FILE}")
    write_jsonl(training.rejected(pages), f"{folder}/{REJECTED_FILE}")
    stats = ExportStats(*training.line_total(pages).first())
    log.info("%s: %s", folder, stats)
    return stats


@contextmanager
def _materialize_layout(
    lines: DataFrame, config: Export, image_sizes: DataFrame | None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield an export's labels and pages, materialized for the duration of the context."""
    selected_lines = select_lines(lines, config.predicate, config.per_book)
    labels = training.page_lines(selected_lines, config.by_generation)
    with storage.materialized(labels, "labels") as labels:
        pages = training.training_pages(labels)
        if image_sizes is not None:
            pages = training.attach_image_sizes(pages, image_sizes)
        with storage.materialized(pages, "pages") as pages:
            yield labels, pages


def write_training_files(
    lines: DataFrame,
    folder: str,
    config: Export = Export(),
    image_sizes: DataFrame | None = None,
) -> ExportStats:
    """Replace a folder with new ALTO files, rescaling coordinates if ``image_sizes`` is given."""
    with _materialize_layout(lines, config, image_sizes) as (labels, pages):
        storage.move_to_backup(lines.sparkSession, folder)
        write_files(training.generate_alto(labels, pages, config.base), folder)
        return _write_page_report(pages, folder)


def write_training_manifest(spark: SparkSession, folder: str) -> None:
    """Write the manifest of the newly written files and mark the folder complete."""
    write_manifest(
        training.accepted(read_page_report(spark, folder)), f"{folder}/{MANIFEST_FILE}"
    )
    storage.mark_complete(spark, folder)


def generate_training_folder(
    lines: DataFrame,
    folder: str,
    config: Export = Export(),
    image_sizes: DataFrame | None = None,
) -> ExportStats:
    """Write a new ALTO file for each page image with selected lines, then write the manifest."""
    stats = write_training_files(lines, folder, config, image_sizes)
    write_training_manifest(lines.sparkSession, folder)
    return stats


def patch_training_folder(
    lines: DataFrame,
    original_files: DataFrame,
    folder: str,
    work_dir: str,
    predicate: str = DEFAULT_FILTER,
    per_book: int | None = None,
) -> ExportStats:
    """Write relabelled copies of the original files, with absolute image paths."""
    spark = lines.sparkSession
    patches = build_patch_sets(select_lines(lines, predicate, per_book))
    with storage.materialized(
        patch_alto(patches, original_files, work_dir), "patched"
    ) as patched:
        storage.move_to_backup(spark, folder)
        write_files(training.accepted(patched), folder)
        stats = _write_page_report(patched.drop("content"), folder)
    write_training_manifest(spark, folder)
    return stats


def refresh_training_folder(
    lines: DataFrame,
    folder: str,
    config: Export = Export(),
    image_sizes: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update a generated folder in place and return each path's ``action``.

    Only new or changed files are written. The manifest is updated next and stale files are
    archived last, so the manifest never lists a missing file. Safe to rerun after an interruption.
    """
    spark = lines.sparkSession
    if not any(
        storage.exists(spark, f"{folder}/{name}")
        for name in (MANIFEST_FILE, PAGE_REPORT_FILE)
    ):
        raise ValueError(f"{folder} is not a training folder")
    with _materialize_layout(lines, config, image_sizes) as (labels, pages):
        return _sync_training_files(labels, pages, folder, config.base)


def _sync_training_files(
    labels: DataFrame, pages: DataFrame, folder: str, image_prefix: str
) -> DataFrame:
    spark = labels.sparkSession
    new_files = compute_file_digests(
        training.generate_alto(labels, pages, image_prefix)
    ).join(pages, "path")

    listing = storage.materialize(list_files(spark, folder).select("path"), "listing")
    old_files = with_content(
        listing.filter(F.endswith("path", F.lit(".xml"))), folder, "path"
    ).selectExpr(
        "path",
        "sha2(content, 256) old_digest",
        "regexp_count(string(content), '<TextLine') old_lines",
    )
    action_expr = """CASE WHEN old_digest IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed'
        WHEN digest = old_digest THEN 'unchanged' ELSE 'changed' END AS action"""
    changes = storage.materialize(
        old_files.join(new_files, "path", "full").selectExpr(
            "path", action_expr, "old_lines", "n_written new_lines"
        ),
        "changes",
    )

    pages_to_write = pages.join(
        changes.filter("action IN ('added', 'changed')"), "path", "left_semi"
    )
    write_files(training.generate_alto(labels, pages_to_write, image_prefix), folder)
    _write_page_report(pages, folder)
    write_training_manifest(spark, folder)
    temp_files = listing.filter(F.endswith("path", F.lit(TEMP_FILE_SUFFIX)))
    archive_files(
        changes.filter("action = 'removed'").select("path").union(temp_files), folder
    )
    return changes


def compile_training_set(
    spark: SparkSession,
    folder: str,
    output_path: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 0,
) -> None:
    """Write the lines of a training folder's files to one table, partitioned by ``split``."""
    lines = line_table(
        parse_labelled_lines(read_training_files(spark, folder)), weights, seed
    )
    write_table(lines, output_path, partition_by="split")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LINE_TABLE_SCHEMA, "parquet")


def get_label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that holds the current best label per image and line ID."""
    return KeyedTable(spark, path, LABEL_SCHEMA, keys=LINE_KEY, order=LINE_ORDER)


def upsert_labels(
    lines: DataFrame, output_path: str, batch_id: str, predicate: str = DEFAULT_FILTER
) -> None:
    """Upsert lines that pass ``predicate`` into the label table as a batch, e.g. a generation."""
    updates = drop_unidentified(filter_by_quality(lines, predicate))
    get_label_table(lines.sparkSession, output_path).merge(updates, batch_id)
