"""Test scratch storage, file sources and sinks, and keyed tables."""

import hashlib
import io
import os
import struct
import threading
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles, TaskContext

from linemine import sinks, storage
from linemine.sinks.files import TEMP_FILE_SUFFIX, compute_file_digests, write_files
from linemine.sinks.keyed import KeyedTable
from linemine.sinks.tables import write_jsonl
from linemine.sources import files as file_source
from linemine.sources.alto import read_alto
from linemine.sources.files import compute_generation_fingerprints, read_files
from linemine.sources.images import parse_image_header, read_image_sizes
from tests.odd_rows import make_jpeg, make_png, make_tiff
from tests.support import (
    make_alto_page,
    make_alto_xml,
    assert_rows_equal,
    make_df,
    snapshot_mtimes,
    write_tree,
)


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    file, *_ = storage.materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.qualify_path(spark, file).startswith(
        storage.qualify_path(spark, checkpoint_dir)
    )


def test_local_session_does_not_require_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    assert SparkFiles.getRootDirectory() in storage.create_scratch_dir(spark, "rows")


def test_materialized_table_is_deleted_on_context_exit(spark):
    with storage.materialized(spark.range(3), "numbers") as numbers_df:
        file, *_ = numbers_df.inputFiles()
        assert numbers_df.count() == 3
    assert not storage.exists(spark, file)


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_job(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("owner")
        barrier.wait()
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = storage.run_concurrently(
        spark, partial(run_job, "first"), partial(run_job, "second")
    )
    assert results == [("caller", "first"), ("caller", "second")]
    assert sc.getLocalProperty("owner") == "caller"
    sc.setLocalProperty("owner", None)


def test_failed_scope_waits_for_its_threads_and_removes_only_its_own_tables(spark):
    existing_df = storage.materialize(spark.range(3), "earlier")
    files = []

    def materialize_table() -> None:
        files.extend(storage.materialize(spark.range(3), "numbers").inputFiles())

    with pytest.raises(ZeroDivisionError), storage.scratch_scope(spark):
        storage.run_concurrently(spark, lambda: 1 / 0, materialize_table)
    assert files and not any(storage.exists(spark, file) for file in files)
    assert existing_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(SimpleNamespace(conf={}, sparkContext=sc), "rows")


def test_overwrite_backs_up_existing_output(spark, tmp_path):
    write_jsonl(
        spark.range(2), write_tree(tmp_path / "out", {"thesis.txt": "years of work"})
    )
    assert_rows_equal(spark.read.json(str(tmp_path / "out")), [(0,), (1,)])
    assert [file.read_text() for file in tmp_path.glob("_replaced/out-*/*")] == [
        "years of work"
    ]


def test_wide_and_deep_directory_tree_round_trips(spark, tmp_path):
    files = {
        f"book {n}+é/{'deep/' * (n % 4)}p:{n}%20[1].gz": bytes([n]) * n
        for n in range(70)
    }
    files |= {"_top/.hidden": b"x", "loose": b""}
    write_files(
        make_df(spark, files.items(), "path string, content binary"),
        str(tmp_path / "a b"),
    )
    assert set(snapshot_mtimes(tmp_path / "a b")) == set(files)
    files_df = read_files(spark, str(tmp_path / "a b"), work_dir=str(tmp_path))
    assert_rows_equal(
        files_df.select("path", "content"),
        [(f"a b/{name}", data) for name, data in files.items()],
    )


def test_flat_directory_is_listed_in_batches_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_source, "_ENTRIES_AT_ONCE", 7)
    files = {f"only/{n}.txt": b"x" * n for n in range(100)}
    listing_df = file_source.list_files(spark, write_tree(tmp_path, files))
    rows = listing_df.selectExpr(
        "path", "length", "spark_partition_id() AS task"
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(name, len(data)) for name, data in files.items()]
    )
    assert len({row.task for row in rows}) > 1


def test_fingerprint_changes_with_file_metadata(spark, tmp_path):
    root_dir = write_tree(tmp_path, {"a/p.xml": "1", "b/p.xml": "1"})
    file = tmp_path / "a/p.xml"
    history = [compute_generation_fingerprints(spark, root_dir)]
    for modify_file in (
        lambda: os.utime(file, (9, 9)),
        lambda: file.rename(file.with_stem("q")),
    ):
        modify_file()
        history.append(compute_generation_fingerprints(spark, root_dir, ["a", "b"]))
    assert [
        len({fingerprints[generation] for fingerprints in history})
        for generation in "ab"
    ] == [3, 1]


def test_parts_are_concatenated_in_order(spark, tmp_path):
    parts_df = spark.range(25_000).selectExpr(
        "'f' AS path", "-id AS part", "concat(id, 'é') AS content"
    )
    write_files(parts_df, str(tmp_path))
    expected = "".join(f"{n}é" for n in reversed(range(25_000))).encode()
    assert (tmp_path / "f").read_bytes() == expected
    assert_rows_equal(
        compute_file_digests(parts_df), [("f", hashlib.sha256(expected).hexdigest())]
    )


def test_file_writes_are_atomic_on_task_failure(spark, tmp_path, monkeypatch):
    original_write = sinks.files._write

    def fail_on_first_attempt(fs, base, rows):
        def iter_rows_until_failure():
            for index, row in enumerate(rows):
                if index == 15 and TaskContext.get().attemptNumber() == 0:
                    raise OSError("made-up loss of the executor")
                yield row

        original_write(fs, base, iter_rows_until_failure())

    monkeypatch.setattr(sinks.files, "_write", fail_on_first_attempt)
    parts_df = spark.range(400).selectExpr(
        "id div 10 || '.txt' path", "id part", "'ab' content"
    )
    write_files(parts_df, str(tmp_path))
    assert list(tmp_path.glob(f"*{TEMP_FILE_SUFFIX}"))
    assert [file.read_text() for file in tmp_path.glob("*.txt")] == ["ab" * 10] * 40


def test_parts_stay_colocated_when_path_joins_become_broadcast_joins(spark, tmp_path):
    paths_df = spark.range(5).selectExpr("string(id) AS path")
    head_df, tail_df = (
        paths_df.selectExpr("path", f"{n} AS part", f"'{n}' AS content") for n in (0, 1)
    )
    write_files(
        head_df.join(paths_df, "path").union(tail_df.join(paths_df, "path")),
        str(tmp_path),
    )
    assert [file.read_text() for file in tmp_path.iterdir()] == ["01"] * 5


@pytest.mark.parametrize(
    "paths, complaint",
    [
        (["a", "a"], "two files"),
        (["../a"], "not a path within"),
        (["/a"], "not a path within"),
    ],
)
def test_rejects_duplicate_paths_and_path_traversal(spark, tmp_path, paths, complaint):
    files_df = make_df(
        spark, ((path, "x") for path in paths), "path string, content string"
    )
    with pytest.raises(Exception, match=complaint):
        write_files(files_df, str(tmp_path / "out"))
    assert not snapshot_mtimes(tmp_path)


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "absent"))


def test_strict_read_reports_malformed_file_path(spark, tmp_path):
    alto_xml = make_alto_xml(
        '<Page><TextLine><String CONTENT="日本"/></TextLine></Page>'
    )
    shift_jis_xml = f'<?xml version="1.0" encoding="Shift_JIS"?>{alto_xml}'.encode(
        "shift_jis"
    )
    files = {
        "a/p.xml": make_alto_page(["one two"]),
        "b/q.xml": shift_jis_xml,
        "b/cut.xml": "<alto",
        "c/log": "",
    }
    root_dir = write_tree(tmp_path, files)
    docs_df = read_alto(spark, root_dir, strict=False)
    assert_rows_equal(
        docs_df.select("id", "text"), [("a/p.xml", "one two\n"), ("b/q.xml", "日本\n")]
    )
    assert list(compute_generation_fingerprints(spark, root_dir)) == ["a", "b"]
    with pytest.raises(Exception, match="cannot use b/cut.xml: malformed"):
        read_alto(spark, root_dir).collect()


def test_reads_image_sizes_from_directory_tree(spark, tmp_path):
    files = {
        "a.png": make_tiff(3),
        "b/b.JPG": make_jpeg(4),
        "c.tiff": b"II*\x00\xff\xff\xff\xff",
        "d.png": b"",
        "e": b"",
    }
    expected = [("a.png", "tiff", 3, 700), ("b/b.JPG", "jpeg", 4, 700)]
    expected += [(name, None, None, None) for name in ("c.tiff", "d.png")]
    assert_rows_equal(read_image_sizes(spark, write_tree(tmp_path, files)), expected)


BIG_TIFF = b"II" + struct.pack(
    "<HHHQQHHQQHHQQ", 43, 8, 0, 16, 2, 256, 16, 1, 9, 257, 16, 1, 700
)


@pytest.mark.parametrize(
    "header",
    [make_png(9), make_jpeg(9), make_tiff(9), make_tiff(9, order=">"), BIG_TIFF],
    ids=len,
)
def test_truncated_image_header_is_unreadable(header):
    assert parse_image_header(io.BytesIO(header))[1:] == (9, 700)
    assert not any(
        parse_image_header(io.BytesIO(header[:end])) for end in range(len(header))
    )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), "key string, value int", ["key"], ["value"], 3
        )

    @staticmethod
    def merge(table, batch_id, **values):
        table.merge(make_df(table.spark, values.items(), table.schema), batch_id)

    def test_upsert_updates_only_when_ordering_value_is_greater(self, table):
        assert table.read().isEmpty()
        self.merge(table, "one", a=1, b=5)
        previous_df = table.read()
        self.merge(table, "two", a=2, b=4, c=0)
        assert_rows_equal(
            table.read(), [("a", 2, "one", 1), ("b", 5, "one", 0), ("c", 0, "two", 0)]
        )
        assert_rows_equal(previous_df.select("value"), [(1,), (5,)])

        mtimes_before = snapshot_mtimes(table.path)
        self.merge(table, "two", a=2, b=4, c=0)
        assert snapshot_mtimes(table.path) == mtimes_before

    def test_uncommitted_merge_is_ignored(self, table):
        self.merge(table, "one", a=1)
        write_tree(
            Path(table.path), {"0000000002-changes/part-0.parquet": "half a file"}
        )
        assert_rows_equal(table.read(), [("a", 1, "one", 0)])
        self.merge(table, "two", a=2)
        assert_rows_equal(table.read(), [("a", 2, "one", 1)])

    def test_repeated_merges_are_compacted_into_snapshot(self, table):
        for value in range(4):
            self.merge(table, f"batch{value}", a=value, b=0)
        assert_rows_equal(table.read(), [("a", 3, "batch0", 3), ("b", 0, "batch0", 0)])
        assert all("5-snapshot" in file for file in table.read().inputFiles())
