"""Test directory trees on storage that is only accessible through Spark's file system layer."""

import struct

import pytest

from linemine import storage
from linemine.sources import stores
from linemine.sources.files import file_status, read_files
from linemine.sources.images import read_image_sizes
from tests.support import assert_rows_equal, snapshot_mtimes, write_tree


def test_directory_listing_and_reads_are_paginated(
    spark, tmp_path, remote, monkeypatch
):
    page_sizes, original_paged = [], stores._paged

    def paged_spy(spark, items, write_page, schema):
        def write_page_spy(page, output_dir):
            page_sizes.append(len(page))
            write_page(page, output_dir)

        return original_paged(spark, items, write_page_spy, schema)

    monkeypatch.setattr(stores, "_PAGE", 16)
    monkeypatch.setattr(stores, "_paged", paged_spy)
    files = {f"flat/{n}.gz": bytes([n]) * n for n in range(40)}
    files |= {"a b+é/k=v/p%20[1]{x,y}*?.xml": b"odd"}
    files |= {"_top/in": b"x", ".hidden": b"h", "_mark": b""}
    write_tree(tmp_path / "tree", files)
    assert not stores.tasks_can_open(spark, f"{remote}/tree")
    files_df = read_files(spark, f"{remote}/tree", work_dir=remote)
    assert files_df.columns == ["path", "modificationTime", "content"]
    assert_rows_equal(
        files_df.drop("modificationTime"),
        [(f"tree/{n}", data) for n, data in files.items()],
    )
    assert max(page_sizes) == 16 and sum(page_sizes) == 2 * len(files)
    status_df = file_status(spark, f"{remote}/tree")
    mtimes_ms = {
        name: mtime_ns // 10**6
        for name, mtime_ns in snapshot_mtimes(tmp_path / "tree").items()
    }
    expected = [(name, mtimes_ms[name], len(data)) for name, data in files.items()]
    assert_rows_equal(
        status_df.selectExpr("path", "unix_millis(modificationTime)", "length"),
        expected,
    )


def test_empty_and_missing_directories(spark, remote):
    assert read_files(spark, remote).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{remote}/missing")


def test_reads_image_sizes_from_remote_storage(spark, tmp_path, remote):
    header = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + struct.pack(">II", 30, 40) + bytes(9)
    write_tree(tmp_path, {"b/p.png": header, "b/notes.txt": "no image"})
    assert_rows_equal(
        read_image_sizes(spark, remote).drop("format"), [("b/p.png", 30, 40)]
    )


def test_stored_operator_deletes_intermediate_tables(spark):
    @storage.stored("outer-result")
    def outer(df):
        return inner(storage.materialize(df, "outer-step"))

    @storage.stored("inner-result")
    def inner(df):
        return storage.materialize(df, "inner-step")

    input_df = storage.materialize(spark.range(3), "outer-input")
    assert outer(input_df).count() == input_df.count() == 3
    dir_names = storage.list_dir(spark, spark.conf.get("spark.checkpoint.dir"))
    remaining_labels = [
        name.split("-")[1:3]
        for name in dir_names
        if name.split("-")[1] in ("outer", "inner")
    ]
    assert remaining_labels == [["outer", "input"], ["outer", "result"]]
