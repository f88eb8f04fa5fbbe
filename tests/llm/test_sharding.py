"""Test Hilbert curve properties and shard assignment on synthetic rows."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from linemine.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_records

SCHEMA = "doc_id long, source string, rate double, day date"
DIMENSIONS = ["source", "rate", "day"]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_2d_curve_matches_recursive_construction():
    path = [(0, 0)]
    for bits in range(1, 6):
        side = 1 << bits - 1
        path = [
            *((y, x) for x, y in path),
            *((x, y + side) for x, y in path),
            *((x + side, y + side) for x, y in path),
            *((2 * side - 1 - y, side - 1 - x) for x, y in path),
        ]
        assert hilbert_index(list(zip(*path)), bits).tolist() == list(range(len(path)))


def assert_balanced_shards(rows: list[dict], num_shards: int):
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sizes = [
        Counter(row["shard"] for row in rows)[shard] for shard in range(num_shards)
    ]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row["slot"] for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row["curve"] for row in rows] == sorted(row["curve"] for row in rows)


def test_filter_on_either_skewed_column_skips_most_shards(spark):
    rng = random.Random(0)
    rows = [
        (n, f"s{rng.randrange(999)}", rng.paretovariate(0.3), None) for n in range(4000)
    ]
    sharded_df = assign_hilbert_shards(
        make_df(spark, rows, SCHEMA), ["source", "rate"], 64
    )
    assert_balanced_shards(collect_records(sharded_df), 64)
    bounds = compute_shard_bounds(sharded_df, ["source", "rate"]).collect()
    for col_index, col_name in enumerate(["source", "rate"], 1):
        ranges = [(shard.least[col_name], shard.greatest[col_name]) for shard in bounds]
        shards_scanned = [
            sum(low <= row[col_index] <= high for low, high in ranges) for row in rows
        ]
        assert np.mean(shards_scanned) < 16


def test_edge_case_rows_are_sharded_evenly_and_written_intact(spark, tmp_path):
    hot_rows = [(n, "hot", 1.0, date(2020, 1, 1)) for n in range(60)]
    edge_cases = [
        (None, None, None, None),
        (1, "", float("nan"), None),
        (2, "é" * 99_999, -np.inf, None),
    ]
    distinct_rows = [
        (n, f"s{n}", float(n), date(2000 + n % 30, 1, 1)) for n in range(60, 100)
    ]
    df = with_conflicting_columns(
        make_df(
            spark, hot_rows + hot_rows[:1] * 20 + edge_cases + distinct_rows, SCHEMA
        )
    )
    sharded_df = assign_hilbert_shards(df, DIMENSIONS, 7, bits=4)
    assert_balanced_shards(collect_records(sharded_df), 7)
    assignment_cols = ["row.doc_id", "shard", "slot"]
    resharded_df = assign_hilbert_shards(df.repartition(5), DIMENSIONS, 7, bits=4)
    assert_rows_equal(
        resharded_df.select(assignment_cols), sharded_df.select(assignment_cols)
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*df.columns, "shard_"]
    expected_df = sharded_df.select("row.doc_id", "row.shard.mine", "shard")
    assert_rows_equal(written_df.select("doc_id", "shard.mine", "shard_"), expected_df)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    df = make_df(spark, [(n, None, 0.5, None) for n in range(count)], SCHEMA)
    sharded_rows = collect_records(
        assign_hilbert_shards(df, ["source", "rate"], 5, bits=2)
    )
    assert len(sharded_rows) == count
    assert_balanced_shards(sharded_rows, 5)
