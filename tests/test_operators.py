"""Test scoring, selection and report operators on small DataFrames."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from linemine import schemas
from linemine.operators import graph, joins, reports, selection
from linemine.operators.documents import extract_ocr_text, split_text_lines
from linemine.operators.graph import connected_components
from linemine.operators.groups import (
    top_n_per_group,
    with_group_counts,
    with_global_row_number,
)
from linemine.operators.overlaps import find_overlapping_boxes
from tests.support import assert_rows_equal, make_df, scored_lines


def make_alignment_df(spark, *lines):
    """Build an alignment DataFrame for a page reading 'The qnick / rown fox', where 'fox' has no box."""
    boxes = [
        (0, 3, (10, 20, 30, 10, 10)),
        (4, 5, (50, 18, 50, 14, 14)),
        (10, 4, (10, 40, 40, 10, 10)),
    ]
    layout = [(0, 10, "l1"), (10, 9, "l2")], [("p.png", 1, 1000, 1400, boxes)]
    return make_df(
        spark, [("print/b/p.xml", 0, *layout, list(lines))], schemas.ALIGNMENT_SCHEMA
    )


def test_text_is_split_only_after_newlines(spark):
    docs_df = extract_ocr_text(
        make_df(
            spark, [("a", "𐌰\r\n\nb"), ("b", ""), ("c", None)], schemas.EDITION_SCHEMA
        )
    )
    assert_rows_equal(
        split_text_lines(docs_df), [("a", 0, "𐌰\r\n"), ("a", 3, "\n"), ("a", 4, "b")]
    )


def test_per_book_cap_counts_rows_but_keeps_all_rows_of_selected_lines(spark):
    rates = [("a", 1.0), (None, 0.9), ("b", 0.8), ("a", 0.6)]
    lines_df = scored_lines(
        spark, *(dict(lineID=line_id, matchRate=rate) for line_id, rate in rates)
    )
    assert_rows_equal(
        selection.select_lines(lines_df, per_book=2).select("matchRate"),
        [(1.0,), (0.6,)],
    )
    assert selection.select_lines(lines_df, per_book=0).count() == 4


def test_per_book_cap_uses_existing_book_column(spark):
    pooled_df = selection.union_generations(
        *(scored_lines(spark, dict(id=f"{g}/b/p")) for g in "xy")
    )
    assert selection.select_lines(pooled_df, per_book=1).count() == 2
    assert (
        selection.select_lines(
            pooled_df.withColumn("book", F.lit("b")), per_book=1
        ).count()
        == 1
    )


def test_large_top_n_is_ranked_in_two_stages(spark):
    df = spark.range(0, 9000, 1, 4).selectExpr("id", "id < 8000 AS large")
    top_df = top_n_per_group(df, ["large"], [F.desc("id")], 1500)
    expected = [(8000 - n, True, n) for n in range(1, 1501)] + [
        (9000 - n, False, n) for n in range(1, 1001)
    ]
    assert_rows_equal(top_df, expected)


def test_group_counts_are_added_to_every_row_of_skewed_group(spark):
    df = spark.range(3000).selectExpr("id", "least(id, 2) AS key")
    counts_df = with_group_counts(df, "key", size="true", even="id % 2 = 0")
    assert_rows_equal(
        counts_df,
        [(0, 0, 1, 1), (1, 1, 1, 0), *((2, n, 2998, 1499) for n in range(2, 3000))],
    )


def test_global_row_numbers_are_consecutive_across_ties_and_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, 1, 7).selectExpr("if(id % 3 = 0, 5, id % 97) AS key")
    keys = sorted(key for (key,) in df.collect())
    assert_rows_equal(with_global_row_number(df, ["key"]), enumerate(keys, 1))
    assert with_global_row_number(df.filter("key < 0"), ["key"]).isEmpty()


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_rows = [(n if n < 4 else 0, n) for n in range(200)] + [(None, -1)]
    skewed_df = make_df(session, skewed_rows, "key int, n int")
    lookup_df = make_df(
        session, [(0, "hot"), (1, "one"), (9, "unused")], "key int, name string"
    )
    expected = [(key, n, {0: "hot", 1: "one"}.get(key)) for key, n in skewed_rows]
    many_to_many_df = joins.many_to_many_join(
        skewed_df, lookup_df.union(lookup_df), "key"
    )
    matched = [row for row in expected if row[2]]
    for joined_df, expected_rows in (
        joins.lookup(skewed_df, lookup_df, "key"),
        expected,
    ), (many_to_many_df, matched * 2):
        actual_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert_rows_equal([row[:3] for row in actual_rows], expected_rows)
        assert len({row.task for row in actual_rows if row.key == 0}) > 1


@pytest.mark.parametrize("task_links", [0, graph.TASK_LINKS])
def test_long_chain_and_star_each_form_one_component(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(500, 600))]
    expected = [(node, 0) for node in chain] + [
        (node, 500) for node in [900, *range(500, 600)]
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges * 2, "a int, b int")), expected
    )


def test_finds_all_overlapping_boxes_on_dense_page(spark):
    rng = random.Random(1)
    boxes = [
        tuple(rng.randint(*bounds) for bounds in [(-3, 3)] * 2 + [(0, 17)] * 2)
        for _ in range(1500)
    ]

    def boxes_overlap(a, b):
        overlap_w, overlap_h = (
            min(a[k] + a[k + 2], b[k] + b[k + 2]) - max(a[k], b[k]) for k in (0, 1)
        )
        return (
            overlap_w > 0
            and overlap_h > 0
            and 3 * overlap_w * overlap_h >= a[2] * a[3] + b[2] * b[3]
        )

    expected = []
    for i, box in enumerate(boxes):
        overlapping = [
            j for j, other in enumerate(boxes) if j != i and boxes_overlap(box, other)
        ]
        expected.append((i, len(overlapping), all(j < i for j in overlapping)))
    lines_df = scored_lines(
        spark, *(dict(zip("xywh", box), begin=i) for i, box in enumerate(boxes))
    )
    assert_rows_equal(
        find_overlapping_boxes(lines_df).select("begin", "rivals", "best"), expected
    )


def test_quantiles_are_within_rank_error(spark):
    lines_df = spark.range(50_000).selectExpr(
        "'print/p' AS id", "nullif(id, 0) / 50000 AS matchRate"
    )
    quantiles = reports.compute_match_rate_quantiles(lines_df).collect()
    assert [(row.pct, row.lines) for row in quantiles] == [
        (n, 49_999) for n in (5, 25, 50, 75, 95)
    ]
    assert all(row.rate == pytest.approx(row.pct / 100, abs=0.002) for row in quantiles)
