"""Test column expressions on handcrafted inputs."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from linemine.functions import offsets, paths, text
from tests.support import make_df


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "path, expected", [("file:/a+b/c", "c"), ("file:/aab/c", "file:/aab/c")]
)
def test_relative_id_does_not_treat_root_as_regex(spark, path, expected):
    assert (
        evaluate_column(spark, paths.relative_id(F.lit(path), "file:/a+b/")) == expected
    )


def test_binary_search_matches_bisect(spark):
    rows = [
        ([n // 2 for n in range(size)], limit)
        for size in range(18)
        for limit in range(-1, 10)
    ]
    counts_df = make_df(spark, [*rows, (None, 1)], "a array<int>, b int").selectExpr(
        offsets.count_less_than("a", "b")
    )
    assert [count for (count,) in counts_df.collect()] == [
        *(bisect_left(*row) for row in rows),
        0,
    ]


def test_substring_spans_blocks_and_truncates_at_end_of_text(spark):
    full_text = "a𐌰\nب" * 300
    spans = [
        (start, length)
        for start in (0, 255, 256, 700, 1199, 5000)
        for length in (0, 1, 2, 600)
    ]
    df = make_df(
        spark,
        ((full_text, *span) for span in spans),
        "text string, start int, length int",
    )
    substrings_df = df.selectExpr(
        offsets.substring_from_blocks(
            offsets.split_into_blocks("text"), "start", "length"
        )
    )
    assert [substring for (substring,) in substrings_df.collect()] == [
        full_text[i : i + n] for i, n in spans
    ]
