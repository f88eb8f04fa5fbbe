"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemine.llm import arrays, prefix_filter
from linemine.llm import minhash as module
from linemine.llm.minhash import MinHash
from linemine.llm.near_duplicates import (
    _DuplicateLinker,
    drop_near_duplicates,
    near_duplicates,
)
from linemine.llm.tiles import compare_in_tiles
from tests.llm.support import (
    documents,
    replace_words,
    find_connected_components,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, make_df, random_text


def expected_groups(rows: list[tuple], width: int) -> list[tuple]:
    def get_shingles(text):
        words = split_words(text)
        return set(zip(*(words[n:] for n in range(width)))) or {tuple(words)} - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(valid_sets, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    roots = find_connected_components(dict(valid_sets), edges)
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def make_overlapping_texts() -> list[str]:
    """Return variants of one text, a chain of successive edits, and borderline overlapping texts."""
    base = random_text(1, 120)
    passage = random_text(2, 60)
    chain = [random_text(3, 100)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 2, step))
    variants = [replace_words(base, 1 + n % 7, 100 + n) for n in range(70)]
    overlapping = [f"{passage} {random_text(200 + n, 2 + n % 14)}" for n in range(50)]
    unrelated = [random_text(n, 30) for n in range(9)]
    return [*variants, *overlapping, *chain, *[base] * 30, base.upper(), *unrelated]


@pytest.mark.parametrize(("width", "tile"), [(5, 512), (2, 4)])
def test_groups_match_brute_force(spark, monkeypatch, width, tile):
    monkeypatch.setattr(module, "_SHINGLES_AT_ONCE", 16 * tile)
    rows = [
        (n * 37 % 211 - 100, text) for n, text in enumerate(make_overlapping_texts())
    ]
    result_df = near_duplicates(documents(spark, rows), MinHash(width), tile=tile)
    assert_rows_equal(result_df, expected_groups(rows, width))


def test_pages_sharing_only_a_template_are_not_compared_pairwise(spark, monkeypatch):
    left_counts = []
    original_screen = _DuplicateLinker.screen

    def spy_screen(linker, groups_df):
        left_counts.extend(
            row[1]
            for row in groups_df.filter("is_left").groupBy("group").count().collect()
        )
        return original_screen(linker, groups_df)

    monkeypatch.setattr(_DuplicateLinker, "screen", spy_screen)
    rows = [(n, f"{random_text(0, 85)} {random_text(n, 15)}") for n in range(1, 150)]
    rows.append((150, replace_words(rows[0][1], 1, 0)))
    assert_rows_equal(
        near_duplicates(documents(spark, rows), tile=8), expected_groups(rows, 5)
    )
    # Apart from the pivots, only the two true duplicates need comparing with the whole group.
    assert max(left_counts) == 2


def make_template_pages(
    num_pages: int, num_fillers: int, ragged: bool = False
) -> list[tuple]:
    """Return pages of one template with six random fillers: three words each, or 1-5 if ragged."""
    rng = random.Random(num_pages)
    template = random_text(0, 80)

    def fill_slot(slot: int) -> str:
        filler = rng.randrange(num_fillers)
        words = [f"s{slot}f{filler}w{n}" for n in range(3 + ragged * (filler % 5 - 2))]
        return " ".join([f"slot{slot}", *words])

    return [
        (n, " ".join([template, *map(fill_slot, range(6))])) for n in range(num_pages)
    ]


def test_large_template_group_is_split_without_losing_edges(spark, monkeypatch):
    pair_counts = []
    original_screen = _DuplicateLinker.screen

    def spy_screen(linker, groups_df):
        pairs = F.expr("count_if(is_left) * count_if(NOT is_left) AS pairs")
        pair_counts.append(
            groups_df.groupBy("group").agg(pairs).agg(F.sum("pairs")).first()[0] or 0
        )
        return original_screen(linker, groups_df)

    monkeypatch.setattr(_DuplicateLinker, "screen", spy_screen)
    rows = make_template_pages(8000, 30)
    minhash = MinHash(2)
    result_df = near_duplicates(documents(spark, rows), minhash).select(
        "doc_id", "component_id"
    )
    sets = minhash.sets(pa.array(text for _, text in rows))
    intersections = module.intersection_sizes(sets, sets)
    edges = np.argwhere(9 * intersections >= 4 * 2 * 103).tolist()
    assert set(sets.sizes) == {103} and len(edges) > len(rows) + 500
    assert_rows_equal(result_df, find_connected_components(range(8000), edges).items())
    assert sum(pair_counts) < 8000 * 7999 / 2 / 10


def test_prefix_groups_cover_all_similar_pairs_with_varying_set_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "ROW_COST", 1)
    sets = MinHash(2).sets(
        pa.array(text for _, text in make_template_pages(500, 12, ragged=True))
    )
    rows = [
        (n, n // 2, size, sets.of(n).view(np.int64))
        for n, size in enumerate(sets.sizes)
    ]
    sets_df = make_df(
        spark, rows, "node long, component long, size long, set array<long>"
    )
    groups_df, cost = prefix_filter.build_prefix_groups(sets_df, 0.8)
    candidates = groups_df.filter("is_left").join(
        groups_df.toDF("group", "other", "c", "l"), "group"
    )
    candidates = {
        frozenset(row) for row in candidates.select("node", "other").collect()
    }
    is_similar = 9 * module.intersection_sizes(sets, sets) >= 4 * (
        sets.sizes[:, None] + sets.sizes
    )
    expected = {
        frozenset((a, b))
        for a, b in np.argwhere(is_similar).tolist()
        if a // 2 != b // 2
    }
    assert len(expected) > 100 and expected <= candidates and cost < 500 * 500 / 2


def test_edge_case_rows_and_pairs_at_threshold(spark):
    borderline = [
        (10 * n + k, random_text(n, size))
        for n in range(20)
        for k, size in enumerate([41, 51, 64])
    ]
    duplicates = [
        (7000, random_text(70, 30)),
        (7000, random_text(71, 30)),
        (7001, random_text(71, 31)),
        (7002, "X"),
    ]
    long_text = make_edge_case_rows()[-4][1]
    rows = [
        *make_edge_case_rows(),
        *make_edge_case_rows(8000)[:4],
        (7003, replace_words(long_text, 900, 1)),
        *borderline,
        *duplicates,
    ]
    assert_rows_equal(
        near_duplicates(documents(spark, rows), MinHash(2)), expected_groups(rows, 2)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, replace_words(text, 1, 1)),
        *[(8, other_text)] * 2,
        (6, ""),
        (7, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept.mine"),
        [(n, "kept") for n in (3, 8, 6, 7, None)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("bits", "size"), [(1, 200), (2, 10), (4, 200)])
def test_jaccard_estimate_is_corrected_for_hash_collisions(bits, size):
    minhash, estimates = MinHash(1, bits=bits), []
    for seed in range(100):
        words = [f"{seed}x{n}" for n in range(size)]
        texts = [words, words[: size * 4 // 5], words[size * 4 // 5 :]]
        signatures = arrays.list_array_to_matrix(
            minhash.sketch(pa.array(map(" ".join, texts)))[2]
        )
        estimates.append(minhash.estimate(signatures, signatures))
    expected = np.array([[1, 0.8, 0.2], [0.8, 1, 0], [0.2, 0, 1]])
    assert np.mean(estimates, axis=0) == pytest.approx(expected, abs=0.02)
    assert np.min(estimates, axis=0)[0, 1] > minhash.least_estimate


def test_bounded_tiles_cover_each_pair_of_skewed_group_once(spark):
    rows = [(0, n, n % 3 == 0) for n in range(300)] + [
        (1, 1, True),
        (1, 2, False),
        (2, 5, True),
    ]

    def cross_join(left, right):
        a, b = np.meshgrid(left["node"], right["node"])
        return a.ravel(), b.ravel(), np.full(a.size, max(a.shape))

    groups_df = make_df(spark, rows, "group long, node long, is_left boolean")
    pairs = compare_in_tiles(groups_df, cross_join, ["a", "b", "side"], 20).collect()
    expected = [
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] and not b[2]
    ]
    assert_rows_equal([row[:2] for row in pairs], expected)
    assert max(row.side for row in pairs) <= 40
