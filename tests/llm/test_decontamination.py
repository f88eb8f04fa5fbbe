"""Test SimHash search against brute force, and detection of injected synthetic benchmark items."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from linemine.llm.decontamination import index_benchmark
from linemine.llm.simhash import (
    HammingIndex,
    Search,
    cumulative_bit_counts,
    window_fingerprints,
)
from linemine.operators import joins
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, random_text

BENCHMARK_ITEMS = {
    length: random_text(50_000 + length, length)
    for length in (2, 5, 14, 15, 20, 37, 59, 400)
}


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def surround_with_text(text: str, seed: int, before: int = 80) -> str:
    return f"{random_text(seed, before)} {text} {random_text(seed + 1, 50)}"


@pytest.mark.parametrize(
    ("size", "stride"), [(1, 1), (13, 1), (255, 1), (301, 1), (8, 4), (300, 4)]
)
def test_fingerprints_match_bitwise_majority(size, stride):
    hashes = np.random.default_rng(size).integers(0, 2**64, (1500, 3), np.uint64)
    shifts = np.arange(64, dtype=np.uint64)
    bits = hashes[:, :, None] >> shifts & 1
    majority_bits = [
        bits[i : i + size].sum(0) * 2 > size for i in range(0, 1501 - size, stride)
    ]
    actual = window_fingerprints(
        cumulative_bit_counts(hashes, size, stride), size, stride
    )
    assert np.array_equal(
        actual, (np.array(majority_bits, np.uint64) << shifts).sum(axis=2)
    )


@pytest.mark.parametrize(
    ("words", "radius"), [(1, 0), (1, 3), (1, 6), (1, 11), (4, 47)]
)
def test_hamming_radius_search_matches_brute_force(words, radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, (200, words), np.uint64).repeat(2, axis=0)
    bit_flips = rng.random((4000, 64 * words)) < rng.random((4000, 1)) * 0.3
    queries = rng.choice(fingerprints, 4000) ^ np.packbits(bit_flips, axis=1).view(
        np.uint64
    )
    expected = np.nonzero(
        np.bitwise_count(queries[:, None] ^ fingerprints).sum(axis=2) <= radius
    )
    search = Search(words, radius, radius, radius // words)
    actual = HammingIndex.of(fingerprints, radius).search(queries, search)
    assert set(zip(*actual)) == set(zip(*expected)) != set()


def test_lower_thresholds_use_wider_fingerprints():
    searches = [Search.for_similarity(jaccard, 0.98) for jaccard in (1, 0.8, 0.6, 0.5)]
    assert searches == sorted(set(searches)) and searches[0].words == 1


def make_contaminated_texts(
    items: list[str], count: int
) -> list[tuple[int, str, float]]:
    """Return ``(item index, text containing an edited copy, exact best similarity)`` tuples."""
    shingle_sets = [set(pairwise(text.split())) for text in items]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    samples = []

    def sum_idf(shingles: set) -> float:
        return sum(
            math.log((1 + len(items)) / doc_freq.get(shingle, 1))
            for shingle in shingles
        )

    for seed in range(count):
        rng, item_id = random.Random(seed), seed % len(items)
        words = items[item_id].split()
        size, run_start = len(words) - 1, rng.randrange(len(words) // 2)
        for edit in range(rng.randint(1, len(words) // (3 if seed % 5 == 0 else 6))):
            pos = run_start + edit if seed % 5 == 0 else rng.randrange(len(words))
            words[pos : pos + rng.choice([1, 1, 1, 0])] = [f"new{edit}"] * rng.choice(
                [1, 1, 1, 0]
            )
        text = surround_with_text(" ".join(words), seed, before=rng.randint(0, 70))
        shingles = list(pairwise(text.split()))
        windows = (
            set(shingles[max(pos, 0) : pos + size])
            for pos in range(1 - size, len(shingles))
        )
        similarity = max(
            sum_idf(window & shingle_sets[item_id])
            / sum_idf(window | shingle_sets[item_id])
            for window in windows
        )
        samples.append((item_id, text, similarity))
    return samples


def test_detects_near_duplicates_down_to_threshold(spark):
    items = [
        f"{random_text(n % 3, 3)} {random_text(70_000 + n, 5 + n % 56)}"
        for n in range(168)
    ]
    samples = make_contaminated_texts(items, 2000)
    index = index_benchmark(
        make_benchmark_df(spark, enumerate(items)), block_shingles=2000
    )
    results = collect_by_id(
        index.find(
            documents(spark, [(n, sample[1]) for n, sample in enumerate(samples)])
        )
    )
    totals, detected = Counter(), Counter()
    for doc_id, (item_id, _, similarity) in enumerate(samples):
        matches, bucket = [match[:2] for match in results[doc_id].matches], int(
            10 * similarity + 1e-8
        )
        assert matches in ([], [(item_id, pytest.approx(similarity))] * (bucket >= 6))
        totals[bucket], detected[bucket] = totals[bucket] + 1, detected[bucket] + len(
            matches
        )
    assert totals[6] > 400 and detected[6] >= 0.95 * totals[6]
    assert all(detected[bucket] >= 0.99 * totals[bucket] > 0 for bucket in (7, 8, 9))


@pytest.mark.parametrize(
    ("block_shingles", "mapped_blocks"), [(250_000, 1), (150, 16), (150, 1)]
)
def test_detects_and_locates_injected_items(spark, block_shingles, mapped_blocks):
    edge_case_items = [
        (1, None),
        (3, "?"),
        (4, "single"),
        (999, BENCHMARK_ITEMS[20].upper()),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items]
    )
    index = index_benchmark(
        benchmark_df, block_shingles=block_shingles, mapped_blocks=mapped_blocks
    )
    contaminated_rows = [
        (n, surround_with_text(text.upper().replace(" ", ",\n"), n))
        for n, text in BENCHMARK_ITEMS.items()
    ]
    two_item_row = (
        1000,
        surround_with_text(
            f"{BENCHMARK_ITEMS[14]} single {BENCHMARK_ITEMS[59]}", 1, before=8170
        ),
    )
    docs_df = documents(
        spark,
        [*contaminated_rows, two_item_row, *make_edge_case_rows(), (1001, "single")],
    )
    result_df = index.find(docs_df)
    expected = [(n, True, 1.0, [(n, 1.0, 80, n)]) for n in BENCHMARK_ITEMS]
    expected += [(1000, True, 1.0, [(14, 1.0, 8170, 14), (59, 1.0, 8185, 59)])]
    clean_ids = [row[:1] for row in make_edge_case_rows()] + [(1001,)]
    assert_rows_equal(
        result_df, expected + [(*row, False, 0.0, []) for row in clean_ids]
    )
    clean_df = index.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), clean_ids)


def test_multi_pass_search_uses_global_idf_weights(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    items = [
        f"{random_text(n % 3, 6)} {random_text(70_000 + n, 20 + n)}" for n in range(30)
    ]
    texts = [text for _, text, _ in make_contaminated_texts(items, 60)] + [
        " ".join(items)
    ]
    docs_df = documents(
        spark, [*enumerate(texts), *[(0, texts[-1]), (None, texts[-1])] * 20]
    )
    single_pass = index_benchmark(
        benchmark_df := make_benchmark_df(spark, enumerate(items))
    )
    multi_pass = index_benchmark(benchmark_df, block_shingles=320, mapped_blocks=2)
    assert (single_pass.passes, multi_pass.passes) == (1, 2)
    expected, actual = (
        index.find(docs_df).collect() for index in (single_pass, multi_pass)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert sum(len(row.matches) == 30 for row in actual) == 41
    assert sum(0.6 < row.similarity < 1 for row in actual) > 20


def test_detects_light_edits_but_ignores_short_fragments(spark):
    index = index_benchmark(make_benchmark_df(spark, BENCHMARK_ITEMS.items()))
    words = BENCHMARK_ITEMS[59].split()
    edited_rows = [
        (n, surround_with_text(replace_words(BENCHMARK_ITEMS[59], 1 + n % 2, n), n))
        for n in range(100)
    ]
    clean_rows = [
        (200, surround_with_text(" ".join(words[:20]), 1)),
        (201, " ".join(words[:30])),
    ]
    clean_rows += [(202, " ".join(words[30:])), (203, " ".join(reversed(words)))]
    results = collect_by_id(
        index.find(
            documents(spark, [*edited_rows, *clean_rows, (300, " ".join(words[:51]))])
        )
    )
    assert sum(0.8 < results[n].similarity < 1 for n in range(100)) >= 97
    assert not any(results[n].contaminated for n, _ in clean_rows)
    assert results[300].similarity == pytest.approx(50 / 58)


def test_reports_first_exact_match_even_after_near_duplicate(spark):
    index = index_benchmark(
        make_benchmark_df(spark, [(1, "0 " * 20), (2, BENCHMARK_ITEMS[59])])
    )
    copies = " ".join(
        [replace_words(BENCHMARK_ITEMS[59], 1, 0), *[BENCHMARK_ITEMS[59]] * 400]
    )
    docs_df = documents(
        spark,
        [
            (1, surround_with_text("0 " * 100_000, 1)),
            (2, surround_with_text(copies, 2)),
        ],
    )
    expected = [(1, True, 1.0, [(1, 1.0, 80, 20)]), (2, True, 1.0, [(2, 1.0, 139, 59)])]
    assert_rows_equal(index.find(docs_df), expected)


def test_downweights_prompt_shared_by_all_items(spark):
    prompt = random_text(1, 41)
    items = [(n, f"{prompt} item{n} {random_text(100 + n, 5)}") for n in range(50)]
    index = index_benchmark(make_benchmark_df(spark, items))
    docs_df = documents(
        spark, [(1, surround_with_text(f"{prompt} {random_text(7, 6)}", 3))]
    )
    common_weight = 40 * math.log(51 / 50)
    rare_weight = 6 * math.log(51)
    assert not index.find(docs_df).first().contaminated
    assert index.find(docs_df, 0.01).first().similarity == pytest.approx(
        common_weight / (common_weight + 2 * rare_weight)
    )


def test_handles_empty_inputs_and_null_item_id(spark):
    empty_df = make_benchmark_df(spark, [])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    result_df = index_benchmark(empty_df).find(documents(spark, [(1, "a b")]))
    assert_rows_equal(result_df, [(1, False, 0.0, [])])
    assert index_benchmark(benchmark_df).find(documents(spark, [])).isEmpty()
    null_id_index = index_benchmark(make_benchmark_df(spark, [(None, "a b")]))
    assert null_id_index.find(documents(spark, [(1, "a b")])).first().matches == [
        (None, 1.0, 0, 2)
    ]
