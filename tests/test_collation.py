"""Test collation on synthetic texts with known shared passages."""

import random

import pyarrow as pa
import pytest
from linemine.operators import estimates
from linemine.operators.grams import Collation, find_candidate_pairs, shingles
from linemine.operators.refit import refit_alignments
from linemine.operators.search import find_closest_substrings, find_first_occurrences
from tests import brute_force as plain
from tests.support import (
    assert_rows_equal,
    corpus,
    make_df,
    add_ocr_noise,
    random_text,
    collect_records,
    wrap_lines,
)


def make_page_text(text: str) -> str:
    return "".join(f"{line}\n" for line in wrap_lines(text))


def test_ngrams_span_chunk_boundaries_and_long_punctuation_runs(spark):
    texts = dict(
        long=random_text(1, 900),
        sparse="aB" + "." * 999 + "𐐀d\n" + "-" * 200 + "e²gh",
        short="abcdef",
    )
    expected = [
        (1, doc_id, offset, gram)
        for doc_id in texts
        for gram, offset, _ in plain.grams(texts[doc_id])
    ]
    assert_rows_equal(shingles(corpus(spark, texts, dict(nothing=None))), expected)


def test_candidate_pairs_require_enough_distinct_rare_ngrams(spark):
    editions = dict(
        a="abcdefghijk", stock="0123456789xyz", again="0123456789xyz", loop="mn" * 4000
    )
    pages = dict(
        five="ABC def, ghijk", four="abcdefghij", s="0123456789xyz", t="0123456789xyz"
    )
    corpus_df = corpus(spark, editions, pages | dict(loop="mn" * 4000))
    assert_rows_equal(
        find_candidate_pairs(corpus_df, Collation(max_docs=3)), [("a", "five", 5)]
    )


def _with_notes(lines: list[str]) -> list[str]:
    return [
        f"{line} {random_text(n, 9)}" if n % 5 == 0 else line
        for n, line in enumerate(lines)
    ]


REARRANGEMENTS = {
    "skipped lines and notes": lambda lines: _with_notes(
        [x for n, x in enumerate(lines) if n % 7]
    ),
    "notes in one half": lambda lines: _with_notes(lines[:250]) + lines[250:],
    "swapped lines": lambda lines: [
        lines[n ^ 1 if n % 20 < 2 else n] for n in range(len(lines))
    ],
    "there and back": lambda lines: lines[:200] + lines[200:20:-1] + lines[20:200],
    "backwards first": lambda lines: lines[400::-1] + lines[:90],
}


def test_learned_costs_recover_lines_with_systematic_ocr_errors(spark):
    edition = random_text(3, 4200)
    confusion_map = dict(zip("abcdefghiklmno", "0123456789QJXV"))
    rng = random.Random(0)
    # Simulate systematic OCR errors: each mapped letter is usually replaced by the same wrong character.
    book = "".join(
        confusion_map[c] if c in confusion_map and rng.random() < 0.85 else c
        for c in make_page_text(edition)
    )
    corpus_df = corpus(
        spark,
        dict(edition=edition),
        dict(book=book, foreign=make_page_text(random_text(4, 700))),
    )
    alignments = collect_records(refit_alignments(corpus_df, Collation(gram_length=4)))
    ground_truth = dict(zip(plain.lines_by_offset(book), wrap_lines(edition)))
    recovered = [row for row in alignments if row["recovered"]]
    assert len(recovered) > 40 and all(
        row["id"] == "book" and row["settled"] for row in alignments
    )
    within_tolerance = [
        plain.edit_distance(row["srcText"].strip(), ground_truth[row["begin"]]) <= 2
        for row in recovered
    ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_finds_first_occurrences_in_one_edition_across_batches(spark):
    edition = random_text(5, 3000)
    needles = {edition[offset : offset + 9] for offset in range(0, 12_000)} | {
        "",
        "not in there",
    }
    needles_df = make_df(
        spark,
        [("e", needle) for needle in needles] + [("gone", "a")],
        "src string, needle string",
    )
    result_df = find_first_occurrences(
        needles_df, make_df(spark, [("e", edition)], "id string, text string")
    )
    assert_rows_equal(
        result_df,
        [
            ("e", needle, edition.find(needle) if needle in edition else None)
            for needle in needles
        ],
    )


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_fuzzy_search_filter_has_no_false_negatives(spark, letters):
    edition = random_text(6, 500, letters)
    needles = {
        add_ocr_noise(edition[offset : offset + 4 + offset % 50], 0.18, offset)
        for offset in range(0, len(edition), 5)
    }
    needles_df = make_df(
        spark, (("e", needle) for needle in needles), "src string, needle string"
    )
    result_df = find_closest_substrings(
        needles_df, make_df(spark, [("e", edition)], "id string, text string"), 5
    )
    distances = (
        (needle, plain.edit_distance(needle, edition, anywhere=True))
        for needle in needles
    )
    assert_rows_equal(
        result_df.select("needle", "edits"),
        [(needle, edits) for needle, edits in distances if 5 * edits <= len(needle)],
    )


def test_join_size_estimate_accounts_for_skewed_ngrams(spark):
    editions = {f"work{n}": random_text(n, 9000) for n in range(12)} | dict(
        loop="qx" * 5000
    )
    (estimate,) = estimates.estimate_seed_join_size(
        corpus(spark, editions, dict(loop="qx" * 500)), [7]
    ).collect()
    assert estimate.seeds == 2 * 4997 * 497
    distinct_count = len(set().union(*map(plain.gram_set, editions.values())))
    assert estimate.grams != distinct_count and estimate.grams == pytest.approx(
        distinct_count, rel=0.03
    )


def test_pruned_counts_retain_frequent_ngram(spark):
    pages = {
        str(n): random_text(n, 3)
        + " 1234567" * (n % 30 == 0)
        + " 7654321" * (n % 60 == 1)
        for n in range(6000)
    }
    assert_rows_equal(
        estimates.estimate_frequent_grams(corpus(spark, {}, pages)), [("1234567", 200)]
    )


def test_guess_prefers_heavily_duplicated_work_over_rare_quotation(spark):
    common = random_text(1, 70)
    rare = random_text(2, 30)
    editions = {f"copy{n}": common for n in range(150)} | dict(rare=rare)
    guesses = dict(
        estimates.guess_editions(
            corpus(spark, editions, dict(p=common + rare, q="x"))
        ).collect()
    )
    assert guesses["p"].startswith("copy") and guesses["q"] is None


def test_guess_prefers_short_work_over_partially_overlapping_anthologies(spark):
    works = {f"work{n}": random_text(n, 120) for n in range(20)}
    halves = [
        " ".join(wrap_lines(text, 60)[half] for text in works.values())
        for half in (0, 1)
    ]
    anthologies = {
        f"anthology{n}": f"{halves[n % 2]} {random_text(100 + n, 9)}" for n in range(40)
    }
    guesses_df = estimates.guess_editions(corpus(spark, works | anthologies, works))
    assert_rows_equal(guesses_df, [(work_id, work_id) for work_id in works])


def test_settled_is_false_when_costs_have_not_converged(spark):
    corpus_df = corpus(
        spark,
        dict(edition=random_text(1, 70)),
        dict(page=make_page_text(random_text(1, 70))),
    )
    assert_rows_equal(
        refit_alignments(corpus_df, max_steps=1).select("settled"), [(False,)] * 10
    )
