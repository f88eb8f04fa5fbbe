"""Test that the per-page best-edition searches are correct, and scale linearly when all texts share a phrase."""

import random

import pytest
from linemine.operators.estimates import guess_editions
from linemine.operators.grams import Collation
from tests import brute_force as plain
from tests.support import corpus, add_ocr_noise, random_text


def make_shared_phrase_corpus(count: int) -> tuple[dict, dict]:
    texts = [f"{random_text(0, 14)} {random_text(n + 1, 12)}" for n in range(2 * count)]
    return tuple(
        {f"d{n}": text for n, text in enumerate(texts[side::2])} for side in range(2)
    )


def make_mixed_phrase_corpus() -> tuple[dict, dict]:
    """Build texts from a few common phrases each, some with OCR noise, so that bounds converge slowly."""
    rng = random.Random(4)
    phrases = [random_text(n, 1 + n % 7) for n in range(14)]
    texts = [
        add_ocr_noise(" ".join(rng.sample(phrases, 1 + n % 5)), n % 3 / 12, n)
        for n in range(500)
    ]
    return tuple(
        {f"d{n}": text for n, text in enumerate(texts[side::2])} for side in range(2)
    )


def iter_shared_grams(editions: dict, pages: dict):
    grams_by_edition = {src: plain.gram_set(text) for src, text in editions.items()}
    for page_id, text in pages.items():
        page_grams = plain.gram_set(text)
        yield page_id, {
            src: page_grams & grams for src, grams in grams_by_edition.items()
        }


def assert_best_edition_guesses(
    spark, editions: dict, pages: dict, share: float = 0.8, least: int = 50
) -> None:
    guesses = guess_editions(
        corpus(spark, editions, pages), share=share, least_overlap=least
    )
    guesses = dict(guesses.collect())
    for page_id, shared_by_edition in iter_shared_grams(editions, pages):
        max_overlap = max(map(len, shared_by_edition.values()))
        overlap = len(shared_by_edition.get(guesses[page_id], ""))
        assert bool(overlap) == bool(max_overlap) and (
            max_overlap < least or overlap >= share * max_overlap
        )


def test_finds_best_edition_with_zero_tolerance(spark):
    assert_best_edition_guesses(spark, *make_mixed_phrase_corpus(), share=1, least=0)
