"""Test that windowed text processing preserves results and limits memory use on long texts."""

import tracemalloc
from dataclasses import astuple
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemine.llm.language import _Grams
from linemine.llm.quality import Lines
from linemine.llm.texts import iter_character_windows
from tests.llm.support import paragraph

text_batches = st.lists(st.text("aAbÉ́語𐐀1. \n", max_size=30), min_size=1, max_size=5)
parametrize_extractors = pytest.mark.parametrize(
    "describe", [_Grams.of, Lines.of], ids=["grams", "lines"]
)


def patch_window_bytes(size: int):
    return patch("linemine.llm.texts.WINDOW_BYTES", size)


@settings(deadline=None)
@given(text_batches, st.integers(1, 12))
def test_windows_cover_every_character_once(texts, window_bytes):
    reconstructed = [""] * len(texts)
    with patch_window_bytes(window_bytes):
        for codes, bounds in iter_character_windows(pa.array(texts), ord):
            parts = np.split(codes, bounds[1:-1].clip(0))
            reconstructed = [
                text + "".join(map(chr, part))
                for text, part in zip(reconstructed, parts)
            ]
    assert reconstructed == texts


@parametrize_extractors
@settings(deadline=None, max_examples=300)
@given(text_batches, st.integers(1, 12))
def test_features_are_independent_of_window_size(describe, texts, window_bytes):
    expected = describe(pa.array(texts))
    with patch_window_bytes(window_bytes):
        windowed = describe(pa.array(texts))
    assert all(map(np.array_equal, astuple(windowed), astuple(expected)))


@settings(deadline=None)
@given(text_batches)
def test_line_scores_and_gradients_match_dense_design_matrix(texts):
    lines = Lines.of(pa.array(texts))
    rng = np.random.default_rng(0)
    centre = rng.random(lines.features.shape[1])
    weights = rng.standard_normal(1 + 3 * len(centre))
    centred = (lines.features - centre) * (lines.lengths > 0)[:, None]
    padded = (
        np.pad(doc, ((1, 1), (0, 0))) for doc in np.split(centred, lines.offsets[1:-1])
    )
    inputs = np.vstack([np.hstack((doc[1:-1], doc[:-2], doc[2:])) for doc in padded])
    inputs = np.column_stack((np.ones(len(centred)), inputs))
    score_grads = rng.standard_normal(len(centred))
    assert lines.weighted(centre, weights) == pytest.approx(inputs @ weights)
    expected = np.add.reduceat(inputs * score_grads[:, None], lines.offsets[:-1])
    assert lines.by_weight(centre, score_grads) == pytest.approx(expected)


@parametrize_extractors
@pytest.mark.parametrize(
    "unit", [paragraph(1) + "\n", "unbroken"], ids=["prose", "one word"]
)
def test_peak_memory_is_small_multiple_of_text_size(describe, unit):
    size = 12 << 20
    texts = pa.array([unit * (size // len(unit))])
    tracemalloc.start()
    try:
        describe(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 15 * size
