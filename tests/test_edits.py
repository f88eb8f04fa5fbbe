"""Test the per-row alignment helpers against full edit-distance matrices."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from linemine.functions import weighted
from linemine.functions.weighted import realign
from tests import brute_force as plain
from tests.support import add_ocr_noise, random_text

texts = st.text("ab𐌰 \n", max_size=70)
no_deadline = settings(deadline=None)


EDITION = "once the quick brown fox\njumped over the lazy dog and vanished into the evening woods again"


@pytest.mark.parametrize("words", [120, 600])
def test_long_shifted_line_gets_optimal_global_alignment(words):
    src = random_text(2, words)
    dst = add_ocr_noise(src[150:] + src[:150], 0.1)[: len(src)].ljust(len(src), "x")
    unit_costs = {(a, b): float(a != b) for a in {*src, "-"} for b in {*dst, "-"}}
    ((alg, alg2, cost),) = realign([(src, dst)], unit_costs)
    assert plain.check_alignment(alg, alg2) == (
        src,
        dst,
    ) and cost == plain.edit_distance(dst, src)
