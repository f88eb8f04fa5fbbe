"""Search the full text of specified editions for many lines at once.

Search strings (needles) are batched, and each batch is joined to its edition's text once. Heavily
used editions are spread across many tasks, without copying or scanning the text once per line.
"""

from collections.abc import Callable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions.edits import Aligner, code_points
from linemine.functions.rowwise import make_row_udf
from linemine.operators.groups import with_group_counts
from linemine.session import repartition_fixed

_EXACT_BATCH_SIZE = 10_000
_FUZZY_BATCH_SIZE = 500


def search_editions(
    needles: DataFrame,
    editions: DataFrame,
    search_fn: Callable[[str, list[str]], list[tuple]],
    result_fields: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``search_fn`` and return ``result_fields`` for each distinct ``src`` and ``needle``.

    Unknown editions and editions with null text produce no rows.
    """
    needles = needles.select("src", "needle").dropna().distinct()
    batches = (
        with_group_counts(needles, "src", total="true")
        .groupBy(
            "src",
            F.expr(f"pmod(xxhash64(needle), ceil(total / {batch_size})) AS batch"),
        )
        .agg(F.collect_list("needle").alias("needles"))
    )
    texts = (
        needles.groupBy("src")
        .count()
        .join(editions.selectExpr("id AS src", "text").dropna().hint("merge"), "src")
        .selectExpr(
            "src",
            "text",
            f"explode(sequence(0, ceil(count / {batch_size}) - 1)) AS batch",
        )
    )
    results_col = make_row_udf(search_fn, f"array<struct<{result_fields}>>")(
        "text", "needles"
    )
    return (
        repartition_fixed(texts, "src", "batch")
        .join(batches.hint("merge"), ["src", "batch"])
        .select("src", "needles", results_col.alias("found"))
        .selectExpr("src", "inline(arrays_zip(needles, found)) AS (needle, found)")
        .select("src", "needle", "found.*")
    )


def _find_exact_matches(text: str, needles: list[str]) -> list[tuple[int | None]]:
    automaton = ahocorasick.Automaton()
    for needle in needles:
        automaton.add_word(needle, needle)
    first_offsets = {"": 0}
    if len(automaton):
        automaton.make_automaton()
        for end_index, needle in automaton.iter(text):
            first_offsets.setdefault(needle, end_index + 1 - len(needle))
    return [(first_offsets.get(needle),) for needle in needles]


def find_first_occurrences(needles: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the first offset (``at``) of each ``needle`` in edition ``src``, or null if absent."""
    return search_editions(
        needles, editions, _find_exact_matches, "at:int", _EXACT_BATCH_SIZE
    )


def _encode_trigrams(text: str) -> np.ndarray:
    codes = code_points(text).astype(np.int64)
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


class _TrigramFilter:
    """Trigram index that finds candidate windows for fuzzy matching, with no false negatives."""

    def __init__(self, text: str):
        self.size = len(text)
        trigrams = _encode_trigrams(text)
        self.offsets = np.argsort(trigrams)
        self.trigrams = trigrams[self.offsets]

    def windows(self, needle: str, max_edits: int) -> list[tuple[int, int]]:
        """Return the text ranges that may contain ``needle`` within ``max_edits`` edits.

        An edit alters at most one of the needle's disjoint trigrams and shifts the rest by at most
        one position.
        """
        needle_grams = _encode_trigrams(needle)[::3]
        min_matches = len(needle_grams) - max_edits
        lower, upper = (
            np.searchsorted(self.trigrams, needle_grams, side)
            for side in ("left", "right")
        )
        if min_matches < 1 or (upper - lower).sum() > self.size:
            return [(0, self.size)]
        hits = [
            self.offsets[lower[i] : upper[i]] - 3 * i for i in range(len(needle_grams))
        ]
        starts = np.sort(np.concatenate(hits))
        match_counts = np.searchsorted(starts, starts + max_edits, "right") - np.arange(
            len(starts)
        )
        starts = starts[match_counts >= min_matches]
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > len(needle)) + 1)
        return [
            (max(run[0] - max_edits, 0), run[-1] + len(needle) + max_edits)
            for run in runs
            if len(run)
        ]


def find_closest_substrings(
    needles: DataFrame, editions: DataFrame, characters_per_edit: int
) -> DataFrame:
    """Return the substring (``piece``) of edition ``src`` with the fewest ``edits`` per ``needle``.

    Needles that require more than one edit per ``characters_per_edit`` characters are dropped.
    """

    def find_closest(text: str, batch: list[str]) -> list[tuple[int, str] | None]:
        index = _TrigramFilter(text)
        results = []
        for needle in batch:
            max_edits = len(needle) // characters_per_edit
            matches = []
            for begin, end in index.windows(needle, max_edits):
                window = text[begin:end]
                zero_costs = np.zeros(len(window) + 1, np.int8)
                alignment = Aligner(window, any_space=False).align(
                    needle, zero_costs, zero_costs
                )
                matches.append(
                    (alignment.edits, window[alignment.begin : alignment.end])
                )
            results.append(
                min((match for match in matches if match[0] <= max_edits), default=None)
            )
        return results

    result_fields = "edits:int,piece:string"
    return search_editions(
        needles, editions, find_closest, result_fields, _FUZZY_BATCH_SIZE
    ).dropna()
