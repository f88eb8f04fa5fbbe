"""Test that the edit-distance join handles spurious candidates and common phrases cheaply, with full recall."""

import random

import numpy as np

from linemine import storage
from linemine.operators import near_lines
from tests.support import make_df, random_text


def labels(spark, lines: list[str], edition_texts: list[str]) -> dict:
    docs_df, editions_df = (
        make_df(
            spark,
            [(f"{n:04}", text) for n, text in enumerate(texts)],
            "id string, text string",
        )
        for texts in (lines, edition_texts)
    )
    rows = near_lines.closest_labels(docs_df, editions_df).collect()
    return {int(row.id): (int(row.src), row.edits, row.editions) for row in rows}


def min_edits_to_either_end(line: list[int], text: list[int]) -> int:
    row = list(range(len(text) + 1))
    last_column = [len(text)]
    for line_char in line:
        prev_row, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (line_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        last_column.append(row[-1])
    return min(row + last_column)


def test_common_phrase_lines_do_not_fan_out_per_edition(spark, monkeypatch):
    words = random_text(1, 16).split()
    phrases = (
        " ".join(words[start : start + size])
        for start in range(12)
        for size in range(5, 10)
    )
    lines = sorted({phrase for phrase in phrases if len(phrase) >= 20})
    quotes = [" ".join(words[n % 6 : 16 - n // 6 % 6]) for n in range(400)]
    editions = [
        f"{random_text(n + 2, 2)} {quote} {random_text(n + 999, 2)}"
        for n, quote in enumerate(quotes)
    ]
    row_counts = []
    original_materialize = storage.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        row_counts.extend(
            [materialized_df.count()] * ("kind" in materialized_df.columns)
        )
        return materialized_df

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    edition_ids_per_line = [
        [n for n, edition in enumerate(editions) if line in edition] for line in lines
    ]
    expected = {n: (ids[0], 0, len(ids)) for n, ids in enumerate(edition_ids_per_line)}
    assert labels(spark, lines, editions) == expected
    assert 0 < max(row_counts) < 10 * len(lines)
