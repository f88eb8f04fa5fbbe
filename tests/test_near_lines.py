"""Test the edit-distance join against brute-force distances between lines and editions."""

from collections import Counter

import numpy as np
import pytest
from linemine.operators import joins, near_lines
from linemine.operators.grams import Collation
from linemine.operators.near_lines import LineSearch, closest_labels
from linemine.queries.collation import label_misread_lines
from tests import brute_force as plain
from tests.support import (
    make_df,
    add_ocr_noise,
    random_text,
    collect_records,
    wrap_lines,
)


def min_edit_distances(line: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of the text, and to a whitespace-delimited one."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    boundary_costs = np.array(
        [0 if character.isspace() else 10**6 for character in f" {text} "]
    )
    dp_rows = (
        np.minimum.accumulate(
            np.stack((0 * offsets, boundary_costs[:-1])) - offsets, axis=1
        )
        + offsets
    )
    for character in line:
        diagonal = dp_rows[:, :-1] + (code_points != ord(character))
        dp_rows = dp_rows + 1
        dp_rows[:, 1:] = np.minimum(dp_rows[:, 1:], diagonal)
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets
    return int(dp_rows[0].min()), int((dp_rows[1] + boundary_costs[1:]).min())


def four_grams(text: str) -> list[str]:
    return [text[i : i + 4] for i in range(len(text) - 3)]


def assert_closest_labels(
    rows: list[dict], editions: dict, pages: dict, config=LineSearch()
) -> None:
    texts = {
        src: text.replace("\n", " ") for src, text in sorted(editions.items()) if text
    }
    edition_grams = {src: set(four_grams(text)) for src, text in texts.items()}
    rows_by_line = {(row["id"], row["begin"]): row for row in rows}
    assert len(rows_by_line) == len(rows)
    for page_id, page in pages.items():
        for begin, line in plain.lines_by_offset(page or "").items():
            if len(line := line.strip()) < config.min_length:
                continue
            max_edits, line_grams = -(-len(line) // config.per_edit), four_grams(line)
            # One edit changes at most four 4-grams, so this count filter prunes most editions.
            candidates = [
                s
                for s in texts
                if sum(g not in edition_grams[s] for g in line_grams) <= 4 * max_edits
            ]
            costs = {src: min_edit_distances(line, texts[src]) for src in candidates}
            min_cost = min((cost for cost, _ in costs.values()), default=max_edits + 1)
            if min_cost > max_edits:
                continue
            row, best_srcs = rows_by_line.pop((page_id, begin)), [
                s for s in costs if costs[s][0] == min_cost
            ]
            assert (row["edits"], row["editions"], row["src"]) == (
                min_cost,
                len(best_srcs),
                best_srcs[0],
            )
            text, label, src_begin = texts[best_srcs[0]], row["label"], row["src_begin"]
            assert (
                text[src_begin : src_begin + len(label)] == label
                and plain.edit_distance(line, label) == min_cost
            )
            adjacent_chars = (
                f" {text} "[src_begin] + f" {text} "[src_begin + len(label) + 1]
            )
            assert adjacent_chars.isspace() == (costs[best_srcs[0]][1] == min_cost)
    assert not rows_by_line


def collect_closest_labels(
    spark, editions: dict, pages: dict, config=LineSearch()
) -> list[dict]:
    dfs = (
        make_df(spark, texts.items(), "id string, text string")
        for texts in (pages, editions)
    )
    return collect_records(closest_labels(*dfs, config))


def make_page_text(text: str, words_per_line: int = 7) -> str:
    return "".join(f"{line}\n" for line in wrap_lines(text, words_per_line))


def make_quoting_corpus(count: int) -> tuple[str, dict, dict]:
    """Return a passage, editions that embed it in random text, and pages of it with different OCR noise."""
    passage = random_text(1, 70)
    editions = {
        f"e{n:04}": f"{random_text(n + 9, 9)} {passage} {random_text(-n - 9000, 9)}"
        for n in range(count)
    }
    return (
        passage,
        editions,
        {
            f"p{n:04}": add_ocr_noise(make_page_text(passage), 0.05, n)
            for n in range(count)
        },
    )


def test_collection_labels_match_brute_force(spark, collection):
    rows = collect_records(label_misread_lines(spark, collection))
    assert list(rows[0]) == [
        "id",
        "begin",
        "edits",
        "editions",
        "src",
        "src_begin",
        "label",
    ]
    assert_closest_labels(rows, *plain.texts(collection))


@pytest.mark.parametrize("search", [LineSearch(), LineSearch(6, 5)], ids=str)
def test_edge_case_texts_with_small_tiles_and_salted_joins(spark, monkeypatch, search):
    monkeypatch.setattr(near_lines, "_TILE_SIDE", 9)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    passage = random_text(3, 150, "abcdé𐐀-")
    repeated_phrase = "la di da di dum "
    editions = {f"near{n}": add_ocr_noise(passage, 0.01, n) for n in range(12)}
    editions |= dict(
        a=make_page_text(passage, 5),
        b=passage,
        none=None,
        empty="",
        tiny="ab",
        same="x" * 900,
    )
    editions |= dict(
        song=f"o{repeated_phrase.strip()}o " * 40 + repeated_phrase * 2,
        lines=make_page_text(passage, 3)[:40],
    )
    pages = {
        f"p{n}": add_ocr_noise(make_page_text(passage, 4 + n), 0.03, n)
        for n in range(9)
    }
    pages |= dict(
        long=add_ocr_noise(passage, 0.02),
        none=None,
        empty="",
        blank=" " * 40,
        same="x" * 30,
    )
    pages |= dict(
        song=f"{repeated_phrase}{repeated_phrase[:-3]}\n  {repeated_phrase}la di \r\n{repeated_phrase}\n"
        * 2
    )
    rows = collect_closest_labels(spark, editions, pages, search)
    assert len(rows) > 100 and {"long", "same", "song"} <= {row["id"] for row in rows}
    assert_closest_labels(rows, editions, pages, search)


def test_empty_pages_or_editions_return_no_rows(spark):
    assert collect_closest_labels(spark, {}, dict(page=random_text(1, 9))) == []
    assert collect_closest_labels(spark, dict(edition=random_text(1, 9)), {}) == []


def test_join_row_count_grows_linearly_with_duplicates(spark, monkeypatch):
    row_counts = []
    original_segment_tiles = near_lines.segment_tiles

    def segment_tiles_spy(*args):
        row_counts.append((tiles_df := original_segment_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(near_lines, "segment_tiles", segment_tiles_spy)
    for count in (100, 1000):
        rows = collect_closest_labels(spark, *make_quoting_corpus(count)[1:])
        assert Counter(row["editions"] for row in rows)[count] > 0.7 * 10 * count
    assert row_counts[1] < 15 * row_counts[0]
