"""Test queries on small synthetic datasets against hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from linemine.queries import collation, ingest, reports, scoring
from linemine.queries.collection import TABLE_SCHEMAS
from tests.support import assert_rows_equal, make_df, make_scored_line


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            make_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC)


def files(modified_day_by_path: dict[str, int]) -> list[tuple]:
    return [
        (path, make_timestamp(day), b"") for path, day in modified_day_by_path.items()
    ]


def lines(*row_overrides: dict) -> list[dict]:
    return [make_scored_line(**overrides) for overrides in row_overrides]


def test_page_catalog(run):
    result_df = run(
        ingest.page_catalog,
        page_images=files({"a/b.jpg.PNG": 1, "p.tiff": 1, "n.txt": 1}),
    )
    pages = [("a/b.jpg.PNG", "a", "a/b.jpg.xml"), ("p.tiff", "p.tiff", "p.xml")]
    generations = ("print", "gen1-print", "gen2-print")
    assert_rows_equal(
        result_df,
        [
            (img, gen, book, f"{gen}/{xml}")
            for img, book, xml in pages
            for gen in generations
        ],
    )


def test_stale_ocr_outputs(run):
    alto_files = files(
        {"g/old.xml": 2, "g/same.xml": 2, "g/gone.xml": 2, "g/_x.xml": 2, "top.xml": 2}
    )
    page_images = files({"old.png": 1, "old.JPG": 3, "same.png": 2, "gone.gif": 1})
    assert_rows_equal(
        run(ingest.stale_ocr_outputs, alto_files=alto_files, page_images=page_images),
        [
            ("g/old.xml", "outdated", make_timestamp(2), make_timestamp(3)),
            ("g/gone.xml", "orphan", make_timestamp(2), None),
        ],
    )


WORDS = [(0, 2, (1, 2, 3, 4, 4)), (5, 0, (5, 6, 7, 8, 8)), (6, 9, (9, 9, 9, 9, 9))]
DOCUMENTS = [
    (
        "d",
        "𐐀b c\nde",
        [(0, 5, "l1"), (6, 4, None)],
        [("i", 0, 9, 9, []), ("i", 1, 9, 9, WORDS)],
    ),
    ("textless", None, [(0, 1, "l1")], None),
]


def test_ocr_line_spans(run):
    assert_rows_equal(
        run(ingest.ocr_line_spans, ocr_docs=DOCUMENTS),
        [
            ("d", 1, 0, 5, "l1", "𐐀b c\n"),
            ("d", 2, 6, 4, None, "e"),
            ("textless", 1, 0, 1, "l1", None),
        ],
    )


def test_ocr_word_regions(run):
    expected = [
        ("d", 2, 1, "i", 0, 2, 1, 2, 3, 4, 4, "𐐀b", 1, "l1"),
        ("d", 2, 2, "i", 5, 0, 5, 6, 7, 8, 8, "", None, None),
        ("d", 2, 3, "i", 6, 9, 9, 9, 9, 9, 9, "e", 2, None),
    ]
    assert_rows_equal(run(ingest.ocr_word_regions, ocr_docs=DOCUMENTS), expected)


def test_validate_alignments(run):
    witness_by_error = {
        None: ("e", 3, "ab ", "ab\n"),
        "null_field": ("e", None, "ab", "ab\n"),
        "unequal_length": ("e", 2, "ab", "ab\n"),
        "double_gap": ("e", 4, "a-b ", "a-b\n"),
        "wrong_matches": ("e", 3, "aB ", "ab\n"),
        "unknown_edition": ("empty", 3, "ab ", "ab\n"),
        "not_in_edition": ("e", 2, "az ", "ab\n"),
        "partial_line": ("e", 2, "b ", "b\n"),
    }
    docs = [dict(id="d", lines=[(7, "ab\n", list(witness_by_error.values()))])]
    editions = [("e", "ab\nc"), ("empty", None)]
    result_df = run(collation.validate_alignments, alignments=docs, editions=editions)
    indexed_cases = enumerate(witness_by_error.items(), 1)
    assert_rows_equal(
        result_df,
        [("d", 7, n, wit[0], error) for n, (error, wit) in indexed_cases if error],
    )


def test_witness_order_audit(run):
    misordered_wits = [
        ("a", None, "x", "x"),
        ("b", 4, "p-‐q\n", "p"),
        ("c", 4, "y", "y"),
    ]
    tied_wits = [("a", 2, "x", "x"), ("b", 2, "y", "y")]
    docs = [
        dict(
            id="d",
            lines=[
                (0, "1\n", misordered_wits),
                (2, "2\n", tied_wits),
                (4, "3\n", None),
            ],
        )
    ]
    result_df = run(collation.witness_order_audit, alignments=docs)
    assert_rows_equal(result_df, [("d", 0, "a", "b", 2, 4, "p-q ")])


def test_unaligned_line_runs(run):
    wits_per_line = [
        None,
        [("a", 1, "x", "x")],
        [],
        None,
        [("b", 1, "x", "x"), ("c", 9, "x", "x")],
    ]
    docs = [
        dict(
            id="d",
            lines=[(2 * n, f"{n}\n", wits) for n, wits in enumerate(wits_per_line)],
        )
    ]
    assert_rows_equal(
        run(collation.unaligned_line_runs, alignments=docs),
        [("d", 0, 1, "0\n", None, "a"), ("d", 4, 2, "2\n3\n", "a", "b")],
    )


def test_collation_parameter_sweep(run):
    # The pages share 14 and 9 letters with the edition. For n = 5, 7 and 10, that gives
    # 10, 8 and 5 shared n-grams for the long page, and 5, 3 and 0 for the short page.
    pages = [
        dict(id="long", text="ABC defg, hijklmn"),
        dict(id="short", text="abcdefghi"),
    ]
    editions = [("e", "abcdefghijklmn")]
    result_df = run(
        collation.collation_parameter_sweep, ocr_docs=pages, editions=editions
    )
    pair_counts = {
        5: {3: 2, 5: 2, 10: 1},
        7: {3: 2, 5: 1, 10: 0},
        10: {3: 1, 5: 1, 10: 0},
    }
    assert_rows_equal(
        result_df,
        [
            (n, m, k, k, min(k, 1))
            for n in pair_counts
            for m, k in pair_counts[n].items()
        ],
    )


def test_balanced_pooled_lines(run):
    base_rows = [
        dict(img="b/p", lineID=f"l{n}", id="old", matchRate=n / 100)
        for n in range(61, 90)
    ]
    higher_rate_row = dict(img="b/p", lineID="l61", id="new", matchRate=0.95)
    result_df = run(
        scoring.balanced_pooled_lines,
        scored_lines=lines(*base_rows, higher_rate_row, dict(img="p")),
    )
    expected = [
        ("b", 1, "l61", "new"),
        *(("b", 91 - n, f"l{n}", "old") for n in range(66, 90)),
    ]
    expected.append(("p", 1, "l1", make_scored_line()["id"]))
    assert_rows_equal(result_df.select("book", "place", "lineID", "id"), expected)


def test_filter_rejection_report(run):
    rows = lines(
        {},
        {},
        dict(matchRate=0.5),
        dict(leadGap=1, maxGap=None),
        dict(id="g", length=1),
    )
    assert_rows_equal(
        run(reports.filter_rejection_report, scored_lines=rows),
        [("print", 4, 2, 1, 1, 0, 1, 0, 1), ("g", 1, 0, 0, 0, 0, 0, 1, 1)],
    )


def test_filter_threshold_sweep(run):
    rows = lines(
        *[dict(matchRate=0.7)] * 2, dict(matchRate=0.75, maxGap=4, img="q", lineID=None)
    )
    counts = {(rate, gap): (2, 1, 1) for rate in (50, 60) for gap in (2, 4)}
    counts |= {(50, 6): (3, 2, 1), (60, 6): (3, 2, 1), (70, 6): (1, 1, 0)}
    grid = [(rate, gap) for rate in range(50, 100, 10) for gap in (2, 4, 6)]
    result_df = run(reports.filter_threshold_sweep, scored_lines=rows)
    assert_rows_equal(
        result_df,
        [(*thresholds, *counts.get(thresholds, (0, 0, 0))) for thresholds in grid],
    )


def test_book_yield_by_generation(run):
    rows = lines(
        dict(id="print/b/1", nlines=3),
        dict(id="print/b/1", nlines=4, maxGap=9),
        dict(id="print/b/2", nlines=None, maxGap=9),
        *(dict(id="gen1-print/b/1", nlines=4, begin=begin) for begin in (0, 5, 9, 9)),
        dict(id="gen2-print/c/1", nlines=None),
        dict(id="other/b/1"),
    )
    expected = [
        ("b", "print", 2, 4, 2, 1, 0.25, None),
        ("b", "gen1-print", 1, 4, 3, 3, 0.75, 2),
        ("c", "gen2-print", 1, 0, 1, 1, None, None),
    ]
    assert_rows_equal(
        run(reports.book_yield_by_generation, scored_lines=rows), expected
    )


def test_generation_line_changes(run):
    rates = dict(
        never=[0.4], lost=[0.4, 0.9], held=[0.6, 0.3, 0.7], won=[0.5, 0.8, 0.9]
    )
    doc_ids = ("print/p", "gen1-print/p", "gen2-print/p")
    rows = [
        dict(id=doc_id, lineID=line_id, matchRate=rate)
        for line_id in rates
        for doc_id, rate in zip(doc_ids, rates[line_id])
    ]
    expected = [
        ("never", 0.4, None, None, None, None, "never"),
        ("lost", 0.4, 0.9, None, 1, 1, "lost"),
        ("held", 0.6, 0.3, 0.7, 0, 2, "held"),
        ("won", 0.5, 0.8, 0.9, 1, 2, "won"),
    ]
    result_df = run(reports.generation_line_changes, scored_lines=lines(*rows))
    assert_rows_equal(result_df.drop("img"), expected)


def test_edition_coverage(run):
    labels = [" one two", "one two ", "two th-", "One", "-"]
    rows = lines(
        *(dict(src="e", srcText=text) for text in labels), dict(src="e", maxGap=9)
    )
    editions = [("e", "one\ntwo three one two"), ("f", None)]
    result_df = run(reports.edition_coverage, scored_lines=rows, editions=editions)
    assert_rows_equal(result_df, [("e", 21, 3, 2, 10), ("f", 0, 0, 0, 0)])


def test_book_main_editions(run):
    edition_generations = [
        ("z", "old"),
        ("z", "old"),
        ("z", "new"),
        ("c", "old"),
        ("b", "old"),
        ("a", "new"),
    ]
    rows = lines(
        *(dict(src=src, id=f"{gen}/b/p") for src, gen in edition_generations),
        dict(src=None),
    )
    assert_rows_equal(
        run(reports.book_main_editions, scored_lines=rows),
        [("b", 1, "z", 2, 0.4), ("b", 2, "a", 1, 0.2), ("b", 3, "b", 1, 0.2)],
    )


def test_character_confusions(run):
    rows = lines(
        dict(srcAlg="ee- ", dstAlg="ecx\n"),
        dict(srcAlg="ee", dstAlg="cE"),
        dict(srcAlg="e", dstAlg="zz"),
    )
    assert_rows_equal(
        run(reports.character_confusions, scored_lines=rows),
        [
            ("print", "e", "c", 2, 0.5),
            ("print", "e", "E", 1, 0.25),
            ("print", "-", "x", 1, 1.0),
        ],
    )
