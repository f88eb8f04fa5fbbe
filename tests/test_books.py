"""Test book text assembly and scribal variant detection."""

import re

from linemine.cli import main
from linemine.functions.paths import GENERATIONS
from linemine.operators.groups import with_running_totals
from linemine.operators.variants import scribal_variants
from linemine.plans.books import read_book_lines
from linemine.queries.export import assemble_book_texts
from linemine.queries.statements import load_statement
from linemine.sinks.tables import write_jsonl
from tests import brute_force as plain
from tests.support import (
    make_alto_page,
    assert_rows_equal,
    run_sql,
    scored_lines,
    snapshot_mtimes,
    write_tree,
)


def test_book_texts_match_reference_implementation(spark, collection):
    best_label_rows = run_sql(
        collection, load_statement("best_label_per_line")
    ).to_pylist()
    labels = {
        (row["img"], row["lineID"]): row["srcText"].strip() for row in best_label_rows
    }
    docs = plain.documents(collection, "alto_files")
    latest_doc_ids = {}
    for generation in GENERATIONS:
        generation_doc_ids = (
            doc_id for doc_id in docs if doc_id.startswith(f"{generation}/")
        )
        latest_doc_ids |= {
            doc_id.split("/", 1)[1]: doc_id for doc_id in generation_doc_ids
        }

    def page_sort_key(page_path: str) -> tuple:
        return (
            int(["0", *re.findall("[0-9]+", page_path.split("/")[-1])][-1]),
            page_path,
        )

    expected = []
    for book, page_paths in plain.group_rows(
        latest_doc_ids, lambda page_path: page_path.rpartition("/")[0]
    ).items():
        line_count = start = 0
        for doc_id in map(latest_doc_ids.get, sorted(page_paths, key=page_sort_key)):
            doc = docs[doc_id]
            for begin, length, line_id in doc["lineIDs"]:
                label = labels.get((doc["pages"][0][0], line_id))
                text = (label or doc["text"][begin : begin + length].strip()).replace(
                    "\n", " "
                )
                expected.append(
                    (book, line_count + 1, start, doc_id, begin, bool(label), text)
                )
                line_count = line_count + 1
                start = start + len(text) + 1
    assert_rows_equal(assemble_book_texts(spark, collection), expected)


def test_output_files_contain_latest_valid_pages_in_order(spark, tmp_path, remote):
    files = {
        "print/b/p10.xml": make_alto_page(["old ten"]),
        "gen2-print/b/p10.xml": make_alto_page(["teh tenth", "", "misread"], "ten.png"),
        "print/b/v2p09.xml": make_alto_page(["nine é"]),
        "gen1-print/b/v2p09.xml": b"<cut off",
        f"print/b/p{10**30}.xml": make_alto_page(["last"]),
        "print/b/cover.xml": make_alto_page(["cover"]),
        "print/b/text.txt/p.xml": make_alto_page(["odd folder"]),
        "print/loose.xml": make_alto_page(["no folder"]),
        "print/blank/p.xml": make_alto_page([]),
        "drafts/b/p1.xml": make_alto_page(["no generation"]),
    }
    write_tree(tmp_path / "ocr", files)
    labels = dict(srcText=" the\ntenth "), dict(lineID="l3", srcText=" ")
    lines_df = scored_lines(spark, *(label | dict(img="ten.png") for label in labels))
    write_jsonl(lines_df, f"{tmp_path}/l")
    main(["books", f"{remote}/ocr", f"{tmp_path}/l", f"{tmp_path}/out"])
    texts_dir = tmp_path / "out/texts"
    texts = {
        name: (texts_dir / name).read_text("utf-8")
        for name in snapshot_mtimes(texts_dir)
    }
    for line in read_book_lines(spark, f"{tmp_path}/out").collect():
        assert texts[line.file][line.start :].split("\n")[0] == line.text
        assert texts[line.file].count("\n", 0, line.start) + 1 == line.line_no
    assert texts.pop("b/text.txt") == "cover\nnine é\nthe tenth\n\nmisread\nlast\n"
    assert (texts.pop("text.txt"), texts.pop("blank/text.txt")) == ("no folder\n", "")
    assert list(texts.values()) == ["odd folder\n"]
    quarantine_df = spark.read.json(f"{tmp_path}/out.quarantine").select(
        "path", "reason"
    )
    assert_rows_equal(quarantine_df, [("gen1-print/b/v2p09.xml", "malformed")])


def test_running_totals_match_window_functions_for_skewed_groups(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id % 7 + 1) AS book")
    result_df = with_running_totals(df, "book", ["id"], earlier="1", total="id")
    over_clause = "OVER (PARTITION BY book ORDER BY id)"
    assert_rows_equal(
        result_df,
        df.selectExpr(
            "*", f"count(*) {over_clause} - 1", f"sum(id) {over_clause} - id"
        ),
    )


def test_variants_require_agreement_across_all_generations(spark):
    def make_line(generation: str, img: str, ocr_text: str, **overrides) -> dict:
        alignment = dict(srcAlg="the colour of --- well‐met ", dstAlg=ocr_text)
        return dict(id=f"{generation}/p.xml", img=img, **alignment, **overrides)

    variant_text = "the colo-r of old well-met\n"
    misread_text = "tho colo-r of old well-met\n"
    lines_df = scored_lines(
        spark,
        *[make_line("g1", "a/p.png", variant_text)] * 2,
        make_line("g2", "a/p.png", misread_text, maxGap=None),
        make_line("g3", "a/p.png", "unequally long"),
        *(
            make_line(generation, "b/p.png", "the colo-r of --- well‐met\n", leadGap=1)
            for generation in "gh"
        ),
        make_line("g1", "alone/p.png", variant_text),
        *(make_line(generation, "outvoted/p.png", variant_text) for generation in "gh"),
        make_line("i", "outvoted/p.png", "the colour of --- well‐met\n"),
    )
    expected = [
        ("a/p.png", "colour", "color", 2, True, 2),
        ("a/p.png", "", "old", 2, True, 1),
        ("a/p.png", "well-met", "wellmet", 2, True, 1),
        ("b/p.png", "colour", "color", 2, False, 2),
    ]
    assert_rows_equal(scribal_variants(lines_df).drop("lineID", "src"), expected)
    assert scribal_variants(lines_df.limit(0)).isEmpty()
