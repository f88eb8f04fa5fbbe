"""Test training data exports and character reports against plain Python reference results."""

import math
import posixpath
import re
import unicodedata
from collections import Counter
from operator import itemgetter

from linemine.queries import export, reports, scoring
from linemine.queries.statements import load_statement
from tests import brute_force as plain
from tests.support import assert_rows_equal, collect_records, run_sql, table

get_box = itemgetter("x", "y", "w", "h")


def run_reference_sql(collection, name):
    return run_sql(collection, load_statement(name)).to_pylist()


def assert_validation_fraction(rows):
    split_counts = Counter(row["split"] for row in rows)
    assert set(split_counts) <= {"train", "validation"}
    assert (
        abs(split_counts["validation"] - len(rows) / 10)
        <= 1.2 * math.sqrt(len(rows)) + 1
    )


def test_labels_are_normalized(spark, collection):
    expected = []
    for doc_id, begin, text in map(
        itemgetter("id", "begin", "srcText"), table(collection, "scored_lines")
    ):
        label = None if text is None else plain.normalize_label(text)
        expected.append(
            (doc_id, begin, label, None if text is None else label != text.strip())
        )
    assert_rows_equal(scoring.normalize_labels(spark, collection), expected)


def test_alphabet_flags_characters_missing_from_first_pass_ocr(spark, collection):
    labels = [
        plain.normalize_label(row["srcText"])
        for row in run_reference_sql(collection, "best_label_per_box")
    ]
    first_pass = (
        r for r in table(collection, "scored_lines") if r["id"].startswith("print/")
    )
    known_chars = set(
        unicodedata.normalize(
            "NFD", "".join(row["dstText"] or "" for row in first_pass)
        )
    )
    labels_per_char = Counter(c for label in labels for c in set(label))
    expected = [
        (ord(c), n, labels_per_char[c], c not in known_chars)
        for c, n in Counter("".join(labels)).items()
    ]
    assert_rows_equal(reports.label_alphabet(spark, collection), expected)


def test_character_error_rates_count_code_point_edits(spark, collection):
    good_rows = filter(plain.is_good, table(collection, "scored_lines"))
    usable_rows = (
        row
        for row in good_rows
        if (row["srcText"] or "").strip() and row["dstText"] is not None
    )
    rows_by_book = plain.group_rows(
        usable_rows,
        lambda r: (r["id"].split("/")[0], "/".join(r["id"].split("/")[1:-1])),
    )
    expected = []
    for book, rows in rows_by_book.items():
        edits = sum(
            plain.edit_distance(r["srcText"].strip(), r["dstText"].strip())
            for r in rows
        )
        chars = sum(len(row["srcText"].strip()) for row in rows)
        expected.append((*book, len(rows), edits, chars, edits / chars))
    assert_rows_equal(reports.character_error_rates(spark, collection), expected)


def test_match_rate_quantiles_are_within_rank_tolerance(spark, collection):
    rated_rows = (
        row for row in table(collection, "scored_lines") if row["matchRate"] is not None
    )
    rows_by_generation = plain.group_rows(
        rated_rows, lambda row: row["id"].split("/")[0]
    )
    quantiles = reports.approx_match_rate_quantiles(spark, collection).collect()
    assert len(quantiles) == 5 * len(rows_by_generation)
    for generation, pct, rate, line_count in quantiles:
        rates = [row["matchRate"] for row in rows_by_generation[generation]]
        assert line_count == len(rates) and rate in rates
        assert 100 * sum(other < rate for other in rates) <= (pct + 1) * line_count
        assert 100 * sum(other <= rate for other in rates) >= (pct - 1) * line_count


def test_coordinates_are_scaled_to_image_size(spark, collection):
    sizes = plain.get_image_sizes(collection)
    expected = []
    for row in run_reference_sql(collection, "generate_training_alto"):
        _, image_width, _ = sizes.get(
            row["fileName"].removeprefix("/data/"), [None] * 3
        )
        if image_width and (ratio := round(row["width"] / image_width)):
            x, y, w, h = get_box(row)
            coordinates = (row["width"], row["height"], x, y, w, h, x + w, y + h)
            expected.append(
                (
                    row["path"],
                    row["seq"],
                    *(n / ratio for n in coordinates),
                    row["content"],
                )
            )
    assert_rows_equal(export.generate_training_alto_scaled(spark, collection), expected)


def test_unscalable_pages_are_reported_with_reason(spark, collection):
    sizes = plain.get_image_sizes(collection)
    expected = []
    labels_per_page = Counter(
        map(
            itemgetter("img", "width", "height"),
            run_reference_sql(collection, "best_label_per_box"),
        )
    )
    for (img, width, height), label_count in labels_per_page.items():
        _, image_width, _ = sizes.get(img, [None] * 3)
        if not image_width or round(width / image_width) == 0:
            reason = (
                "missing"
                if img not in sizes
                else "zero_ratio" if image_width else "unreadable"
            )
            expected.append((img, width, height, image_width, reason, label_count))
    assert_rows_equal(export.unscalable_pages(spark, collection), expected)


def test_compiled_training_set_matches_pooled_alto_lines(spark, collection):
    expected = [
        (
            r["path"],
            r["seq"],
            "/data/" + r["path"][:-4],
            *get_box(r),
            plain.normalize_label(r["content"]),
        )
        for r in run_reference_sql(collection, "generate_training_alto_pooled")
    ]
    rows = collect_records(export.compile_training_set(spark, collection))
    assert_rows_equal([list(row.values())[:-1] for row in rows], expected)
    assert_validation_fraction(rows)


def expected_patch_sets(collection, lines):
    """Yield each valid document that has the top-ranked row for a line, with its labels by line ID."""
    non_null_lines = (
        line
        for line in lines
        if None not in (line["img"], line["lineID"], line["srcText"])
    )
    candidate_groups = plain.group_rows(
        non_null_lines, itemgetter("img", "lineID")
    ).values()
    best_rows = [
        max(rows, key=itemgetter("matchRate", "id", "srcText"))
        for rows in candidate_groups
    ]
    docs = plain.documents(collection)
    for path, rows in plain.group_rows(
        sorted(best_rows, key=itemgetter("srcText")), itemgetter("id")
    ).items():
        if path in docs:
            yield docs[path], {row["lineID"]: row["srcText"].strip() for row in rows}


def test_patched_files_contain_best_labels(spark, collection):
    expected = []
    for doc, labels in expected_patch_sets(
        collection, filter(plain.is_good, table(collection, "scored_lines"))
    ):
        image_dir = "" if "/" in doc["image"] else posixpath.dirname(doc["path"])
        image_path = posixpath.normpath(
            posixpath.join("/data", image_dir, doc["image"])
        )
        for seq, line in enumerate(doc["elements"], 1):
            line_id, baseline, *box = (
                plain.get_attribute(line, attr)
                for attr in ("ID", "BASELINE", *plain.BOX_ATTRIBUTES)
            )
            word_fields = [labels[line_id], *box] if line_id in labels else [None] * 5
            expected.append(
                (doc["path"], seq, line_id, image_path, baseline, *word_fields)
            )
    assert_rows_equal(export.patch_training_alto(spark, collection), expected)


def test_patching_applies_custom_filter_and_per_book_cap(spark, collection):
    filtered_rows = [
        row
        for row in table(collection, "scored_lines")
        if (row["matchRate"] or 0) >= 0.8
        and row["digitMatch"] == 1
        and row["maxGap"] in (0, 1, 2)
    ]
    filtered_rows.sort(
        key=lambda row: (row["matchRate"], row["id"], row["lineID"] or ""), reverse=True
    )
    book_groups = plain.group_rows(
        filtered_rows, lambda row: row["id"].rsplit("/", 1)[0]
    ).values()
    selected_keys = {
        (row["id"], row["lineID"]) for rows in book_groups for row in rows[:20]
    }
    expected = []
    for doc, labels in expected_patch_sets(
        collection,
        (r for r in filtered_rows if (r["id"], r["lineID"]) in selected_keys),
    ):
        line_ids = [plain.get_attribute(line, "ID") for line in doc["elements"]]
        texts = [labels[line_id] for line_id in line_ids if line_id in labels]
        expected.append(
            (
                doc["path"],
                len(labels),
                len(texts),
                len(line_ids) - len(texts),
                "\n".join(texts),
            )
        )
    assert_rows_equal(export.patch_training_alto_capped(spark, collection), expected)


def iter_lines_with_boxes(collection):
    for path, doc in plain.documents(collection).items():
        for begin, length, _ in doc["lineIDs"]:
            for img, _, width, height, regions in doc["pages"]:
                word_boxes = [
                    box for start, _, box in regions if begin <= start < begin + length
                ]
                if word_boxes:
                    x = min(b[0] for b in word_boxes)
                    y = min(b[1] for b in word_boxes)
                    box = (
                        x,
                        y,
                        max(b[0] + b[2] for b in word_boxes) - x,
                        max(b[1] + b[3] for b in word_boxes) - y,
                    )
                    text = doc["text"][begin : begin + length].strip()
                    yield dict(
                        generation=path.split("/")[0],
                        img=img,
                        box=box,
                        text=text,
                        size=(width, height),
                    )


def assert_mined_labels_match(collection, rows, page_key):
    """Assert that labels are edition text similar to their OCR line, with 95% recall on verbatim lines."""
    edition_text = "\0".join(plain.clean_editions(collection).values()).replace(
        "\n", " "
    )
    lines_by_page = plain.group_rows(iter_lines_with_boxes(collection), page_key)
    for page, page_rows in plain.group_rows(rows, page_key).items():
        assert sorted(row["seq"] for row in page_rows) == list(
            range(1, len(page_rows) + 1)
        )
        for row in page_rows:
            assert row["content"].removesuffix("-") in edition_text
            ocr_texts = [
                line["text"]
                for line in lines_by_page[page]
                if line["box"] == get_box(row)
            ]
            assert max(lcs_ratio(row["content"], text) for text in ocr_texts) >= 0.4

    verbatim_lines = [
        (page, line["box"], line["text"])
        for page, lines in lines_by_page.items()
        if len({line["size"] for line in lines}) == 1
        for line in lines
        if not re.search(r"^/|(^|/)\.\.(/|$)", line["img"])
        if len(line["text"]) >= 30 and f" {line['text']} " in edition_text
    ]
    mined_lines = {(page_key(row), get_box(row), row["content"]) for row in rows}
    assert (
        sum(line in mined_lines for line in verbatim_lines)
        >= 0.95 * len(verbatim_lines)
        > 0
    )


def lcs_ratio(a: str, b: str) -> float:
    """Return the length of the longest common subsequence divided by that of the longer string."""
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row, row = row, [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
    return row[-1] / max(len(a), len(b))


def test_each_generation_is_mined_from_raw_files(spark, collection):
    rows = collect_records(export.mine_each_generation(spark, collection))
    assert_mined_labels_match(collection, rows, itemgetter("generation", "img"))


def test_generations_are_mined_and_pooled(spark, collection):
    rows = collect_records(export.mine_pooled_generations(spark, collection))
    assert_mined_labels_match(collection, rows, itemgetter("img"))
    assert_validation_fraction(rows)
