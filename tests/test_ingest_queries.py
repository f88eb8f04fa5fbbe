"""Test queries on raw files against plain Python reference results."""

from linemine.queries import collation, ingest, reports, streams
from tests import brute_force as plain
from tests.support import assert_rows_equal, table


def test_editions_are_cleaned(spark, collection):
    assert_rows_equal(
        ingest.import_editions(spark, collection),
        plain.clean_editions(collection).items(),
    )


def test_record_validation_matches_strict_json_parser(spark, collection):
    assert_rows_equal(
        ingest.load_jsonl_editions(spark, collection),
        plain.validate_edition_records(collection),
    )


def test_alto_validation_reports_first_error_per_file(spark, collection):
    expected = [
        (file["path"], file["status"]) for file in plain.parse_xml_files(collection)
    ]
    assert_rows_equal(ingest.validate_alto_files(spark, collection), expected)


def test_documents_preserve_text_and_layout(spark, collection):
    docs = plain.documents(collection).values()
    expected = [
        (doc["path"], doc["text"], doc["lineIDs"], doc["pages"]) for doc in docs
    ]
    assert_rows_equal(ingest.ingest_alto_documents(spark, collection), expected)


def test_page_metadata_includes_counts(spark, collection):
    expected = [
        (path, page_number, *page[:4], *counts)
        for path, doc in plain.documents(collection).items()
        for page_number, (page, counts) in enumerate(
            zip(doc["pages"], doc["counts"]), 1
        )
    ]
    assert_rows_equal(ingest.ocr_page_metadata(spark, collection), expected)


def test_tagged_corpus_contains_documents_and_editions(spark, collection):
    expected = [
        (
            0,
            path,
            doc["text"],
            len(doc["lineIDs"]),
            len(doc["pages"]),
            sum(c[2] for c in doc["counts"]),
        )
        for path, doc in plain.documents(collection).items()
    ]
    expected += [
        (1, *edition, None, None, None)
        for edition in plain.clean_editions(collection).items()
    ]
    assert_rows_equal(ingest.build_tagged_corpus(spark, collection), expected)


def test_merge_upserts_latest_valid_rerun(spark, collection):
    existing_docs = plain.documents(collection)
    expected = []
    for path, doc in plain.documents(collection, "alto_files", "alto_reruns").items():
        action = (
            "inserted"
            if path not in existing_docs
            else "kept" if existing_docs[path] == doc else "updated"
        )
        expected.append(
            (path, doc["modificationTime"], doc["text"], len(doc["lineIDs"]), action)
        )
    assert_rows_equal(ingest.merge_rerun_documents(spark, collection), expected)


def test_stream_keeps_latest_valid_versions(spark, collection):
    expected = [
        (
            path,
            doc["modificationTime"],
            doc["text"],
            len(doc["lineIDs"]),
            len(doc["pages"]),
        )
        for path, doc in plain.documents(collection, "alto_reruns").items()
    ]
    assert_rows_equal(streams.stream_ingest_alto(spark, collection), expected)


def test_image_sizes_are_read_from_headers(spark, collection):
    expected = [(img, *size) for img, size in plain.get_image_sizes(collection).items()]
    assert_rows_equal(ingest.image_sizes(spark, collection), expected)


def test_witnesses_are_grouped_by_line_and_sorted_by_matches(spark, collection):
    rows_by_line = plain.group_rows(
        table(collection, "scored_lines"), lambda row: (row["id"], row["begin"])
    )

    def get_witnesses(path, begin):
        witnesses = {
            (r["src"], r["matches"], r["srcAlg"], r["dstAlg"])
            for r in rows_by_line[path, begin]
        }
        return sorted(
            (wit for wit in witnesses if None not in wit),
            key=lambda wit: (-wit[1], wit),
        )

    expected = [
        (
            path,
            [
                (begin, doc["text"][begin : begin + n], get_witnesses(path, begin))
                for begin, n, _ in doc["lineIDs"]
            ],
        )
        for path, doc in plain.documents(collection).items()
    ]
    assert_rows_equal(collation.docwise_witnesses(spark, collection), expected)


def test_drift_joins_lines_on_line_id(spark, collection):
    lines_by_path = {
        path: {
            line_id: doc["text"][begin : begin + length]
            for begin, length, line_id in doc["lineIDs"][::-1]
            if line_id is not None
        }
        for path, doc in plain.documents(collection).items()
    }
    previous_generation = {"gen1-print": "print", "gen2-print": "gen1-print"}
    expected = []
    for path, new in lines_by_path.items():
        generation, _, page = path.partition("/")
        if (
            old := lines_by_path.get(f"{previous_generation.get(generation)}/{page}")
        ) is not None:
            edits = [
                plain.edit_distance(old[line_id], new[line_id])
                for line_id in old
                if line_id in new
            ]
            unmatched_counts = len(old) - len(edits), len(new) - len(edits)
            expected.append(
                (path, len(edits), *unmatched_counts, sum(map(bool, edits)), sum(edits))
            )
    assert_rows_equal(
        reports.ocr_drift_between_generations(spark, collection), expected
    )
