"""Test the built-in queries on full tables."""

import re
import zlib

import pytest

from linemine.llm import queries
from linemine.llm.__main__ import main
from tests.llm.support import collect_by_id
from tests.support import assert_rows_equal, table


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


def held_out_accuracy(
    predictions: dict, ground_truth: list[dict], label_col: str, prediction_col: str
) -> float:
    held_out = [row for row in ground_truth if predictions[row["doc_id"]].held_out]
    return sum(
        predictions[row["doc_id"]][prediction_col] == row[label_col] for row in held_out
    ) / len(held_out)


def test_quality_is_predicted_for_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.quality_scores(spark, folder))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0)
        for n, row in predictions.items()
    )
    assert (
        held_out_accuracy(predictions, table(folder, "labels"), "quality", "predicted")
        >= 0.97
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    predictions = collect_by_id(queries.toxicity_scores(spark, folder))
    assert (
        held_out_accuracy(predictions, table(folder, "labels"), "toxic", "grade")
        >= 0.97
    )
    toxic_rows = [row for row in table(folder, "labels") if row["toxic"]]
    assert held_out_accuracy(predictions, toxic_rows, "toxic", "grade") >= 0.85


def test_language_is_predicted_for_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.document_languages(spark, folder))
    assert (
        held_out_accuracy(predictions, table(folder, "documents"), "lang", "lang_pred")
        >= 0.98
    )


def test_flags_documents_containing_benchmark_items(spark, folder):
    def normalize_text(row: dict) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalize_text, table(folder, "benchmark")))
    texts = {row["doc_id"]: normalize_text(row) for row in table(folder, "documents")}
    expected = [(n, any(item in text for item in items)) for n, text in texts.items()]
    assert_rows_equal(
        queries.benchmark_leaks(spark, folder).select("doc_id", "contaminated"),
        expected,
    )


def test_model_beats_the_unigram_baseline_on_held_out_documents(spark, folder):
    held_out_df = queries.perplexities(spark, folder).filter("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_sequences_are_nearly_full(spark, folder):
    pieces_df = queries.packed_pieces(spark, folder)
    assert (
        pieces_df.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.99 * 2048
    )


@pytest.mark.parametrize(
    ("query", "source", "key"),
    [
        (queries.url_verdicts, "pages", "page_id"),
        (queries.curve_shards, "documents", "doc_id"),
        (queries.duplicate_groups, "documents", "doc_id"),
        (queries.embedding_groups, "embeddings", "vec_id"),
    ],
)
def test_returns_one_row_per_input_row(spark, folder, query, source, key):
    assert_rows_equal(
        query(spark, folder).select(key), [(row[key],) for row in table(folder, source)]
    )


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["benchmark_leaks", folder, str(tmp_path / "leaks.parquet")])
    assert len(table(str(tmp_path), "leaks")) == len(table(folder, "documents"))
