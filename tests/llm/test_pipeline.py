"""End-to-end pipeline tests on a synthetic corpus with documents for each filter stage to remove."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from linemine import storage
from linemine.llm.queries import get_tokenizer_path
from tests.llm.support import documents, replace_words, paragraph
from tests.llm.test_quality import make_document_text
from tests.support import make_df, random_text

BENCHMARK_ITEM = random_text(77, 30)
GOOD_TEXTS = {n: make_document_text(n) for n in range(160) if n % 4}
REMOVED_BY_STAGE = {
    "quality": {n: make_document_text(n) for n in range(0, 160, 4)}
    | {200: None, 201: ""},
    "language": {300: paragraph(300, 8, "αβγδεζηθικλμνξοπρ")},
    "near_duplicates": {400: GOOD_TEXTS[1], 401: replace_words(GOOD_TEXTS[2], 1, 0)},
    "decontamination": {500: f"{paragraph(500, 8)}\n{BENCHMARK_ITEM.capitalize()}."},
}


def write_tables(spark, folder, texts: dict):
    rows = [(n, text, None if n == 300 else "made-up") for n, text in texts.items()]
    documents(spark, rows + rows[:1]).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n in GOOD_TEXTS)) for n in texts if n < 120]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = GOOD_TEXTS | {
        n: text for removed in REMOVED_BY_STAGE.values() for n, text in removed.items()
    }
    docs_df = write_tables(spark, tmp_path, texts)
    remaining_ids = set(texts)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = storage.materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids -= set(REMOVED_BY_STAGE[name])
        assert (
            filtered_df.schema == docs_df.schema
            and {row.doc_id for row in filtered_df.collect()} == remaining_ids
        ), name
        docs_df = filtered_df

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {n: [] for n in GOOD_TEXTS}
    for piece in pack_stage(spark, docs_df, str(tmp_path)).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in GOOD_TEXTS.items()
    }


def test_pipeline_packs_documents_that_pass_all_filters(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        GOOD_TEXTS
        | {n: t for removed in REMOVED_BY_STAGE.values() for n, t in removed.items()},
    )
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(GOOD_TEXTS)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, {})
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
