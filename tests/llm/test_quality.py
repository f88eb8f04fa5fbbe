"""Test the line-level quality model against brute-force enumeration and on held-out documents."""

from itertools import product

import numpy as np
import pytest

from linemine.llm.fitting import sample_labelled_documents
from linemine.llm.quality import fit_quality_model, forward_backward
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_rows,
    paragraph,
    make_sentence,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Return a synthetic spam line: a navigation menu, all-caps text or one repeated word."""
    words = make_sentence(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ][seed % 3]


def make_document_text(doc_id: int) -> str:
    """Return mostly spam for every fourth ID, otherwise clean text with an occasional spam line."""
    if doc_id % 4 == 0:
        return "\n".join(
            [make_sentence(doc_id), *(junk(doc_id + 3 * n) for n in range(1, 6))]
        )
    return paragraph(doc_id, 8) + f"\n{junk(doc_id)}" * (doc_id % 7 == 0)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, make_document_text(n)) for n in range(240)] + make_edge_case_rows()
    )
    labels = [(n, int(n % 4 > 0)) for n in range(240)] * 2 + [
        (9000, 1),
        (9001, 0),
        (None, 1),
    ]
    return fit_quality_model(
        docs_df, make_df(spark, [*labels, (9003, None), (-5, 1)], LABEL_SCHEMA)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_marginals_match_brute_force_enumeration(size):
    rng = np.random.default_rng(size)
    scores = rng.normal(0, 3, size)
    couplings = rng.normal(0, 2, size)
    couplings[::5] = 0
    labellings = np.array(list(product([0, 1], repeat=size)))
    agreements = labellings == np.roll(labellings, 1, axis=1)
    weights = np.exp(labellings @ scores + agreements @ couplings)
    marginals, agreement_probs = forward_backward(scores, couplings)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert agreement_probs[1:] == pytest.approx(
        (weights @ agreements / weights.sum())[1:]
    )


def test_extreme_scores_do_not_overflow():
    marginals, _ = forward_backward(
        np.tile([900.0, -900.0], 5000), np.full(10_000, 20.0)
    )
    assert marginals == pytest.approx(np.tile([1, 0], 5000))


def test_classifies_held_out_documents(spark, model):
    scored = model.score(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1200)])
    ).collect()
    assert sum((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored) >= 196


def test_mixed_document_is_labelled_per_line(spark, model):
    lines = [*paragraph(7, 12).split("\n"), *map(junk, range(10))]
    docs_df = documents(spark, [(1, "\n".join(lines))])
    labelled = model.label_lines(docs_df).first()
    scored = model.score(docs_df).first()
    assert all(labelled.good[:11]) and not any(labelled.good[14:])
    assert scored.score == pytest.approx(
        np.average(labelled.marginals, weights=[*map(len, lines)])
    )
    assert (scored.n_lines, scored.n_bad_lines) == (22, labelled.good.count(False))


def test_scores_every_edge_case_row(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    scored_df = model.score(docs_df)
    assert_rows_equal(
        scored_df.select("doc_id"), [row[:1] for row in make_edge_case_rows()]
    )
    scores = {doc_id: row.score for doc_id, row in collect_by_id(scored_df).items()}
    assert [scores[9000 + n] for n in range(3)] == [0, 0, 0]
    assert scores[9000 + len(EDGE_CASE_TEXTS)] > 0.9 and all(
        0 <= s <= 1 for s in scores.values()
    )
    filtered_df = model.keep_good(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [row[:1] for row in make_edge_case_rows() if scores[row[0]] >= 0.3],
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert model.score(empty_df).isEmpty()
    assert model.score(documents(spark, [(1, "Any text.")])).first().score == 0.5


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, "x" * (1 + n % 9)) for n in range(2000)])
    labels_df = make_df(
        spark, [(n, int(n % 250 > 0)) for n in range(1000, 4000)], LABEL_SCHEMA
    )
    sample = sample_labelled_documents(docs_df, labels_df, "quality", 30).collect()
    assert_rows_equal(
        sample_labelled_documents(docs_df.repartition(7), labels_df, "quality", 30),
        sample,
    )
    minority_weights = [row.weight for row in sample if row.label == 0]
    assert (len(sample), len(minority_weights)) == (30, 4) and sum(
        minority_weights
    ) == pytest.approx(30 * 4 / 1000)


def test_model_is_robust_to_one_very_long_example(spark, model):
    rows = [
        (n, "A line.\n" * 99_998 if n == 3 else make_document_text(n))
        for n in range(240)
    ]
    labels_df = make_df(spark, [(n, int(n % 4 > 0)) for n in range(240)], LABEL_SCHEMA)
    outlier_model = fit_quality_model(documents(spark, rows), labels_df)
    assert outlier_model.examples == model.examples == {0: 60, 1: 180}
    held_out_df = documents(
        spark, [(n, make_document_text(n)) for n in range(1000, 1200)]
    )
    baseline = collect_by_id(model.score(held_out_df))
    actual = collect_by_id(outlier_model.score(held_out_df))
    assert (
        sum((baseline[n].score >= 0.3) == (actual[n].score >= 0.3) for n in baseline)
        >= 198
    )
