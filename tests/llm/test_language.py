"""Test nearest-centroid language identification on synthetic languages."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemine.llm.language import fit_language_model
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    paragraph,
    make_sentence,
)
from tests.support import assert_rows_equal

# The third language is written in two scripts.
LANGUAGE_ALPHABETS = [
    ("one", "aabdeeiklmnrst"),
    ("two", "adeikoopsstuuz"),
    ("mix", "абвгдеж"),
    ("mix", "cfhjqw"),
]


def make_language_rows(doc_ids) -> list[tuple]:
    return [
        (
            n,
            paragraph(n, 1 + n % 5, LANGUAGE_ALPHABETS[n % 4][1]),
            LANGUAGE_ALPHABETS[n % 4][0],
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    noise_rows = (
        [(*row, "one") for row in make_edge_case_rows()[:4]]
        + make_edge_case_rows(8000)
        + [(7000, "12", "digits")]
    )
    return fit_language_model(
        documents(spark, make_language_rows(range(400)) * 2 + noise_rows), max_rows=320
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = make_language_rows(range(1000, 1200))
    predictions_df = model.identify(
        documents(spark, [(n, text.upper(), "wrong") for n, text, _ in rows])
    )
    assert_rows_equal(
        predictions_df.drop("score"), [(n, lang, False) for n, _, lang in rows]
    )
    assert set(model.languages) == {"one", "two", "mix"}


def test_fits_separate_centroid_per_script(spark, model):
    rows = [
        (n, paragraph(n, 60, letters))
        for n, (_, letters) in enumerate(LANGUAGE_ALPHABETS[2:])
    ]
    # A single centroid for both scripts would have a cosine similarity of about 0.7 with each.
    assert all(
        row.score > 0.9 for row in model.identify(documents(spark, rows)).collect()
    )


def test_rejects_unknown_language_but_accepts_short_texts(spark, model):
    short_rows = [
        (n, make_sentence(n, LANGUAGE_ALPHABETS[0][1])[:12]) for n in range(1, 40)
    ]
    docs_df = documents(spark, [(0, paragraph(0, 5, "αβγδεζηθ")), *short_rows])
    assert [
        row.doc_id for row in model.identify(docs_df).collect() if row.rejected
    ] == [0]
    assert_rows_equal(
        model.keep_known(docs_df), docs_df.filter("doc_id > 0").toArrow().to_pylist()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "\u0301 ²")]
    predictions_df = model.identify(documents(spark, rows))
    assert_rows_equal(predictions_df.select("doc_id"), [row[:1] for row in rows])
    for doc_id, row in collect_by_id(predictions_df).items():
        assert 0 <= row.score <= 1
        assert (row[1:] == ("und", 0, True)) == (doc_id in (1, 9000, 9001, 9002, 9003))


def test_breaks_ties_by_language_name(spark):
    docs_df = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert_rows_equal(
        fit_language_model(docs_df).identify(docs_df),
        [(n, "a", 1.0, False) for n in (1, 2)],
    )


def test_model_fit_on_empty_corpus_accepts_texts_with_letters(spark):
    model = fit_language_model(documents(spark, []))
    assert model.identify(documents(spark, [])).isEmpty()
    assert_rows_equal(
        model.identify(documents(spark, [(1, "text")])), [(1, "und", 0.0, False)]
    )


def test_retains_minority_languages_despite_class_imbalance_and_long_text(spark):
    alphabets = {
        f"small{n}": "".join(chr(0x4E00 + 9 * n + k) for k in range(9))
        for n in range(10)
    }
    minority_samples = [
        (lang, paragraph(n, 40, letters))
        for lang, letters in alphabets.items()
        for n in range(10)
    ]
    rows = [(n, text, lang) for n, (lang, text) in enumerate(minority_samples)]
    rows += [
        (100, "".join(map(chr, range(0x5000, 0x9000))) * 100, "large"),
        (101, "ქარ", "single"),
    ]
    majority_df = documents(spark, [(n, paragraph(n, 40), "large") for n in range(50)])
    majority_df = majority_df.withColumn(
        "doc_id", F.expr("explode(sequence(1000 + doc_id, 20999, 50))")
    )
    model = fit_language_model(documents(spark, rows).union(majority_df))
    assert model.examples == dict.fromkeys(alphabets, 10) | {"single": 1, "large": 3899}
    predictions_df = model.identify(documents(spark, rows[:100])).drop("score")
    assert_rows_equal(predictions_df, [(n, lang, False) for n, _, lang in rows[:100]])


def test_scores_match_cosine_similarity_to_tfidf_centroid(spark):
    def count_ngrams(text: str) -> Counter:
        padded = [f"  {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        trigrams = [word[i : i + 3] for word in padded for i in range(len(word) - 2)]
        return Counter(gram[start:] for gram in trigrams for start in range(3))

    def l2_normalize(vector: Counter) -> Counter:
        norm = math.hypot(*vector.values())
        return Counter({gram: value / norm for gram, value in vector.items()})

    rows = make_language_rows(range(12))
    doc_freq = Counter(gram for _, text, _ in rows for gram in count_ngrams(text))
    idf = {
        gram: 1 + math.log((1 + len(rows)) / (1 + n)) for gram, n in doc_freq.items()
    }
    vectors = [
        l2_normalize({g: n**0.5 * idf[g] for g, n in count_ngrams(text).items()})
        for _, text, _ in rows
    ]
    docs_df = documents(spark, rows)
    for row in fit_language_model(docs_df).identify(docs_df).collect():
        lang_vectors = (vectors[n] for n, _, lang in rows if lang == row.lang_pred)
        centroid = l2_normalize(sum(lang_vectors, Counter()))
        cosine = sum(
            value * centroid[gram] for gram, value in vectors[row.doc_id].items()
        )
        assert (row.lang_pred, row.score) == (
            rows[row.doc_id][2],
            pytest.approx(cosine, abs=0.005),
        )
