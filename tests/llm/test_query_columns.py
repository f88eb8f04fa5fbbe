"""Test the built-in queries' exactly specified columns against plain Python, including edge cases."""

import math
import re
import zlib
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from linemine.llm import queries
from tests.brute_force import group_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    find_connected_components,
    split_words,
)
from tests.llm.test_near_duplicates import expected_groups
from tests.support import assert_rows_equal, random_text, collect_records, table

EDGE_CASE_URLS = [
    *(None, "", "no scheme", "HTTP://A.Example.ORG/es/x?y", "x://example.org/en/10#z"),
    *(
        "x://example.org/en/2",
        "x://a.com/fr/",
        "x://a.com/de/",
        "x://acom/de/",
        "x://org?/es/",
    ),
]


def make_edge_case_vectors() -> list[tuple]:
    """Return a chain straddling the cosine threshold, invalid vectors, and relabelled duplicates."""
    angles = np.cumsum(np.arccos([1, 0.9305, 0.9305, 0.9295]))
    chain = [[math.cos(angle), math.sin(angle), *[0.0] * 62] for angle in angles]
    invalid = [None, [0.0] * 64, [None] * 64, [math.nan] * 64]
    return [
        *((vector, 77) for vector in chain + invalid * 2),
        (chain[0], 78),
        *[(chain[0], None)] * 2,
    ]


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100),
        replace_words(random_text(1, 100), 5, 1),
        "<|endoftext|>",
    ]
    extra_rows = {
        "documents": [dict(doc_id=-1 - n, text=text) for n, text in enumerate(texts)],
        "labels": [
            dict(doc_id=-1, quality=1),
            dict(doc_id=-5),
            dict(doc_id=-99, quality=0),
        ],
        "pages": [
            dict(page_id=-1 - n, url=url) for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "embeddings": [
            dict(vec_id=-1 - n, embedding=vector, label=label)
            for n, (vector, label) in enumerate(make_edge_case_vectors())
        ],
    }
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    for name, rows in extra_rows.items():
        source = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(folder, "documents")}


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    assert tokenizer.get_vocab_size() == 49_408
    encodings = {
        n: tokenizer.encode(text, add_special_tokens=False) for n, text in texts.items()
    }
    return {n: np.array([*encoding.ids, 1], "<u4") for n, encoding in encodings.items()}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(b"%d" % doc_id) % num_folds


def test_quality_scores(spark, folder, texts):
    rows = queries.quality_scores(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(n, assign_fold(n, 5) == 0) for n in texts]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert queries.QUALITY_THRESHOLD == 0.3


def test_url_verdicts(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    rules |= {"com/fr/": "allow", "com/de/": "block"}
    actual = collect_by_id(queries.url_verdicts(spark, folder), "page_id")
    for page in table(folder, "pages"):
        parts = re.search("://([^/?#]*)([^?#]*)", page["url"] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        matching_rules = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.split('/')[0]}")
            if path.startswith(rule[rule.index("/") :])
        )
        rule, row = max(matching_rules, key=len, default=None), actual[page["page_id"]]
        assert row[1:4] == (host, path, rule) and row.verdict in rules.get(
            rule, "allow block"
        )
    assert {row.rule for row in actual.values()} == {*rules, None}


def test_packed_pieces(spark, folder, ids):
    pieces = collect_records(queries.packed_pieces(spark, folder))
    for piece in pieces:
        token_ids = ids[piece["doc_id"]]
        piece_ids = token_ids[piece["start"] :][: piece["length"]]
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_ids),
            len(token_ids),
        )
    token_counts = {}
    for key_col, position_col in (("doc_id", "start"), ("sequence_id", "offset")):
        for key, group in group_rows(pieces, itemgetter(key_col)).items():
            starts, lengths = zip(
                *sorted(map(itemgetter(position_col, "length"), group))
            )
            assert np.array_equal(starts, np.cumsum([0, *lengths[:-1]]))
            token_counts.setdefault(key_col, {})[key] = sum(lengths)
    assert token_counts["doc_id"] == {n: len(token_ids) for n, token_ids in ids.items()}
    assert max(token_counts["sequence_id"].values()) == 2048


def test_perplexities(spark, folder, texts):
    tokens_by_doc = {n: [*split_words(text), None] for n, text in texts.items()}
    counts = Counter(
        token
        for n, tokens in tokens_by_doc.items()
        if assign_fold(n, 7) != 2
        for token in tokens
    )
    actual = collect_by_id(queries.perplexities(spark, folder))
    for n, tokens in tokens_by_doc.items():
        num_in_vocab = sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        expected = (
            assign_fold(n, 7) == 2,
            len(tokens),
            num_in_vocab,
            counts.total(),
            pytest.approx(base_score),
        )
        assert actual.pop(n)[1:6] == expected
    assert not actual


def test_curve_shards(spark, folder, texts):
    rows = queries.curve_shards(spark, folder).orderBy("curve", "doc_id").collect()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    shards = [rank * 24 // len(rows) for rank in range(len(rows))]
    assignments = [
        ("rows", shard, n - shards.index(shard), None) for n, shard in enumerate(shards)
    ]
    assert [
        (row.law, row.shard, row.slot, row.grown_shard) for row in rows
    ] == assignments


def test_duplicate_groups(spark, folder, texts):
    expected = expected_groups(list(texts.items()), 2)
    assert (-8, 99, -9, False) in expected
    assert_rows_equal(queries.duplicate_groups(spark, folder), expected)


def test_embedding_groups(spark, folder):
    rows = table(folder, "embeddings")
    vectors = np.array([row["embedding"] or [0] * 64 for row in rows], float)
    with np.errstate(invalid="ignore"):
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row["label"] for row in rows], float)
    vec_ids = [row["vec_id"] for row in rows]
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (np.eye(len(rows)) == 0)
    )
    roots = find_connected_components(
        vec_ids, np.take(vec_ids, np.argwhere(adjacency)).tolist()
    )
    expected = [
        (n, neighbours.sum(), roots[n], roots[n] == n)
        for n, neighbours in zip(vec_ids, adjacency)
    ]
    assert (-2, 2, -3, False) in expected
    assert_rows_equal(queries.embedding_groups(spark, folder), expected)


def test_document_languages(spark, folder, texts):
    known_languages = {row["lang"] for row in table(folder, "documents")}
    actual = collect_by_id(queries.document_languages(spark, folder))
    for n, text in texts.items():
        row, allowed = actual.pop(n), (
            known_languages if any(map(str.isalpha, text)) else {"und"}
        )
        assert row.held_out == (assign_fold(n, 4) == 2) and row.lang_pred in allowed
        assert 0 <= row.score <= 1
    assert not actual


def test_stored_tokens(spark, folder, ids):
    doc_ids = sorted(ids)
    starts = np.cumsum([0, *(len(ids[n]) for n in doc_ids)])
    expected = [
        (n, start, len(ids[n]), zlib.crc32(ids[n])) for n, start in zip(doc_ids, starts)
    ]
    assert_rows_equal(
        queries.stored_tokens(spark, folder).drop("shard", "offset"), expected
    )
