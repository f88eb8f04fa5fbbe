"""Test the packing heuristic against brute force, and round trips through packed sequences."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from linemine.llm import tokens
from linemine.llm.packing import (
    SequencePacker,
    Piece,
    pack_documents,
    explode_sequence_pieces,
)
from linemine.llm.queries import get_tokenizer_path
from linemine.llm.tokens import Encoder
from tests.brute_force import group_rows
from tests.llm.support import documents, make_edge_case_rows, paragraph
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aB'séÉİ1.,ΣJ\u030c \a\n\x1c\x85\u00a0",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path()).read_text())


def get_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts)).to_pylist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.way is Encoder.bare_words
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    for text in map(paragraph, [1, 2, 1, 3, 1]):
        assert encode_texts(encoder, [text]) == [get_token_ids(tokenizer, text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoder = Encoder(tokenizer_json)
    text = "two  words\n"
    assert encoder.way is Encoder.whole_texts
    assert encode_texts(encoder, [text, ""]) == [
        get_token_ids(Tokenizer.from_str(tokenizer_json), text),
        [],
    ]


@pytest.mark.parametrize("change", ["spelling", "added word"])
def test_custom_normalizers_and_added_tokens_are_applied(change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = "another photograph, Other phrases"
    if change == "spelling":
        replace_normalizer = normalizers.Replace("ph", "f")
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.Lowercase(), replace_normalizer]
        )
    else:
        tokenizer.add_tokens(["other"])
    assert encode_texts(Encoder(tokenizer.to_str()), [text]) == [
        get_token_ids(tokenizer, text)
    ]


def test_placement_minimizes_sum_of_squares():
    packer, rng, levels = SequencePacker(30, 1), random.Random(0), []

    def sum_of_squares(levels: list[int]) -> int:
        return sum(levels.count(level) ** 2 for level in range(1, 29))

    def simulate_placement(level: int, size: int) -> list[int]:
        remaining = list(levels)
        if level:
            remaining.remove(level)
        return remaining + [level + size] * (level + size < 29)

    for size in rng.choices(range(1, 31), k=500):
        candidates = [level for level in {0, *levels} if level + size <= 30]
        best = min(
            candidates,
            key=lambda level: (sum_of_squares(simulate_placement(level, size)), -level),
        )
        assert packer.best_level(size) == best
        list(packer.place(Piece(0, 0, size, np.zeros(size))))
        levels = simulate_placement(best, size)


def test_pieces_too_large_to_pair_are_drained_with_little_padding():
    packer = SequencePacker(100, 2, open_windows=50)
    token_counts = []
    for window in packer.pack(Piece(n, 0, 61, np.zeros(61)) for n in range(1000)):
        token_counts.append(sum(len(piece.ids) for piece in window))
        assert packer.open <= 51
    assert (
        sum(token_counts) == 61_000 > 0.95 * 100 * len(token_counts)
        and max(token_counts) <= 100
    )


def test_packed_sequences_round_trip_every_document(spark, tokenizer):
    rows = [(n, paragraph(n, n % 9)) for n in range(300)] + make_edge_case_rows()
    docs_df = documents(spark, rows).repartition(3)
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(), end_id=1, length=256, pad_id=7, slack=2
    ).cache()
    sequences = packed_df.collect()
    pieces = explode_sequence_pieces(packed_df).collect()
    packed_df.unpersist()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens < 254 for row in sequences) <= 3
    for row in sequences:
        boundaries = list(accumulate((piece.length for piece in row.pieces), initial=0))
        assert boundaries == [*(piece.offset for piece in row.pieces), row.n_tokens]
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            256 - row.n_tokens
        )

    def explode_tokens(doc_id, doc_tokens, start, ids):
        return [(doc_id, doc_tokens, *token) for token in enumerate(ids, start)]

    encoded_docs = [
        (doc_id, [*get_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    actual = [
        (p.doc_id, p.doc_tokens, p.start, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ]
    for doc_id, doc_pieces in group_rows(actual, lambda piece: piece[0]).items():
        expected = [
            explode_tokens(doc_id, len(ids), 0, ids)
            for key, ids in encoded_docs
            if key == doc_id
        ]
        assert sorted(
            t for piece in doc_pieces for t in explode_tokens(*piece)
        ) == sorted(sum(expected, []))
    assert_rows_equal({piece[:1] for piece in actual}, {row[:1] for row in rows})


@pytest.mark.parametrize(
    ("sizes", "moved"), [([6, 4, 7, 3], [0, 0]), ([6, 6, 6], [4, 2])]
)
def test_moved_tokens_counts_only_tokens_placed_by_draining(spark, sizes, moved):
    docs_df = documents(
        spark, [(n, "the " * (size - 1)) for n, size in enumerate(sizes)]
    ).coalesce(1)
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(), end_id=1, length=10, slack=0
    )
    assert [row.moved_tokens for row in packed_df.collect()] == moved


def test_empty_table_produces_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(), end_id=1
    ).isEmpty()
