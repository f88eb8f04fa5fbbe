"""Test the Kneser-Ney model against a reference implementation, and its sharded hash tables."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs as arrow_fs
from pyspark import SparkFiles

from linemine.llm import kneser_ney, mapped, ngram_counts
from linemine.llm.hash_arrays import ShardedHashTable
from linemine.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal

OPEN, END = object(), object()


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, implemented with plain dictionaries keyed by token tuples."""

    def __init__(self, texts: list, order: int):
        self.order, raw_counts = order, Counter()
        for tokens in ([OPEN, *split_words(text), END] for text in texts):
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(gram[1:] for gram in raw_counts)
        self.followers = defaultdict(dict)
        count_of_counts = defaultdict(Counter)
        for gram, count in raw_counts.items():
            count = (
                count
                if len(gram) == order or gram[0] is OPEN
                else continuation_counts[gram]
            )
            self.followers[gram[:-1]][gram[-1]] = count
            count_of_counts[len(gram)][count] += 1
        self.discounts = {
            n: self.estimated(counts) for n, counts in count_of_counts.items()
        }

    @staticmethod
    def estimated(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, context: tuple, word) -> float:
        backoff_prob = (
            self.chance(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return backoff_prob
        discounts = self.discounts[len(context) + 1]
        count = counts.get(word, 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * backoff_prob
        ) / sum(counts.values())

    def score(self, text: str | None) -> float:
        tokens = (OPEN, *split_words(text), END)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(map(math.log10, map(self.chance, contexts, tokens[1:])))


def babble(seed: int) -> str:
    rng = random.Random(seed)
    num_words = rng.choice([0, 1, 2, 30, 60])
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.6))}" for _ in range(num_words)
    )


TRAINING_TEXTS = [*map(babble, range(80)), *[babble(4)] * 3, *EDGE_CASE_TEXTS[:-1]]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    for context in [(), (OPEN,), ("w1", "w1"), ("unseen", "w2")]:
        total = sum(
            model.chance(context, word) for word in [*model.followers[()], "unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference(spark, order):
    model = fit_kneser_ney(
        documents(spark, enumerate(TRAINING_TEXTS)), order=order, shard_tokens=400
    )
    texts = [*TRAINING_TEXTS[::4], *map(babble, range(100, 120)), *EDGE_CASE_TEXTS]
    results = collect_by_id(model.score(documents(spark, enumerate(texts))))
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), END]
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, text in enumerate(texts):
        row, token_counts = results[doc_id], [
            counts[token] for token in [*split_words(text), END]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text))
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_texts_spanning_multiple_windows_match_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TOKENS_AT_ONCE", 7)
    monkeypatch.setattr(ngram_counts, "_GRAMS_AT_ONCE", 11)
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    reference = ReferenceKneserNey(TRAINING_TEXTS, 4)
    scores = [
        row.score
        for row in sorted(fit_kneser_ney(docs_df, order=4).score(docs_df).collect())
    ]
    assert scores == pytest.approx(list(map(reference.score, TRAINING_TEXTS)))


def test_multi_hop_counts_and_routed_lookups_match_reference(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_MOST_ADDRESSES", 2)
    monkeypatch.setattr(kneser_ney, "_SLICE_BYTES", 2000)
    model = fit_kneser_ney(
        documents(spark, enumerate(TRAINING_TEXTS)), shard_tokens=300
    )
    assert len(ngram_counts._shard_spans_per_hop(model.gram_shards)) == 3
    texts = [*TRAINING_TEXTS, *map(babble, range(100, 120)), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    routed_rows = sorted(model.score(docs_df, mapped_tokens=0).collect())
    assert_rows_equal(model.score(docs_df), routed_rows)
    expected = list(map(ReferenceKneserNey(TRAINING_TEXTS, 3).score, texts))
    assert [row.score for row in routed_rows[1:]] == pytest.approx(expected)
    assert model.score(documents(spark, []), mapped_tokens=0).isEmpty()


@pytest.mark.parametrize("shards", [78, 78_000, 4_000_000])
def test_packet_count_is_bounded_regardless_of_shard_count(shards):
    grams = list(np.random.default_rng(0).integers(0, 5000, (3, 100_000), np.uint16))
    packets = ngram_counts._encode_packets(
        ShardedHashTable("", shards), grams, [np.ones(100_000, np.uint8)]
    )
    assert 1 < len(packets) <= 128


def test_hashes_differing_by_one_bit_do_not_collide(tmp_path):
    table = ShardedHashTable(f"file:{tmp_path}/table", 1, whole=True)
    hashes = np.uint64(5) + (np.arange(4, dtype=np.uint64) << np.uint64(32))
    table.write(0, hashes[1:3], [np.array([7, 9], np.uint64)])
    assert table.reader()(hashes).ravel().tolist() == [0, 7, 9, 0]


def test_saved_model_reloads_and_scores_edge_case_rows(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_kneser_ney(docs_df, str(tmp_path))
    assert KneserNeyModel.load(spark, str(tmp_path)) == model
    scored_df = model.score(docs_df).selectExpr(
        "doc_id", "n_tokens", "n_known", "score < 0"
    )
    token_counts = [
        (doc_id, len(split_words(text)) + 1) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        scored_df, [(doc_id, count, count, True) for doc_id, count in token_counts]
    )
    with pytest.raises(FileExistsError):
        fit_kneser_ney(docs_df, str(tmp_path))


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    model = fit_kneser_ney(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


@pytest.mark.parametrize("remote", [False, True])
def test_sharded_hash_table_round_trip(spark, tmp_path, monkeypatch, remote):
    if remote:
        filesystem = arrow_fs.SubTreeFileSystem(
            str(tmp_path), arrow_fs.LocalFileSystem()
        )
        monkeypatch.setattr(
            mapped, "task_filesystem", lambda uri: (filesystem, uri.split("/")[-1])
        )
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    rows = np.column_stack((hashes % 7, hashes >> 20))
    table = ShardedHashTable(f"file:{tmp_path}/table", 5)
    is_stored = (np.arange(len(hashes)) % 2 == 0) & (table.shard_of(hashes) != 3)
    for shard in [0, *range(5)]:
        shard_mask = is_stored & (table.shard_of(hashes) == shard)
        table.write(shard, hashes[shard_mask], list(rows[shard_mask].T))
    files_before = set(Path(SparkFiles.getRootDirectory()).iterdir())
    assert np.array_equal(table.reader(keep=False)(hashes), rows * is_stored[:, None])
    assert set(Path(SparkFiles.getRootDirectory()).iterdir()) == files_before
    assert np.array_equal(table.reader()(hashes), rows * is_stored[:, None])
