"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman 1998).

Spark counts every n-gram in the training texts, without pruning. The counts are stored in sharded
hash tables on shared storage, which the scoring tasks memory-map, so the model is never collected
or broadcast and scoring needs no shuffle. If the model is too large for every machine to map,
lookups are instead routed to the tasks that map their shards, which gives the same scores.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linemine import storage
from linemine.llm import arrays
from linemine.llm.hash_arrays import ShardedHashTable
from linemine.llm.ngram_counts import Stream, count_ngrams, count_words, row_width
from linemine.llm.routed import map_with_lookups
from linemine.llm.texts import select_id_and_text, map_documents
from linemine.session import get_parallelism, repartition_if_small

_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_METADATA_FILE = "model.json"
_SLICE_BYTES = 2 << 20
_TOKENS_AT_ONCE = 1 << 19


def discounts(totals: list[int]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts 1 to 4.

    Falls back to fixed discounts if too few n-grams leave an estimate undefined or out of range.
    """
    count_of_counts = np.array(totals[:4], float)
    counts = np.arange(1, 4)
    if count_of_counts.all():
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = (
            counts - (counts + 1) * scale * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


def _get_vocabulary_table(folder: str, num_shards: int) -> ShardedHashTable:
    return ShardedHashTable(f"{folder}/words", num_shards, whole=True)


def _get_ngram_tables(
    folder: str, order: int, num_shards: int
) -> list[ShardedHashTable]:
    return [
        ShardedHashTable(f"{folder}/{n}-grams", num_shards) for n in range(1, order + 1)
    ]


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model, with the total and distinct token counts of its training data."""

    folder: str
    word_shards: int
    gram_shards: int
    tokens: int
    distinct_tokens: int
    totals: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        metadata_json = storage.read_text_file(spark, f"{folder}/{_METADATA_FILE}")
        if metadata_json is None:
            raise FileNotFoundError(f"{folder} holds no finished language model")
        return cls(
            **json.loads(metadata_json)
            | {"folder": storage.qualify_path(spark, folder)}
        )

    def _weights(self, n: int, rows: np.ndarray) -> np.ndarray:
        """Return each n-gram's discounted count, plus its total and backoff mass as a context."""
        rows = rows.astype(np.int64)
        discounted = rows[:, 0] - discounts(self.totals[n - 1]).take(
            rows[:, 0], mode="clip"
        )
        if n == len(self.totals):
            return discounted[:, None]
        return np.column_stack(
            (discounted, rows[:, 1], rows[:, 2:] @ discounts(self.totals[n])[1:])
        )

    def _probabilities(
        self, stream: Stream, ngram_readers: list[Callable]
    ) -> np.ndarray:
        """Return each token's interpolated probability.

        The base distribution is uniform over the vocabulary plus one unknown word.
        """
        n1, n2, *n3_plus, total = self.totals[0]
        backoff_mass = discounts(self.totals[0])[1:] @ (n1, n2, sum(n3_plus))
        probs = np.full(len(stream.codes), 1 / (self.distinct_tokens + 1))
        token_ids = stream.ids[stream.codes]
        unigram_hashes = arrays.hash_columns([stream.ids])
        hashes = unigram_hashes[stream.codes]
        weights = ngram_readers[0](unigram_hashes).take(stream.codes, axis=0)
        for next_reader in [*ngram_readers[1:], None]:
            np.divide(
                weights[:, 0] + backoff_mass * probs, total, out=probs, where=total > 0
            )
            if next_reader:
                total = np.roll(weights[:, 1], 1)
                backoff_mass = np.roll(weights[:, 2], 1)
                hashes = arrays.hash_columns([token_ids], np.roll(hashes, 1))
                weights = next_reader(hashes)
        return probs

    def _log_probabilities(
        self, stream: Stream, ngram_readers: list[Callable]
    ) -> np.ndarray:
        """Compute log10 probabilities in windows that overlap to preserve n-gram context."""
        log_probs = np.empty(len(stream.codes))
        for start in range(0, len(log_probs), _TOKENS_AT_ONCE):
            overlap = min(start, len(ngram_readers) - 1)
            end = start + _TOKENS_AT_ONCE
            window = replace(stream, codes=stream.codes[start - overlap : end])
            log_probs[start:end] = np.log10(
                self._probabilities(window, ngram_readers)[overlap:]
            )
        return log_probs

    def _scores(self, texts: pa.Array, readers: list[Callable]) -> list[np.ndarray]:
        stream = Stream.of(texts, readers[0], len(self.totals))
        base_log_probs = np.log10(
            (stream.counts + 1) / (self.tokens + self.distinct_tokens + 1)
        )
        log_probs = self._log_probabilities(stream, readers[1:])
        per_token = (
            True,
            stream.counts[stream.codes] > 0,
            base_log_probs[stream.codes],
            log_probs,
        )
        is_token = stream.codes > 0
        sums = [
            arrays.sum_by_run(values * is_token, stream.offsets) for values in per_token
        ]
        return [*sums, 10 ** (-sums[-1] / sums[0])]

    def score(
        self, docs: DataFrame, *, mapped_tokens: int = 2_000_000_000
    ) -> DataFrame:
        """Return ``doc_id`` and the text's log10 probability as ``score`` for each input row.

        Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a
        null or empty text has only the end token. The output also includes ``n_tokens``,
        ``n_known`` (in-vocabulary tokens), ``perplexity`` and ``base_score`` (the log10 probability
        under an add-one unigram model). Texts are never truncated. Other columns are ignored
        regardless of their names, and empty input returns no rows.

        A model takes about five bytes per training token. Above ``mapped_tokens`` training tokens,
        each task maps at most one shard of a table at a time, but texts and lookups are shuffled.
        """
        order, readers = len(self.totals), []
        vocab_spec = _get_vocabulary_table(self.folder, self.word_shards), 2, np.asarray
        ngram_specs = [
            (table, row_width(n, order), partial(self._weights, n))
            for n, table in enumerate(
                _get_ngram_tables(self.folder, order, self.gram_shards), 1
            )
        ]
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        if self.tokens > mapped_tokens:
            return map_with_lookups(
                docs, [[vocab_spec], ngram_specs], self._scores, schema, _SLICE_BYTES
            )

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            if not readers:
                readers.extend(
                    table.reader(decode)
                    for table, _, decode in (vocab_spec, *ngram_specs)
                )
            return self._scores(texts, readers)

        return map_documents(docs, score_batch, schema, _SLICE_BYTES)


def fit_kneser_ney(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    shard_tokens: int = 1_500_000,
) -> KneserNeyModel:
    """Fit a model on all of ``docs`` and write it to a new ``folder`` (default: a scratch folder).

    One shard is created per ``shard_tokens`` training tokens, which bounds memory use per task.
    Duplicate rows are counted each time, and null text is treated as empty. A model fitted on empty
    input contains only the unknown word, so it assigns every text probability 1.
    """
    spark = docs.sparkSession
    if folder and storage.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = storage.qualify_path(
        spark, folder or storage.create_scratch_dir(spark, "language-model")
    )
    storage.make_dir(spark, folder)
    texts = repartition_if_small(select_id_and_text(docs)).select("text")
    vocabulary = _get_vocabulary_table(folder, get_parallelism(spark))
    num_tokens, num_distinct = count_words(texts, vocabulary)
    num_shards = 1 + num_tokens // shard_tokens
    totals = count_ngrams(
        texts, vocabulary, _get_ngram_tables(folder, order, num_shards)
    )
    model = KneserNeyModel(
        folder, vocabulary.shards, num_shards, num_tokens, num_distinct, totals
    )
    storage.write_text_file(
        spark, f"{folder}/{_METADATA_FILE}", json.dumps(asdict(model))
    )
    return model
