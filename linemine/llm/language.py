"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit-length TF-IDF vector of hashed character n-grams. Spherical
k-means fits a few centroids per language to cover its scripts, spellings or genres, and the
centroid with the highest cosine similarity determines the prediction. A text is rejected if it is
much further from that centroid than training texts of the same length. The threshold depends on
length because short texts are always further away than long ones.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm import arrays
from linemine.llm.fitting import stored_examples, stratified_sample
from linemine.llm.sums import accumulate_in_tasks
from linemine.llm.texts import (
    iter_character_windows,
    filter_documents,
    map_documents,
    iter_text_slices,
    valid_utf8_text,
)
from linemine.session import repartition_if_small

UNDETERMINED = "und"
TOLERANCE = 0.5

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 17
_DIMENSIONS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_EXAMPLES_PER_BIN = 20


def _normalize_char(character: str) -> int:
    """Return the lowercase code point for a letter or mark, and a space for anything else."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


@dataclass(frozen=True)
class _Grams:
    """Hashed n-gram counts for a batch of texts, in compressed sparse row (CSR) layout."""

    dimensions: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Grams":
        """Count the n-grams ending at each letter or word end. Texts without letters have none."""
        cleaned = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "").cast(
            pa.string()
        )
        return reduce(
            cls._plus, cls._by_window(pc.binary_join_element_wise(cleaned, " ", ""))
        )

    @classmethod
    def _by_window(cls, texts: pa.Array) -> Iterator["_Grams"]:
        """Yield n-gram counts per window, carrying trailing characters over as context."""
        overlap = _MAX_NGRAM_LENGTH - 1
        codes = np.full(overlap, _SPACE, np.uint32)
        for window, bounds in iter_character_windows(texts, _normalize_char):
            codes = np.concatenate((codes[-overlap:], window))
            is_word_start = np.roll(codes == _SPACE, 1)
            ends = np.flatnonzero(((codes != _SPACE) | ~is_word_start)[overlap:])
            ngrams = np.empty((len(ends), _MAX_NGRAM_LENGTH), np.uint32)
            hashes = np.zeros_like(codes)
            for length in range(_MAX_NGRAM_LENGTH):
                context = np.where(is_word_start, np.uint32(length), np.roll(hashes, 1))
                hashes = (
                    (context ^ (context >> 15)) * _HASH_MULTIPLIER + codes
                ) * _HASH_MULTIPLIER
                ngrams[:, length] = hashes[overlap:].take(ends) >> (32 - _HASH_BITS)
            yield cls(
                *arrays.value_counts_by_run(
                    ngrams.ravel(), ends.searchsorted(bounds) * _MAX_NGRAM_LENGTH
                )
            )

    def _plus(self, other: "_Grams") -> "_Grams":
        """Merge these counts with those from another window of the same texts."""
        keys = [
            arrays.offsets_to_run_ids(part.offsets) << _HASH_BITS | part.dimensions
            for part in (self, other)
        ]
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(
            inverse, np.concatenate((self.counts, other.counts))
        ).astype(np.int64)
        offsets = keys.searchsorted(np.arange(len(self.offsets)) << _HASH_BITS)
        return _Grams((keys % _DIMENSIONS).astype(np.uint32), counts, offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of letters and word ends in each text."""
        return arrays.sum_by_run(self.counts, self.offsets) // _MAX_NGRAM_LENGTH

    def vectors(self, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's L2-normalized sparse TF-IDF vector as ``(dimensions, values)``."""
        values = np.sqrt(self.counts, dtype=np.float32) * idf[self.dimensions]
        norms = np.sqrt(arrays.sum_by_run(values**2, self.offsets))
        values /= np.repeat(norms, np.diff(self.offsets))
        split_points = self.offsets[1:-1]
        return list(
            zip(np.split(self.dimensions, split_points), np.split(values, split_points))
        )


def _cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ centroids.take(dimensions, axis=0) for dimensions, values in vectors]
    )


def _group_by_language(
    examples: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, _Grams]]:
    """Yield the label, document IDs and n-gram counts for each language in a batch of examples."""
    for language in examples["label"].unique():
        group = examples.filter(pc.equal(examples["label"], language))
        serialized = group["grams"].to_pylist()
        dimensions, counts = (
            np.frombuffer(b"".join(serialized), np.uint32).reshape(-1, 2).T
        )
        offsets = arrays.sizes_to_offsets([len(blob) // 8 for blob in serialized])
        yield language.as_py(), group["doc_id"].to_numpy(), _Grams(
            dimensions, counts, offsets
        )


def _fit_centroids(
    examples: DataFrame, idf: np.ndarray, num_clusters: dict[str, int], max_iter: int
) -> dict[str, np.ndarray]:
    """Run spherical k-means per language, returning up to ``num_clusters`` unit column vectors.

    Tasks add each example to the sum for the nearest centroid of its language. The first iteration
    assigns examples to random clusters.
    """
    offsets = dict(
        zip(num_clusters, arrays.sizes_to_offsets(list(num_clusters.values())))
    )
    shape = (sum(num_clusters.values()), _DIMENSIONS)
    centroids = {}
    sums = None
    for _ in range(max_iter):
        model_bc = examples.sparkSession.sparkContext.broadcast((idf, centroids))

        def update_cluster_sums(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            idf_weights, current_centroids = model_bc.value
            for language, doc_ids, ngrams in _group_by_language(batch):
                vectors = ngrams.vectors(idf_weights)
                if current_centroids:
                    assignments = _cosine_similarities(
                        vectors, current_centroids[language]
                    ).argmax(axis=1)
                else:
                    assignments = arrays.mix64(doc_ids.view(np.uint64)) % np.uint64(
                        num_clusters[language]
                    )
                for (dimensions, values), cluster in zip(vectors, assignments.tolist()):
                    acc[offsets[language] + cluster, dimensions] += values

        previous_sums = sums
        sums = accumulate_in_tasks(examples, update_cluster_sums, shape, few_tasks=True)
        model_bc.destroy()
        for language, start in offsets.items():
            lang_sums = sums[start : start + num_clusters[language]]
            lang_sums = lang_sums[lang_sums.any(axis=1)].T
            centroids[language] = np.ascontiguousarray(
                lang_sums / np.linalg.norm(lang_sums, axis=0), "f4"
            )
        if np.array_equal(previous_sums, sums):
            break
    return centroids


def _nearest_centroid_cosines(
    examples: DataFrame, idf: np.ndarray, centroids: dict[str, np.ndarray]
) -> pa.Table:
    """Collect each example's label, length and cosine with the nearest centroid of its language."""
    model_bc = examples.sparkSession.sparkContext.broadcast((idf, centroids))

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf_weights, centroids_by_lang = model_bc.value
        for language, doc_ids, ngrams in chain.from_iterable(
            map(_group_by_language, batches)
        ):
            cosines = _cosine_similarities(
                ngrams.vectors(idf_weights), centroids_by_lang[language]
            ).max(axis=1)
            columns = (
                [language] * len(doc_ids),
                doc_ids,
                ngrams.lengths.astype(np.int64),
                cosines,
            )
            yield pa.record_batch(
                list(columns), ["label", "doc_id", "length", "cosine"]
            )

    cosines_df = examples.mapInArrow(
        compute_cosines, "label string, doc_id long, length long, cosine float"
    )
    try:
        return cosines_df.toArrow().sort_by("doc_id")
    finally:
        model_bc.destroy()


def _fit_expected_cosine(
    lengths: np.ndarray, cosines: np.ndarray
) -> tuple[float, float]:
    """Fit ``1 / cosine**2 = intercept + slope / length`` to the medians of length bins.

    This models the cosine similarity between a distribution and a sample of ``length`` draws.
    """
    bins = np.array_split(
        np.argsort(lengths), max(1, len(lengths) // _EXAMPLES_PER_BIN)
    )
    inv_lengths = np.array([np.median(1 / lengths[indices]) for indices in bins])
    inv_sq_cosines = np.array([np.median(cosines[indices]) ** -2 for indices in bins])
    intercept = max(1.0, float(inv_sq_cosines.min()) / 2)
    return intercept, float(
        np.max(np.maximum(inv_sq_cosines - intercept, 0) / inv_lengths)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model with IDF weights and one column per centroid.

    For each centroid, ``languages`` holds its label and ``usual`` holds the intercept and slope of
    its expected cosine curve.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: np.ndarray
    examples: dict[str, int] = field(default_factory=dict)
    """The number of documents per language used to fit the centroids."""

    def _classifier(
        self, spark: SparkSession, tolerance: float
    ) -> Callable[[pa.Array], tuple]:
        model_bc = spark.sparkContext.broadcast((self.idf, self.centroids))
        languages = self.languages
        cosine_params = self.usual

        def classify(texts: pa.Array) -> tuple[np.ndarray, ...]:
            idf, centroids = model_bc.value
            ngrams = _Grams.of(texts)
            cosines = _cosine_similarities(ngrams.vectors(idf), centroids)
            lengths = ngrams.lengths
            nearest = cosines.argmax(axis=1)
            score = cosines.max(axis=1).astype(float).clip(0, 1)
            intercept, slope = cosine_params[nearest].T
            min_score = tolerance / np.sqrt(intercept + slope / np.maximum(lengths, 1))
            predictions = np.where(lengths > 0, languages[nearest], UNDETERMINED)
            return predictions, score.round(6), (lengths == 0) | (score < min_score)

        return classify

    def identify(self, docs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its cosine ``score`` and ``rejected`` for each row.

        A text is rejected if its cosine is below ``tolerance`` times the expected cosine for its
        language and length. It is still assigned the nearest language, with ties broken by name.
        Null texts and texts without letters are labelled ``und``, scored 0 and rejected. A model
        fitted without examples labels every text ``und`` and rejects only those same texts. Texts
        are never truncated. Other columns are ignored regardless of their names, and empty input
        returns no rows.
        """
        classify = self._classifier(docs.sparkSession, tolerance)
        return map_documents(
            docs, classify, "lang_pred string, score double, rejected boolean"
        )

    def keep_known(self, docs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
        """Return the rows that ``identify`` does not reject, unchanged."""
        classify = self._classifier(docs.sparkSession, tolerance)
        return filter_documents(docs, lambda texts: ~classify(texts)[-1])


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights over all examples.

    Each task emits one document frequency per dimension. An extra last dimension counts the texts.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_DIMENSIONS + 1, np.int64)
        for _, texts in iter_text_slices(batches):
            counts[:-1] += np.bincount(
                _Grams.of(texts).dimensions, minlength=_DIMENSIONS
            )
            counts[-1] += len(texts)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"dimension": nonzero, "texts": counts[nonzero]})

    partial_df = (
        repartition_if_small(examples)
        .select("text")
        .mapInArrow(count_doc_frequencies, "dimension long, texts long")
    )
    totals = (
        partial_df.groupBy("dimension").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(_DIMENSIONS + 1)
    counts[totals["dimension"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    *,
    centroids: int = 4,
    max_rows: int = 4_000,
    steps: int = 8,
) -> LanguageModel:
    """Fit up to ``centroids`` centroids for each language in the ``label`` column.

    IDF is computed over all labelled documents. The centroids are fitted on a deterministic sample
    of at most ``max_rows`` untruncated documents, stratified evenly by language so that even a
    language with a single document is learned. Rows with a null label or without letters are not
    sampled, and duplicate documents are sampled once. The model takes 0.5 MB per centroid.
    """
    language = F.col(label).cast("string").alias("label")
    labelled_df = docs.select(F.col("doc_id").cast("long"), language, valid_utf8_text())
    labelled_df = labelled_df.filter("label IS NOT NULL")
    idf = _compute_idf(labelled_df)
    eligible_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).fillna(
        {"doc_id": -(2**63)}
    )

    def serialize_ngrams(texts: pa.Array) -> list:
        ngrams = _Grams.of(texts)
        pairs = np.column_stack((ngrams.dimensions, ngrams.counts)).astype(np.uint32)
        return [
            [doc_pairs.tobytes() for doc_pairs in np.split(pairs, ngrams.offsets[1:-1])]
        ]

    with storage.materialized(
        eligible_df.select("doc_id", "label").distinct(), "names"
    ) as keys_df:
        sample_df = eligible_df.join(
            stratified_sample(keys_df, max_rows), keys_df.columns
        )
        with stored_examples(sample_df, serialize_ngrams, "grams binary", max_rows) as (
            examples,
            counts,
        ):
            if not counts:
                zero_centroid = np.zeros((_DIMENSIONS, 1), np.float32)
                accept_all_params = np.array([[np.inf, 0]])
                return LanguageModel(
                    idf, zero_centroid, np.array([UNDETERMINED]), accept_all_params
                )
            num_clusters = {
                lang: min(centroids, 1 + n // _EXAMPLES_PER_BIN)
                for lang, n in counts.items()
            }
            centroids_by_lang = _fit_centroids(examples, idf, num_clusters, steps)
            cosines = _nearest_centroid_cosines(examples, idf, centroids_by_lang)
    languages, cosine_params = [], []
    for language, lang_centroids in centroids_by_lang.items():
        group = cosines.filter(pc.equal(cosines["label"], language))
        params = _fit_expected_cosine(
            group["length"].to_numpy(), group["cosine"].to_numpy()
        )
        languages += [language] * lang_centroids.shape[1]
        cosine_params += [params] * lang_centroids.shape[1]
    centroid_matrix = np.hstack(list(centroids_by_lang.values()))
    return LanguageModel(
        idf, centroid_matrix, np.array(languages), np.array(cosine_params), counts
    )
