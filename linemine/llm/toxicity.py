"""Score toxicity severity using cumulative-link ordinal regression on sparse word features.

``P(grade > g) = sigmoid(weights . features - threshold[g])``: all grades share the weights, and
the thresholds are increasing (McCullagh 1980). Each feature is the log-scaled count of a hashed
word. Features are not normalized by text length, so surrounding clean text does not dilute abuse;
regularization keeps the weights of ordinary words near zero instead. The penalty is lower for words
with stronger evidence (Zou 2006), so each insult gets its full weight even if other words already
explain the training examples.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm import arrays
from linemine.llm.fitting import (
    sample_labelled_documents,
    minimize,
    sigmoid,
    stored_examples,
)
from linemine.llm.sums import sum_in_tasks
from linemine.llm.texts import map_documents, tokenize_words

MAX_GRADES = 32

_MIN_EVIDENCE = 3.0
# Bit width of the feature hash space. Hashing bounds the model size without dropping any word.
_FEATURE_BITS = 24


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature of every word and each text's offsets into that array."""
    tokens = tokenize_words(texts)
    return (tokens.hashes >> np.uint64(64 - _FEATURE_BITS)).astype(
        np.int32
    ), tokens.offsets


@dataclass(frozen=True)
class _Features:
    """A sparse (CSR) matrix with one row per text and one column per vocabulary word."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> "_Features":
        features, offsets = _extract_word_features(texts)
        vocab_indices = arrays.lookup_indices(vocabulary, features)
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        offsets = np.searchsorted(in_vocab, offsets)
        columns, counts, offsets = arrays.value_counts_by_run(
            vocab_indices[in_vocab], offsets
        )
        return cls(columns, np.log2(1 + counts), offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.sum_by_run(self.values * weights[self.columns], self.offsets)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: word hashes, their weights, sorted grades and the thresholds between them."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray
    examples: dict[int, int]
    """Number of training documents per grade."""

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, expected ``severity``, ``grade`` and ``probabilities`` for each row.

        ``grade`` is the median of the predicted distribution; ties go to the lower grade. Null or
        empty texts are scored from the thresholds alone. Texts are never truncated. Other columns
        are ignored regardless of their names, and empty input returns no rows.
        """

        def predict(texts: pa.Array) -> tuple:
            scores = _Features.of(texts, self.vocabulary).times(self.weights)
            cdf = sigmoid(self.thresholds - scores[:, None])
            probs = np.diff(cdf, axis=1, prepend=0.0, append=1.0)
            median = self.grades[(cdf < 0.5).sum(axis=1)]
            return (
                (probs * self.grades).sum(axis=1),
                median,
                arrays.matrix_to_list_array(probs),
            )

        output_schema = "severity double, grade int, probabilities array<double>"
        return map_documents(docs, predict, output_schema)


def _select_predictive_features(
    examples: DataFrame, grade_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented above any grade threshold, with their z-scores."""
    n = F.count("*")
    total = sum(grade_counts.values())

    def z_score(grade: int) -> Column:
        base_rate = (
            sum(count for other, count in grade_counts.items() if other > grade) / total
        )
        std_dev = F.sqrt(base_rate * (1 - base_rate) * n * (total - n) / total)
        return F.try_divide(F.count_if(F.col("label") > grade) - n * base_rate, std_dev)

    evidence = F.array_max(F.array(*map(z_score, sorted(grade_counts)[:-1]))).alias(
        "evidence"
    )
    by_word = examples.select("label", F.explode("features").alias("word")).groupBy(
        "word"
    )
    predictive = by_word.agg(evidence, n.alias("n")).filter(
        f"n > 1 AND evidence >= {_MIN_EVIDENCE}"
    )
    selected = predictive.toArrow().sort_by("word")
    return selected["word"].to_numpy(), selected["evidence"].to_numpy()


def _restrict_to_vocabulary(
    examples: DataFrame, vocabulary: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """Return the examples with ``columns`` and scaled ``values`` for in-vocabulary features only."""

    def restrict(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, offsets = arrays.flatten_list_array(batch["features"])
        vocab_indices = arrays.lookup_indices(vocabulary, features)
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        columns = vocab_indices[in_vocab]
        offsets = in_vocab.searchsorted(offsets)
        values = (
            np.log2(1 + arrays.flatten_list_array(batch["counts"])[0][in_vocab])
            * scales[columns]
        )
        list_arrays = arrays.to_list_array(columns, offsets), arrays.to_list_array(
            values, offsets
        )
        names = ["label", "weight", "columns", "values"]
        return pa.record_batch([batch["label"], batch["weight"], *list_arrays], names)

    schema = "label int, weight double, columns array<int>, values array<double>"
    return examples.mapInArrow(lambda batches: map(restrict, batches), schema)


def _compute_loss_terms(
    examples: pa.RecordBatch,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a batch's loss, then its gradient and curvature w.r.t. weights and threshold gaps."""
    columns, offsets = arrays.flatten_list_array(examples["columns"])
    features = _Features(
        columns, arrays.flatten_list_array(examples["values"])[0], offsets
    )
    ranks = grades.searchsorted(examples["label"].to_numpy())
    sample_weights = examples["weight"].to_numpy()
    scores = features.times(weights)
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    upper = sigmoid(cutpoints[ranks + 1] - scores)
    lower = sigmoid(cutpoints[ranks] - scores)
    likelihood = upper - lower + 1e-12
    upper_density = sample_weights * upper * (1 - upper)
    lower_density = sample_weights * lower * (1 - lower)

    def sum_per_weight(score_terms: np.ndarray, power: int) -> np.ndarray:
        terms = np.repeat(score_terms, np.diff(offsets)) * features.values**power
        return np.bincount(columns, terms, len(weights))

    def sum_per_gap(
        upper_terms: np.ndarray, lower_terms: np.ndarray, power: int
    ) -> np.ndarray:
        upper_sums, lower_sums = (
            np.bincount(ranks, terms, len(grades))
            for terms in (upper_terms, lower_terms)
        )
        suffix_sums = np.cumsum((upper_sums[:-1] + lower_sums[1:])[::-1])[::-1]
        return suffix_sums * np.append(1, np.diff(thresholds)) ** power

    return np.concatenate(
        (
            [-sample_weights @ np.log(likelihood)],
            sum_per_weight((upper_density - lower_density) / likelihood, 1),
            sum_per_gap(-upper_density / likelihood, lower_density / likelihood, 1),
            sum_per_weight(upper_density + lower_density, 2),
            sum_per_gap(upper_density, lower_density, 2),
        )
    )


def _fit_ordinal_regression(
    examples: DataFrame,
    grades: np.ndarray,
    num_features: int,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Gaps between thresholds are optimized in log space."""

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, (first_threshold, *log_gaps) = (
            params[:num_features],
            params[num_features:],
        )
        return weights, np.cumsum([first_threshold, *np.exp(np.minimum(log_gaps, 20))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weights, thresholds = unpack(params)
        batch_terms = partial(
            _compute_loss_terms, grades=grades, weights=weights, thresholds=thresholds
        )
        terms = sum_in_tasks(examples, batch_terms, 1 + 2 * len(params), few_tasks=True)
        (loss,), gradient, curvature = np.split(terms, [1, 1 + len(params)])
        smooth_abs = np.hypot(weights, 1)
        gradient[:num_features] += penalty * weights / smooth_abs
        curvature[:num_features] += penalty / smooth_abs
        return loss + penalty * (smooth_abs - 1).sum(), gradient, curvature + 1e-6

    totals = [
        total for _, total in sorted(examples.groupBy("label").sum("weight").collect())
    ]
    cdf = np.cumsum(totals)[:-1] / sum(totals)
    log_odds = np.log(cdf / (1 - cdf))
    initial_params = np.concatenate(
        (np.zeros(num_features), log_odds[:1], np.log(np.diff(log_odds)))
    )
    return unpack(minimize(objective, initial_params, steps))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_rows: int = 20_000,
    penalty: float = 1.0,
    steps: int = 300,
) -> SeverityModel:
    """Fit the model to the integer grades in ``label``; higher grades are more severe.

    Training uses a deterministic sample of at most ``max_rows`` untruncated documents, stratified
    so that rare grades are represented and reweighted to compensate. Every hashed word associated
    with severity gets a weight. Null labels and texts are ignored, and duplicate documents count
    once. With a single grade the model always predicts it; with no examples it predicts grade 0.
    """

    def featurize(texts: pa.Array) -> list[pa.Array]:
        *parts, offsets = arrays.value_counts_by_run(*_extract_word_features(texts))
        return [arrays.to_list_array(part, offsets) for part in parts]

    sample = sample_labelled_documents(docs, labels, label, max_rows)
    feature_schema = "features array<int>, counts array<int>"
    with stored_examples(sample, featurize, feature_schema, max_rows) as (
        examples,
        counts,
    ):
        grades = np.array(list(counts) or [0], np.int32)
        if len(grades) > MAX_GRADES:
            raise ValueError(f"there may be at most {MAX_GRADES} different grades")
        if len(grades) < 2:
            return SeverityModel(
                np.empty(0, np.int32), np.empty(0), grades, np.empty(0), counts
            )
        vocabulary, evidence = _select_predictive_features(examples, counts)
        scales = (evidence / _MIN_EVIDENCE) ** 2
        with storage.materialized(
            _restrict_to_vocabulary(examples, vocabulary, scales), "telling"
        ) as train_df:
            weights, thresholds = _fit_ordinal_regression(
                train_df, grades, len(vocabulary), penalty, steps
            )
    return SeverityModel(vocabulary, weights * scales, grades, thresholds, counts)
