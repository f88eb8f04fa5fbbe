"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its potential depends on its own features and on those of the lines
before and after it, and neighbouring labels are coupled. Forward-backward gives each line's
probability of being good, and a document's quality is their mean, weighted by line length.

Only documents are labelled, so the labels of lines are latent: training maximizes the likelihood
of the documents' labels under that weighted mean.
"""

import unicodedata
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linemine.functions.text import SPACE_CLASS
from linemine.llm import arrays
from linemine.llm.fitting import (
    sample_labelled_documents,
    minimize,
    sigmoid,
    stored_examples,
)
from linemine.llm.sums import sum_in_tasks
from linemine.llm.texts import (
    iter_character_windows,
    filter_documents,
    map_documents,
    words,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _EMPHASIS, _PUNCTUATION, _SYMBOL = range(
    9
)
_NUM_CHAR_CLASSES = _SYMBOL + 1
# Sentence ends, commas and their like, and exclamation and question marks, in several scripts.
_PUNCTUATION_CLASSES = {".。۔।": _STOP, ",;:،؛、，": _PAUSE, "!?！？؟": _EMPHASIS}
_NUM_FEATURES = _NUM_CHAR_CLASSES + 8
_PERTURBATION = 1e-5


def _classify_char(character: str) -> int:
    for marks, kind in _PUNCTUATION_CLASSES.items():
        if character in marks:
            return kind
    if character.isspace():
        return _SPACE
    letter = _UPPER if character.isupper() else _LOWER
    kinds = {"L": letter, "M": _LOWER, "N": _DIGIT, "P": _PUNCTUATION}
    return kinds.get(unicodedata.category(character)[0], _SYMBOL)


def _count_char_classes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's number of characters of each class, and the classes of its first and last."""
    counts = np.zeros((len(lines), _NUM_CHAR_CLASSES), np.int32)
    first, last = np.full((2, len(lines)), _SPACE, np.uint8)
    for classes, bounds in iter_character_windows(lines, _classify_char):
        low = bounds.searchsorted(0, "right") - 1
        high = bounds.searchsorted(len(classes))
        bounds = bounds[low : high + 1]
        cells = (
            arrays.offsets_to_run_ids(bounds.clip(0, len(classes))) * _NUM_CHAR_CLASSES
            + classes
        )
        found = np.bincount(cells, minlength=(high - low) * _NUM_CHAR_CLASSES)
        counts[low:high] += found.reshape(-1, _NUM_CHAR_CLASSES)
        for edge, places in ((first, bounds[:-1]), (last, bounds[1:] - 1)):
            inside = np.flatnonzero((places >= 0) & (places < len(classes)))
            edge[low + inside] = classes[places[inside]]
    return counts, first, last


@dataclass(frozen=True)
class Lines:
    """The lines of some documents: their features and lengths, and each document's offsets."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split at newlines. Lines are measured without the white space around them."""
        split = pc.split_pattern(texts, "\n")
        offsets = arrays.sizes_to_offsets(split.value_lengths().to_numpy())
        lines = pc.utf8_trim_whitespace(split.flatten())
        lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        counts, first, last = _count_char_classes(lines)
        tokens = words(lines)
        pairs = tokens.shingles(2)
        stutters = np.append(False, tokens.hashes[1:] == tokens.hashes[:-1])[
            : len(tokens.hashes)
        ]
        stutters[tokens.offsets[:-1][tokens.sizes > 0]] = False
        contents = arrays.sum_by_run(tokens.hashes, tokens.offsets)
        contents += arrays.offsets_to_run_ids(offsets).view(np.uint64)
        _, kinds, copies = np.unique(contents, return_inverse=True, return_counts=True)
        per_word = 1 / np.maximum(tokens.sizes, 1)
        columns = (
            np.sqrt(counts / np.maximum(lengths, 1)[:, None]),
            np.log1p(np.minimum(lengths, 1000)) / 8,
            np.log1p(np.minimum(lengths * per_word, 50)) / 4,
            arrays.sum_by_run(stutters, tokens.offsets) * per_word,
            (tokens.sizes - tokens.as_sets().sizes) * per_word,
            (pairs.sizes - pairs.as_sets().sizes) * per_word,
            copies[kinds] > 1,
            first == _UPPER,
            last == _STOP,
        )
        features = np.column_stack([column.astype(np.float32) for column in columns])
        features[lengths == 0] = 0
        return cls(features, lengths, offsets)

    @property
    def follows(self) -> np.ndarray:
        """Whether each line has a line before it in its document."""
        follows = np.ones(len(self.lengths), bool)
        follows[self.offsets[:-1]] = False
        return follows

    @property
    def shares(self) -> np.ndarray:
        """Each line's share of its document's length."""
        totals = np.maximum(arrays.sum_by_run(self.lengths, self.offsets), 1)
        return self.lengths / np.repeat(totals, np.diff(self.offsets))

    def weighted(self, centre: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each line's score, from a constant and the centred features of it and its neighbours."""
        roles = weights[1:].reshape(3, -1).T
        follows = self.follows
        own, before, after = ((self.features - centre) @ roles).T * (self.lengths > 0)
        return (
            weights[0]
            + own
            + np.roll(before, 1) * follows
            + np.roll(after * follows, -1)
        )

    def by_weight(self, centre: np.ndarray, by_score: np.ndarray) -> np.ndarray:
        """Turn derivatives by the lines' scores into each document's by the weights."""
        follows, starts = self.follows, self.offsets[:-1]
        own = (self.features - centre) * (self.lengths > 0)[:, None]
        roles = (
            by_score,
            np.roll(by_score * follows, -1),
            np.roll(by_score, 1) * follows,
        )
        sums = (np.add.reduceat(own * role[:, None], starts) for role in roles)
        return np.column_stack((np.add.reduceat(by_score, starts), *sums))


def _rescaled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply 2 x 2 matrices that are stacked along the last axis, and rescale the products."""
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum(axis=(0, 1))


def _prefix_products(steps: np.ndarray) -> np.ndarray:
    """All prefix products, by halving, so that a million lines take twenty array operations."""
    count = steps.shape[-1]
    if count < 2:
        return steps
    pairs = _prefix_products(_rescaled_matmul(steps[..., 0:-1:2], steps[..., 1::2]))
    running = steps.copy()
    running[..., 1::2] = pairs
    running[..., 2::2] = _rescaled_matmul(
        pairs[..., : (count - 1) // 2], steps[..., 2::2]
    )
    return running


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the probability that it is good and that its label equals the one before.

    A labelling's log weight is the sum of ``scores`` over its good lines, plus ``couplings`` over
    the lines that agree with their predecessor. A coupling of 0 separates two documents.
    """
    good = sigmoid(scores)
    potentials = np.stack((1 - good, good))
    stay = sigmoid(couplings)

    def filtered(potentials: np.ndarray, stay: np.ndarray) -> np.ndarray:
        transitions = np.array([[stay, 1 - stay], [1 - stay, stay]])
        return _prefix_products(transitions * potentials).sum(axis=0)

    before = np.roll(filtered(potentials, stay), 1, axis=1)
    onwards = filtered(potentials[:, ::-1], np.roll(stay, -1)[::-1])[:, ::-1]
    agreeing = before * stay * onwards
    differing = before[::-1] * (1 - stay) * onwards
    total = (agreeing + differing).sum(axis=0)
    return (agreeing[1] + differing[1]) / total, agreeing.sum(axis=0) / total


@dataclass(frozen=True)
class QualityModel:
    """A fitted field. Every input row is judged by itself, whether it is repeated or not."""

    centre: np.ndarray
    weights: np.ndarray
    coupling: float
    examples: dict[int, int] = field(default_factory=dict)
    """How many documents of each label it was fitted to."""

    def _good(self, lines: Lines) -> np.ndarray:
        scores = lines.weighted(self.centre, self.weights)
        return forward_backward(scores, self.coupling * lines.follows)[0]

    def _scores(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        lines = Lines.of(texts)
        good = self._good(lines)
        filled = lines.lengths > 0
        sums = (good * lines.shares, filled, filled & (good < 0.5))
        score, n_lines, n_bad = (
            arrays.sum_by_run(values, lines.offsets) for values in sums
        )
        return score.round(10), n_lines, n_bad

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, the quality ``score`` from 0 to 1, and ``n_lines`` and ``n_bad_lines``.

        Blank lines weigh nothing and are not counted, so a null, empty or blank text scores 0.
        Texts of any length are read whole. Other columns are ignored, whatever their names, and an
        empty table gives no rows.
        """
        return map_documents(
            docs, self._scores, "score double, n_lines long, n_bad_lines long"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows that score at least ``threshold``, unchanged."""
        return filter_documents(docs, lambda texts: self._scores(texts)[0] >= threshold)

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and, line by line, the ``marginals`` and whether they reach 0.5 (``good``)."""

        def derive(texts: pa.Array) -> list[pa.Array]:
            lines = Lines.of(texts)
            good = self._good(lines).round(10)
            return [
                arrays.to_list_array(values, lines.offsets)
                for values in (good, good >= 0.5)
            ]

        return map_documents(
            docs, derive, "marginals array<double>, good array<boolean>"
        )


def _examples_to_lines(examples: pa.RecordBatch) -> Lines:
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return Lines(
        features.reshape(-1, _NUM_FEATURES),
        *arrays.flatten_list_array(examples["lengths"]),
    )


def _weighted_feature_sums(examples: pa.RecordBatch) -> np.ndarray:
    """The sums for a mean in which documents count by their weight, not by their length."""
    lines = _examples_to_lines(examples)
    shares = lines.shares * np.repeat(
        examples["weight"].to_numpy(), np.diff(lines.offsets)
    )
    return np.append(shares @ lines.features, shares.sum())


def _compute_loss_terms(
    examples: pa.RecordBatch, centre: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Some documents' negative log-likelihood, its gradient, and their Fisher information."""
    lines = _examples_to_lines(examples)
    weights = examples["weight"].to_numpy()
    is_good = examples["label"].to_numpy() > 0
    follows = lines.follows
    shares = lines.shares
    scores = lines.weighted(centre, parameters[:-1])
    couplings = parameters[-1].clip(-20, 20) * follows
    good, agree = forward_backward(scores, couplings)
    # The marginals' Jacobian is symmetric, so one nudged pass gives the gradients (Domke 2010).
    moved_good, moved_agree = forward_backward(
        scores + _PERTURBATION * shares, couplings
    )
    by_coupling = arrays.sum_by_run((moved_agree - agree) * follows, lines.offsets)
    slopes = np.column_stack((lines.by_weight(centre, moved_good - good), by_coupling))
    slopes /= _PERTURBATION
    quality = arrays.sum_by_run(good * shares, lines.offsets)
    if_good = quality + 1e-4
    if_bad = 1 - quality + 1e-4
    loss = -weights @ np.log(np.where(is_good, if_good, if_bad))
    gradient = weights / np.where(is_good, -if_good, if_bad) @ slopes
    information = slopes.T * (weights / (if_good * if_bad)) @ slopes
    return np.concatenate(([loss], gradient, information.ravel()))


def _fit_crf(
    examples: DataFrame, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray, float]:
    sums = sum_in_tasks(
        examples, _weighted_feature_sums, _NUM_FEATURES + 1, few_tasks=True
    )
    # Neighbours and the coupling are held back more, so that a line is judged mainly by itself.
    penalties = penalty * np.repeat([1, 10], [1 + _NUM_FEATURES, 2 * _NUM_FEATURES + 1])
    centre, n = sums[:-1] / sums[-1], len(penalties)

    def objective(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        summand = partial(_compute_loss_terms, centre=centre, parameters=point)
        terms = sum_in_tasks(examples, summand, 1 + n + n * n, few_tasks=True)
        (loss,), gradient, information = np.split(terms, [1, 1 + n])
        curvature = information.reshape(n, n) + np.diag(penalties)
        return (
            loss + 0.5 * penalties @ point**2,
            gradient + penalties * point,
            curvature,
        )

    parameters = minimize(objective, np.zeros(n), steps)
    return centre, parameters[:-1], float(parameters[-1].clip(-20, 20))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = 5_000,
    penalty: float = 0.05,
    steps: int = 60,
) -> QualityModel:
    """Fit the field to documents whose ``label`` is 1 (good) or 0 (bad), by Fisher scoring.

    It learns from a repeatable, stratified sample of at most ``max_rows`` whole documents. A very
    long one counts like any other. Null labels and blank texts teach nothing, and a repeated
    document counts once. Without any example, every line is good with probability 0.5.
    """

    def derive(texts: pa.Array) -> list:
        lines = Lines.of(texts)
        features = [
            own.tobytes() for own in np.split(lines.features, lines.offsets[1:-1])
        ]
        return [features, arrays.to_list_array(lines.lengths, lines.offsets)]

    filled = docs.filter(docs["text"].rlike(f"[^{SPACE_CLASS}]"))
    sample = sample_labelled_documents(filled, labels, label, max_rows)
    added = "features binary, lengths array<long>"
    with stored_examples(sample, derive, added, max_rows) as (examples, counts):
        if not counts:
            return QualityModel(
                np.zeros(_NUM_FEATURES), np.zeros(1 + 3 * _NUM_FEATURES), 0.0
            )
        return QualityModel(*_fit_crf(examples, penalty, steps), counts)
