"""Shared classifier training utilities: folds, stratified sampling and a small optimizer.

Training examples stay in Spark. Each optimizer step is one job in which tasks aggregate their own
partitions, so a sample is limited only by document count, regardless of document length.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.llm.texts import TextTransform, select_id_and_text, map_texts
from linemine.operators.joins import lookup
from linemine.session import get_parallelism

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 600

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def stratified_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` from distinct ``doc_id``, ``label`` rows.

    The sample is roughly balanced across labels, so a rare label contributes all its rows. Every
    label is represented as long as there are at most ``max_rows`` labels. The ``weight`` column has
    mean 1 and restores the original label proportions.
    """
    random_value = F.xxhash64("doc_id") / 2.0**64
    label_stats = labels.groupBy("label").agg(
        F.count("*").alias("size"), F.min(random_value).alias("first")
    )
    # A uniform random value scaled by the label's row count approximates the rank within the label.
    approx_rank = (random_value - F.col("first")) * F.col("size")
    sampled = (
        lookup(labels, label_stats, "label")
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_rows)
    )
    inverse_sampling_rate = F.col("size") / F.count("*").over(
        Window.partitionBy("label")
    )
    weight = F.expr("stands_for / avg(stands_for) OVER () AS weight")
    return F.broadcast(
        sampled.withColumn("stands_for", inverse_sampling_rate).select(
            *labels.columns, weight
        )
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and ``weight`` for a ``stratified_sample`` of documents.

    Only ids are ranked and broadcast, so no text is shuffled. Rows with a null id, label or text
    are dropped. If a document has several labels, the maximum is used.
    """
    docs = select_id_and_text(docs.filter("text IS NOT NULL"))
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return docs.join(
        stratified_sample(storage.materialize(matched_labels, "labelled"), max_rows),
        "doc_id",
    )


@contextmanager
def stored_examples(
    sample: DataFrame, featurize: TextTransform, feature_schema: str, max_rows: int
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield a sample's materialized features, one row per document and label, and label counts."""
    n_partitions = min(
        get_parallelism(sample.sparkSession), 1 + max_rows // _EXAMPLES_PER_TASK
    )
    deduplicated = map_texts(sample, featurize, feature_schema).dropDuplicates(
        ["doc_id", "label"]
    )
    partitioned = deduplicated.repartition(n_partitions, "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    with storage.materialized(partitioned, "examples") as examples:
        label_counts = dict(sorted(examples.groupBy("label").count().collect()))
        log.info("fitting to so many examples by label: %s", label_counts)
        yield examples, label_counts


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_iter: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize ``objective`` in few evaluations, until the relative improvement is within ``tolerance``.

    ``objective`` returns its value, gradient and Hessian. With a full Hessian matrix, this uses
    Newton's method. With only the diagonal, it uses L-BFGS with that diagonal as a preconditioner.
    """
    point, (value, gradient, hessian) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(
        maxlen=12 * (hessian.ndim == 1)
    )
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if hessian.ndim == 2:
            direction = np.linalg.solve(hessian, direction)
        elif history:
            step, grad_diff = history[-1]
            direction = (
                direction
                / hessian
                * (step @ grad_diff)
                / (grad_diff @ (grad_diff / hessian))
            )
        else:
            direction = direction / hessian
            direction *= min(1, value / max(-gradient @ direction, 1e-12))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(20):
            next_value, next_gradient, hessian = objective(point + direction)
            if next_value <= value + 1e-4 * gradient @ direction + 1e-12:
                break
            direction = direction / 3
        else:
            break
        if direction @ (next_gradient - gradient) > 1e-12:
            history.append((direction, next_gradient - gradient))
        point = point + direction
        improvement = value - next_value
        value, gradient = next_value, next_gradient
        if improvement <= tolerance * max(1.0, abs(value)):
            break
    return point
