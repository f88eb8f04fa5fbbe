"""Evaluate mined labels and retrained models against manual transcriptions."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import GENERATIONS, extract_generation
from linemine.operators.dataset import normalize_labels
from linemine.operators.documents import explode_line_spans
from linemine.operators.joins import salted_join
from linemine.operators.selection import DEFAULT_FILTER, LINE_KEY

_IMAGES_PER_BUCKET = 50_000


def _normalize_transcriptions(transcriptions: DataFrame) -> DataFrame:
    """Return the distinct normalized texts, as ``label``, for each ``img`` and ``lineID``."""
    distinct_texts = transcriptions.select(*LINE_KEY, "text").dropna().distinct()
    return normalize_labels(distinct_texts, "text").drop("text").distinct()


def evaluate_labels(
    lines: DataFrame, transcriptions: DataFrame, predicate: str = DEFAULT_FILTER
) -> DataFrame:
    """Return the scored lines that have a transcription, flagging whether each label is ``correct``.

    A label is correct if, after normalization, it equals any transcription of its line. ``good``
    indicates whether the line passes the filter, and ``band`` is its match rate in whole tenths.
    """
    ground_truth = _normalize_transcriptions(transcriptions).groupBy(
        F.struct(*LINE_KEY).alias("line")
    )
    ground_truth = ground_truth.agg(F.collect_list("label").alias("truths"))
    joined = salted_join(
        lines.withColumn("line", F.struct(*LINE_KEY)), ground_truth, "line"
    )
    return normalize_labels(joined.filter("truths IS NOT NULL")).selectExpr(
        "* EXCEPT (line, truths, label)",
        f"({predicate}) IS TRUE AS good",
        "array_contains(truths, label) IS TRUE AS correct",
        "int(floor(10 * matchRate)) AS band",
    )


def compute_precision_by_band(evaluated_lines: DataFrame) -> DataFrame:
    """Compute the number of ``labels`` and their ``precision`` for each ``band`` and ``good``."""
    return evaluated_lines.groupBy("band", "good").agg(
        F.expr("count(*) AS labels"),
        F.expr("count_if(correct) / count(*) AS precision"),
    )


def _sum_edits_per_image(
    docs: DataFrame, transcriptions: DataFrame, generations: Sequence[str]
) -> DataFrame:
    """Sum edits per ``generation`` and ``img``, over lines the previous generation also recognized."""
    ground_truth = _normalize_transcriptions(transcriptions).groupBy(*LINE_KEY)
    ground_truth = ground_truth.agg(
        F.expr("min(label) AS truth"), F.expr("count(*) AS versions")
    )
    first_line = F.expr("min(struct(id, line_no, line)).line AS line")
    lines = explode_line_spans(
        docs.selectExpr("*", "get(pages, 0).id AS img"), carried=["img"]
    ).dropna()
    predictions = lines.groupBy(
        *LINE_KEY, extract_generation("id").alias("generation")
    ).agg(first_line)
    predictions = predictions.filter(F.col("generation").isin(*generations)).hint(
        "merge"
    )
    joined = predictions.join(
        ground_truth.filter("versions = 1 AND truth != ''"), list(LINE_KEY)
    )
    edits = (
        "map_from_entries(collect_list(struct(generation, levenshtein(label, truth))))"
    )
    by_line = normalize_labels(joined, "line").groupBy(*LINE_KEY, "truth")
    by_line = by_line.agg(F.expr(edits).alias("edits"))
    generation_pairs = [
        F.struct(F.lit(a).alias("old"), F.lit(b).alias("new"))
        for a, b in pairwise(generations)
    ]
    compared = by_line.select("*", F.inline(F.array(*generation_pairs))).selectExpr(
        "new AS generation", "img", "truth", "edits[old] AS old", "edits[new] AS new"
    )
    sums = (
        "count(*) lines",
        "sum(length(truth)) chars",
        "sum(old) old_edits",
        "sum(new) new_edits",
    )
    return compared.dropna().groupBy("generation", "img").agg(*map(F.expr, sums))


def _bootstrap_gains(images: DataFrame, draws: int, seed: int) -> DataFrame:
    """Compute the ``gain`` on ``draws`` bootstrap resamples of each ``generation``'s images.

    Each resample is exactly the size of the original set. Images are hashed into buckets, only the
    bucket sizes are collected to the driver, and each bucket then samples its allocation locally.
    """
    num_buckets = max(1, math.ceil(images.count() / _IMAGES_PER_BUCKET))
    images = images.withColumn("bucket", F.pmod(F.xxhash64("img"), F.lit(num_buckets)))
    bucket_sizes = {}
    for generation, bucket, size in (
        images.groupBy("generation", "bucket").count().collect()
    ):
        bucket_sizes.setdefault(generation, np.zeros(num_buckets, int))[bucket] = size

    def resample(group: pa.Table) -> pa.Table:
        generation = group["generation"][0].as_py()
        bucket = group["bucket"][0].as_py()
        chars, old_edits, new_edits = group.sort_by("img").select(
            ["chars", "old_edits", "new_edits"]
        )
        values = np.column_stack((old_edits.to_numpy() - new_edits.to_numpy(), chars))
        # The shared seed makes every bucket compute the same multinomial allocation.
        shared_rng, bucket_rng = (
            np.random.default_rng([seed, stream]) for stream in (0, bucket + 1)
        )
        total, sums = bucket_sizes[generation].sum(), []
        for _ in range(draws):
            sample_size = shared_rng.multinomial(
                total, bucket_sizes[generation] / total
            )[bucket]
            sums.append(
                values[bucket_rng.integers(len(values), size=sample_size)].sum(axis=0)
            )
        columns = [generation] * draws, np.arange(draws), *np.transpose(sums)
        return pa.table(columns, ["generation", "draw", "saved", "chars"])

    partial_sums = images.groupBy("generation", "bucket").applyInArrow(
        resample, "generation string, draw long, saved long, chars long"
    )
    return partial_sums.groupBy("generation", "draw").agg(
        F.expr("sum(saved) / sum(chars) AS gain")
    )


def estimate_retraining_gain(
    docs: DataFrame,
    transcriptions: DataFrame,
    generations: Sequence[str] = GENERATIONS,
    draws: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each generation's reduction in character error rate over the previous generation.

    The two are compared on transcribed lines that both recognized and whose transcriptions agree.
    ``low`` and ``high`` give a 95% confidence interval for ``gain``. The bootstrap resamples whole
    images, because errors are correlated across the lines of a page.
    """
    images = storage.materialize(
        _sum_edits_per_image(docs, transcriptions, generations), "edits"
    )
    sums = (
        F.sum(name).alias(name) for name in ("lines", "chars", "old_edits", "new_edits")
    )
    totals = images.groupBy("generation").agg(F.count("*").alias("images"), *sums)
    bounds = (
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY gain) AS {name}")
        for name, quantile in (("low", 0.025), ("high", 0.975))
    )
    intervals = _bootstrap_gains(images, draws, seed).groupBy("generation").agg(*bounds)
    gains = totals.selectExpr("*", "(old_edits - new_edits) / chars AS gain")
    return gains.join(intervals.hint("merge"), "generation")
