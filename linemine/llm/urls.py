"""Classify URLs by rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score
is the difference of their per-character log-likelihoods, calibrated to the probability that it is
acceptable. Everything here is a DataFrame expression; no Python runs on the executors.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine import storage
from linemine.operators.joins import lookup
from linemine.session import repartition_fixed

ALLOW, BLOCK = "allow", "block"

_OPENING, _CLOSING = "\x02", "\x03"
_CLASS_LABELS = ("accepted", "rejected")
_UNSEEN_CHAR_PROB = 1 / 256
_CALIBRATION_FOLDS = 5
_URL_CHUNK_SIZE = 64
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match each URL to its longest matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The host follows the
    first ``://`` and is lowercased. A URL that is null or has no ``://`` gets an empty host and
    path. Block rules win ties on length. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    url, url_pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, url_pattern, 1)
    parsed = pages.select("page_id", F.col("url").cast("string")).select(
        "*",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), outcome)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    with_outcome = parsed.withColumn(
        "outcome", F.coalesce(*map(match_rule, sorted_rules), no_match)
    )
    return with_outcome.select(*parsed.columns, "outcome.*")


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Return a ``gram`` per ``url`` character and end marker, with ``order`` characters of context.

    Long URLs are first split into overlapping chunks because ``substring`` is linear in its offset.
    """
    padded = F.concat(F.lit(_OPENING * order), F.lower("url"), F.lit(_CLOSING))
    chunk_pattern = (
        rf"(?s)(?=(.{{{order + 1},{order + _URL_CHUNK_SIZE}}})).{{1,{_URL_CHUNK_SIZE}}}"
    )
    chunk = F.explode(F.regexp_extract_all(padded, F.lit(chunk_pattern)))
    chunks = repartition_fixed(urls, "url").withColumn("stretch", chunk).drop("url")
    positions = chunks.withColumn(
        "at", F.expr(f"explode(sequence(1, length(stretch) - {order}))")
    )
    gram = F.expr(f"substring(stretch, at, {order + 1})")
    return positions.withColumn("gram", gram).drop("stretch", "at")


def _explode_suffixes(grams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with its ``suffix`` and ``context``."""
    with_depth = grams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    return with_depth.selectExpr(
        "*", "right(gram, depth + 1) suffix", "left(suffix, depth) context"
    )


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of character n-grams and their contexts, with calibration parameters."""

    order: int
    suffixes: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0

    def _gram_ratios(self, grams: DataFrame) -> DataFrame:
        """Return the log-likelihood ratio for the last character of each distinct n-gram.

        Witten-Bell smoothing interpolates each context with the next shorter one, giving the
        shorter one more weight when more distinct characters follow the longer one. A context that
        is missing from a model has no effect.
        """
        steps = _explode_suffixes(repartition_fixed(grams, "gram"), self.order)
        steps = lookup(
            lookup(steps, self.contexts, "context"), self.suffixes, "suffix"
        ).fillna(0)
        count_cols = [
            f"{label}{suffix}"
            for label in _CLASS_LABELS
            for suffix in ("", "_total", "_kinds")
        ]
        sorted_steps = F.array_sort(F.collect_list(F.struct("depth", *count_cols)))
        accepted, rejected = (
            f"""aggregate(steps, {_UNSEEN_CHAR_PROB}D, (shorter, s) -> if(s.{label}_total = 0, shorter,
                (s.{label} + s.{label}_kinds * shorter) / (s.{label}_total + s.{label}_kinds)))"""
            for label in _CLASS_LABELS
        )
        steps_by_gram = steps.groupBy("gram").agg(sorted_steps.alias("steps"))
        return steps_by_gram.selectExpr("gram", f"ln({accepted} / {rejected}) AS ratio")

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the per-character ``log_ratio`` and ``p_accept`` for each distinct ``url``.

        Null URLs are treated as empty strings. Each distinct n-gram is evaluated only once.
        """
        distinct_urls = urls.select(
            F.coalesce("url", F.lit("")).alias("url")
        ).distinct()
        keyed = storage.materialize(
            distinct_urls.withColumn("key", F.unhex(F.md5("url"))), "urls"
        )
        grams = _grams(keyed, self.order)
        with storage.materialized(
            grams.select("gram").distinct(), "grams"
        ) as distinct_grams:
            scored_grams = lookup(grams, self._gram_ratios(distinct_grams), "gram")
        # Sum as decimals so the result does not depend on row order.
        mean = F.sum(F.col("ratio").cast("decimal(18, 12)")).cast("double") / F.count(
            "*"
        )
        ratios = keyed.join(
            scored_grams.groupBy("key").agg(mean.alias("log_ratio")).hint("merge"),
            "key",
        )
        log_odds = self.slope * F.col("log_ratio") + self.intercept
        return ratios.select(
            "url", "log_ratio", (0.5 + 0.5 * F.tanh(log_odds / 2)).alias("p_accept")
        )


def fit_uncalibrated_url_model(
    examples: DataFrame, *, order: int = 5, min_context: int = 2
) -> UrlModel:
    """Fit both models without calibration, deriving lower-order counts from the longest n-grams."""
    grams = _grams(examples.selectExpr("url", "accepted AS ok"), order).groupBy("gram")
    grams = grams.agg(
        F.expr("count_if(ok) AS accepted"), F.expr("count_if(NOT ok) AS rejected")
    )
    suffixes = _explode_suffixes(grams, order).groupBy("suffix", "context")
    suffixes = suffixes.agg(*(F.sum(label).alias(label) for label in _CLASS_LABELS))
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("context")
    for label in _CLASS_LABELS:
        total = F.sum(label).over(context_window)
        suffixes = suffixes.withColumns(
            {
                f"{label}_total": F.when(total >= min_context, total).otherwise(0),
                f"{label}_kinds": F.count_if(F.col(label) > 0).over(context_window),
            }
        )
    counts = storage.materialize(
        suffixes.filter("accepted_total + rejected_total > 0"), "url-model"
    )
    contexts = counts.drop("suffix", *_CLASS_LABELS).distinct()
    return UrlModel(order, counts.select("suffix", *_CLASS_LABELS), contexts)


def fit_url_model(
    examples: DataFrame, *, order: int = 5, min_context: int = 2
) -> UrlModel:
    """Fit and calibrate both models on the distinct rows of ``url`` and boolean ``accepted``.

    Each character is predicted from up to ``order`` preceding characters, using the longest context
    seen at least ``min_context`` times in that class. A fifth of the URLs are held out and scored,
    and one Gaussian per class with a pooled variance converts scores to probabilities. If either
    class has fewer than two held-out URLs, the ratio is left uncalibrated. Rows containing nulls
    are ignored. If either class has no training examples, every probability is 0.5.
    """
    rows = examples.select("url", "accepted").dropna().distinct()
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    with storage.materialized(rows, "url-examples") as rows:
        model = fit_uncalibrated_url_model(
            rows.filter(~is_holdout), order=order, min_context=min_context
        )
        if rows.filter(~is_holdout).select("accepted").distinct().count() < 2:
            return replace(model, slope=0.0)
        scored = rows.filter(is_holdout).join(
            model.score(rows.filter(is_holdout)), "url"
        )
        moments = map(
            F.expr, ("count(*) n", "avg(log_ratio) mean", "var_pop(log_ratio) v")
        )
        class_stats = scored.groupBy("accepted").agg(*moments).filter("n > 1").collect()
    if len(class_stats) < 2:
        return model
    neg, pos = sorted(class_stats)
    variance = max(_MIN_VARIANCE, (pos.n * pos.v + neg.n * neg.v) / (pos.n + neg.n - 2))
    slope = max(0.0, pos.mean - neg.mean) / variance
    intercept = math.log(pos.n / neg.n) - slope * (pos.mean + neg.mean) / 2
    return replace(model, slope=round(slope, 6), intercept=round(intercept, 6))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``apply_rules`` columns for each input row, with a ``verdict`` for every URL.

    A URL that matches no rule is allowed if its ``p_accept`` is at least ``threshold``. For rule
    matches, ``p_accept`` and ``log_ratio`` are null. If no model is given, one is trained on the
    rule verdicts. Null URLs are scored as empty strings, and long URLs are never truncated. Other
    columns are ignored regardless of their names, and empty input returns no rows.
    """
    rule_results = storage.materialize(apply_rules(pages, rules), "ruled-urls")
    if model is None:
        model = fit_url_model(
            rule_results.withColumn("accepted", F.col("verdict") == ALLOW)
        )
    join_key = F.unhex(F.md5(F.coalesce("url", F.lit("")))).alias("key")
    unmatched = rule_results.filter("rule IS NULL")
    scores = model.score(unmatched).select(join_key, "log_ratio", "p_accept")
    scored = lookup(unmatched.select("*", join_key), scores, "key").drop("key")
    verdict = F.when(F.col("p_accept") >= threshold, ALLOW).otherwise(BLOCK)
    classified = scored.withColumn("verdict", verdict)
    return classified.unionByName(
        rule_results.filter("rule IS NOT NULL"), allowMissingColumns=True
    )
