"""Learn character confusion costs from the recognizer's alignments to recover noisy OCR lines.

With uniform costs, a line in which every ``e`` was read as ``c`` scores no better than chance. Once
such confusions have a low cost, the line can be distinguished from unrelated text.
"""

import logging
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.alignment import label_text, match_rate, remove_gaps
from linemine.functions.weighted import Costs, realign
from linemine.operators.characters import CHAR_PAIR_KEY, count_char_pairs
from linemine.operators.collation import best_witnesses
from linemine.operators.grams import Collation, GramIndex
from linemine.operators.selection import QUALITY_TESTS

log = logging.getLogger(__name__)

# Minimum fraction of matching characters for a line to be a realignment candidate.
_LOOSE_MATCH_RATE = 0.2

_REALIGNMENT_TYPE = pa.struct(
    {"srcAlg": pa.string(), "dstAlg": pa.string(), "cost": pa.float64()}
)


def realign_lines(lines: DataFrame, costs: Costs) -> DataFrame:
    """Realign ``srcAlg`` and ``dstAlg``. ``score`` is the log odds that they are the same text."""
    # Safe to broadcast: there is one cost per observed character pair, bounded by the alphabet.
    broadcast_costs = lines.sparkSession.sparkContext.broadcast(costs)

    @F.arrow_udf("srcAlg string, dstAlg string, cost double")
    def realign_udf(src: pa.Array, dst: pa.Array) -> pa.Array:
        alignments = list(zip(src.to_pylist(), dst.to_pylist()))
        return pa.array(realign(alignments, broadcast_costs.value), _REALIGNMENT_TYPE)

    return lines.withColumn(
        "new", realign_udf.asNondeterministic()("srcAlg", "dstAlg")
    ).selectExpr(
        "* EXCEPT (srcAlg, dstAlg, new)",
        "new.srcAlg",
        "new.dstAlg",
        "-new.cost AS score",
    )


def fit_costs(lines: DataFrame) -> DataFrame:
    """Estimate the ``cost`` of each character pair in aligned lines, along with its count ``n``.

    A character pair costs the negative log ratio of its observed count to that expected by chance.
    A gap costs the negative log of that character's deletion or insertion rate.
    """
    src_total, dst_total = (
        f"sum(n) OVER (PARTITION BY {column})" for column in CHAR_PAIR_KEY
    )
    counts = count_char_pairs(lines)
    expected = f"""CASE WHEN dst_char = '-' THEN {src_total} WHEN src_char = '-' THEN {dst_total}
        ELSE {src_total} / total * {dst_total} END"""
    return counts.withColumn("total", counts.agg(F.sum("n")).scalar()).selectExpr(
        *CHAR_PAIR_KEY, "n", f"ln(({expected} + 0.5D) / (n + 0.5D)) AS cost"
    )


def fit_costs_until_converged(
    lines: DataFrame, min_score: float, tolerance: float, max_steps: int
) -> tuple[Costs, bool]:
    """Alternate fitting and realigning until the count-weighted mean cost change is in tolerance.

    Returns the costs of all observed pairs, and whether they converged within ``max_steps``.
    """
    costs, training_lines = {}, lines.filter(QUALITY_TESTS["rate"])
    for step in range(1, max_steps + 1):
        fitted = fit_costs(training_lines).collect()
        total_change = sum(
            n * abs(cost - costs.get((src, dst), 0)) for src, dst, n, cost in fitted
        )
        mean_change = total_change / max(sum(pair.n for pair in fitted), 1)
        costs = {(src, dst): cost for src, dst, _, cost in fitted}
        log.info(
            "step %d moved %d costs by %.4f on average", step, len(costs), mean_change
        )
        if mean_change < tolerance:
            return costs, True
        training_lines = realign_lines(lines, costs).filter(F.col("score") >= min_score)
    return costs, False


def refit_alignments(
    corpus: DataFrame,
    config: Collation = Collation(),
    min_score: float = 12.0,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Return the OCR lines whose best witness reaches ``min_score`` under the refitted costs.

    ``matchRate`` comes from the unweighted alignment, and ``recovered`` flags lines that fail the
    default filter's test on that rate. ``settled`` is false if the costs did not converge.
    """
    loose_config = replace(config, min_match=_LOOSE_MATCH_RATE)
    rate = match_rate("matches", remove_gaps("alg2"), remove_gaps("alg"))
    witnesses = best_witnesses(
        GramIndex.of(corpus, loose_config), loose_config
    ).withColumn("matchRate", rate)
    columns = "id", "begin", "src", "alg AS srcAlg", "alg2 AS dstAlg", "matchRate"
    lines = storage.materialize(witnesses.selectExpr(*columns), "lines")
    costs, converged = fit_costs_until_converged(lines, min_score, tolerance, max_steps)
    return (
        realign_lines(lines, costs)
        .filter(F.col("score") >= min_score)
        .withColumns(
            {
                "srcText": label_text("srcAlg"),
                "recovered": ~F.expr(QUALITY_TESTS["rate"]),
            }
        )
        .withColumn("settled", F.lit(converged))
    )
