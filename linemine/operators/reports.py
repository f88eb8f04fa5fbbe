"""Reports on scored lines: quality filter results, and yield per book and generation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine.functions.paths import (
    GENERATIONS,
    extract_generation,
    physical_book_key,
    strip_generation,
)
from linemine.operators.documents import explode_line_spans
from linemine.operators.selection import DEFAULT_FILTER, LINE_KEY, QUALITY_TESTS


def _generation_index(generations: Sequence[str]) -> Column:
    """Return the zero-based index of ``id``'s generation, or -1 if it is not listed."""
    return (
        F.array_position(F.lit(list(generations)), extract_generation("id")) - 1
    ).cast("int")


def build_rejection_report(lines: DataFrame) -> DataFrame:
    """Count lines per generation that pass the default filter, fail each test, or fail just one."""
    fail_exprs = {
        name: f"({predicate}) IS NOT TRUE" for name, predicate in QUALITY_TESTS.items()
    }
    num_failures = " + ".join(f"int({expr})" for expr in fail_exprs.values())
    return lines.groupBy(extract_generation("id").alias("generation")).agg(
        F.expr("count(*) AS lines"),
        F.expr(f"count_if({num_failures} = 0) AS kept"),
        *(
            F.expr(f"count_if({expr}) AS fail_{name}")
            for name, expr in fail_exprs.items()
        ),
        F.expr(f"count_if({num_failures} = 1) AS fail_one"),
    )


def sweep_thresholds(
    lines: DataFrame,
    rate_percents: Sequence[int] = (50, 60, 70, 80, 90),
    gap_limits: Sequence[int] = (2, 4, 6),
) -> DataFrame:
    """Count the rows, images and distinct lines that pass each pair of thresholds.

    Each pair gets its own columns, aggregated per line and then per image, to avoid exploding rows.
    """
    threshold_grid = list(enumerate(product(rate_percents, gap_limits)))
    base_filter = " AND ".join(
        QUALITY_TESTS[name] for name in ("lead", "tail", "length")
    )
    line_aggs, image_aggs, total_aggs = [], [], []
    for i, (percent, gap) in threshold_grid:
        line_aggs.append(
            f"count_if(matchRate > {percent / 100}D AND maxGap < {gap}) AS kept{i}"
        )
        image_aggs.append(f"sum(kept{i}) AS kept{i}")
        image_aggs.append(
            f"count_if(kept{i} > 0 AND img IS NOT NULL AND lineID IS NOT NULL) ids{i}"
        )
        total_aggs.append(f"""struct({percent} AS rate_pct, {gap} AS gap_limit,
                coalesce(sum(kept{i}), 0) AS kept,
                count_if(kept{i} > 0 AND img IS NOT NULL) AS images,
                coalesce(sum(ids{i}), 0) AS distinct_lines)""")
    return (
        lines.filter(base_filter)
        .groupBy(*LINE_KEY)
        .agg(*map(F.expr, line_aggs))
        .groupBy("img")
        .agg(*map(F.expr, image_aggs))
        .selectExpr(f"array({', '.join(total_aggs)}) AS settings")
        .selectExpr("inline(settings)")
    )


def compute_match_rate_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute ``matchRate`` quantiles per generation, within a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "matchRate", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        lines.filter("matchRate IS NOT NULL")
        .groupBy(extract_generation("id").alias("generation"))
        .agg(quantiles.alias("rate"), F.count("*").alias("lines"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("generation", "inline(arrays_zip(pct, rate))", "lines")
    )


def compute_book_yield(
    lines: DataFrame, generations: Sequence[str] = GENERATIONS
) -> DataFrame:
    """Count aligned and good lines per book and generation, with the gain over the previous one."""
    doc_stats = (
        lines.groupBy("id", "begin")
        .agg(
            F.expr("max(nlines) AS nlines"),
            F.expr(f"bool_or({DEFAULT_FILTER}) AS good"),
        )
        .groupBy("id")
        .agg(
            *map(
                F.expr,
                ["max(nlines) nlines", "count(*) aligned", "count_if(good) good"],
            )
        )
    )
    total_aggs = [
        "count(*) docs",
        "coalesce(sum(nlines), 0) ocr_lines",
        "sum(aligned) aligned",
        "sum(good) good",
    ]
    previous_window = Window.partitionBy("book").orderBy("number").rangeBetween(-1, -1)
    return (
        doc_stats.withColumn("number", _generation_index(generations))
        .filter("number >= 0")
        .groupBy(
            physical_book_key("id").alias("book"),
            extract_generation("id").alias("generation"),
            "number",
        )
        .agg(*map(F.expr, total_aggs))
        .withColumn("good_share", F.try_divide("good", "ocr_lines"))
        .withColumn("gain", F.col("good") - F.sum("good").over(previous_window))
        .drop("number")
    )


def compute_line_changes(
    lines: DataFrame, generations: Sequence[str] = GENERATIONS
) -> DataFrame:
    """Return each physical line's best match rate per generation and its retraining ``outcome``."""
    last_idx = len(generations) - 1
    rate_aggs = [
        f"max(if(number = {i}, matchRate, null)) AS rate{i}"
        for i in range(last_idx + 1)
    ]
    passing_generation = f"if({DEFAULT_FILTER}, number, null)"
    outcome = f"""CASE WHEN first_good IS NULL THEN 'never' WHEN last_good < {last_idx} THEN 'lost'
        WHEN first_good = 0 THEN 'held' ELSE 'won' END AS outcome"""
    return (
        lines.dropna(subset=list(LINE_KEY))
        .withColumn("number", _generation_index(generations))
        .filter("number >= 0 AND contains(id, '/')")
        .groupBy(*LINE_KEY)
        .agg(
            *map(F.expr, rate_aggs),
            F.expr(f"min({passing_generation}) AS first_good"),
            F.expr(f"max({passing_generation}) AS last_good"),
        )
        .selectExpr("*", outcome)
    )


def compute_ocr_drift(
    docs: DataFrame, generations: Sequence[str] = GENERATIONS
) -> DataFrame:
    """Measure how each OCR document's lines differ from the same page in the previous generation.

    Lines are paired by ID, keeping the first of any duplicates. Each document is exploded into the
    new side of one generation pair and the old side of the next, so the input is read only once.
    """
    last_idx = len(generations) - 1
    exploded_lines = (
        explode_line_spans(docs.filter("contains(id, '/')"), keep_empty=True)
        .withColumns(
            {"number": _generation_index(generations), "page": strip_generation("id")}
        )
        .selectExpr("*", "explode(array(number, number + 1)) AS pair")
        .filter(f"pair BETWEEN 1 AND {last_idx}")
    )
    line_pairs = exploded_lines.groupBy("page", "pair", "lineID").agg(
        F.expr("min(struct(line_no, line)) FILTER (WHERE number < pair) AS old"),
        F.expr("min(struct(line_no, line, id)) FILTER (WHERE number = pair) AS new"),
    )
    is_changed = "lineID IS NOT NULL AND old.line != new.line"
    return (
        line_pairs.groupBy("page", "pair")
        .agg(
            F.expr("max(new.id) AS id"),
            F.expr(
                "count(lineID) FILTER (WHERE old IS NOT NULL AND new IS NOT NULL) AS shared"
            ),
            F.expr("count(lineID) FILTER (WHERE new IS NULL) AS only_old"),
            F.expr("count(lineID) FILTER (WHERE old IS NULL) AS only_new"),
            F.expr(f"count_if({is_changed}) AS changed"),
            F.expr(
                f"sum(if({is_changed}, levenshtein(old.line, new.line), 0)) AS edits"
            ),
            F.expr("count(old) > 0 AS has_old"),
        )
        .filter("has_old AND id IS NOT NULL")
        .drop("page", "pair", "has_old")
    )
