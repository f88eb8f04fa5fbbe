"""Validate alignments before mining labels from them, and recover the lines they skip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine.functions.alignment import HYPHEN, alignment_columns, label_text
from linemine.functions.text import flatten_newlines, strip
from linemine.operators.search import find_closest_substrings, find_first_occurrences


def _to_label_text(text_col: str) -> Column:
    """Normalize plain text so it can be compared with the output of ``label_text``."""
    return flatten_newlines(F.replace(text_col, F.lit(HYPHEN), F.lit("-")))


def alignment_problems(alignments: DataFrame, editions: DataFrame) -> DataFrame:
    """Return each invalid witness with its first ``problem`` and 1-based position ``wit_no``."""
    witnesses = (
        alignments.selectExpr("id", "inline(lines)")
        .selectExpr("id", "begin", "text", "posexplode(wits) AS (index, wit)")
        .withColumns({"src": F.col("wit.id"), "needle": label_text("wit.alg")})
    )
    occurrences = find_first_occurrences(
        witnesses, editions.withColumn("text", _to_label_text("text"))
    )
    problem_expr = """CASE
        WHEN src IS NULL OR wit.matches IS NULL OR wit.alg IS NULL OR wit.alg2 IS NULL
            THEN 'null_field'
        WHEN length(wit.alg) != length(wit.alg2) THEN 'unequal_length'
        WHEN array_contains(matching, '-') THEN 'double_gap'
        WHEN wit.matches != size(matching) THEN 'wrong_matches'
        WHEN known IS NULL THEN 'unknown_edition'
        WHEN at IS NULL THEN 'not_in_edition'
        WHEN NOT whole THEN 'partial_line' END"""
    matching = F.filter(
        alignment_columns("wit.alg", "wit.alg2"),
        lambda c: c["src_char"] == c["dst_char"],
    )
    return (
        witnesses.join(
            occurrences.selectExpr("*", "true known").hint("merge"),
            ["src", "needle"],
            "left",
        )
        .withColumn("matching", matching["src_char"])
        .withColumn("whole", label_text("wit.alg2") == _to_label_text("text"))
        # Explode drops valid witnesses; a filter would scan their alignments three more times.
        .selectExpr(
            "id",
            "begin",
            "index + 1 AS wit_no",
            "src",
            f"explode(array_compact(array({problem_expr}))) AS problem",
        )
    )


def find_better_witnesses(alignments: DataFrame) -> DataFrame:
    """Return lines where a later witness has more matches than the first, which scoring uses."""
    lines = (
        alignments.selectExpr("id", "inline(lines)")
        .filter("size(wits) > 1")
        .selectExpr("*", "transform(wits, wit -> coalesce(wit.matches, 0)) AS matches")
        .selectExpr("*", "int(array_position(matches, array_max(matches))) AS best_no")
        .filter("best_no > 1")
    )
    return lines.select(
        "id",
        "begin",
        F.expr("wits[0].id AS first_src"),
        F.expr("element_at(wits, best_no).id AS best_src"),
        "best_no",
        F.expr("array_max(matches) - matches[0] AS gain"),
        label_text(F.expr("element_at(wits, best_no).alg")).alias("best_label"),
    )


def _group_unaligned_lines(alignments: DataFrame) -> DataFrame:
    """Group consecutive ``lines`` without witnesses into runs, with the adjacent lines' editions."""

    def build_boundary_expr(offset: int) -> str:
        neighbour_unaligned = f"coalesce(get(bare, n + {offset}), false)"
        return f"array_compact(transform(bare, (is_bare, n) -> if(is_bare > {neighbour_unaligned}, n, null)))"

    run_expr = """struct(
        slice(lines, first + 1, last - first + 1) AS lines,
        get(get(lines, first - 1).wits, 0).id AS before_src,
        get(get(lines, last + 1).wits, 0).id AS after_src)"""
    unaligned_expr = (
        "transform(lines, line -> (size(line.wits) > 0) IS NOT TRUE) AS bare"
    )
    return alignments.selectExpr("id", "lines", unaligned_expr).selectExpr(
        "id",
        f"inline(zip_with({build_boundary_expr(-1)}, {build_boundary_expr(1)}, (first, last) -> {run_expr}))",
    )


def find_unaligned_runs(alignments: DataFrame) -> DataFrame:
    """Return runs of OCR text not aligned to any edition, which show where editions are missing."""
    return _group_unaligned_lines(alignments).selectExpr(
        "id",
        "lines[0].begin AS begin",
        "size(lines) AS n_lines",
        "array_join(lines.text, '') AS text",
        "before_src",
        "after_src",
    )


def align_skipped_lines(
    alignments: DataFrame,
    editions: DataFrame,
    min_length: int = 20,
    characters_per_edit: int = 5,
) -> DataFrame:
    """Label unaligned lines by fuzzy search over the full editions of the nearest aligned lines."""
    candidates = (
        _group_unaligned_lines(alignments)
        .selectExpr(
            "id",
            "array_distinct(array(before_src, after_src)) AS near",
            "inline(lines)",
        )
        .select(
            "id", "begin", strip("text").alias("needle"), F.explode("near").alias("src")
        )
        .filter(f"length(needle) >= {min_length}")
    )
    flat_editions = editions.withColumn("text", flatten_newlines("text"))
    matches = find_closest_substrings(candidates, flat_editions, characters_per_edit)
    return (
        candidates.join(matches.hint("merge"), ["src", "needle"])
        .groupBy("id", "begin")
        .agg(F.expr("min(struct(edits, src, piece)) AS best"))
        .selectExpr("id", "begin", "best.src", "best.edits", "best.piece AS label")
    )
