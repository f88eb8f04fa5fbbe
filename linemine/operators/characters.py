"""Character-level OCR error statistics, using the mined labels as ground truth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemine.functions.alignment import alignment_columns
from linemine.functions.paths import GENERATIONS, extract_generation, physical_book_key
from linemine.functions.text import split_chars, strip, normalize_unicode
from linemine.operators.dataset import normalize_labels
from linemine.operators.selection import deduplicate_by_box, filter_by_quality
from linemine.session import repartition_fixed

CHAR_PAIR_KEY = ["src_char", "dst_char"]


def count_char_pairs(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Count (as ``n``) each aligned pair of edition and OCR characters, including gaps."""
    valid_lines = lines.filter("length(srcAlg) = length(dstAlg)")
    alignments = valid_lines.select(
        *keys, alignment_columns("srcAlg", "dstAlg").alias("columns")
    )
    pairs = alignments.selectExpr("* EXCEPT (columns)", "inline_outer(columns)").dropna(
        subset=CHAR_PAIR_KEY
    )
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("n"))


def compute_char_confusions(lines: DataFrame) -> DataFrame:
    """Return confusions per generation, each with its ``share`` of the edition character's count."""
    counts = count_char_pairs(lines, extract_generation("id").alias("generation"))
    total = F.sum("n").over(Window.partitionBy("generation", "src_char"))
    return counts.withColumn("share", F.col("n") / total).filter("src_char != dst_char")


def compute_error_rates(lines: DataFrame) -> DataFrame:
    """Compute the character error rate of the OCR text against the labels, per generation and book."""
    texts = lines.select(
        "id", strip("srcText").alias("label"), strip("dstText").alias("read")
    )
    return (
        texts.filter("label != '' AND read IS NOT NULL")
        .groupBy(
            extract_generation("id").alias("generation"),
            physical_book_key("id").alias("book"),
        )
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(if(label = read, 0, levenshtein(label, read))) AS edits"),
            F.expr("sum(length(label)) AS chars"),
        )
        .selectExpr("*", "edits / chars AS error_rate")
    )


def build_label_alphabet(
    lines: DataFrame, first_generation: str = GENERATIONS[0]
) -> DataFrame:
    """Return the code points used in the filtered, deduplicated and normalized labels.

    ``is_new`` flags code points that the initial model never produced, which training must add.
    """
    labels = normalize_labels(deduplicate_by_box(filter_by_quality(lines)))
    char_counts = (
        labels.select(split_chars("label").alias("all"))
        .selectExpr(
            "stack(2, all, false, array_distinct(all), true) AS (characters, once)"
        )
        .selectExpr("explode(characters) AS character", "once")
        .groupBy(F.expr("ascii(character) AS code_point"))
        .agg(
            F.expr("count_if(NOT once) AS occurrences"),
            F.expr("count_if(once) AS labels"),
        )
    )
    first_generation_lines = lines.filter(
        F.startswith("id", F.lit(f"{first_generation}/"))
    )
    known_code_points = (
        first_generation_lines.select(
            F.explode(split_chars("dstText")).alias("character")
        )
        .distinct()
        .select(F.explode(split_chars(normalize_unicode("character"))).alias("part"))
        .selectExpr("ascii(part) AS code_point", "false AS is_new")
        .distinct()
    )
    return char_counts.join(known_code_points, "code_point", "left").fillna(
        True, "is_new"
    )


def fit_error_model(counts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Estimate ``prob``, P(OCR character | edition character), from ``count_char_pairs`` output.

    Every pair gets ``smoothing`` pseudocounts, so unseen confusions have a small nonzero probability.
    The model's size depends on the alphabet, not on the data volume.
    """
    totals = (
        counts.selectExpr("stack(2, src_char, n, dst_char, 0L) AS (src_char, n)")
        .groupBy("src_char")
        .agg(F.sum("n").alias("total"))
    )
    alphabet = totals.agg(F.collect_list("src_char")).scalar()
    pairs = repartition_fixed(totals).select(
        "*", F.size(alphabet).alias("size"), F.explode(alphabet).alias("dst_char")
    )
    prob_expr = (
        f"(coalesce(n, 0) + {smoothing}D) / (total + {smoothing}D * size) AS prob"
    )
    return pairs.join(counts, CHAR_PAIR_KEY, "left").selectExpr(
        *CHAR_PAIR_KEY, prob_expr
    )


def compute_log_loss(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row with the mean negative log probability of the aligned pairs the model covers."""
    return counts.join(model, CHAR_PAIR_KEY).selectExpr(
        "coalesce(sum(n), 0) AS examples", "sum(-ln(prob) * n) / sum(n) AS loss"
    )
