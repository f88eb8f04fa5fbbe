"""Detect scribal variants: words that the scribe wrote differently from the edition.

OCR errors change with retraining, but the text on the page does not. If all generations agree on
a reading that differs from the edition, the mined label for that line is likely wrong.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.alignment import GAP, HYPHEN
from linemine.functions.offsets import let
from linemine.functions.paths import book_key, extract_generation
from linemine.functions.text import SPACE_CLASS
from linemine.operators.joins import salted_join
from linemine.operators.selection import DEFAULT_FILTER, QUALITY_TESTS


def extract_word_variants(src_col: str = "srcAlg", dst_col: str = "dstAlg") -> Column:
    """Return the ``lemma`` and ``reading`` of each word that differs between two aligned strings.

    Words are split only where both strings have whitespace, so either value may be empty or
    contain a space.
    """
    whitespace = f"'{SPACE_CLASS}'"

    def build_word_expr(chars_var: str) -> str:
        raw_word = f"array_join(slice({chars_var}, cuts[n] + 2, cut - cuts[n] - 1), '')"
        return f"btrim(translate({raw_word}, '{HYPHEN}{GAP}', '-'), {whitespace})"

    is_boundary = (
        f"contains({whitespace}, character) AND contains({whitespace}, theirs[at])"
    )
    boundaries = f"array_compact(transform(ours, (character, at) -> if({is_boundary}, at, null)))"
    word_pair = f"struct({build_word_expr('ours')} AS lemma, {build_word_expr('theirs')} AS reading)"
    word_pairs = f"transform(slice(cuts, 2, size(cuts)), (cut, n) -> {word_pair})"
    variants_expr = let(
        f"filter({word_pairs}, pair -> pair.lemma != pair.reading)",
        ours=f"array_remove(split({src_col}, ''), '')",
        theirs=f"array_remove(split({dst_col}, ''), '')",
        cuts=f"array(-1) || {boundaries} || array(size(ours))",
    )
    return F.expr(f"if({src_col} = {dst_col}, array(), {variants_expr})")


@storage.stored("variants")
def scribal_variants(
    lines: DataFrame, min_generations: int = 2, predicate: str = DEFAULT_FILTER
) -> DataFrame:
    """Return the variants shared by all ``generations`` that aligned a line with an edition.

    Only complete scored lines that pass the match rate check count, and duplicates have no effect.
    ``good`` is true if a line with the variant passes ``predicate`` and would be used for training.
    ``books`` counts the books with the same variant of the same edition, which can indicate a
    shared spelling convention.
    """
    valid_lines = lines.filter(QUALITY_TESTS["rate"]).filter(
        "length(srcAlg) = length(dstAlg)"
    )
    valid_lines = valid_lines.dropna(subset=["img", "lineID", "src"]).select(
        F.struct("img", "lineID", "src").alias("line"),
        extract_generation("id").alias("generation"),
        F.expr(f"({predicate}) IS TRUE AS good"),
        extract_word_variants().alias("pairs"),
    )
    generation_count = F.count_distinct("generation").cast("int")
    candidates = (
        valid_lines.selectExpr("line", "generation", "good", "inline_outer(pairs)")
        .filter("lemma IS NOT NULL")
        .groupBy("line", "lemma", "reading")
        .agg(generation_count.alias("generations"), F.bool_or("good").alias("good"))
        .filter(F.col("generations") >= min_generations)
    )
    generations_per_line = valid_lines.groupBy("line").agg(
        generation_count.alias("heard")
    )
    variants = salted_join(
        storage.materialize(candidates, "shown"), generations_per_line, "line"
    )
    variants = variants.filter("generations = heard").selectExpr(
        "line.*", "struct(line.src, lemma, reading) AS variant", "generations", "good"
    )
    variants = storage.materialize(variants, "agreed")
    book_counts = variants.groupBy("variant").agg(
        F.count_distinct(book_key("img")).alias("books")
    )
    return salted_join(variants, book_counts, "variant").select(
        "img",
        "lineID",
        "src",
        "variant.lemma",
        "variant.reading",
        "generations",
        "good",
        "books",
    )
