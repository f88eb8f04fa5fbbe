"""Flatten OCR documents into lines and words, and union them with editions into a corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions.offsets import (
    let,
    prefix_sums,
    span_index,
    split_into_blocks,
    substring_from_blocks,
)
from linemine.schemas import EDITION_SIDE, OCR_SIDE


def extract_ocr_text(docs: DataFrame) -> DataFrame:
    """Return each document's text, with space-separated words and newline-terminated lines."""
    return docs.select("id", "text")


def explode_line_spans(
    docs: DataFrame, keep_empty: bool = False, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per layout line, with its 1-based line number, span, ID and text.

    With ``keep_empty``, a document without lines produces one row with null line columns.
    ``carried`` lists additional document columns to pass through.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    doc_cols = ("id", *carried)
    line = substring_from_blocks("blocks", "span.start", "span.length")
    entry = f"struct(span.start, span.length, span.id AS lineID, {line} AS line)"
    return (
        docs.selectExpr(*doc_cols, "lineIDs", f"{split_into_blocks('text')} AS blocks")
        .selectExpr(
            *doc_cols,
            f"{explode_fn}(transform(lineIDs, span -> {entry})) AS (index, entry)",
        )
        .selectExpr(*doc_cols, "index + 1 AS line_no", "entry.*")
    )


def split_text_lines(docs: DataFrame, key: str = "id") -> DataFrame:
    """Split each text after every newline, returning each line's ``begin`` offset and ``text``."""
    lines = let(
        f"zip_with({prefix_sums('sizes')}, texts, (to, text) -> struct(to - length(text), text))",
        texts=r"regexp_extract_all(text, '[^\n]*\n|[^\n]+', 0)",
        sizes="transform(texts, line -> length(line))",
    )
    # With a plain inline, Spark infers a filter on the array, which evaluates it two more times.
    return docs.selectExpr(key, f"inline_outer({lines}) AS (begin, text)").filter(
        "text IS NOT NULL"
    )


def explode_word_regions(docs: DataFrame) -> DataFrame:
    """Return one row per word bounding box, with its page, its text and the line it starts on."""
    word = substring_from_blocks("blocks", "region.start", "region.length")
    line_index = span_index("lineIDs", "line_starts", "region.start")
    words = f"transform(page.regions, region -> struct(region, {word} AS word, {line_index} AS line))"
    words_with_line_ids = f"transform({words}, found -> struct(found, get(lineIDs, found.line).id AS lineID))"
    pages = f"transform(pages, page -> struct(page.id AS img, {words_with_line_ids} AS words))"
    return (
        docs.selectExpr(
            "*",
            f"{split_into_blocks('text')} AS blocks",
            "lineIDs.start AS line_starts",
        )
        .selectExpr("id", f"posexplode({pages}) AS (page_index, page)")
        .selectExpr(
            "id",
            "page_index",
            "page.img",
            "posexplode(page.words) AS (word_index, entry)",
        )
        .selectExpr(
            "id",
            "page_index + 1 AS page_no",
            "word_index + 1 AS word_no",
            "img",
            "entry.found.region.start",
            "entry.found.region.length",
            "entry.found.region.coords.*",
            "entry.found.word",
            "entry.found.line + 1 AS line_no",
            "entry.lineID",
        )
    )


def union_tagged_corpus(ocr_docs: DataFrame, editions: DataFrame) -> DataFrame:
    """Union OCR documents and editions, tagged by ``ref``. Layout columns are null for editions."""
    return ocr_docs.withColumn("ref", F.lit(OCR_SIDE)).unionByName(
        editions.withColumn("ref", F.lit(EDITION_SIDE)), allowMissingColumns=True
    )
