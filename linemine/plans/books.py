"""Job that assembles the full text of each book from OCR files and mined labels::

<output>/texts/<book>/text.txt   the book's lines, newline-terminated
<output>/lines                   the source OCR file of each line in those files
<output>.quarantine              invalid OCR files, with the reason for rejection
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import (
    GENERATIONS,
    extract_generation,
    is_ocr_file,
    physical_book_key,
)
from linemine.operators.books import book_output_path, book_lines, get_latest_documents
from linemine.operators.selection import (
    DEFAULT_FILTER,
    deduplicate_by_line,
    filter_by_quality,
)
from linemine.plans.ingest import quarantine_of, screened
from linemine.sinks.files import write_files
from linemine.sinks.tables import write_table
from linemine.sources.files import read_files
from linemine.sources.tables import read_table

BOOK_LINE_SCHEMA = (
    "book string, line_no bigint, start bigint, id string, begin int, from_edition boolean, "
    "text string, file string"
)


def assemble_books(
    lines: DataFrame,
    ocr_path: str,
    output_path: str,
    generations: Sequence[str] = GENERATIONS,
    predicate: str = DEFAULT_FILTER,
) -> None:
    """Write each book's text from a file source with one folder per generation.

    ``generations`` is ordered oldest first. Labels are the best scored ``lines`` that pass
    ``predicate``. A page whose latest file is invalid falls back to an earlier generation, and a
    book with no lines gets an empty file.
    """
    spark = lines.sparkSession
    generation_filter = extract_generation("path").isin(*generations)
    files = read_files(spark, ocr_path, where=generation_filter & is_ocr_file("path"))
    with screened(files, quarantine_of(output_path)) as docs:
        labels = deduplicate_by_line(filter_by_quality(lines, predicate))
        assembled = book_lines(get_latest_documents(docs, generations), labels)
        storage.move_to_backup(spark, output_path)
        write_table(
            assembled.withColumn("file", book_output_path()), f"{output_path}/lines"
        )
        empty_parts = docs.select(
            physical_book_key("id"), F.lit(0), F.lit("")
        ).distinct()
        parts = assembled.selectExpr(
            "book", "line_no part", r"text || '\n' content"
        ).union(empty_parts)
        write_files(
            parts.withColumn("path", book_output_path()), f"{output_path}/texts"
        )
    storage.mark_complete(spark, output_path)


def read_book_lines(spark: SparkSession, output_path: str) -> DataFrame:
    return read_table(spark, f"{output_path}/lines", BOOK_LINE_SCHEMA, "parquet")
