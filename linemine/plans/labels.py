"""Jobs that label OCR lines with the closest text in any edition and write them as alignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.markup import DEFAULT_MARKER
from linemine.functions.paths import is_ocr_file
from linemine.operators.collation import with_witnesses
from linemine.operators.near_lines import (
    LineSearch,
    closest_labels,
    labels_to_witnesses,
)
from linemine.plans.ingest import quarantine_of, screened
from linemine.schemas import OCR_SIDE
from linemine.sinks.tables import write_table
from linemine.sources.editions import read_editions
from linemine.sources.files import read_files


def label_documents(
    docs: DataFrame,
    editions: DataFrame,
    output_path: str,
    config: LineSearch = LineSearch(),
    format: str = "parquet",
) -> DataFrame:
    """Write one alignment record per OCR document for scoring, and return the closest labels."""
    labels = closest_labels(docs, editions, config)
    records = with_witnesses(
        docs.withColumn("ref", F.lit(OCR_SIDE)), labels_to_witnesses(labels)
    )
    write_table(records, output_path, format)
    return labels


def label_files(
    spark: SparkSession,
    ocr_path: str,
    editions_path: str,
    output_path: str,
    config: LineSearch = LineSearch(),
    format: str = "parquet",
    work_dir: str | None = None,
    marker: str = DEFAULT_MARKER,
) -> DataFrame:
    """Read ALTO files and marked-up editions from file sources and run ``label_documents``."""
    files = read_files(spark, ocr_path, work_dir, is_ocr_file("path"))
    with (
        screened(files, quarantine_of(output_path)) as docs,
        storage.materialized(
            read_editions(spark, editions_path, work_dir, marker), "editions"
        ) as editions,
    ):
        return label_documents(docs, editions, output_path, config, format)
