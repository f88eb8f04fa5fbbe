"""Reconcile page scans with their OCR output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemine.functions import paths


def _expand_by_generation(images: DataFrame, generations: Sequence[str]) -> DataFrame:
    generation = F.explode(F.lit(list(generations))).alias("generation")
    return images.select(F.col("path").alias("img"), generation).withColumns(
        {
            "book": paths.book_key("img"),
            "alto_path": paths.ocr_output_path("generation", "img"),
        }
    )


def build_page_catalog(
    files: DataFrame, generations: Sequence[str] = paths.GENERATIONS
) -> DataFrame:
    """Return one row per scan and generation, with the scan's book and OCR output path."""
    return _expand_by_generation(files.filter(paths.is_image("path")), generations)


def find_pending_pages(
    images: DataFrame,
    outputs: DataFrame,
    generations: Sequence[str] = paths.GENERATIONS,
    suffixes: Sequence[str] = (".png",),
) -> DataFrame:
    """Return the scans whose OCR output for a generation is ``missing`` or ``empty``.

    ``outputs`` has the ``path`` and ``length`` of the OCR files.
    """
    is_page = F.exists(F.lit(list(suffixes)), lambda suffix: F.endswith("path", suffix))
    expected = _expand_by_generation(images.filter(is_page), generations)
    return (
        expected.join(
            outputs.selectExpr("path AS alto_path", "length"), "alto_path", "left"
        )
        .filter("length IS NULL OR length = 0")
        .selectExpr(
            "img",
            "generation",
            "alto_path",
            "nvl2(length, 'empty', 'missing') AS reason",
        )
    )


def find_stale_outputs(outputs: DataFrame, images: DataFrame) -> DataFrame:
    """Return the OCR files whose source scan is missing (``orphan``) or newer (``outdated``)."""
    scans = (
        images.filter(paths.is_image("path"))
        .groupBy(paths.image_stem("path").alias("stem"))
        .agg(F.max("modificationTime").alias("image_time"))
    )
    ocr_files = outputs.filter(
        paths.is_ocr_file("path") & F.contains("path", F.lit("/"))
    ).select(
        "path",
        F.col("modificationTime").alias("ocr_time"),
        F.regexp_replace(paths.strip_generation("path"), r"\.xml\z", "").alias("stem"),
    )
    reason_expr = "nvl2(image_time, 'outdated', 'orphan') AS reason"
    return (
        ocr_files.join(scans, "stem", "left")
        .filter("image_time IS NULL OR image_time > ocr_time")
        .selectExpr("path", reason_expr, "ocr_time", "image_time")
    )
