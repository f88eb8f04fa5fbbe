"""Queries that score aligned lines and select lines and labels for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import GENERATIONS, book_key, extract_generation
from linemine.functions.text import strip
from linemine.operators import dataset, selection
from linemine.operators.layout import locate_lines
from linemine.operators.overlaps import find_overlapping_boxes
from linemine.operators.scoring import rank_lines, score_lines
from linemine.plans.align import Scoring, score_alignments
from linemine.plans.export import get_label_table, upsert_labels
from linemine.queries.collection import Collection
from linemine.sources.tables import read_lines


def locate_aligned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each aligned line with its page and the bounding box of its words."""
    lines_df = locate_lines(Collection(spark, folder).wide("alignments"))
    layout_columns = ("img", "width", "height", "x", "y", "w", "h")
    return lines_df.select(
        "id", "nlines", "begin", "dstLength", *layout_columns, "lineID"
    )


def _materialize_scores(collection: Collection, scoring: Scoring) -> DataFrame:
    output_path = collection.output("lines.json")
    score_alignments(
        collection.spark, collection.path("alignments"), output_path, scoring
    )
    return read_lines(collection.spark, output_path, fields=scoring.fields)


def score_aligned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score the aligned lines with the default settings."""
    return _materialize_scores(Collection(spark, folder), Scoring())


def score_lines_with_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return early-print labels before and after restoring the page's capitalization and long s."""
    scoring = Scoring(
        min_line=10, fix_case=True, fix_long_s=True, fields=("ref int", "shelfmark")
    )
    return _materialize_scores(Collection(spark, folder), scoring).select(
        "id",
        "ref",
        "shelfmark",
        "begin",
        "srcOrig",
        "srcAlg",
        "dstAlg",
        "srcText",
        "matchRate",
    )


def best_lines_from_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Score the alignments and return the top ten training lines per book."""
    filtered_df = selection.filter_by_quality(
        score_lines(Collection(spark, folder).wide("alignments"))
    )
    # Materialize because cap_per_book reads its input twice and scoring is expensive to recompute.
    filtered_df = storage.materialize(
        filtered_df.select("id", "begin", "lineID", "srcText", "matchRate"), "good"
    )
    top_lines_df = selection.cap_per_book(filtered_df, 10)
    return top_lines_df.select(book_key("id").alias("book"), *filtered_df.columns)


def rank_scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all scored lines by descending match rate."""
    lines_df = Collection(spark, folder).table("scored_lines")
    return rank_lines(lines_df.select("id", "begin", "matchRate"))


def top_lines_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten lines per book from the scored lines table."""
    top_lines_df = selection.select_lines(
        Collection(spark, folder).table("scored_lines"), per_book=10
    )
    return top_lines_df.select(
        book_key("id").alias("book"), "id", "lineID", "begin", "srcText", "matchRate"
    )


def balanced_pooled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 lines per physical book across all generations."""
    return selection.cap_per_physical_book(
        Collection(spark, folder).good_lines(), per_book=25
    )


def best_label_per_box(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate labels across generations, keeping the best per image and line box."""
    deduplicated_df = selection.deduplicate_by_box(
        Collection(spark, folder).good_lines()
    )
    return deduplicated_df.select(
        *selection.BOX_KEY, "srcText", "matchRate", "candidates"
    )


def best_label_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best label and its OCR file per image and line ID, across all generations."""
    deduplicated_df = selection.deduplicate_by_line(
        Collection(spark, folder).good_lines()
    )
    return deduplicated_df.select(
        *selection.LINE_KEY, "id", "matchRate", "srcText", "candidates"
    )


def merge_generation_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each generation into the label table in order and return the resulting table."""
    collection = Collection(spark, folder)
    lines_df = collection.table("scored_lines")
    output_path = collection.output("labels")
    for generation in GENERATIONS:
        upsert_labels(
            lines_df.filter(extract_generation("id") == generation),
            output_path,
            generation,
        )
    return (
        get_label_table(spark, output_path)
        .read()
        .withColumnRenamed("inserted_by", "first_generation")
    )


def pooled_overlapping_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """For each pooled box, count the other boxes covering the same line and identify the best."""
    return find_overlapping_boxes(Collection(spark, folder).good_lines())


def assign_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically assign each quality-filtered line to the training or validation split."""
    lines_df = selection.drop_unidentified(Collection(spark, folder).good_lines())
    return dataset.assign_splits(
        lines_df.select(*selection.LINE_KEY).distinct(), selection.LINE_KEY
    )


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each label to the format the trainer expects and flag those that changed."""
    lines_df = dataset.normalize_labels(Collection(spark, folder).table("scored_lines"))
    return lines_df.select(
        "id", "begin", "label", (F.col("label") != strip("srcText")).alias("changed")
    )
