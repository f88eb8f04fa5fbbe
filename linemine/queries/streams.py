"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from linemine.plans.export import get_label_table
from linemine.plans.ingest import document_table
from linemine.queries.collection import Collection
from linemine.sources.tables import read_lines
from linemine.streaming import jobs


def stream_ingest_alto(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest rerun OCR batches as a stream and return the latest valid version of each file."""
    collection = Collection(spark, folder)
    output_path = collection.output("documents")
    jobs.ingest_documents(
        collection.stream("alto_reruns", wide=True), output_path
    ).awaitTermination()
    count_exprs = ("size(lineIDs) AS n_lines", "size(pages) AS n_pages")
    documents_df = document_table(spark, output_path).read()
    return documents_df.selectExpr("id", "modificationTime", "text", *count_exprs)


def stream_score_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of alignments, then append and return lines that pass the quality filter."""
    collection = Collection(spark, folder)
    output_path = collection.output("lines")
    jobs.append_good_lines(
        collection.stream("alignments", wide=True), output_path
    ).awaitTermination()
    return read_lines(spark, output_path, "parquet").select(
        "id", "begin", "lineID", "img", "x", "y", "w", "h", "srcText", "matchRate"
    )


def stream_best_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of scored lines into the label table and return the best label per line."""
    collection = Collection(spark, folder)
    output_path = collection.output("labels")
    jobs.keep_best_labels(
        collection.stream("scored_lines"), output_path
    ).awaitTermination()
    return get_label_table(spark, output_path).read().drop("inserted_by", "updates")


def stream_ocr_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of OCR files into daily progress per generation."""
    collection = Collection(spark, folder)
    output_path = collection.output("progress")
    jobs.track_progress(collection.stream("alto_files"), output_path).awaitTermination()
    return (
        jobs.get_progress_table(spark, output_path)
        .read()
        .drop("inserted_by", "updates")
    )
