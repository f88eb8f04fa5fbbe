"""Queries that ingest raw edition, OCR and image files into tables."""

from pyspark.sql import DataFrame, SparkSession

from linemine.operators import catalog, documents
from linemine.plans import ingest
from linemine.queries.collection import Collection
from linemine.sources import alto, images
from linemine.sources.editions import clean_editions
from linemine.sources.tables import read_corpus, read_documents, read_tagged_corpus


def import_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Import a directory tree of marked-up edition files and return their plain text."""
    collection = Collection(spark, folder)
    output_path = collection.output("editions.json")
    ingest.import_editions(spark, collection.unpacked("edition_files"), output_path)
    return read_corpus(spark, output_path)


def load_jsonl_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Load user-supplied JSON edition records and return each with its validation status."""
    collection = Collection(spark, folder)
    return ingest.load_editions(
        collection.table("edition_records"), collection.output("editions.json")
    )


def validate_alto_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each OCR file: ``ok`` or the reason it cannot be ingested."""
    return Collection(spark, folder).parsed_alto().select("path", "status")


def ingest_alto_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a directory tree of ALTO files and return text, line spans, pages and word boxes."""
    collection = Collection(spark, folder)
    output_path = collection.output("documents.json")
    ingest.ingest_alto(spark, collection.unpacked("alto_files"), output_path)
    return read_documents(spark, output_path)


def build_tagged_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus of OCR documents and cleaned editions, and return it with layout counts."""
    collection = Collection(spark, folder)
    output_path = collection.output("corpus")
    ingest.build_corpus(
        collection.files("alto_files"),
        clean_editions(collection.files("edition_files")),
        output_path,
    )
    return read_tagged_corpus(spark, output_path).selectExpr(
        "ref",
        "id",
        "text",
        "array_size(lineIDs) AS n_lines",
        "array_size(pages) AS n_pages",
        "array_size(flatten(pages.regions)) AS n_regions",
    )


def merge_rerun_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rerun OCR batches and return each stored document with its merge action."""
    collection = Collection(spark, folder)
    output_path = collection.output("documents")
    ingest.merge_documents(collection.files("alto_files"), output_path, "first")
    ingest.merge_documents(collection.files("alto_reruns"), output_path, "reruns")
    action_expr = """CASE WHEN inserted_by = 'reruns' THEN 'inserted'
        WHEN updates > 0 THEN 'updated' ELSE 'kept' END AS action"""
    documents_df = ingest.document_table(spark, output_path).read()
    return documents_df.selectExpr(
        "id", "modificationTime", "text", "size(lineIDs) AS n_lines", action_expr
    )


def ocr_page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the image, dimensions and amount of text for each page in the OCR files."""
    return alto.extract_page_metadata(Collection(spark, folder).parsed_alto())


def ocr_line_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the OCR documents into one row per line."""
    return documents.explode_line_spans(Collection(spark, folder).table("ocr_docs"))


def ocr_word_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the OCR documents into one row per word, with its bounding box."""
    return documents.explode_word_regions(Collection(spark, folder).wide("ocr_docs"))


def page_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page image with its book and its OCR output path for each generation."""
    return catalog.build_page_catalog(Collection(spark, folder).table("page_images"))


def image_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the format and pixel dimensions of each page image."""
    return images.read_image_sizes(spark, Collection(spark, folder).path("page_images"))


def pending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List each generation's unprocessed page images so an interrupted OCR run can resume."""
    collection = Collection(spark, folder)
    images_path = collection.path("page_images")
    ocr_path = collection.path("alto_files")
    return ingest.list_pending(
        spark, images_path, ocr_path, collection.output("pending")
    )


def stale_ocr_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the OCR files whose source image has since been replaced or removed."""
    collection = Collection(spark, folder)
    return catalog.find_stale_outputs(
        collection.table("alto_files"), collection.table("page_images")
    )
