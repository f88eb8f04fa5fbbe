"""Queries that export training folders and line tables, then read the output back from disk."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine import storage
from linemine.functions.paths import GENERATIONS, extract_generation
from linemine.operators import training
from linemine.plans import books, export
from linemine.plans.align import Scoring, score_alignments
from linemine.plans.export import Export
from linemine.plans.mining import Mining
from linemine.queries.collection import Collection
from linemine.sinks.tables import write_manifest, write_table
from linemine.sources.alto import parse_labelled_lines, parse_labelled_pages
from linemine.sources.images import read_image_sizes
from linemine.sources.tables import read_lines

# Root directory of the collection's images on the training machine.
IMAGE_ROOT = "/data/"

POOLED_EXPORT = Export(base=IMAGE_ROOT)
PER_GENERATION_EXPORT = Export(base=IMAGE_ROOT, by_generation=True)

_BOX_COLUMNS = ("x", "y", "w", "h")


def _read_scored_lines(collection: Collection) -> DataFrame:
    return read_lines(collection.spark, collection.as_jsonl("scored_lines"))


def _parse_training_lines(files_df: DataFrame, number: str = "int") -> DataFrame:
    """Parse the lines of generated files, casting coordinates to the SQL type ``number``."""
    source_columns = dict(
        width="pageWidth",
        height="pageHeight",
        x="hpos",
        y="vpos",
        w="width",
        h="height",
    )
    cast_exprs = [
        f"{number}({source}) AS {name}" for name, source in source_columns.items()
    ]
    return parse_labelled_lines(files_df).selectExpr(
        "path", "seq", "fileName", *cast_exprs, "points", "baseline", "content"
    )


def _generate_training_files(
    collection: Collection,
    lines: DataFrame,
    config: Export,
    sizes: DataFrame | None = None,
) -> DataFrame:
    export.generate_training_folder(lines, collection.output("training"), config, sizes)
    return export.read_training_files(collection.spark, collection.output("training"))


def _image_name() -> Column:
    return F.regexp_replace("path", r"\.xml\z", "").alias("img")


def generate_training_alto(spark: SparkSession, folder: str) -> DataFrame:
    """Generate separate training files for each generation and return their lines."""
    collection = Collection(spark, folder)
    return _parse_training_lines(
        _generate_training_files(
            collection, _read_scored_lines(collection), PER_GENERATION_EXPORT
        )
    )


def generate_training_alto_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the training lines, limited to the top 1,000 per book."""
    collection = Collection(spark, folder)
    config = Export(per_book=1000, base=IMAGE_ROOT, by_generation=True)
    lines_df = _parse_training_lines(
        _generate_training_files(collection, collection.table("scored_lines"), config)
    )
    return lines_df.select("path", "seq", *_BOX_COLUMNS, "content")


def generate_training_alto_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the training lines with coordinates rescaled to the stored images."""
    collection = Collection(spark, folder)
    sizes_df = read_image_sizes(spark, collection.path("page_images"))
    lines_df = _parse_training_lines(
        _generate_training_files(
            collection,
            collection.table("scored_lines"),
            PER_GENERATION_EXPORT,
            sizes_df,
        ),
        "double",
    )
    corner_exprs = (
        "double(split_part(points, ' ', 5)) AS x2",
        "double(split_part(points, ' ', 6)) AS y2",
    )
    return lines_df.selectExpr(
        "path", "seq", "width", "height", *_BOX_COLUMNS, *corner_exprs, "content"
    )


def generate_training_alto_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the final training lines, pooled across all generation partitions."""
    collection = Collection(spark, folder)
    lines_path = collection.output("lines.json")
    lines_df = collection.wide("scored_lines").withColumn(
        "generation", extract_generation("id")
    )
    write_table(lines_df, lines_path, "json", partition_by="generation")
    pooled_df = _parse_training_lines(
        _generate_training_files(
            collection, read_lines(spark, lines_path), POOLED_EXPORT
        )
    )
    return pooled_df.select("path", "seq", "width", "height", *_BOX_COLUMNS, "content")


def export_by_stored_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the training lines, filtered on document fields stored with each line."""
    collection = Collection(spark, folder)
    lines_path = collection.output("lines.json")
    scoring = Scoring(fields=("ref", "shelfmark", "lineIDs"))
    score_alignments(spark, collection.path("alignments"), lines_path, scoring)
    predicate = """matchRate > 0.5 AND maxGap < 4
        AND ref = 0 AND shelfmark IS NOT NULL AND size(lineIDs) >= 10"""
    config = replace(PER_GENERATION_EXPORT, predicate=predicate)
    files_df = _generate_training_files(
        collection, read_lines(spark, lines_path), config
    )
    return _parse_training_lines(files_df).select(
        "path", "seq", *_BOX_COLUMNS, "content"
    )


def training_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pooled training manifest and return per-file and total line counts."""
    collection = Collection(spark, folder)
    pages_df = training.accepted(
        training.training_pages(training.page_lines(collection.good_lines()))
    )
    pages_df = storage.materialize(pages_df, "pages")
    write_manifest(pages_df, collection.output(export.MANIFEST_FILE))
    total_lines = training.line_total(pages_df).select("labels").scalar()
    return pages_df.select(
        "path", "n_lines", "n_written", total_lines.alias("total_lines")
    )


def unscalable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled pages that a rescaled export would drop, with the reason for each."""
    collection = Collection(spark, folder)
    sizes_df = read_image_sizes(spark, collection.path("page_images"))
    return training.unscalable_pages(collection.good_lines(), sizes_df)


def refresh_training_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a training folder with the latest generation and report the change to each file."""
    collection = Collection(spark, folder)
    lines_df = collection.table("scored_lines")
    output_path = collection.output("training")
    earlier_lines_df = lines_df.filter(
        ~F.startswith("id", F.lit(f"{GENERATIONS[-1]}/"))
    )
    export.generate_training_folder(earlier_lines_df, output_path, POOLED_EXPORT)
    return export.refresh_training_folder(lines_df, output_path, POOLED_EXPORT)


def patch_training_alto(spark: SparkSession, folder: str) -> DataFrame:
    """Patch copies of the original ALTO files with the best labels and return all their lines."""
    collection = Collection(spark, folder)
    output_path = collection.output("training")
    export.patch_training_folder(
        _read_scored_lines(collection),
        collection.table("alto_files"),
        output_path,
        IMAGE_ROOT,
    )
    return parse_labelled_lines(
        export.read_training_files(spark, output_path)
    ).selectExpr(
        *("path AS id", "seq", "lineID", "fileName", "baseline"),
        *("content", "hpos", "vpos", "width", "height"),
    )


def patch_training_alto_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-file patch results using a stricter filter and a limit of 20 lines per book."""
    collection = Collection(spark, folder)
    output_path = collection.output("training")
    strict_predicate = "matchRate >= 0.8 AND digitMatch = 1 AND maxGap < 3"
    lines_df = collection.table("scored_lines")
    alto_files_df = collection.table("alto_files")
    export.patch_training_folder(
        lines_df, alto_files_df, output_path, IMAGE_ROOT, strict_predicate, per_book=20
    )
    pages_df = parse_labelled_pages(export.read_training_files(spark, output_path))
    text_expr = r"array_join(lines.content, '\n') AS text"
    return (
        pages_df.hint("merge")
        .join(export.read_page_report(spark, output_path), "path")
        .selectExpr("path AS id", "n_lines", "n_written", "n_cleared", text_expr)
    )


def compile_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Compile the pooled training files into a line table with normalized labels and splits."""
    collection = Collection(spark, folder)
    training_path = collection.output("training")
    table_path = collection.output("lines")
    export.generate_training_folder(
        collection.table("scored_lines"), training_path, POOLED_EXPORT
    )
    export.compile_training_set(spark, training_path, table_path)
    return export.read_line_table(spark, table_path).drop("content")


def assemble_book_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each book's lines from mined labels, falling back to the latest OCR text."""
    collection = Collection(spark, folder)
    output_path = collection.output("books")
    books.assemble_books(
        collection.table("scored_lines"), collection.unpacked("alto_files"), output_path
    )
    return books.read_book_lines(spark, output_path).drop("file")


def mine_each_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Mine each generation's training lines from folders of raw OCR and edition files."""
    collection = Collection(spark, folder)
    ocr_path = collection.unpacked("alto_files")
    editions_path = collection.unpacked("edition_files")
    pipeline = Mining(
        spark, ocr_path, editions_path, collection.output("mined"), export=POOLED_EXPORT
    )
    return pipeline.training_lines(pipeline.each_generation())


def mine_pooled_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the final training set, with splits assigned, from the raw files of all generations."""
    collection = Collection(spark, folder)
    ocr_path = collection.path("alto_files")
    editions_path = collection.path("edition_files")
    pipeline = Mining(
        spark, ocr_path, editions_path, collection.output("mined"), export=POOLED_EXPORT
    )
    pipeline.pooled()
    lines_df = export.read_line_table(spark, f"{pipeline.pooled_folder}/lines")
    return lines_df.select(_image_name(), "seq", *_BOX_COLUMNS, "content", "split")
