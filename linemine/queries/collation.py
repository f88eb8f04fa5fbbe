"""Queries that find and align text shared between OCR documents and editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemine.functions.paths import physical_book_key
from linemine.operators import (
    audits,
    collation,
    estimates,
    grams,
    losses,
    passages,
    refit,
)
from linemine.operators.documents import explode_line_spans
from linemine.plans.align import collate_corpus
from linemine.plans.labels import label_documents
from linemine.queries.collection import Collection
from linemine.schemas import OCR_SIDE
from linemine.sources.alto import get_valid_documents
from linemine.sources.tables import read_alignments


def corpus_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Return all character 7-grams of OCR documents and editions, with their original offsets."""
    return grams.shingles(Collection(spark, folder).corpus())


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edition and OCR document pairs that share enough n-grams for alignment."""
    return grams.find_candidate_pairs(Collection(spark, folder).corpus())


def collation_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs and pages matched under different n-gram lengths and thresholds."""
    return grams.sweep_parameters(Collection(spark, folder).corpus())


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passages shared by an OCR document and an edition, as whole lines."""
    return passages.shared_passages(Collection(spark, folder).corpus())


def parallel_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passages shared by two books or two editions, using word-initial n-grams."""
    book_col = F.when(F.col("ref") == OCR_SIDE, physical_book_key("id")).otherwise(
        F.col("id")
    )
    corpus = Collection(spark, folder).corpus().withColumn("book", book_col)
    pair_filter = "ref = ref2 AND book < book2"
    config = grams.Collation(floating=False)
    matches = passages.parallel_passages(corpus, ["ref", "book"], pair_filter, config)
    return matches.select("ref", "src", "id", *passages.SPANS, "seeds")


def frequent_gram_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report OCR documents lost to the n-gram document frequency cap and the cap to retain them."""
    return losses.frequent_gram_losses(Collection(spark, folder).corpus())


def align_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a character-level alignment of each shared passage."""
    return collation.align_passages(Collection(spark, folder).corpus())


def collate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per OCR line and witness. ``wit_no`` starts at 1; 0 means no witness."""
    collection = Collection(spark, folder)
    output_path = collection.output("alignments")
    collate_corpus(collection.corpus(), output_path)
    return (
        read_alignments(spark, output_path)
        .selectExpr("id", "inline(lines)")
        .selectExpr("id", "begin", "text", "posexplode_outer(wits) AS (index, wit)")
        .selectExpr(
            "id",
            "begin",
            "coalesce(index + 1, 0) AS wit_no",
            "text AS line",
            "wit.id AS src",
            "wit.matches",
            "wit.alg",
            "wit.alg2",
        )
    )


def label_misread_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Label each OCR line with the closest text in any edition, within 1 edit per 20 characters."""
    collection = Collection(spark, folder)
    tables = map(collection.table, ("ocr_docs", "editions"))
    return label_documents(*tables, collection.output("labelled")).drop(
        "text", "following"
    )


def docwise_witnesses(spark: SparkSession, folder: str) -> DataFrame:
    """Group scored lines into one record per OCR file, with all its lines and witnesses."""
    collection = Collection(spark, folder)
    lines = explode_line_spans(
        get_valid_documents(collection.parsed_alto()), keep_empty=True
    )
    return collation.docwise(
        collation.witnesses_of(collection.table("scored_lines")),
        lines.selectExpr("id", "start AS begin", "line AS text"),
    )


def refit_alignment_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that align under costs learned from the collection, flagging new ones."""
    return refit.refit_alignments(Collection(spark, folder).corpus())


def validate_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the witnesses that violate alignment invariants or don't match their edition text."""
    collection = Collection(spark, folder)
    return audits.alignment_problems(
        collection.wide("alignments"), collection.table("editions")
    )


def witness_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that would get a better label from a witness other than the first."""
    return audits.find_better_witnesses(Collection(spark, folder).table("alignments"))


def unaligned_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs of consecutive OCR lines that have no matching edition."""
    return audits.find_unaligned_runs(Collection(spark, folder).table("alignments"))


def align_skipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Label the lines that collation skipped, using the editions of neighbouring lines."""
    collection = Collection(spark, folder)
    return audits.align_skipped_lines(
        collection.table("alignments"), collection.table("editions")
    )


def approx_frequent_grams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the frequent n-grams (stock phrases) that occur in at least 1 in 40 documents."""
    return estimates.estimate_frequent_grams(Collection(spark, folder).corpus())


def approx_seed_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of n-grams and matches that collation will process, for cluster sizing."""
    return estimates.estimate_seed_join_size(Collection(spark, folder).corpus())


def approx_page_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the source edition of each OCR document without running alignment."""
    return estimates.guess_editions(Collection(spark, folder).corpus())
