"""Reports on yield, editions and recognition errors."""

from pyspark.sql import DataFrame, SparkSession

from linemine.operators import characters, evaluation, reports, usage, variants
from linemine.operators.selection import filter_by_quality
from linemine.plans.align import learn_error_model, measure_precision
from linemine.queries.collection import Collection
from linemine.sources.alto import get_valid_documents


def _load_scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Collection(spark, folder).table("scored_lines")


def _load_wide_scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Collection(spark, folder).wide("scored_lines")


def filter_rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines that pass the default filter and those rejected by each of its conditions."""
    return reports.build_rejection_report(_load_scored_lines(spark, folder))


def filter_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much training data stricter or looser thresholds would yield."""
    return reports.sweep_thresholds(_load_scored_lines(spark, folder))


def approx_match_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate match rate quantiles per generation, to help choose a threshold."""
    return reports.compute_match_rate_quantiles(_load_scored_lines(spark, folder))


def book_yield_by_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Count usable lines per book and generation, and report the gain from retraining."""
    return reports.compute_book_yield(_load_scored_lines(spark, folder))


def generation_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which physical lines were gained, retained or lost after retraining."""
    return reports.compute_line_changes(_load_scored_lines(spark, folder))


def ocr_drift_between_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each page's OCR text changes between consecutive generations."""
    return reports.compute_ocr_drift(
        get_valid_documents(Collection(spark, folder).parsed_alto())
    )


def edition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each edition is covered by labels that pass the quality filter."""
    collection = Collection(spark, folder)
    return usage.compute_edition_coverage(
        collection.good_lines(), collection.table("editions")
    )


def book_main_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three editions for each book by shared text."""
    return usage.top_editions_per_book(Collection(spark, folder).good_lines())


def book_edition_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster books and editions by shared text."""
    return usage.cluster_books_and_editions(Collection(spark, folder).good_lines())


def character_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Report character substitutions, deletions and insertions for each generation."""
    return characters.compute_char_confusions(
        filter_by_quality(_load_wide_scored_lines(spark, folder))
    )


def character_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the character error rate per generation and book."""
    return characters.compute_error_rates(
        filter_by_quality(_load_wide_scored_lines(spark, folder))
    )


def label_alphabet(spark: SparkSession, folder: str) -> DataFrame:
    """List the characters in the training labels, flagging those new to the base model."""
    return characters.build_label_alphabet(_load_wide_scored_lines(spark, folder))


def scribal_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely label errors: words where all generations agree but differ from the edition."""
    return variants.scribal_variants(_load_wide_scored_lines(spark, folder))


def learn_ocr_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of each OCR character given each edition character."""
    return learn_error_model(
        _load_wide_scored_lines(spark, folder),
        Collection(spark, folder).output("model"),
    )


def label_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels mined from proofread pages with their correctness and band precision."""
    collection = Collection(spark, folder)
    input_dfs = map(collection.table, ("proofread_docs", "editions", "transcriptions"))
    return measure_precision(*input_dfs, collection.output("precision")).select(
        *(
            "id",
            "begin",
            "img",
            "lineID",
            "src",
            "matches",
            "srcAlg",
            "dstAlg",
            "srcText",
        ),
        *("matchRate", "good", "correct", "band", "labels", "precision"),
    )


def retraining_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each retrained model's gain on proofread pages, with a confidence interval."""
    collection = Collection(spark, folder)
    return evaluation.estimate_retraining_gain(
        collection.table("proofread_docs"), collection.table("transcriptions")
    )
