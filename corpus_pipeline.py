"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return rows of ``documents``
unchanged, so a stage can be inspected, rerun or replaced independently. Every stage processes full
texts of any length, accepts extra columns of any name, and returns empty output for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from linemine import storage
from linemine.llm.decontamination import index_benchmark
from linemine.llm.language import fit_language_model
from linemine.llm.near_duplicates import drop_near_duplicates
from linemine.llm.packing import pack_documents, explode_sequence_pieces
from linemine.llm.quality import fit_quality_model
from linemine.llm.queries import (
    EOS_ID,
    QUALITY_THRESHOLD,
    read_table,
    get_tokenizer_path,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the line quality model on the ``labels`` table and drop the documents it rejects.

    Null and blank texts are dropped. If no document has a label, all other rows are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, QUALITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or resemble none of the languages in ``lang``.

    Null texts are dropped. A null ``lang`` only excludes the document from model training.
    """
    return fit_language_model(docs).keep_known(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Identical rows are kept once. Rows with a null id, a null text or no words are never treated
    as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and null or empty items match nothing.
    """
    return index_benchmark(read_table(spark, sf_dir, "benchmark")).keep_clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    A null or empty text becomes a single EOS token. Duplicate rows are each packed.
    """
    return explode_sequence_pieces(
        pack_documents(docs, get_tokenizer_path(), end_id=EOS_ID)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each result is materialized as Parquet in the shared scratch directory. It is deleted once the
    next stage's result has been written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    storage.materialized(stage(spark, docs, sf_dir), name)
                )
        return storage.materialize(final_stage(spark, docs, sf_dir), final_name)
