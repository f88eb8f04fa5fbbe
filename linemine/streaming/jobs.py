"""Structured Streaming versions of ingest, scoring, label selection and progress counts.

Each job checkpoints to ``<output>.checkpoint`` and resumes from there. It processes the available
data and stops, or keeps running if given a trigger ``interval`` such as ``"5 minutes"``. No job
uses a watermark, because data from a restarted OCR batch can be weeks late and must not be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemine.functions.paths import extract_generation, is_ocr_file
from linemine.operators.selection import DEFAULT_FILTER, filter_by_quality
from linemine.plans.align import Scoring
from linemine.plans.export import upsert_labels
from linemine.plans.ingest import merge_documents
from linemine.sinks.keyed import KeyedTable

PROGRESS_SCHEMA = (
    "generation string, day date, files bigint, empty_files bigint, bytes bigint"
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream rows from files that arrive in a directory or match a glob."""
    options = dict(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="3650d", mode="FAILFAST"
    )
    return spark.readStream.load(path, format, schema, **options)


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output.rstrip('/')}.checkpoint"
    )


def _build_upsert_writer(
    df: DataFrame, upsert_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into a keyed table. Replays are idempotent."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: upsert_fn(batch_df, f"stream-{batch_id}")
    )


def ingest_documents(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each OCR file into the document table."""
    writer = _build_upsert_writer(
        files,
        lambda batch_df, batch_name: merge_documents(batch_df, output, batch_name),
    )
    return _start_query(writer, output, interval)


def keep_best_labels(
    lines: DataFrame,
    output: str,
    predicate: str = DEFAULT_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the best label for each line into the label table (see ``get_label_table``)."""
    writer = _build_upsert_writer(
        lines,
        lambda batch_df, batch_name: upsert_labels(
            batch_df, output, batch_name, predicate
        ),
    )
    return _start_query(writer, output, interval)


def append_good_lines(
    alignments: DataFrame,
    output: str,
    scoring: Scoring = Scoring(),
    predicate: str = DEFAULT_FILTER,
    interval: str | None = None,
) -> StreamingQuery:
    """Score alignments and append lines matching ``predicate`` to a Parquet table, exactly once."""
    filtered_df = filter_by_quality(scoring.apply(alignments), predicate)
    return _start_query(
        filtered_df.writeStream.format("parquet").option("path", output),
        output,
        interval,
    )


def get_progress_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of file counts per generation and day.

    Counts only increase, so the row with the highest count is the latest.
    """
    return KeyedTable(
        spark, path, PROGRESS_SCHEMA, keys=["generation", "day"], order=["files"]
    )


def compute_daily_progress(files: DataFrame) -> DataFrame:
    """Aggregate OCR file counts and bytes by generation and UTC day, including invalid files."""
    day_col = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(modificationTime) / 86400))) AS day"
    )
    return (
        files.filter(is_ocr_file("path"))
        .groupBy(extract_generation("path").alias("generation"), day_col)
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(length(content) = 0) AS empty_files"),
            F.expr("sum(length(content)) AS bytes"),
        )
    )


def track_progress(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of ``compute_daily_progress`` into the progress table."""

    def upsert_counts(counts_df: DataFrame, batch_name: str) -> None:
        get_progress_table(counts_df.sparkSession, output).merge(counts_df, batch_name)

    return _start_query(
        _build_upsert_writer(compute_daily_progress(files), upsert_counts),
        output,
        interval,
    )
