"""Access a collection's tables as DataFrames or in the on-disk formats that jobs read."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linemine import schemas, storage
from linemine.operators.documents import union_tagged_corpus
from linemine.operators.selection import filter_by_quality
from linemine.session import is_small_table, repartition_fixed, repartition_if_small
from linemine.sinks.files import write_files
from linemine.sinks.tables import write_jsonl
from linemine.sources.alto import parse_alto
from linemine.sources.files import read_files
from linemine.sources.tables import read_table
from linemine.streaming.jobs import read_stream

TABLE_SCHEMAS = {
    "edition_files": schemas.FILE_SCHEMA,
    "edition_records": schemas.EDITION_RECORD_SCHEMA,
    "editions": schemas.EDITION_SCHEMA,
    "page_images": schemas.FILE_SCHEMA,
    "alto_files": schemas.FILE_SCHEMA,
    "alto_reruns": schemas.FILE_SCHEMA,
    "ocr_docs": schemas.OCR_DOC_SCHEMA,
    "alignments": f"{schemas.ALIGNMENT_SCHEMA}, shelfmark string",
    "scored_lines": schemas.LINE_SCHEMA,
    "proofread_docs": schemas.OCR_DOC_SCHEMA,
    "transcriptions": schemas.TRANSCRIPTION_SCHEMA,
}


@dataclass(frozen=True)
class Collection:
    """A folder with each table in ``TABLE_SCHEMAS`` stored as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    @cached_property
    def work_dir(self) -> str:
        return storage.create_scratch_dir(self.spark, "work")

    def output(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_table(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name], "parquet"
        )

    def wide(self, table_name: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive per-row work."""
        return repartition_if_small(self.table(table_name))

    def stream(self, table_name: str, wide: bool = False) -> DataFrame:
        # Use a glob so that the path can be either a single file or a folder.
        df = read_stream(
            self.spark,
            f"{self.folder}/{{{table_name}.parquet}}",
            TABLE_SCHEMAS[table_name],
        )
        return (
            repartition_fixed(df)
            if wide and is_small_table(self.table(table_name))
            else df
        )

    def files(self, table_name: str) -> DataFrame:
        return read_files(self.spark, self.path(table_name))

    def unpacked(self, table_name: str) -> str:
        """Extract a table of files into a scratch folder and return its path."""
        write_files(self.table(table_name), self.output(table_name))
        return self.output(table_name)

    def as_jsonl(self, table_name: str) -> str:
        write_jsonl(self.wide(table_name), self.output(f"{table_name}.json"))
        return self.output(f"{table_name}.json")

    def parsed_alto(self) -> DataFrame:
        return parse_alto(self.files("alto_files"))

    def corpus(self) -> DataFrame:
        return union_tagged_corpus(self.table("ocr_docs"), self.table("editions"))

    def good_lines(self) -> DataFrame:
        return filter_by_quality(self.table("scored_lines"))
