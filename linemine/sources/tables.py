"""Readers for the tables that jobs write.

Schemas are explicit so that empty directories and all-null columns still resolve. Additional
user-defined columns keep their stored types.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from linemine import schemas, storage

Paths = str | Sequence[str]


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_table(
    spark: SparkSession, paths: Paths, schema: str | StructType, format: str
) -> DataFrame:
    """Read directories, files or globs as a single table. A malformed record fails the job."""
    return (
        spark.read.format(format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(_to_path_list(paths))
    )


def field_names(fields: Sequence[str]) -> list[str]:
    """Return the names of pass-through fields specified as ``name`` or ``name type``."""
    return [field.split()[0] for field in fields]


def _infer_column_types(spark: SparkSession, paths: Paths, format: str) -> dict:
    """Return each stored column's type. Only JSON without a schema file needs a data scan."""
    folders = [
        match
        for path in _to_path_list(paths)
        for match in storage.glob_paths(spark, path)
    ]
    schema_jsons = [
        storage.read_text_file(spark, f"{folder}/{storage.SCHEMA_FILE}")
        for folder in folders
    ]
    if all(schema_jsons):
        stored_schemas = [
            StructType.fromJson(json.loads(schema_json)) for schema_json in schema_jsons
        ]
    else:
        stored_schemas = [
            spark.read.format(format)
            .option("mergeSchema", True)
            .load(_to_path_list(paths))
            .schema
        ]
    return {
        field.name: field.dataType
        for schema in reversed(stored_schemas)
        for field in schema
    }


def _extend_schema(
    schema: str, fields: Sequence[str], column_types: dict
) -> StructType:
    """Add fields to a schema, using the explicit type, else the stored type, else string."""
    extended_schema = StructType.fromDDL(schema)
    for field in fields:
        if field not in column_types and " " in field:
            (typed_field,) = StructType.fromDDL(field)
            field = typed_field.name
            column_types = column_types | {typed_field.name: typed_field.dataType}
        if field.lower() not in map(str.lower, extended_schema.names):
            extended_schema.add(field, column_types.get(field, StringType()))
    return extended_schema


def read_corpus(spark: SparkSession, path: Paths, format: str = "json") -> DataFrame:
    """Read raw editions with ``id`` and ``text`` columns."""
    return read_table(spark, path, schemas.EDITION_SCHEMA, format)


def read_documents(spark: SparkSession, path: Paths, format: str = "json") -> DataFrame:
    """Read ingested OCR documents with their layout."""
    return read_table(spark, path, schemas.OCR_DOC_SCHEMA, format)


def read_tagged_corpus(
    spark: SparkSession, path: str, format: str = "parquet", with_stored: bool = False
) -> DataFrame:
    """Read a corpus's ``ref=0`` and ``ref=1`` partitions, optionally with all stored columns."""
    column_types = _infer_column_types(spark, path, format) if with_stored else {}
    return read_table(
        spark,
        path,
        _extend_schema(schemas.CORPUS_SCHEMA, list(column_types), column_types),
        format,
    )


def read_alignments(
    spark: SparkSession,
    path: Paths,
    format: str = "parquet",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Read one record per OCR document with its lines, their witnesses and any extra ``fields``."""
    column_types = _infer_column_types(spark, path, format) if fields else {}
    return read_table(
        spark,
        path,
        _extend_schema(schemas.ALIGNMENT_SCHEMA, fields, column_types),
        format,
    )


def read_lines(
    spark: SparkSession, paths: Paths, format: str = "json", fields: Sequence[str] = ()
) -> DataFrame:
    """Read scored lines with all stored columns. Multiple paths or a glob combine generations.

    ``fields`` is only needed to override a column's type or to add a column that is not stored.
    """
    column_types = _infer_column_types(spark, paths, format)
    return read_table(
        spark,
        paths,
        _extend_schema(schemas.LINE_SCHEMA, [*fields, *column_types], column_types),
        format,
    )


def read_transcriptions(
    spark: SparkSession, path: Paths, format: str = "json"
) -> DataFrame:
    """Read manually transcribed lines."""
    return read_table(spark, path, schemas.TRANSCRIPTION_SCHEMA, format)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a newline-delimited manifest file into a ``path`` column."""
    return spark.read.text(path, lineSep="\n").toDF("path")
