"""Table writers. Existing output is moved to a backup location rather than deleted."""

from pyspark.sql import DataFrame

from linemine import storage


def write_table(
    rows: DataFrame, path: str, format: str = "parquet", partition_by: str | None = None
) -> None:
    """Write a table and mark it complete, even if the cluster's output committer does not.

    JSON does not preserve types or all-null columns, so a schema file is written with the data.
    """
    spark = rows.sparkSession
    storage.move_to_backup(spark, path)
    rows.write.save(path, format=format, partitionBy=partition_by)
    if format == "json":
        stored_df = rows.drop(partition_by) if partition_by else rows
        storage.write_text_file(
            spark, f"{path}/{storage.SCHEMA_FILE}", stored_df.schema.json()
        )
    if not storage.is_complete(spark, path):
        storage.mark_complete(spark, path)


def write_jsonl(rows: DataFrame, path: str) -> None:
    write_table(rows, path, "json")


def write_manifest(files_df: DataFrame, path: str) -> None:
    """Write the ``path`` column as text, one path per line."""
    write_table(files_df.select("path"), path, "text")
