"""A persistent table that upserts batches, keeping the highest-ranked row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemine import storage
from linemine.operators.groups import top_n_per_group
from linemine.sinks.tables import write_table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of numbered Parquet folders: a snapshot followed by change sets.

    A merge writes a new folder and never modifies an existing one, and readers ignore folders
    that are not marked complete. An interrupted merge therefore leaves the previous version
    readable, and a small batch needs only a small write. Only one process may merge at a time.
    Folders older than the latest snapshot are no longer read.

    Each row also records the batch that inserted its key (``inserted_by``) and the number of
    times it has been updated since (``updates``).
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    max_folders: int = 32

    def _live_folders(self) -> list[str]:
        """Return the latest complete snapshot folder and the complete change folders after it."""
        live_folders = []
        for name in reversed(storage.list_dir(self.spark, self.path)):
            folder = f"{self.path}/{name}"
            if name[0].isdigit() and storage.is_complete(self.spark, folder):
                live_folders.insert(0, folder)
                if name.endswith(_SNAPSHOT):
                    break
        return live_folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, inserted_by string, updates int"
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(versions_df, self.keys, [F.desc("updates")], 1).drop(
            "place"
        )

    def _append(self, df: DataFrame, folder_type: str) -> None:
        names = storage.list_dir(self.spark, self.path)
        last_version = max(
            (int(name.split("-")[0]) for name in names if name[0].isdigit()), default=0
        )
        write_table(df, f"{self.path}/{last_version + 1:010d}-{folder_type}")

    def read(self) -> DataFrame:
        """Return the current version of the table. Later merges do not affect the DataFrame."""
        folders = self._live_folders()
        snapshot_df = self._scan(folders[:1])
        if len(folders) <= 1:
            return snapshot_df
        changes_df = self._scan(folders[1:])
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(self._latest(changes_df))

    def merge(self, df: DataFrame, batch_id: str) -> None:
        """Upsert each key's top row by ``order`` if the key is new or it outranks the stored row.

        The merge is idempotent, so batches can be replayed safely.
        """
        columns = StructType.fromDDL(self.schema).names
        sort_order = [F.desc(name) for name in self.order]
        source_df = top_n_per_group(df.select(*columns), self.keys, sort_order, 1).drop(
            "place"
        )
        folders = self._live_folders()
        if not folders:
            initial_df = source_df.withColumns(
                {"inserted_by": F.lit(batch_id), "updates": F.lit(0)}
            )
            self._append(initial_df, _SNAPSHOT)
            return

        with (
            storage.materialized(source_df, "offers") as source_df,
            storage.materialized(
                self._winners(source_df, folders, batch_id), "changes"
            ) as changes_df,
        ):
            if changes_df.isEmpty():
                return
            self._append(changes_df, _CHANGES)
        if len(folders) >= self.max_folders:
            self._append(self.read(), _SNAPSHOT)

    def _winners(
        self, source_df: DataFrame, folders: Sequence[str], batch_id: str
    ) -> DataFrame:
        """Return the source rows that are new or outrank the stored row, with audit columns."""
        keys = list(self.keys)
        order_key = F.struct(*self.order)
        versions_df = self._scan(folders)
        if source_df.count() <= _MAX_BROADCAST_KEYS:
            # Filter the table with a broadcast of the batch's keys to avoid shuffling all of it.
            versions_df = versions_df.join(
                F.broadcast(source_df.select(keys)), keys, "left_semi"
            )
        target_df = self._latest(versions_df).select(
            *keys, order_key.alias("held"), "inserted_by", "updates"
        )
        return (
            source_df.join(target_df, keys, "left")
            .filter(F.isnull("updates") | (order_key > F.col("held")))
            .select(
                *source_df.columns,
                F.coalesce("inserted_by", F.lit(batch_id)).alias("inserted_by"),
                F.expr("coalesce(updates + 1, 0) AS updates"),
            )
        )
