"""Idempotent streaming sinks that write only each micro-batch's changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, struct

from ledgerhound.sources.tables import Table

FOLDERS_PER_MERGE = 16


def compact_small_folders(
    table: Table, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact the newest ``FOLDERS_PER_MERGE`` folders into one whenever they share a generation.

    This keeps the folder count low. The first folder may hold all earlier history and is never compacted.
    """
    manifest = table.manifest()
    while len(manifest.folders) > FOLDERS_PER_MERGE:
        generations = manifest.notes.get("generations", {})
        older_folders, newest_folders = (
            manifest.folders[:-FOLDERS_PER_MERGE],
            manifest.folders[-FOLDERS_PER_MERGE:],
        )
        generation, *other_generations = {
            generations.get(folder, 0) for folder in newest_folders
        }
        if other_generations:
            return
        rows = table.read_folders(newest_folders)
        compacted_folder = table.write_folder(reduce_fn(rows) if reduce_fn else rows)
        generations = {f: generations.get(f, 0) for f in older_folders} | {
            compacted_folder: generation + 1
        }
        manifest = table.publish(
            manifest, [*older_folders, compacted_folder], {"generations": generations}
        )


class BatchLog:
    """An append-only table that tags each row with the ``batch_id`` that wrote it."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.table = Table(spark, location, f"{schema}, batch_id bigint")

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        last_batch_id = self.table.manifest().notes.get("batch_id")
        return last_batch_id is not None and last_batch_id >= batch_id

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless the batch has already been committed."""
        if not self.has(batch_id):
            self.table.append(
                rows.withColumn("batch_id", lit(batch_id)), {"batch_id": batch_id}
            )
            compact_small_folders(self.table, self._current)

    def read(self) -> DataFrame:
        """Read all rows, without the ``batch_id`` column."""
        return self.table.read().drop("batch_id")

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows


class UpsertTable(BatchLog):
    """A merge-on-read table in which a batch's rows replace all earlier rows with the same keys.

    Only changes are written. Superseded rows are filtered out on read and dropped during compaction.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, location, schema)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Read the latest rows per key. The first folder, often by far the largest, is only anti-joined."""
        folders = self.table.manifest().folders
        join_key = struct(*self.keys).alias("key")
        base_df = self.table.read_folders(folders[:1])
        changes_df = self.table.read_folders(folders[1:])
        unchanged_df = (
            base_df.select("*", join_key)
            .join(changes_df.select(join_key), "key", "left_anti")
            .drop("key")
        )
        return unchanged_df.union(self._current(changes_df)).drop("batch_id")

    def _current(self, rows: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return rows.withColumn("age", recency_rank).filter("age = 1").drop("age")
