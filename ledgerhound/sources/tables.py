"""Parquet tables with atomic appends, overwrites and upserts."""

from collections.abc import Mapping, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerhound.distributed.files import HadoopFileSystem
from ledgerhound.distributed.scratch import run_with_metrics
from ledgerhound.schemas import build_cast_exprs, parse_column_types
from ledgerhound.sources.outputs import Output


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in parse_column_types(schema).items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


class Table(Output):
    """A versioned Parquet table. It is created on the first write and reads as empty until then."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location)
        self.schema = schema
        self.columns = list(parse_column_types(schema))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.manifest().folders)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders with the table's schema."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        # Read the first folder separately: only it may come from an external tool and be partitioned.
        reader = self.spark.read.schema(self.schema)
        base_df = reader.parquet(folders[0]).select(*self.columns)
        return (
            base_df.unionByName(reader.parquet(*folders[1:]))
            if folders[1:]
            else base_df
        )

    def write_folder(self, df: DataFrame) -> str:
        """Write rows to a new, unpublished data folder and return its path."""
        folder = self.new_folder()
        df.selectExpr(*build_cast_exprs(self.schema)).write.parquet(folder)
        return folder

    def start_from(self, source_location: str) -> Self:
        """Initialize a new table as a shallow clone of another, without copying or modifying its data."""
        base_manifest = self.manifest()
        if not base_manifest.folders:
            self.publish(
                base_manifest,
                open_existing_table(self.spark, source_location, self.schema)
                .manifest()
                .folders,
            )
        return self

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> int:
        """Append rows and return their count. An empty append leaves an existing table unchanged."""
        base_manifest = self.manifest()
        folder, write_metrics = run_with_metrics(
            self.write_folder, df, count=count("*")
        )
        if write_metrics["count"] or not base_manifest.folders:
            self.publish(base_manifest, [*base_manifest.folders, folder], notes)
        return write_metrics["count"]

    def replace(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current rows."""
        self.publish(self.manifest(), [self.write_folder(df)], notes)

    def upsert(
        self, updates_df: DataFrame, key: str, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Insert rows with new keys, overwrite rows with matching keys and keep the rest.

        ``updates_df`` must be unique by key. It is evaluated once, and the written rows are returned.
        """
        base_manifest = self.manifest()
        folders = [self.write_folder(updates_df)]
        written_df = self.read_folders(folders)
        if base_manifest.folders:
            unchanged_df = self.read_folders(base_manifest.folders).join(
                written_df, key, "left_anti"
            )
            folders.append(self.write_folder(unchanged_df))
        self.publish(base_manifest, folders, notes)
        return written_df


def open_existing_table(spark: SparkSession, location: str, schema: str) -> Table:
    """Open a table that must exist, so a mistyped location fails instead of reading as empty."""
    if not HadoopFileSystem(spark, location).exists(location):
        raise FileNotFoundError(f"There is no table at {location}")
    return Table(spark, location, schema)


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a published table, or plain Parquet files, with an explicit schema."""
    return open_existing_table(spark, location, schema).read()
