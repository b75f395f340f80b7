"""Bundles of related tables that are replaced atomically, such as a graph's vertices and edges."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.distributed.concurrency import run_concurrently
from ledgerhound.sources.outputs import Output


def publish_bundle(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables, publish them atomically and return them read back from storage."""
    with Output(spark, location).replacement() as bundle_dir:
        write_tasks = [
            partial(df.write.parquet, f"{bundle_dir}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *write_tasks)
    return {
        name: spark.read.schema(df.schema).parquet(f"{bundle_dir}/{name}")
        for name, df in tables.items()
    }


def read_from_bundle(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a table from the latest published bundle."""
    return spark.read.parquet(
        f"{Output(spark, location).current_folder()}/{table_name}"
    )


def save_graph(vertices: DataFrame, edges: DataFrame, location: str) -> None:
    """Publish the vertices and edges as a bundle, replacing any graph at ``location``."""
    publish_bundle(edges.sparkSession, location, {"vertices": vertices, "edges": edges})


def load_graph(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices and edges of the latest saved graph."""
    bundle_dir = Output(spark, location).current_folder()
    return (
        spark.read.schema(schemas.VERTICES).parquet(f"{bundle_dir}/vertices"),
        spark.read.schema(schemas.EDGES).parquet(f"{bundle_dir}/edges"),
    )
