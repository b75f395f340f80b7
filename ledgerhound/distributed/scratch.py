"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerhound.distributed.files import HadoopFileSystem

_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder in ``spark.checkpoint.dir``, or else one in the session's warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Best for narrow rows that are read in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and register it for cleanup without waiting for garbage collection."""
    table = checkpointed(rows)
    _table_paths[table] = table._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _tables_in_scope.get([]).append(table)
    return table


def stored(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, by default in the same session.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. The
    latter matters for iterative self-joins, where each join squares the estimated size.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    _tables_in_scope.get([]).append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete tables created by :func:`stored` or :func:`staged`. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            HadoopFileSystem(table.sparkSession, path).remove(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that :func:`stored` and :func:`staged` created in the block.

    Yields a function that materializes a result and promotes it to the enclosing scope.
    """
    scope_tables: list[DataFrame] = []
    parent_tables = _tables_in_scope.get([])

    def retain(rows: DataFrame) -> DataFrame:
        table = rows if rows in scope_tables else stored(rows)
        scope_tables.remove(table)
        parent_tables.append(table)
        return table

    token = _tables_in_scope.set(scope_tables)
    try:
        yield retain
    finally:
        _tables_in_scope.reset(token)
        release_tables(*scope_tables)


def run_with_metrics[Result](
    action: Callable[[DataFrame], Result], rows: DataFrame, /, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action on a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return action(rows.observe(observation, *metric_columns)), observation.get
