"""Helpers for choosing partition counts."""

from math import ceil

from pyspark.sql import SparkSession

MIN_ROWS_PER_TASK = 25_000
# Once every core has a task, more tasks are added only to stay within this many rows per task.
TARGET_ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for data that AQE cannot resize, such as a cached table.

    In every iteration, each task writes a shuffle block for every other task and reports to the
    driver. The count therefore scales with ``row_count``, in multiples of the core count, and is
    capped at the session's shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    target_partitions = cores * ceil(row_count / (cores * TARGET_ROWS_PER_TASK))
    return min(
        get_shuffle_partitions(spark),
        max(2, min(target_partitions, row_count // MIN_ROWS_PER_TASK)),
    )
