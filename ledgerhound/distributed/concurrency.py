"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently, so each can use the cores that others leave idle between stages.

    Jobs inherit the caller's job group and scheduler pool. Results are returned in input order,
    and exceptions are raised only after all jobs have finished.
    """
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
