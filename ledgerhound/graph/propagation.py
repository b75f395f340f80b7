"""Pregel-style minimum propagation, shared by the graph search and component algorithms."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhound.distributed.loops import rebind_to_session
from ledgerhound.distributed.scratch import (
    checkpointed,
    run_with_metrics,
    release_tables,
)


def propagate_minimum(
    initial: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = ("id",),
    save: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Keep the minimum ``value`` sent to each key, iterating until no value changes.

    ``initial``, the messages and the result all have the key columns and ``value``.
    ``build_messages`` receives the state after the latest iteration, which also has ``held``, the
    value before that iteration, and ``fresh``, which flags changed rows that need to propagate.
    """
    state = initial.selectExpr(*keys, "value", "value AS held", "true AS fresh")
    min_exprs = [expr("min(value) AS value"), expr("min(held) AS held")]
    while True:
        current = state.selectExpr(*keys, "value", "value AS held")
        messages = build_messages(state).selectExpr(*keys, "value", "NULL AS held")
        merged = messages.union(current).groupBy(*keys).agg(*min_exprs)
        previous_state = state
        state, metrics = run_with_metrics(
            save,
            merged.selectExpr("*", "value IS DISTINCT FROM held AS fresh"),
            changed=expr("count_if(fresh)"),
        )
        release_tables(previous_state)
        if not metrics["changed"]:
            return rebind_to_session(state.select(*keys, "value"), initial.sparkSession)
