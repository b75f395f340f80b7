"""Keyed stateful operators for cases that Spark's built-in streaming operators do not cover.

State is kept in Spark's state store, so a micro-batch touches only the keys it contains. Each
operator does a map-side combine before the shuffle, so a hot key is reduced to a few rows.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from ledgerhound.distributed.partitions import get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUPS_PER_PARTITION = 16


def deduplicate_stream(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key across all batches, using ``order_by`` (nulls first) within a batch.

    ``dropDuplicates`` alone would keep an arbitrary row from the batch, and duplicates may differ.
    """

    def keep_first_per_key(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in order_by], null_placement="at_start"
        )
        indexed_keys = pa.table({key: table[key], "row": np.arange(len(table))})
        return table.take(
            indexed_keys.group_by(key).aggregate([("row", "min")])["row_min"].to_numpy()
        )

    num_buckets = _GROUPS_PER_PARTITION * get_shuffle_partitions(stream.sparkSession)
    bucketed_df = stream.withColumn("_group", pmod(xxhash64(key), lit(num_buckets)))
    return (
        bucketed_df.mapInArrow(
            lambda batches: map(keep_first_per_key, batches), bucketed_df.schema
        )
        .groupBy("_group")
        .applyInArrow(keep_first_per_key, bucketed_df.schema)
        .drop("_group")
        .dropDuplicates([key])
    )


def aggregate_with_state(
    stream: DataFrame, combine_fn: Callable[[list[tuple]], list[tuple]]
) -> DataFrame:
    """Maintain a few aggregate rows per key (the first column) and emit them on each update.

    ``combine_fn`` reduces rows of the other columns, which must be non-null integers or strings, to
    fewer rows with the same schema. It must be associative and commutative, and its module must
    be available to the executors. Use the result in update output mode.
    """
    columns = stream.columns

    def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
        return list(zip(*(pdf[name].tolist() for name in columns)))

    def combine_by_key(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = groupby(sorted(to_tuples(pdf), key=itemgetter(0)), itemgetter(0))
        rows = [
            (key, *row)
            for key, group in groups
            for row in combine_fn([row[1:] for row in group])
        ]
        return pd.DataFrame(rows, columns=columns)

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_rows = [tuple(row) for row in state.get[0]] if state.exists else []
        rows = combine_fn(
            previous_rows + [row[1:] for pdf in pdfs for row in to_tuples(pdf)]
        )
        state.update((rows,))
        yield pd.DataFrame([key + row for row in rows], columns=columns)

    state_schema = StructType().add(
        "rows", ArrayType(StructType(stream.schema.fields[1:]))
    )
    return (
        stream.mapInPandas(lambda pdfs: map(combine_by_key, pdfs), stream.schema)
        .groupBy(columns[0])
        .applyInPandasWithState(
            update_state,
            stream.schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
