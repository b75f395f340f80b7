"""Weighted edges packed into arrays, for algorithms that use every edge in every iteration.

Vertices are partitioned into blocks by ID, and each block stores its vertices' outgoing edges.
An iteration is then one stage, in which each task pre-aggregates its messages and sends one array
to each other block. A hub's edges are stored in their destination blocks instead, and the hub's
value is replicated to every block.

A *vector* is an RDD of ``block, (indices, values)``, whose values are summed by index. RDDs are
used because they need no query planning, and their tasks send no SQL metrics to the driver.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from math import ceil
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from ledgerhound.distributed.partitions import (
    TARGET_ROWS_PER_TASK,
    estimate_num_partitions,
)
from ledgerhound.distributed.scratch import checkpointed, get_scratch_root
from ledgerhound.graph import adjacency

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 2_000_000

_EDGE = np.dtype([("src", "i8"), ("dst", "i8"), ("share", "f8"), ("restart", "f8")])


class _BlockLayout(NamedTuple):
    """Array layout of a block: ``width`` entries for local vertices, followed by one per hub."""

    blocks: int
    width: int
    hubs: np.ndarray


def _group_by_key(pairs: Iterable[tuple]) -> dict[Any, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


def _partition_edges(
    layout: _BlockLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        edges = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _EDGE.names], dtype=_EDGE
        )
        partition_keys = np.where(np.isin(edges.src, layout.hubs), edges.dst, edges.src)
        indices_by_block = _indices_by_key(partition_keys % layout.blocks)
        serialized = [edges[indices].tobytes() for indices in indices_by_block.values()]
        yield pa.record_batch({"block": list(indices_by_block), "edges": serialized})


def _build_edge_blocks(
    layout: _BlockLayout, parts: Iterable[tuple]
) -> Iterator[tuple[int, dict]]:
    """Assign a slot to each destination vertex and build each block's routing table."""
    num_blocks, width, hubs = layout
    for block, chunks in _group_by_key(parts).items():
        edges = np.frombuffer(b"".join(chunks), _EDGE)
        src, (dst_ids, slots) = edges["src"], np.unique(
            edges["dst"], return_inverse=True
        )
        src_indices = np.where(
            np.isin(src, hubs), width + np.searchsorted(hubs, src), src // num_blocks
        )
        slots_by_block = _indices_by_key(dst_ids % num_blocks)
        hub_slots = np.flatnonzero(np.isin(dst_ids, hubs))
        routes = []
        for dst_block in range(num_blocks) if len(hub_slots) else slots_by_block:
            block_slots = slots_by_block.get(dst_block, hub_slots[:0])
            indices = np.r_[
                dst_ids[block_slots] // num_blocks,
                width + np.searchsorted(hubs, dst_ids[hub_slots]),
            ]
            routes.append(
                (
                    dst_block,
                    np.r_[block_slots, hub_slots].astype("i4"),
                    indices.astype("i4"),
                )
            )
        yield block, {
            "senders": src_indices.astype("i4"),
            "slots": slots.astype("i4"),
            "shares": edges["share"].copy(),
            "restarts": np.bincount(slots, edges["restart"]),
            "routes": routes,
        }


def _sum_contributions(
    layout: _BlockLayout, contributions: Iterable[tuple]
) -> np.ndarray:
    total = np.zeros(layout.width + len(layout.hubs))
    for indices, values in contributions:
        total[indices] += values
    return total


def _send_messages(layout: _BlockLayout, items: Iterable[tuple]) -> Iterator[tuple]:
    for block_items in _group_by_key(items).values():
        (edges,) = [item for item in block_items if isinstance(item, dict)]
        values = _sum_contributions(
            layout, [item for item in block_items if item is not edges]
        )
        sums = np.bincount(edges["slots"], edges["shares"] * values[edges["senders"]])
        sums += edges["restarts"]
        for dst_block, slots, indices in edges["routes"]:
            yield dst_block, (indices, sums[slots])


def _align_vectors(
    layout: _BlockLayout, count: int, items: Iterable[tuple]
) -> Iterator[tuple]:
    for block, tagged_items in _group_by_key(items).items():
        contributions_by_tag = _group_by_key(tagged_items)
        yield block, [
            _sum_contributions(layout, contributions_by_tag[tag])
            for tag in range(count)
        ]


class EdgeBlocks:
    """Block-partitioned edges with columns ``src, dst, share, restart``.

    Vertices must be numbered from 0, and each must have a self-loop. Use as a context manager,
    on edges that are cheap to re-read.
    """

    def __init__(self, edges: DataFrame, vertex_count: int, edge_count: int):
        self._spark = spark = edges.sparkSession
        self._vertex_count = vertex_count
        cores = spark.sparkContext.defaultParallelism
        parallelism = estimate_num_partitions(
            spark, min(edge_count, cores * TARGET_ROWS_PER_TASK)
        )
        num_blocks = parallelism * max(
            1, ceil(edge_count / (parallelism * EDGES_PER_BLOCK))
        )
        # A hub's edges fill over half a block, so fewer than two hubs per block are collected.
        hub_threshold = max(adjacency.SMALLEST_SHARD, edge_count // (2 * num_blocks))
        hubs_df = edges.groupBy("src").count().filter(f"count > {hub_threshold}")
        hubs = (
            sorted(row.src for row in hubs_df.collect())
            if edge_count > hub_threshold
            else []
        )
        self._layout = layout = _BlockLayout(
            num_blocks, ceil(vertex_count / num_blocks), np.array(hubs, "i8")
        )
        chunks = edges.mapInArrow(
            partial(_partition_edges, layout), "block bigint, edges binary"
        ).rdd
        self._edges = chunks.partitionBy(num_blocks).mapPartitions(
            partial(_build_edge_blocks, layout), True
        )

    def __enter__(self) -> Self:
        self._edges.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def follow(self, vector: RDD | None = None) -> RDD:
        """Sum ``share * value + restart`` over each vertex's incoming edges. Values default to 0."""
        input_rdd = self._edges if vector is None else self._edges.union(vector)
        return input_rdd.mapPartitions(
            partial(_send_messages, self._layout)
        ).partitionBy(self._layout.blocks)

    def combine(self, func: Callable[..., np.ndarray], *vectors: RDD) -> RDD:
        """Apply an elementwise function to the vectors. The result is checkpointed on first use."""
        get_scratch_root(self._spark)
        result = self._zipped(vectors).mapValues(
            lambda parts: (slice(None), func(*parts))
        )
        result.checkpoint()
        return result

    def summaries(self, func: Callable[..., Any], *vectors: RDD) -> list:
        """Apply ``func`` to each block's zero-padded local values and collect the small results."""
        width = self._layout.width
        block_arrays = self._zipped(vectors).values()
        return block_arrays.map(
            lambda arrays: func(*(array[:width] for array in arrays))
        ).collect()

    def rows(self, vector: RDD) -> DataFrame:
        """Convert a vector to an ``id, value`` DataFrame that stays valid after the context exits."""
        num_blocks = self._layout.blocks
        vertex_count = self._vertex_count
        pairs = self._zipped([vector]).flatMap(
            lambda item: zip(
                range(item[0], vertex_count, num_blocks), item[1][0].tolist()
            )
        )
        schema = "id bigint, value double"
        return checkpointed(
            self._spark.createDataFrame(pairs, schema, verifySchema=False)
        )

    def _zipped(self, vectors: Iterable[RDD]) -> RDD:
        tagged_rdds = [
            v.mapValues(lambda value, tag=tag: (tag, value))
            for tag, v in enumerate(vectors)
        ]
        union_rdd = reduce(RDD.union, tagged_rdds)
        return union_rdd.mapPartitions(
            partial(_align_vectors, self._layout, len(tagged_rdds)), True
        )
