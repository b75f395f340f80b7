"""Cached, pre-partitioned edges for iterative message passing."""

from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from ledgerhound.distributed.loops import create_iteration_session, rebind_to_session
from ledgerhound.distributed.partitions import estimate_num_partitions
from ledgerhound.distributed.scratch import checkpointed, run_with_metrics

# A vertex that sends fewer messages than this is not worth sharding, regardless of skew.
SMALLEST_SHARD = 10_000
# Maximum rows per task for a hash join; larger inputs need a sort-merge join, which can spill.
HASH_JOIN_ROWS = 2_000_000


class Adjacency:
    """Edges (``src, dst`` and any attributes) cached and partitioned by source vertex.

    Each iteration shuffles only vertex values, never the edges. A hub's edges are salted into
    shards of at most half a partition, and its value is replicated to each shard. There are
    therefore fewer than two hubs per partition, which bounds the broadcast hub list.

    Use as a context manager, on edges that are cheap to re-read, and checkpoint any results needed
    after exit. ``values_per_vertex`` is the maximum number of rows a vertex sends at once. If
    ``vertex_count`` is given, shuffles other than :meth:`deal` are sized for one row per vertex.
    """

    def __init__(
        self,
        edges: DataFrame,
        edge_count: int | None = None,
        values_per_vertex: int = 1,
        vertex_count: int | None = None,
    ):
        edge_count = edges.count() if edge_count is None else edge_count
        message_count = edge_count * values_per_vertex
        self._partitions = num_partitions = estimate_num_partitions(
            edges.sparkSession, message_count
        )
        shard_size = ceil(
            max(SMALLEST_SHARD, message_count / (2 * num_partitions))
            / values_per_vertex
        )
        self._hubs = (
            self._find_hubs(edges, shard_size) if edge_count > shard_size else None
        )
        shuffle_partitions = estimate_num_partitions(
            edges.sparkSession, vertex_count or message_count
        )
        edges = rebind_to_session(
            edges, create_iteration_session(edges.sparkSession, shuffle_partitions)
        )
        self._keys = ["src"]
        if self._hubs is not None:
            self._keys.append("_shard")
            edges = self._with_shard(edges, "pmod(xxhash64(*), coalesce(_shards, 1))")

        edges = edges.repartition(num_partitions, *self._keys)
        if message_count <= HASH_JOIN_ROWS * num_partitions:
            self._strategy = "shuffle_hash"
        else:
            self._strategy, edges = "merge", edges.sortWithinPartitions(*self._keys)
        self._edges = edges

    def __enter__(self) -> Self:
        self._edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def follow(self, values: DataFrame) -> DataFrame:
        """Join each row of ``values`` to the outgoing edges of its vertex, ``id``.

        The result belongs to a session from
        :func:`~ledgerhound.distributed.loops.create_iteration_session`. After the loop, call
        ``rebind_to_session`` to return to the original session before joining on skewed keys.
        """
        values = values.withColumnRenamed("id", "src")
        if self._hubs is not None:
            values = self._with_shard(
                values, "explode(sequence(0L, coalesce(_shards, 1) - 1))"
            )
        values = values.repartition(self._partitions, *self._keys)
        return self._edges.join(values.hint(self._strategy), self._keys)

    def deal(self, messages: DataFrame, *keys: str) -> DataFrame:
        """Repartition per-edge messages by ``keys``, without partial aggregation."""
        return messages.repartition(self._partitions, *keys)

    def _with_shard(self, rows: DataFrame, shard: str) -> DataFrame:
        joined_df = rows.join(broadcast(self._hubs), "src", "left")
        return joined_df.selectExpr(*rows.columns, f"{shard} AS _shard")

    @staticmethod
    def _find_hubs(edges: DataFrame, shard_size: int) -> DataFrame | None:
        shard_counts = edges.groupBy("src").agg(
            F.ceil(count("*") / shard_size).alias("_shards")
        )
        hubs, metrics = run_with_metrics(
            checkpointed, shard_counts.filter("_shards > 1"), count=count("*")
        )
        return hubs if metrics["count"] else None
