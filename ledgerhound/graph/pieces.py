"""Find strongly connected components in many small, independent subgraphs with one shuffle.

Once a graph has split into small subgraphs, further distributed iterations cost far more than the
remaining work (Slota et al., 2014). Subgraphs within a size limit are therefore hashed into
buckets and solved locally within tasks.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.scratch import run_with_metrics, stored

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_PIECE_EDGES = 100_000


def _dfs_postorder(start: int, neighbours: dict, visited: set) -> Iterator[int]:
    """Yield the unvisited vertices reachable from ``start`` in depth-first postorder."""
    visited.add(start)
    stack = [start]
    while stack:
        unexplored = neighbours[stack[-1]]
        if not unexplored:
            yield stack.pop()
        elif (neighbour := unexplored.pop()) not in visited:
            visited.add(neighbour)
            stack.append(neighbour)


def _kosaraju_scc(edges: pa.Table) -> pa.Table:
    """Label each vertex with the smallest id in its strongly connected component (Kosaraju)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    for vertex in list(successors):
        if vertex not in visited:
            postorder += _dfs_postorder(vertex, successors, visited)
    ids, labels, visited = [], [], set()
    for vertex in reversed(postorder):
        if vertex not in visited:
            component = list(_dfs_postorder(vertex, predecessors, visited))
            ids += component
            labels += [min(component)] * len(component)
    return pa.table({"id": ids, "label": labels})


def find_scc_in_small_subgraphs(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Find the strongly connected components of each small subgraph, keyed by ``piece``.

    ``edges`` must use integer vertex ids. Returns ``id, label`` for the vertices of the small
    subgraphs, and the edges of the oversized subgraphs, or None if there are none.
    """
    edges, metrics = run_with_metrics(
        stored, edges.select("piece", "src", "dst"), edges=count("*")
    )
    oversized = edges.groupBy("piece").count().filter(col("count") > SMALL_PIECE_EDGES)
    remaining = None
    if not oversized.isEmpty():
        remaining = stored(
            skew_join(edges, oversized, "piece", "left_semi").drop("piece")
        )
        edges = skew_join(edges, oversized, "piece", "left_anti")

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, ceil(4 * metrics["edges"] / SMALL_PIECE_EDGES))
    bucketed = edges.select(
        "src", "dst", pmod(xxhash64("piece"), lit(num_buckets)).alias("bundle")
    )
    labels = bucketed.groupBy("bundle").applyInArrow(
        _kosaraju_scc, "id bigint, label bigint"
    )
    return stored(labels), remaining
