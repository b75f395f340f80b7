"""Compute multi-source shortest-path dependencies (betweenness contributions) using only joins.

In a payment graph, most shortest paths pass through a few hubs. Such a path is a shortest path to
its first hub followed by one from that hub, so two searches per hub cover them all. The search
from each source then skips the hubs and is pruned wherever a path through a hub is shorter (based
on Akiba et al., 2013). The result is exact for any choice of hubs.

A *cell* is the state of one vertex ``id`` in the ``search`` from one root: its distance ``value``
and its number of shortest ``paths``. IDs of n and above refer to the reversed graph.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil, inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.loops import rebind_to_session
from ledgerhound.distributed.partitions import estimate_num_partitions
from ledgerhound.distributed.scratch import (
    run_with_metrics,
    release_tables,
    staged,
    stored,
)
from ledgerhound.graph.adjacency import Adjacency

# High-degree vertices beyond this limit are traversed by the per-source searches.
MAX_HUBS = 8
# Edge pruning considers paths with up to this many hops to a hub and this many from it.
_DETOUR_HOPS = 3
# Above this many source equivalence classes, cross join by partition instead of broadcasting.
_MAX_BROADCAST_CLASSES = 200_000


class SearchCapacityError(Exception):
    """Raised when the searches for a batch of sources may exceed their cell limit."""


@dataclass(frozen=True)
class _SearchResult:
    """Search output, where ``steps`` links each ``cell`` to its shortest-path predecessors."""

    cells: DataFrame
    steps: DataFrame
    cell_count: int
    depth: int


def _search_shortest_paths(
    adjacency: Adjacency,
    roots: DataFrame,
    num_ids: int,
    edge_filter: str = "true",
    max_cells: float = inf,
) -> _SearchResult:
    """Search from all roots ``search, id, value`` at once, along edges matching ``edge_filter``.

    Extra root columns are carried through the search. Each iteration extends only newly found
    paths. Each edge has its destination's ``fanout``, which bounds the number of cells that the
    next iteration can add.
    """
    spark = roots.sparkSession
    keys = roots.drop("value").columns
    next_distance = f"CAST(value + length AS {dict(roots.dtypes)['value']}) AS value"

    def extend_paths(cells: DataFrame) -> DataFrame:
        neighbors = adjacency.follow(cells.filter("fanout > 0").drop("fanout")).filter(
            edge_filter
        )
        neighbors = neighbors.withColumnRenamed("dst", "id")
        return neighbors.selectExpr(
            *keys, next_distance, "fresh AS paths", "fresh", "fanout", "src"
        )

    state = roots.selectExpr(
        *keys, "value", "1D AS paths", "1D AS fresh", "1L AS fanout"
    )
    max_fanout = expr("max(fanout) AS fanout")
    sum_aggs = [expr(f"sum({name}) AS {name}") for name in ("paths", "fresh")]
    min_distance_aggs = [
        expr(f"min_by({name}, value) AS {name}") for name in ("value", "paths", "fresh")
    ]
    with adjacency:
        for depth in count(1):
            candidates = (
                extend_paths(state.filter("fresh > 0"))
                .drop("src")
                .repartition("search", "id")
            )
            merged = candidates.union(state.withColumn("fresh", lit(0.0)))
            merged, previous_state = (
                merged.groupBy(*keys, "value").agg(*sum_aggs, max_fanout),
                state,
            )
            state, metrics = run_with_metrics(
                staged,
                merged.groupBy(*keys).agg(*min_distance_aggs, max_fanout),
                fresh=expr("count_if(fresh > 0)"),
                offers=expr("nvl(sum(IF(fresh > 0, fanout, 0)), 0)"),
                cells=expr("count(*)"),
            )
            release_tables(previous_state)
            if not metrics["offers"]:
                break
            if metrics["cells"] + metrics["offers"] > max_cells:
                raise SearchCapacityError
        cells = rebind_to_session(state, spark).selectExpr(
            "*", f"search * {num_ids} + id AS cell"
        )
        tight_edges = skew_join(
            rebind_to_session(extend_paths(state), spark),
            cells,
            ["search", "id", "value"],
        )
        predecessors = staged(
            tight_edges.selectExpr("cell AS src", f"search * {num_ids} + src AS dst")
        )
    cells = cells.select("search", "id", "cell", "value", "paths")
    return _SearchResult(
        cells, predecessors, metrics["cells"], depth if metrics["fresh"] else depth - 1
    )


def _sum_over_paths(
    dag_edges: DataFrame, size: int, initial_values: DataFrame
) -> DataFrame:
    """Sum each initial ``value`` over all DAG paths of one or more edges to each ``id``."""
    frontier = initial_values
    frontiers = []
    sum_value = expr("sum(value) AS value")
    with Adjacency(dag_edges, size) as adjacency:
        while True:
            next_frontier = (
                adjacency.follow(frontier).groupBy(expr("dst AS id")).agg(sum_value)
            )
            frontier, metrics = run_with_metrics(
                staged, next_frontier, cells=expr("count(*)")
            )
            frontiers.append(frontier)
            if not metrics["cells"]:
                return reduce(DataFrame.union, frontiers).groupBy("id").agg(sum_value)


def _select_hubs(edges: DataFrame, edge_count: int) -> list[int]:
    """Select the best-connected vertex, plus those whose fanout would inflate any search.

    Connectivity is the smaller of a vertex's in-degree and out-degree, weighted by inverse length.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, 0, dst, 1) AS (id, arriving)", "1D / length AS ease"
    )
    vertex_stats = endpoints.groupBy("id").agg(
        expr("least(sum(arriving * ease), sum((1 - arriving) * ease)) AS ease"),
        expr("max(arriving) * sum(1 - arriving) AS fanout"),
    )
    vertex_stats, primary_hub = run_with_metrics(
        staged, vertex_stats, id=expr("max(struct(ease, id)).id")
    )
    high_fanout = vertex_stats.filter(
        f"fanout > sqrt({edge_count}) AND id <> {primary_hub['id']}"
    )
    other_hubs = high_fanout.orderBy(desc("fanout"), "id").take(MAX_HUBS - 1)
    return [primary_hub["id"], *(vertex.id for vertex in other_hubs)]


def _with_reversed_graph(edges: DataFrame, n: int) -> DataFrame:
    return edges.selectExpr(
        f"stack(2, src, dst, dst + {n}, src + {n}) AS (src, dst)", "length"
    )


def _prune_dominated_edges(
    edges: DataFrame, n: int, edge_count: int, hub: int
) -> DataFrame:
    """Drop edges that are longer than a path through the hub, since no shortest path uses them."""
    bidirectional = _with_reversed_graph(edges, n)
    length_type = dict(edges.dtypes)["length"]
    distances = bidirectional.filter(f"src % {n} = {hub}").selectExpr(
        "dst AS id", "length AS value"
    )
    root = edges.sparkSession.range(hub, 2 * n, n, 1).selectExpr(
        "id", f"CAST(0 AS {length_type})"
    )
    with Adjacency(bidirectional, 2 * edge_count) as adjacency:
        for _ in range(_DETOUR_HOPS - 1):
            next_distance = f"CAST(value + length AS {length_type}) AS value"
            candidates = adjacency.follow(distances).selectExpr(
                "dst AS id", next_distance
            )
            distances = (
                candidates.union(distances)
                .groupBy("id")
                .agg(expr("min(value) AS value"))
            )
        distances = stored(
            distances.filter(f"id % {n} <> {hub}").union(root), edges.sparkSession
        )
    to_hub = distances.filter(f"id >= {n}").selectExpr(
        f"id - {n} AS src", "value AS inward"
    )
    from_hub = distances.filter(f"id < {n}").toDF("dst", "outward")
    joined = skew_join(skew_join(edges, to_hub, "src", "left"), from_hub, "dst", "left")
    return joined.filter("(length > inward + outward) IS NOT TRUE").select(
        *edges.columns
    )


class ShortestPaths:
    """Shortest paths over edges ``src, dst, length``, with vertices numbered from 0.

    Lengths must be positive integers. ``infinity`` is the sentinel for unreachable vertices and
    must exceed the sum of any two distances. Use this class within a
    :func:`~ledgerhound.distributed.scratch.scratch_scope`.
    """

    def __init__(
        self, edges: DataFrame, vertex_count: int, edge_count: int, infinity: int
    ):
        self._n, self._kind = n, length_type = (
            vertex_count,
            dict(edges.dtypes)["length"],
        )
        self._beyond = f"CAST('{infinity}' AS {length_type})"
        self._hubs = hubs = _select_hubs(edges, edge_count)
        edges = _prune_dominated_edges(edges, n, edge_count, hubs[0])
        edges, metrics = run_with_metrics(stored, edges, count=F.count("*"))

        # A hub's backward search never enters another hub, so a path counts only for its first hub.
        bidirectional = _with_reversed_graph(edges, n).filter(
            ~(col("dst") - n).isin(hubs)
        )
        adjacency = Adjacency(
            bidirectional.selectExpr("*", "1L AS fanout"),
            2 * metrics["count"],
            len(hubs),
        )
        roots = edges.sparkSession.range(0, 2 * n, n, 1).selectExpr(
            "id", f"explode(array({', '.join(self._each('{hub}L'))})) AS search"
        )
        roots = roots.selectExpr(
            "search", "search + id AS id", f"CAST(0 AS {length_type}) AS value"
        )
        self._around = _search_shortest_paths(adjacency, roots, 2 * n)
        self.hub_cells = self._around.cell_count
        """Number of hub cells processed for every batch of sources, regardless of batch size."""
        self.most_hops = 2 * self._around.depth
        """Upper bound on the hop count of any shortest path from the sources processed so far."""

        hub_labels = stored(self._ways())
        self._ways_in = hub_labels.select("id", *self._each("in{k}", "in_paths{k}"))
        self._ways_out = hub_labels.select("id", *self._each("out{k}", "out_paths{k}"))
        self._via = f"least({self._beyond}, {', '.join(self._each('in{k} + out{k}'))})"
        self._avoiding, metrics = run_with_metrics(
            stored, self._edges_around_hubs(edges), count=F.count("*")
        )
        self._edge_count = max(1, metrics["count"])

    def _each(self, *templates: str) -> list[str]:
        """Format each template once per hub, with its vertex ID ``hub`` and its index ``k``."""
        return [
            template.format(k=k, hub=hub)
            for template in templates
            for k, hub in enumerate(self._hubs)
        ]

    def _ways(self) -> DataFrame:
        """Build hub labels: each vertex's distance and path count to and from each hub.

        The ``in`` columns cover paths that reach the hub before any other hub, and the ``out``
        columns cover paths from it. If no such shortest path exists, the distance is ``infinity``
        and the path count is 0.
        """
        n = self._n
        cells = self._around.cells
        infinity = self._beyond
        agg_exprs = []
        for direction, id_filter in (("in", f"id >= {n}"), ("out", f"id < {n}")):
            is_reached = id_filter + " AND search = {hub}"
            agg_exprs += self._each(
                f"min(IF({is_reached}, value, {infinity})) AS {direction}{{k}}",
                f"max(IF({is_reached}, paths, 0)) AS {direction}_paths{{k}}",
            )
        all_vertices = cells.unionByName(
            cells.sparkSession.range(n), allowMissingColumns=True
        )
        hub_labels = all_vertices.groupBy(expr(f"id % {n} AS vertex")).agg(
            *map(expr, agg_exprs)
        )

        hub_distances = cells.filter(col("id").isin(self._hubs)).collect()
        first_hub_cols = {}
        for k, hub in enumerate(self._hubs):
            is_shortest = " AND ".join(
                f"in{k} <= in{self._hubs.index(row.search)} + CAST('{row.value}' AS {self._kind})"
                for row in hub_distances
                if row.id == hub
            )
            first_hub_cols[f"in{k}"] = expr(f"IF({is_shortest}, in{k}, {infinity})")
            first_hub_cols[f"in_paths{k}"] = expr(f"IF({is_shortest}, in_paths{k}, 0)")
        return hub_labels.withColumns(first_hub_cols).withColumnRenamed("vertex", "id")

    def _edges_around_hubs(self, edges: DataFrame) -> DataFrame:
        """Return edges that may lie on a hub-free shortest path, with the ``fanout`` of ``dst``."""
        candidates = edges.filter(
            ~col("src").isin(self._hubs) & ~col("dst").isin(self._hubs)
        )
        for endpoint, hub_labels in (("src", self._ways_in), ("dst", self._ways_out)):
            candidates = skew_join(
                candidates, hub_labels.withColumnRenamed("id", endpoint), endpoint
            )
        candidates = candidates.filter(f"length <= {self._via}")
        candidates = staged(candidates.select(*edges.columns, *self._each("out{k}")))
        fanouts = candidates.groupBy("src").count().toDF("dst", "fanout")
        return skew_join(candidates, fanouts, "dst", "left").fillna({"fanout": 0})

    def _through_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add the distance ``via`` hubs, the path count ``through`` each, and the total ``tied``."""
        path_count_template = (
            "IF(in{k} + out{k} = via, in_paths{k} * out_paths{k}, 0) AS through{k}"
        )
        return (
            pairs.selectExpr("*", f"{self._via} AS via")
            .selectExpr("*", *self._each(path_count_template))
            .selectExpr("*", f"{' + '.join(self._each('through{k}'))} AS tied")
        )

    def _alike(self, hub_labels: DataFrame, direction: str) -> DataFrame:
        """Normalize hub distances by subtracting each vertex's distance to its nearest hub.

        Vertices with equal normalized labels use the same hubs and form an equivalence class.
        """
        min_distance = (
            f"least({self._beyond}, {', '.join(self._each(direction + '{k}'))})"
        )
        delta = f"CAST({direction}{{k}} - {min_distance} AS {self._kind})"
        normalized = f"IF({direction}_paths{{k}} > 0, {delta}, {self._beyond}) AS {direction}{{k}}"
        return hub_labels.selectExpr(
            "id", *self._each(normalized, direction + "_paths{k}")
        )

    def _all_traffic(self, sources: DataFrame) -> DataFrame:
        """Compute the ``share`` and number of ``pairs`` ending at each hub ``cell``.

        Assumes that every path passes through a hub. The cross join runs on equivalence classes
        rather than individual vertices, and its output is aggregated within the same task.
        """
        n, traffic_dfs = self._n, []
        senders = self._alike(sources, "in")
        receivers = self._alike(self._ways_out, "out")
        sender_classes, receiver_classes = (
            members.groupBy(*members.columns[1:]).agg(F.count("*").alias(count_col))
            for members, count_col in ((senders, "senders"), (receivers, "receivers"))
        )
        receiver_classes = receiver_classes.repartition(
            estimate_num_partitions(sources.sparkSession, self.hub_cells)
        )
        sender_classes, metrics = run_with_metrics(
            staged, sender_classes, count=F.count("*")
        )
        join_hint = (
            "broadcast"
            if metrics["count"] <= _MAX_BROADCAST_CLASSES
            else "shuffle_replicate_nl"
        )
        pairs = self._through_hubs(
            receiver_classes.crossJoin(sender_classes.hint(join_hint))
        )
        for members, weight_col, offset in (
            (receivers, "senders", 0),
            (senders, "receivers", n),
        ):
            hub_aggs = self._each(
                f"struct({{hub}}L AS hub, sum({weight_col} * try_divide(through{{k}}, tied)) AS share, "
                f"sum(IF(through{{k}} > 0, {weight_col}, 0)) AS pairs)"
            )
            class_keys = members.columns[1:]
            by_class = pairs.groupBy(*class_keys).agg(
                expr(f"array({', '.join(hub_aggs)}) AS hubs")
            )
            by_hub = skew_join(members, by_class, class_keys).selectExpr(
                "id", "inline(hubs)"
            )
            cell_expr = f"hub * {2 * n} + id + {offset} AS cell"
            traffic_dfs.append(
                by_hub.filter("pairs > 0").selectExpr(cell_expr, "share", "pairs")
            )
        return DataFrame.union(*traffic_dfs)

    def _hub_traffic(self, sources: DataFrame, source_cells: DataFrame) -> DataFrame:
        """Return every hub ``cell`` with its ``paths`` and traffic, excluding hub-free paths."""
        n = self._n
        stack_args = ", ".join(self._each("{hub}L, through{k}"))
        corrections = source_cells.selectExpr(
            "*", f"stack({len(self._hubs)}, {stack_args}) AS (hub, through)"
        )
        corrections = corrections.filter("through > 0").selectExpr(
            f"explode(array(hub * {2 * n} + id, hub * {2 * n} + search + {n})) AS cell",
            "-share * (through / tied) AS share",
            "IF(value < via, -1L, 0L) AS pairs",
        )
        traffic = (
            self._all_traffic(sources).union(corrections).selectExpr("*", "0D AS paths")
        )
        cells = self._around.cells.selectExpr("cell", "0D", "0L", "paths")
        # Pair counts are exact, so use them to avoid floating-point residue when shares cancel out.
        return (
            traffic.union(cells)
            .groupBy("cell")
            .agg(
                expr("sum(paths) AS paths"),
                expr("IF(sum(pairs) > 0, sum(share), 0) AS share"),
                expr("sum(pairs) AS pairs"),
            )
        )

    def _first_hubs(self, traffic: DataFrame) -> DataFrame:
        """Compute each hub's ``dependency`` as a first hub: paths into it minus those ending there."""
        n = self._n
        cells = traffic.selectExpr(
            "*", f"cell DIV {2 * n} AS hub", f"cell % {2 * n} AS id"
        )
        net_sum = f"sum(CASE WHEN id = hub THEN -{{0}} WHEN id = hub + {n} THEN 1 ELSE {{0}} END)".format
        dependency = expr(
            f"IF({net_sum('pairs')} > 0, {net_sum('share')}, 0) AS dependency"
        )
        return (
            cells.filter(f"pairs > 0 AND (id >= {n} OR id = hub)")
            .groupBy("hub")
            .agg(dependency)
        )

    def dependencies(
        self, sources: DataFrame, expected_cells: int, max_cells: float
    ) -> tuple[DataFrame, int]:
        """Return partial ``id, dependency`` rows for the source ``id`` values, and the cell count.

        Sum the rows by ``id`` to get each vertex's total. Partitioning is sized for
        ``expected_cells``. Raises :class:`SearchCapacityError` if the search may exceed ``max_cells``.
        """
        n = self._n
        sources = staged(self._ways_in.join(sources, "id", "left_semi"))
        roots = sources.filter(~col("id").isin(self._hubs)).selectExpr(
            "id AS search",
            "id",
            f"CAST(0 AS {self._kind}) AS value",
            *self._each("in{k}"),
        )
        adjacency = Adjacency(
            self._avoiding, self._edge_count, ceil(expected_cells / self._edge_count)
        )
        search = _search_shortest_paths(
            adjacency, roots, 2 * n, f"value + length <= {self._via}", max_cells
        )
        self.most_hops = max(self.most_hops, search.depth)

        source_cells = skew_join(
            search.cells, sources.withColumnRenamed("id", "search"), "search"
        )
        source_cells = self._through_hubs(skew_join(source_cells, self._ways_out, "id"))
        source_cells = source_cells.drop(
            *self._each("in{k}", "in_paths{k}", "out{k}", "out_paths{k}")
        )
        source_cells = stored(
            source_cells.selectExpr(
                "*", "IF(value < via, 1, paths / (paths + tied)) AS share"
            )
        )
        traffic = stored(self._hub_traffic(sources, source_cells))
        cells = source_cells.select("cell", "paths", "share").union(
            traffic.drop("pairs")
        )
        downstream = _sum_over_paths(
            search.steps.union(self._around.steps),
            search.cell_count + self.hub_cells,
            cells.filter("share > 0").selectExpr(
                "cell AS id", "share / paths AS value"
            ),
        )
        # Exclude roots: they are endpoints of their paths, not interior vertices.
        interior = cells.filter(f"cell % {n} <> cell DIV {2 * n}").join(
            downstream.toDF("cell", "value"), "cell"
        )
        interior = interior.selectExpr(
            f"cell % {n} AS id", "paths * value AS dependency"
        )
        return interior.union(self._first_hubs(traffic)), search.cell_count
