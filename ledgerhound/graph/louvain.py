"""Louvain community detection on the undirected, unweighted graph (Blondel et al., 2008).

Greedily merging one pair of communities at a time is sequential. Louvain reaches similar
modularity in a few dozen parallel iterations by alternating two phases: moving vertices to their
best neighbouring community, and contracting communities into vertices. All random choices use
seeded hashes and all sums are exact, so the result is deterministic.

Levels are added until no merge of two communities improves modularity. As the recursion unwinds,
the finest levels are refined, since contraction forced their vertices to move together.

``volume`` is the sum of all degrees. A vertex's ``fit`` in a community is its number of edges into
that community minus the number expected by chance, multiplied by the volume. Its ``surplus`` is
the same quantity for its own community, including itself. The surpluses sum to modularity times
volume squared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from ledgerhound.distributed.joins import skew_join
from ledgerhound.distributed.loops import create_iteration_session, rebind_to_session
from ledgerhound.distributed.ordering import with_row_number
from ledgerhound.distributed.partitions import (
    estimate_num_partitions,
    get_shuffle_partitions,
)
from ledgerhound.distributed.scratch import (
    checkpointed,
    run_with_metrics,
    scratch_scope,
    stored,
)
from ledgerhound.errors import NotConverged
from ledgerhound.graph.adjacency import Adjacency
from ledgerhound.graph.build import symmetrize_edges
from ledgerhound.graph.components import propagate_min_labels
from ledgerhound.graph.indexed import IndexedGraph
from ledgerhound.graph.pieces import find_scc_in_small_subgraphs

# Moving all vertices at once causes oscillation, so only this fraction moves per iteration.
MOVE_FRACTION = 0.6
# Advance to the next level once the total estimated gain of all candidate moves is below this.
MIN_MODULARITY_GAIN = 0.01
REFINEMENT_LEVELS = 2
# Raise an error if a level has not converged after this many iterations.
MAX_ITERATIONS = 1_000

_LINKS_PER_SHARD = 100_000


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy.

    ``links`` is a symmetric edge list with a ``dst_degree`` column and one self-loop per vertex.
    """

    links: DataFrame
    size: int
    vertex_count: int
    volume: int
    depth: int

    @property
    def sharded(self) -> bool:
        """Whether a community's members or a vertex's edges may be too many for one task."""
        return self.vertex_count > _LINKS_PER_SHARD


@dataclass(frozen=True)
class _Partition:
    """A community assignment with its score and candidate moves.

    ``choices`` has each vertex's ``id, degree, community, total`` and its ``best`` community,
    where ``total`` is the total degree of its current community. ``keenest`` is the id of the
    vertex with the largest gain from moving, or None if no move improves modularity.
    """

    choices: DataFrame
    surplus: Decimal
    promised_gain: float
    keenest: int | None


def _shards(degree_col: str) -> str:
    return f"ceil({degree_col} / {_LINKS_PER_SHARD})"


def _materialize_level(
    links: DataFrame, volume: int, depth: int, spark: SparkSession
) -> _Level:
    count_exprs = {"size": F.count("*"), "vertex_count": expr("count_if(src = dst)")}
    links, counts = run_with_metrics(lambda df: stored(df, spark), links, **count_exprs)
    return _Level(links, **counts, volume=volume, depth=depth)


def _with_community_degrees(members: DataFrame, level: _Level) -> DataFrame:
    """Map ``id, degree, community`` to ``id, community, total``, salting large levels for skew."""
    if not level.sharded:
        total_expr = "sum(degree) OVER (PARTITION BY community) AS total"
        return members.selectExpr("id", "community", total_expr)
    num_salts = get_shuffle_partitions(members.sparkSession)
    salted = members.selectExpr("*", f"pmod(xxhash64(id), {num_salts}) AS salt")
    totals = salted.groupBy("community", "salt").agg(
        expr("sum(sum(degree)) OVER (PARTITION BY community) AS total")
    )
    return (
        totals.unionByName(salted.drop("degree"), allowMissingColumns=True)
        .selectExpr(
            "id", "community", "max(total) OVER (PARTITION BY community, salt) AS total"
        )
        .filter("id IS NOT NULL")
    )


def _assess(
    adjacency: Adjacency, members: DataFrame, level: _Level, seed: str
) -> _Partition:
    """Score an ``id, community, total`` assignment and find each vertex's best community."""
    # Co-locate a vertex's candidates so that its task emits only the best one. High-degree
    # vertices are sharded across tasks to avoid skew.
    keys = ["id", "shard"] if level.sharded else ["id"]
    volume = level.volume
    shard_expr = f"pmod(xxhash64(community), {_shards('dst_degree')}) AS shard"
    messages = adjacency.follow(members).selectExpr(
        "dst AS id",
        shard_expr,
        "community",
        "total",
        "weight",
        "dst_degree",
        "src = dst AS own",
    )
    candidates = (
        adjacency.deal(messages, *keys)
        .groupBy(*keys, "community")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(IF(own, 0, weight)) AS shared"),
            expr("bool_or(own) AS own"),
            expr("max(dst_degree) AS degree"),
            expr("max(total) AS total"),
        )
        .selectExpr(
            "*",
            f"shared * {volume}D - double(degree) * (total - IF(own, degree, 0)) AS fit",
        )
    )
    best_moves = candidates.groupBy("id").agg(
        expr("max(degree) AS degree"),
        *[
            expr(f"max({c}) FILTER (WHERE own) AS {c}")
            for c in ("community", "total", "weight")
        ],
        expr(
            f"max_by(community, struct(fit, own, xxhash64('{seed}', community))) AS best"
        ),
        expr("max(fit) - max(fit) FILTER (WHERE own) AS gain"),
    )
    to_dec = "CAST({} AS DECIMAL(18, 0))".format
    best_moves, metrics = run_with_metrics(
        checkpointed,
        best_moves,
        surplus=expr(
            f"sum({to_dec('weight')} * {volume} - {to_dec('degree')} * {to_dec('total')})"
        ),
        promised_gain=expr(
            f"2 * double(sum(CAST(gain AS DECIMAL(38, 0)))) / {volume**2}D"
        ),
        keenest=expr(f"max(IF(gain > degree * {volume}e-14, (gain, id), NULL)).id"),
    )
    return _Partition(best_moves, **metrics)


def _run_local_moves(
    adjacency: Adjacency,
    start: _Partition,
    level: _Level,
    seeds: Iterator[str],
    insist: bool,
) -> _Partition:
    """Move vertices until the estimated modularity gain falls below ``MIN_MODULARITY_GAIN``.

    With ``insist``, the threshold is ignored until one iteration has improved modularity. An
    iteration that does not improve it is retried with fewer vertices. The vertex with the largest
    gain always moves, and moving it alone is guaranteed to improve modularity.
    """
    best, fraction = start, MOVE_FRACTION
    for seed, _ in zip(seeds, range(MAX_ITERATIONS)):
        should_continue = (
            best.promised_gain >= MIN_MODULARITY_GAIN or insist and best is start
        )
        if best.keenest is None or not should_continue:
            return best
        # Pass per-iteration values as decimal or string literals so Spark reuses generated code.
        sample_key = f"IF(id + 0.5 = {best.keenest}.5, -1, pmod(xxhash64(id, '{seed}'), {10**15}))"
        move_expr = f"IF({sample_key} + 0.5 < {fraction * 10**15:016.1f}, best, community) AS community"
        members = _with_community_degrees(
            best.choices.selectExpr("id", "degree", move_expr), level
        )
        candidate = _assess(adjacency, members, level, seed)
        if candidate.surplus > best.surplus:
            best = candidate
        else:
            fraction *= MOVE_FRACTION
    raise NotConverged(f"Vertices were still moving after {MAX_ITERATIONS} steps")


def _contract_graph(level: _Level, adjacency: Adjacency, members: DataFrame) -> _Level:
    """Contract each community into one vertex, sharding the join for high-degree vertices."""
    incoming = adjacency.follow(members.select("id", "community")).selectExpr(
        "community",
        "dst AS id",
        "weight",
        f"pmod(xxhash64(src), {_shards('dst_degree')}) AS shard",
    )
    explode_shards = f"explode(sequence(0L, {_shards('degree')} - 1)) AS shard"
    dst_communities = members.selectExpr(
        "id", "community AS dst", "total", explode_shards
    )
    spark = level.links.sparkSession
    links = (
        rebind_to_session(
            incoming,
            create_iteration_session(spark, estimate_num_partitions(spark, level.size)),
        )
        .join(dst_communities, ["id", "shard"])
        .groupBy(expr("community AS src"), "dst", expr("total AS dst_degree"))
        .agg(expr("sum(weight) AS weight"))
    )
    return _materialize_level(links, level.volume, level.depth + 1, spark)


def _partition_level(
    level: _Level, start: DataFrame, seeds: Iterator[str]
) -> DataFrame | None:
    """Return ``id, community`` per vertex, or None if no move improves a contracted level."""
    spark = start.sparkSession
    with Adjacency(
        level.links, level.size, vertex_count=level.vertex_count
    ) as adjacency:
        initial = _assess(adjacency, start, level, next(seeds))
        if level.depth and initial.keenest is None:
            return None
        assignments = _run_local_moves(
            adjacency, initial, level, seeds, insist=True
        ).choices
        next_level = _contract_graph(level, adjacency, assignments)
        self_loops = rebind_to_session(next_level.links.filter("src = dst"), spark)
        singletons = self_loops.selectExpr(
            "dst AS id", "dst AS community", "dst_degree AS total"
        )
        members = rebind_to_session(
            assignments.select("id", "degree", "community"), spark
        )
        if parents := _partition_level(next_level, singletons, seeds):
            members = skew_join(
                members, parents.toDF("community", "parent"), "community"
            )
            members = members.selectExpr("id", "degree", "parent AS community")
            if level.depth < REFINEMENT_LEVELS:
                coarse = _with_community_degrees(stored(members), level)
                coarse = _assess(adjacency, coarse, level, next(seeds))
                members = _run_local_moves(
                    adjacency, coarse, level, seeds, insist=False
                ).choices
    return rebind_to_session(members.select("id", "community"), spark)


def _run_louvain(links: DataFrame, volume: int, seed: int) -> DataFrame:
    """Run Louvain on a symmetric edge list and return ``id, community`` for each vertex.

    A degree-1 vertex starts in its neighbour's community, which is always optimal for it.
    """
    vertices = stored(
        links.groupBy("dst").agg(
            expr("count(*) AS dst_degree"), expr("min(src) AS neighbour")
        )
    )
    edges = skew_join(links, vertices.drop("neighbour"), "dst").selectExpr(
        "*", "1L AS weight"
    )
    self_loops = vertices.selectExpr("dst AS src", "dst", "dst_degree", "0L AS weight")
    base_level = _materialize_level(
        edges.unionByName(self_loops), volume, 0, links.sparkSession
    )
    neighbour_degrees = vertices.selectExpr(
        "dst AS neighbour", "dst_degree AS host_degree"
    )
    joins_neighbour = "dst_degree = 1 AND (host_degree > 1 OR neighbour < dst)"
    initial = skew_join(vertices, neighbour_degrees, "neighbour").selectExpr(
        "dst AS id",
        "dst_degree AS degree",
        f"IF({joins_neighbour}, neighbour, dst) AS community",
    )
    seeds = (f"{seed}/{step}" for step in count())
    return _partition_level(
        base_level, _with_community_degrees(stored(initial), base_level), seeds
    )


def _split_disconnected_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with the ``smallest`` vertex connected to it within its community.

    A community becomes disconnected when a cut vertex moves out of it. Each of its connected
    components becomes a separate community, which can only increase modularity.
    """
    links = skew_join(links, members.toDF("src", "piece"), "src")
    labels, remaining = find_scc_in_small_subgraphs(
        skew_join(links, members.toDF("dst", "piece"), ["dst", "piece"])
    )
    if remaining is not None:
        labels = labels.union(propagate_min_labels(remaining, symmetric=True))
    return members.join(labels, "id", "left").selectExpr(
        "id", "nvl(label, id) AS smallest"
    )


def detect_communities(graph: IndexedGraph, seed: int = 0) -> DataFrame:
    """Split the graph into connected communities, returning ``id, community_id, community_size``.

    Communities are numbered from 0 by descending size, then by their smallest vertex id.
    """
    links, metrics = run_with_metrics(
        checkpointed, symmetrize_edges(graph.edges), volume=F.count("*")
    )
    if not metrics["volume"]:
        return graph.vertices.selectExpr(
            "id", "id AS community_id", "1L AS community_size"
        )
    with scratch_scope() as keep:
        labels = keep(
            _split_disconnected_communities(
                links, _run_louvain(links, metrics["volume"], seed)
            )
        )
    sizes = labels.groupBy("smallest").agg(F.count("*").alias("community_size"))
    ranked = with_row_number(
        sizes, [desc("community_size"), "smallest"], "community_id"
    )
    return skew_join(labels, ranked, "smallest").select(
        "id", "community_id", "community_size"
    )
