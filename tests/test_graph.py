from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import pytest

from ledgerhound import schemas
from ledgerhound.distributed.scratch import get_scratch_root
from ledgerhound.graph import (
    adjacency,
    components,
    louvain,
    metrics,
    pieces,
    random_walks,
    reach,
    routes,
)
from ledgerhound.graph.indexed import index_graph
from ledgerhound.queries import network
from tests import brute_force
from tests.builders import edges, make_df, read_rows, make_transfer, write_dataset
from tests.comparison import collect_sorted_rows

DIAMOND_GRAPH = {("A", "B"): 1, ("A", "C"): 1, ("B", "D"): 1, ("C", "D"): 1}


def make_edge_case_graph(size: int = 30, seed: int = 1) -> dict:
    """Build a graph with a hub, many tied paths, sink vertices, and null or non-positive weights."""
    rng = Random(seed)
    names = [f"v{i}" for i in range(size)]
    pairs = [tuple(rng.sample(names, 2)) for _ in range(2 * size)]
    pairs += [("hub", name) for name in names[::2]] + [
        (name, "hub") for name in names[::3]
    ]
    weights = {
        pair: rng.choice([1, 1, 2, 2, 3, Decimal("0.50"), 0, -4, None])
        for pair in pairs
    }
    return weights | {("", "żółć"): None, ("v0", "dead end"): 5}


def values(graph, metric_df) -> dict:
    return dict(collect_sorted_rows(graph.by_account(metric_df)))


@pytest.fixture(scope="module")
def tangled(spark):
    return index_graph(edges(spark, make_edge_case_graph()))


@pytest.fixture(scope="module")
def sample_graph(sample_dir):
    return brute_force.build_graph(read_rows(sample_dir, "transfers"))


@pytest.fixture
def as_if_large(monkeypatch):
    """Force hub sharding and sort-merge joins, as on a graph with billions of edges."""
    monkeypatch.setattr(adjacency, "SMALLEST_SHARD", 2)
    monkeypatch.setattr(adjacency, "HASH_JOIN_ROWS", 0)


def test_vertex_ids_follow_account_order(spark, many_slices):
    graph = index_graph(edges(spark, make_edge_case_graph()))
    names = brute_force.vertices(make_edge_case_graph())
    assert collect_sorted_rows(graph.vertices, "id", "account") == list(
        enumerate(names)
    )
    assert (graph.vertex_count, graph.edge_count) == (
        len(names),
        len(make_edge_case_graph()),
    )


def test_hub_is_sharded_across_partitions_without_losing_edges(spark, as_if_large):
    star_df = edges(spark, {("hub", f"v{i}"): 1 for i in range(400)})
    with adjacency.Adjacency(star_df) as adjacency_list:
        neighbors_df = adjacency_list.follow(make_df(spark, "id string", [("hub",)]))
        actual = collect_sorted_rows(
            neighbors_df.selectExpr("dst", "spark_partition_id()")
        )
    assert [dst for dst, _ in actual] == sorted(f"v{i}" for i in range(400))
    assert len({partition_id for _, partition_id in actual}) > 1


def test_pagerank_matches_brute_force(spark, sample_dir, sample_graph):
    ranks = dict(collect_sorted_rows(network.pagerank(spark, sample_dir)))
    assert ranks == pytest.approx(brute_force.pagerank(sample_graph), rel=1e-6)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_with_sharded_hubs_and_invalid_weights(tangled, as_if_large):
    ranks = values(tangled, random_walks.pagerank(tangled, tolerance=1e-4))
    assert ranks == pytest.approx(
        brute_force.pagerank(make_edge_case_graph()), rel=1e-4
    )


def test_risk_propagates_only_from_high_risk_accounts(spark, tangled):
    levels = {"hub": "HIGH", "": "HIGH", "v1": "MEDIUM", "closed": "HIGH"}
    scores_df = make_df(
        spark, schemas.SCORES, [(name, 0, level, "") for name, level in levels.items()]
    )
    actual = collect_sorted_rows(random_walks.propagate_risk(tangled, scores_df))
    shares = {account: share for account, _, share in actual}
    assert {account for account, is_seed, _ in actual if is_seed} == {"hub", ""}
    assert shares == pytest.approx(
        brute_force.pagerank(make_edge_case_graph(), {"hub", ""}), rel=1e-6
    )
    assert shares["żółć"] == 0


def test_no_risk_propagates_without_seeds(spark, tangled):
    scores_df = make_df(spark, schemas.SCORES, [("hub", 69, "MEDIUM", "")])
    shares_df = random_walks.propagate_risk(tangled, scores_df)
    assert (
        collect_sorted_rows(shares_df, "is_seed", "risk_share")
        == [(False, 0.0)] * tangled.vertex_count
    )
    assert reach.hops_from_high_risk(
        edges(spark, make_edge_case_graph()), scores_df
    ).isEmpty()


def test_betweenness_matches_brute_force(spark, sample_dir, sample_graph):
    actual = dict(collect_sorted_rows(network.betweenness(spark, sample_dir)))
    assert actual == pytest.approx(brute_force.betweenness(sample_graph), rel=1e-9)


def test_betweenness_estimate_includes_rare_sources_among_many_sinks(spark, tmp_path):
    pairs = [*pairwise("abcde"), *(("e", f"leaf {i}") for i in range(20_000))]
    pairs += [(f"payer {i}", f"payee {i}") for i in range(10_000)]
    data_dir = write_dataset(
        tmp_path, transfers=[make_transfer(*pair) for pair in pairs]
    )
    n = 40_005
    actual = dict(
        collect_sorted_rows(
            network.betweenness_estimate(spark, data_dir).filter("betweenness > 0")
        )
    )
    path_counts = {
        name: position * (20_004 - position) for position, name in enumerate("bcde", 1)
    }
    assert actual == pytest.approx(
        {name: count / (n - 1) / (n - 2) for name, count in path_counts.items()}
    )


def assert_good_communities(assignments: list[tuple], graph: dict) -> None:
    members = defaultdict(list)
    for account, community, _ in assignments:
        members[community].append(account)
    assert [account for account, _, _ in assignments] == brute_force.vertices(graph)
    assert all(size == len(members[community]) for _, community, size in assignments)
    ids_by_size_desc = sorted(members, key=lambda c: (-len(members[c]), members[c][0]))
    assert ids_by_size_desc == list(range(len(members)))

    labels = {account: community for account, community, _ in assignments}
    internal_edges = [
        (a, b)
        for pair in graph
        for a, b in (pair, pair[::-1])
        if labels[a] == labels[b]
    ]
    assert all(
        brute_force.find_reachable(internal_edges, names[0]) == set(names)
        for names in members.values()
    )
    assert (
        brute_force.modularity(graph, labels)
        >= brute_force.greedy_modularity(graph) - 0.03
    )


def test_communities_are_connected_and_match_greedy_modularity(
    spark, sample_dir, sample_graph
):
    assert_good_communities(
        collect_sorted_rows(network.communities(spark, sample_dir)), sample_graph
    )


def test_star_graph_is_one_community_and_intermediate_tables_are_deleted(spark):
    tables_before = set(Path(get_scratch_root(spark)).glob("table-*"))
    graph = index_graph(edges(spark, {("hub", f"v{i}"): 1 for i in range(4_200)}))
    assert set(
        collect_sorted_rows(louvain.detect_communities(graph), "community_size")
    ) == {(4_201,)}
    assert len(set(Path(get_scratch_root(spark)).glob("table-*")) - tables_before) == 1


def test_large_graph_communities_match_greedy_modularity(spark):
    rng = Random(3)
    sources = [rng.randrange(400) for _ in range(9_000)]
    pairs = [
        (v, (v + rng.choice([20, 20, 1]) * rng.randrange(1, 20)) % 400) for v in sources
    ]
    weights = {(f"v{src}", f"v{dst}"): 1 for src, dst in pairs}
    assert len(brute_force.links(weights)) > 5_000
    graph = index_graph(edges(spark, weights))
    assert_good_communities(
        collect_sorted_rows(graph.by_account(louvain.detect_communities(graph))),
        weights,
    )


def test_planted_communities_are_recovered(spark):
    cliques = ["abcde", "fghi", "jklm"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [("a", "f"), ("g", "j"), ("y", "z"), ("z", "y"), ("s", "t"), ("s", "u")]
    graph = index_graph(edges(spark, dict.fromkeys(pairs, 1)))
    actual = collect_sorted_rows(graph.by_account(louvain.detect_communities(graph)))
    expected_groups = [*cliques, "stu", "yz"]
    assert actual == [
        (name, i, len(group))
        for i, group in enumerate(expected_groups)
        for name in group
    ]


def test_communities_do_not_depend_on_partitioning(tangled, request, monkeypatch):
    baseline = collect_sorted_rows(
        tangled.by_account(louvain.detect_communities(tangled))
    )
    assert_good_communities(baseline, make_edge_case_graph())
    request.getfixturevalue("many_slices")
    monkeypatch.setattr(pieces, "SMALL_PIECE_EDGES", 10)
    assert (
        collect_sorted_rows(tangled.by_account(louvain.detect_communities(tangled)))
        == baseline
    )


def test_strongly_connected_components_in_large_and_small_subgraphs(spark, monkeypatch):
    monkeypatch.setattr(pieces, "SMALL_PIECE_EDGES", 3)
    rng, offsets = Random(7), [-2, -1, 1, 2, 3, 4]
    pairs = {
        (f"{v:02d}", f"{v + rng.choice(offsets):02d}") for v in [*range(2, 40)] * 2
    }
    graph = dict.fromkeys(pairs, 1)
    reachable = {
        v: brute_force.find_reachable(pairs, v) for v in brute_force.vertices(graph)
    }
    scc_by_vertex = {
        v: [other for other in reachable[v] if v in reachable[other]] for v in reachable
    }
    expected = [
        (v, min(scc), len(scc)) for v, scc in scc_by_vertex.items() if len(scc) > 1
    ]
    assert (
        collect_sorted_rows(
            components.find_strongly_connected_components(edges(spark, graph))
        )
        == expected
    )


def test_connected_components_handle_long_chains(spark):
    names = Random(2).sample([f"{i:03d}" for i in range(300)], 300)
    cycle, tail = names[:200], names[200:]
    pairs = [
        *pairwise([*cycle, cycle[0]]),
        *pairwise([cycle[0], *tail]),
        (tail[-1], tail[-3]),
    ]
    edges_df = edges(spark, dict.fromkeys([*pairs, ("x", "y")], 1))

    def expected_rows(*groups):
        return sorted(
            (name, min(group), len(group)) for group in groups for name in group
        )

    assert collect_sorted_rows(
        components.find_connected_components(edges_df)
    ) == expected_rows(names, "xy")
    assert collect_sorted_rows(
        components.find_strongly_connected_components(edges_df)
    ) == expected_rows(cycle, tail[-3:])


def test_network_role_uses_first_matching_rule_and_strict_thresholds(spark):
    cases = [
        (5, 2, 0.08, 0.2, "CONSOLIDATOR"),
        (4, 2, 0.08, 0.2, "HUB"),
        (1, 3, 0.041, 0.2, "DISTRIBUTOR"),
        (1, 3, 0.04, 0.15, "STANDARD"),
        (5, 2, 0.06, 0.0, "STANDARD"),
        (2, 2, 0.071, 0.15, "CENTRAL"),
        (2, 2, 0.07, 0.0, "STANDARD"),
    ]
    schema = "in_degree bigint, out_degree bigint, pagerank double, betweenness double"
    classified_df = make_df(spark, schema, cases).withColumn(
        "role", metrics.network_role()
    )
    assert collect_sorted_rows(classified_df) == sorted(cases)


def test_network_roles_match_brute_force(spark, sample_dir, sample_graph):
    expected = [
        (account, *role)
        for account, role in brute_force.compute_roles(sample_graph).items()
    ]
    assert collect_sorted_rows(network.network_roles(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        network.pagerank,
        network.betweenness,
        network.betweenness_estimate,
        network.risk_propagation,
        network.graph_metrics_refresh,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_graph_returns_no_metrics(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
