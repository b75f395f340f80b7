import pytest
from ledgerhound.graph import adjacency, blocks, random_walks
from ledgerhound.graph.indexed import index_graph
from tests import brute_force
from tests.builders import edges, make_df
from tests.comparison import collect_sorted_rows

WHEEL_GRAPH = {
    pair: 1 + i % 3
    for i in range(40)
    for pair in (("hub", f"v{i}"), (f"v{i}", f"v{i + 1}" if i % 4 else "hub"))
}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(adjacency, "SMALLEST_SHARD", 2)
    monkeypatch.setattr(blocks, "EDGES_PER_BLOCK", 25)


def test_pagerank_matches_brute_force_across_multiple_blocks(spark):
    graph = index_graph(edges(spark, WHEEL_GRAPH))
    ranks = dict(collect_sorted_rows(graph.by_account(random_walks.pagerank(graph))))
    assert ranks == pytest.approx(brute_force.pagerank(WHEEL_GRAPH), rel=1e-6)


def test_hub_edges_are_balanced_across_blocks(spark):
    star_edges = [(v, v, 0.0, 1.0) for v in range(48)] + [
        (0, v, 0.5, 0.0) for v in range(1, 48)
    ]
    edges_df = make_df(
        spark, "src bigint, dst bigint, share double, restart double", star_edges
    )
    with blocks.EdgeBlocks(edges_df, 48, len(star_edges)) as edge_blocks:
        block_sizes = (
            edge_blocks._edges.values()
            .map(lambda block: len(block["shares"]))
            .collect()
        )
        result_df = edge_blocks.rows(edge_blocks.follow(edge_blocks.follow()))
    assert sorted(block_sizes) == [23, 24, 24, 24]
    assert collect_sorted_rows(result_df) == [
        (0, 1.0),
        *((v, 1.5) for v in range(1, 48)),
    ]
