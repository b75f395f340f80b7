from itertools import combinations

from ledgerhound.graph import louvain
from ledgerhound.graph.indexed import index_graph
from tests.builders import edges
from tests.comparison import collect_sorted_rows
from tests.effort import stages_run

CLIQUES = ["abcde", "fghi"]
EDGES = [("a", "f"), *(pair for clique in CLIQUES for pair in combinations(clique, 2))]
EXPECTED_COMMUNITIES = [
    (name, i, len(clique)) for i, clique in enumerate(CLIQUES) for name in clique
]


def communities(spark) -> list[tuple]:
    graph = index_graph(edges(spark, dict.fromkeys(EDGES, 1)))
    return collect_sorted_rows(graph.by_account(louvain.detect_communities(graph)))


def test_louvain_step_without_hot_keys_runs_few_stages(spark, monkeypatch):
    stage_counts = []
    original_assess = louvain._assess

    def assess_spy(*args):
        with stages_run(spark) as tasks_per_stage:
            partition = original_assess(*args)
        stage_counts.append(len(tasks_per_stage))
        return partition

    monkeypatch.setattr(louvain, "_assess", assess_spy)
    assert communities(spark) == EXPECTED_COMMUNITIES
    # The first step of each level also repartitions that level's edges.
    assert set(stage_counts) == {4, 5}


def test_sharding_vertices_and_communities_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(louvain, "_LINKS_PER_SHARD", 1)
    assert communities(spark) == EXPECTED_COMMUNITIES
