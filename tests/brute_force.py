"""Brute-force reference implementations of graph metrics. A graph is ``{(src, dst): weight}``."""

from collections import Counter, defaultdict
from functools import cache
from heapq import heappop, heappush

import numpy as np


def build_graph(transfers: list[dict]) -> dict:
    weights = defaultdict(int)
    for row in transfers:
        edge = row["account_from"], row["account_to"]
        if None not in edge and edge[0] != edge[1]:
            weights[edge] += row["amount"] or 0
    return dict(weights)


def vertices(graph: dict) -> list:
    return sorted({vertex for edge in graph for vertex in edge})


def _positive_edges(graph: dict) -> dict:
    return {edge: weight for edge, weight in graph.items() if weight and weight > 0}


def pagerank(graph: dict, seeds=None) -> dict:
    """Solve PageRank as a linear system, restarting at ``seeds`` (all vertices by default)."""
    names = vertices(graph)
    index = {name: i for i, name in enumerate(names)}
    restart = np.array([float(seeds is None or name in seeds) for name in names])
    restart /= restart.sum()
    transitions = np.zeros((len(names), len(names)))
    for (src, dst), weight in _positive_edges(graph).items():
        transitions[index[dst], index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = restart[:, None]
    system = np.eye(len(names)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(zip(names, np.linalg.solve(system, 0.15 * restart)))


def _shortest_paths(
    successors: dict, source: int, num_vertices: int
) -> tuple[list, list]:
    """Return the length and number of shortest paths to each vertex (-1 and 0 if unreachable)."""
    lengths = [-1] * num_vertices
    counts = [0] * num_vertices
    queue = [(0, source, None)]
    while queue:
        length, vertex, predecessor = heappop(queue)
        if lengths[vertex] < 0:
            lengths[vertex] = length
            for successor, weight in successors[vertex]:
                heappush(queue, (length + weight, successor, vertex))
        if lengths[vertex] == length:
            counts[vertex] += 1 if predecessor is None else counts[predecessor]
    return lengths, counts


def betweenness(graph: dict) -> dict:
    return _betweenness(frozenset(graph.items()))


@cache
def _betweenness(weights: frozenset) -> dict:
    names = vertices(dict(weights))
    successors = defaultdict(list)
    n = len(names)
    for (src, dst), weight in _positive_edges(dict(weights)).items():
        successors[names.index(src)].append((names.index(dst), int(weight * 100)))
    lengths, counts = map(
        np.array, zip(*[_shortest_paths(successors, s, n) for s in range(n)])
    )
    centrality = {}
    for v, name in enumerate(names):
        paths_via = np.outer(counts[:, v], counts[v]) * (
            lengths[:, [v]] + lengths[[v]] == lengths
        )
        paths_via[v, :] = paths_via[:, v] = 0
        centrality[name] = (paths_via / np.maximum(counts, 1)).sum() / max(
            (n - 1) * (n - 2), 1
        )
    return centrality


def find_reachable(edges, start) -> set:
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    visited, stack = {start}, [start]
    while stack:
        unvisited = successors[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def links(graph: dict) -> set:
    return {tuple(sorted(edge)) for edge in graph}


def modularity(graph: dict, community: dict) -> float:
    undirected = links(graph)
    degrees = Counter(community[vertex] for edge in undirected for vertex in edge)
    internal = sum(community[a] == community[b] for a, b in undirected)
    return internal / len(undirected) - sum(
        (d / 2 / len(undirected)) ** 2 for d in degrees.values()
    )


def greedy_modularity(graph: dict) -> float:
    """Return the modularity reached by greedily merging the community pair with the best gain."""
    undirected, community = links(graph), {name: name for name in vertices(graph)}
    while True:
        label_pairs = [sorted((community[a], community[b])) for a, b in undirected]
        degrees = Counter(label for pair in label_pairs for label in pair)
        cut_sizes = Counter((a, b) for a, b in label_pairs if a != b)
        volume = 2 * len(label_pairs)
        losses = [
            (degrees[a] * degrees[b] - volume * n, a, b)
            for (a, b), n in cut_sizes.items()
        ]
        loss, target, source = min(losses, default=(1, None, None))
        if loss > 0:
            return modularity(graph, community)
        community = {
            name: target if label == source else label
            for name, label in community.items()
        }


def classify_role(
    in_degree: int, out_degree: int, rank: float, betweenness_score: float
) -> str:
    rules = {
        "CONSOLIDATOR": in_degree > 2 * out_degree and rank > 0.06,
        "DISTRIBUTOR": out_degree > 2 * in_degree and rank > 0.04,
        "HUB": betweenness_score > 0.15,
        "CENTRAL": rank > 0.07,
    }
    return next((role for role, matches in rules.items() if matches), "STANDARD")


def compute_roles(graph: dict) -> dict:
    """Return the in-degree, out-degree and role of each vertex."""
    in_degrees = Counter(dst for _, dst in graph)
    out_degrees = Counter(src for src, _ in graph)
    ranks = pagerank(graph)
    centrality = betweenness(graph)
    degrees = {v: (in_degrees[v], out_degrees[v]) for v in ranks}
    return {
        v: (*degrees[v], classify_role(*degrees[v], ranks[v], centrality[v]))
        for v in ranks
    }
