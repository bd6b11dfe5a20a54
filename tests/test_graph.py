"""Tests that compare the graph algorithms with in-memory reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from playatlas.graph import centrality, sweeps
from playatlas.graph.blocks import BlockPartitioning
from playatlas.graph.centrality import betweenness, harmonic_closeness, pagerank
from playatlas.graph.cohesion import core_numbers, triangle_counts
from playatlas.graph.communities import Grouping, detect_communities
from playatlas.graph.components import connected_components, maximum_spanning_forest
from playatlas.graph.layout import grid_layout
from playatlas.graph.local_forests import EDGES_PER_CHUNK
from playatlas.graph.network import MAX_BROADCAST_ARCS, Graph
from playatlas.graph.paths import distances_from, sample_origins, shortest_paths
from tests.support import collect_sorted_tuples


class ReferenceGraph:
    def __init__(self, links):
        self.links = links
        self.neighbors = defaultdict(dict)
        for source, target, weight in links:
            self.neighbors[source][target] = self.neighbors[target][source] = weight
        self.nodes = sorted(self.neighbors)

    def on_spark(self, spark):
        return Graph(
            spark.createDataFrame(
                self.links, "source bigint, target bigint, weight double"
            )
        )

    def search(self, origin):
        hops = {origin: 0}
        n_paths = Counter({origin: 1})
        queue = [origin]
        for node in queue:
            for neighbor in self.neighbors[node]:
                if neighbor not in hops:
                    hops[neighbor] = hops[node] + 1
                    queue.append(neighbor)
                if hops[neighbor] == hops[node] + 1:
                    n_paths[neighbor] += n_paths[node]
        return hops, n_paths

    def betweenness(self):
        bfs_results = {node: self.search(node) for node in self.nodes}
        return {
            node: sum(
                n_paths[a] * n_paths[b] / bfs_results[a][1][b]
                for a, b in combinations(set(hops) - {node}, 2)
                if hops[a] + hops[b] == bfs_results[a][0][b]
            )
            for node, (hops, n_paths) in bfs_results.items()
        }

    def modularity(self, community_by_node):
        total_weight = sum(weight for *_, weight in self.links)
        volumes = Counter()
        for node in self.nodes:
            volumes[community_by_node[node]] += sum(self.neighbors[node].values())
        internal_weight = sum(
            weight
            for a, b, weight in self.links
            if community_by_node[a] == community_by_node[b]
        )
        return internal_weight / total_weight - sum(
            (volume / total_weight / 2) ** 2 for volume in volumes.values()
        )


@pytest.fixture(scope="module")
def textbook():
    """Build six chained dense clusters with a trailing path, a star, a clique and an isolated edge. Many weights tie."""
    rng = random.Random(2)
    ids = rng.sample(range(-20, 2000), 130) + [2**40, 2**62]
    clusters = [ids[start : start + 16] for start in range(0, 96, 16)]
    edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.35
    ]
    edges += [(first[0], second[1]) for first, second in pairwise(clusters)]
    path = pairwise(ids[95:103])
    star = ((ids[103], leaf) for leaf in ids[104:125])
    edges += [*path, *star, *combinations(ids[125:130], 2), ids[130:]]
    rng.shuffle(edges)
    return ReferenceGraph(
        [(min(pair), max(pair), rng.choice([0.125, 0.25, 0.5])) for pair in edges]
    )


@pytest.fixture(scope="module")
def graph(spark, textbook):
    return textbook.on_spark(spark)


@pytest.mark.parametrize("chunk_size", [EDGES_PER_CHUNK, 7])
def test_connected_components(graph, textbook, chunk_size):
    reachable = {node: textbook.search(node)[0] for node in textbook.nodes}
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert (
        collect_sorted_tuples(connected_components(graph.links, chunk_size)) == expected
    )


@pytest.mark.parametrize("chunk_size", [EDGES_PER_CHUNK, 50])
def test_maximum_spanning_forest_matches_kruskal(graph, textbook, chunk_size):
    forest_edges = []
    for edge in sorted(textbook.links, key=lambda edge: (-edge[2], edge)):
        if edge[1] not in ReferenceGraph(forest_edges).search(edge[0])[0]:
            forest_edges.append(edge)
    assert collect_sorted_tuples(maximum_spanning_forest(graph, chunk_size)) == sorted(
        forest_edges
    )


def test_triangle_counts(graph, textbook):
    adjacency = textbook.neighbors
    expected = [
        (node, sum(b in adjacency[a] for a, b in combinations(adjacency[node], 2)))
        for node in textbook.nodes
    ]
    assert (
        collect_sorted_tuples(triangle_counts(graph).select("node", "triangles"))
        == expected
    )


def test_core_numbers_match_peeling_algorithm(graph, textbook):
    remaining = set(textbook.nodes)
    core = 0
    expected = []
    while remaining:
        degree, node = min(
            (len(remaining & set(textbook.neighbors[node])), node) for node in remaining
        )
        core = max(core, degree)
        expected.append((node, len(textbook.neighbors[node]), core))
        remaining.remove(node)
    assert collect_sorted_tuples(core_numbers(graph)) == sorted(expected)


def test_shortest_paths_from_multiple_origins(spark, graph, textbook):
    origins, expected = textbook.nodes[::12], []
    for origin in origins:
        hops, n_paths = textbook.search(origin)
        for node in sorted(hops):
            predecessor = min(
                (
                    neighbor
                    for neighbor in textbook.neighbors[node]
                    if hops[neighbor] < hops[node]
                ),
                default=None,
            )
            expected.append((origin, node, hops[node], n_paths[node], predecessor))
    assert (
        collect_sorted_tuples(
            shortest_paths(
                graph, spark.createDataFrame(origins, "bigint").toDF("origin")
            ).rows()
        )
        == expected
    )


def test_pagerank_matches_linear_system_solution_within_tolerance(graph, textbook):
    weights = np.array(
        [
            [textbook.neighbors[a].get(b, 0) for a in textbook.nodes]
            for b in textbook.nodes
        ]
    )
    n = len(weights)
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    scores = dict(pagerank(graph).collect())
    assert scores == pytest.approx(dict(zip(textbook.nodes, exact)), rel=0.005)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_harmonic_closeness(graph, textbook):
    exact = {
        node: sum(1 / hops for hops in textbook.search(node)[0].values() if hops)
        for node in textbook.nodes
    }
    expected = [
        (node, len(textbook.neighbors[node]), pytest.approx(value, rel=0.05))
        for node, value in exact.items()
    ]
    assert collect_sorted_tuples(harmonic_closeness(graph)) == expected


@pytest.mark.parametrize(
    "max_broadcast_arcs", [MAX_BROADCAST_ARCS, 0], ids=["broadcast", "shuffled"]
)
def test_betweenness_is_exact_from_all_origins(
    graph, textbook, configure, max_broadcast_arcs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    graph = Graph(graph.links, max_broadcast_arcs)
    assert dict(betweenness(graph, error=0.01).collect()) == pytest.approx(
        textbook.betweenness()
    )


def test_sampled_betweenness_identifies_most_central_nodes(graph, textbook):
    exact = Counter(textbook.betweenness())
    estimated = Counter(dict(betweenness(graph, error=0.38).collect()))
    assert sum(exact[node] for node, _ in estimated.most_common(10)) >= 0.8 * sum(
        dict(exact.most_common(10)).values()
    )
    assert estimated.total() == pytest.approx(exact.total(), rel=0.2)


def test_betweenness_samples_origins_until_top_k_is_reliable(spark):
    rng = random.Random(1)
    reference = ReferenceGraph(
        [(*pair, 1.0) for pair in combinations(range(16), 2) if rng.random() < 0.45]
    )
    graph = reference.on_spark(spark)
    exact = Counter(reference.betweenness())
    top_scores = dict(
        Counter(dict(betweenness(graph, error=0.7, k=3).collect())).most_common(3)
    )
    assert sum(exact[node] for node in top_scores) >= 0.8 * sum(
        dict(exact.most_common(3)).values()
    )
    assert top_scores == pytest.approx(
        {node: exact[node] for node in top_scores}, rel=0.1
    )


def test_communities_improve_initial_modularity_and_stay_within_components(
    graph, textbook
):
    actual = collect_sorted_tuples(detect_communities(graph))
    community_by_node = {node: community for node, community, _ in actual}
    for node, community, size in actual:
        members = [
            other for other in textbook.nodes if community_by_node[other] == community
        ]
        assert (community, size) == (min(members), len(members))
        assert community in textbook.search(node)[0]
    heaviest_edge_graph = ReferenceGraph(
        [
            (node, max(sorted(neighbors), key=neighbors.get), 1)
            for node, neighbors in textbook.neighbors.items()
        ]
    )
    initial_communities = {
        node: min(heaviest_edge_graph.search(node)[0]) for node in textbook.nodes
    }
    assert textbook.modularity(community_by_node) > max(
        textbook.modularity(initial_communities), 0.8
    )


def test_cautious_updates_increase_modularity_where_greedy_updates_oscillate(spark):
    ring = ReferenceGraph(
        [(min(pair), max(pair), 1.0) for pair in pairwise([*range(8), 0])]
    )
    graph = ring.on_spark(spark)
    singletons = Grouping(
        graph, graph.nodes.withColumn("community", graph.nodes["node"])
    )
    for updated in (
        singletons.after_moves(cautious=True),
        singletons.after_mergers(cautious=True),
    ):
        assert updated.modularity > singletons.modularity
        assert updated.modularity == pytest.approx(
            ring.modularity(dict(updated.labels.drop("strength").collect()))
        )


def test_grid_layout_assigns_unique_positions_and_keeps_edges_short(
    spark, graph, textbook
):
    isolated_nodes = [5000, 5001]
    layout_rows = grid_layout(
        graph,
        spark.createDataFrame([*isolated_nodes, textbook.nodes[0]], "bigint").toDF(
            "node"
        ),
    ).collect()
    positions = {row.node: (row.x, row.y) for row in layout_rows}
    assert sorted(row.node for row in layout_rows) == sorted(
        textbook.nodes + isolated_nodes
    )
    assert len(set(positions.values())) == len(layout_rows)
    cross_component_pairs = [
        (a.node, b.node)
        for a, b in combinations(layout_rows, 2)
        if a.component != b.component
    ]
    assert all(
        math.dist(positions[a], positions[b]) >= 2 for a, b in cross_component_pairs
    )
    largest_component = max(
        (textbook.search(node)[0] for node in textbook.nodes), key=len
    )
    mean_edge_length = np.mean(
        [
            math.dist(positions[a], positions[b])
            for a, b, _ in textbook.links
            if a in largest_component
        ]
    )
    assert mean_edge_length < 0.5 * np.mean(
        [
            math.dist(positions[a], positions[b])
            for a, b in combinations(largest_component, 2)
        ]
    )


def test_block_partitioned_betweenness_is_exact_across_batches_and_sweeps(
    spark, monkeypatch
):
    monkeypatch.setattr(centrality, "ARCS_PER_BLOCK", 10_000)
    monkeypatch.setattr(sweeps, "SEARCHES_PER_SWEEP", 270)
    rng = random.Random(7)
    reference = ReferenceGraph(
        [(*pair, 1.0) for pair in combinations(range(280), 2) if rng.random() < 0.03]
    )
    graph = Graph(reference.on_spark(spark).links, 0)
    bfs_results = [reference.search(node) for node in reference.nodes]
    hops, n_paths = (
        np.array([[by_node[node] for node in reference.nodes] for by_node in metric])
        for metric in zip(*bfs_results)
    )
    off_diagonal_paths = n_paths - np.eye(len(n_paths))
    pair_dependencies = (
        (np.outer(paths, paths) / n_paths)[dist[:, None] + dist == hops]
        for dist, paths in zip(hops, off_diagonal_paths)
    )
    expected = {
        node: dependencies.sum() / 2
        for node, dependencies in zip(reference.nodes, pair_dependencies)
    }
    assert dict(betweenness(graph, error=0.01).collect()) == pytest.approx(expected)


def test_block_partitioning_has_small_edge_cut_and_preserves_closeness(graph, textbook):
    graph = Graph(graph.links, 0)
    blocks = BlockPartitioning(graph, 2000)
    is_cross_block = [
        row.block != row.next_block for row in blocks.arcs.filter("hop = 1").collect()
    ]
    assert (
        blocks.count > 1
        and len(is_cross_block) == 2 * len(textbook.links)
        and np.mean(is_cross_block) < 0.3
    )
    exact = {
        node: sum(1 / hops for hops in textbook.search(node)[0].values() if hops)
        for node in textbook.nodes
    }
    expected = [
        (node, len(textbook.neighbors[node]), pytest.approx(value, rel=0.05))
        for node, value in exact.items()
    ]
    assert (
        collect_sorted_tuples(harmonic_closeness(graph, arcs_per_block=2000))
        == expected
    )


def test_bit_parallel_bfs_matches_reference_distances(graph, textbook):
    components_df = connected_components(graph.links)
    origins_df = sample_origins(components_df, 70)
    expected = [
        (row.origin, *node_hops)
        for row in origins_df.collect()
        for node_hops in textbook.search(row.origin)[0].items()
    ]
    assert collect_sorted_tuples(
        distances_from(Graph(graph.links, 0), origins_df, components_df)
    ) == sorted(expected)
