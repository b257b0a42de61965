"""Test graph algorithms against reference solutions on hubs, chains, cliques and random graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from phrasemill.graph import communities
from phrasemill.graph.centrality import page_rank
from phrasemill.graph.communities import detect_communities
from phrasemill.graph.components import find_word_components
from phrasemill.graph.density import compute_core_numbers, count_triangles
from phrasemill.graph.expansion import find_reachable_words
from phrasemill.graph.network import build_word_graph
from phrasemill.operators import joins
from phrasemill.queries.networks import (
    collocation_communities,
    word_centrality,
    word_core_numbers,
)
from phrasemill.runtime.frames import create_literal_df
from phrasemill.runtime.session import run_concurrently
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows, select
from tests.corpora import EDGE_CASE_WORDS
from tests.plans import get_exchange_columns, capture_materialized_tables

AdjacencyMap = dict[str, dict[str, int]]

CLIQUES = [[f"c{clique}-{member}" for member in range(6)] for clique in range(8)]
RING, STAR, CHAIN, RANDOM = 1900, 1910, 1920, 1930


def generate_edges() -> list[tuple]:
    rng = random.Random(3)
    words = [*EDGE_CASE_WORDS, *map(str, range(120))]
    topologies = {
        RING: [pair for clique in CLIQUES for pair in combinations(clique, 2)]
        + [(CLIQUES[i - 1][0], CLIQUES[i][1]) for i in range(8)],
        STAR: [("hub", f"leaf{i}") for i in range(1500)]
        + [("leaf0", "leaf1"), ("x", "y")],
        CHAIN: list(pairwise(f"link{i:02}" for i in range(24))),
        RANDOM: rng.sample(list(combinations(words, 2)), 330),
    }
    return [
        ("eng", decade, *pair, 10 if decade == RING else rng.choice([5, 8, 40, 3000]))
        for decade, pairs in topologies.items()
        for pair in pairs
    ]


def build_adjacency_maps(edges: list[tuple]) -> dict[tuple, AdjacencyMap]:
    graphs = defaultdict(lambda: defaultdict(dict))
    for corpus, decade, a, b, weight in edges:
        graphs[corpus, decade][a][b] = graphs[corpus, decade][b][a] = weight
    return graphs


GRAPHS = build_adjacency_maps(generate_edges())


def graph_of(spark, edges: list[tuple]):
    schema = "corpus string, decade int, w1 string, w2 string, c12 bigint"
    score_exprs = "c12 AS c1", "c12 AS c2", "999999L AS n", "-50D AS llr"
    return build_word_graph(
        create_literal_df(spark, edges, schema).selectExpr("*", *score_exprs)
    )


@pytest.fixture(scope="module")
def graph(spark):
    return graph_of(spark, [*generate_edges(), ("eng", RING, "alone", "alone", 9)])


def compute_distances(graph: AdjacencyMap, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for word in queue:
        for neighbour in graph[word].keys() - distances.keys():
            distances[neighbour] = distances[word] + 1
            queue.append(neighbour)
    return distances


def compute_exact_page_ranks(graphs: dict[tuple, AdjacencyMap]) -> dict[tuple, float]:
    ranks = {}
    for scope, graph in graphs.items():
        weights = np.array(
            [[graph[a].get(b, 0) for a in graph] for b in graph], dtype=float
        )
        system = np.eye(len(graph)) - 0.85 * weights / weights.sum(axis=0)
        solution = np.linalg.solve(system, np.full(len(graph), 0.15 / len(graph)))
        ranks |= {(*scope, word): rank for word, rank in zip(graph, solution)}
    return ranks


def peeled_cores(graphs: dict[tuple, AdjacencyMap]) -> list[tuple]:
    rows = []
    for scope, graph in graphs.items():
        degrees = {word: len(graph[word]) for word in graph}
        core = 0
        while degrees:
            word = min(degrees, key=degrees.get)
            core = max(core, degrees.pop(word))
            rows.append((*scope, word, len(graph[word]), core))
            for neighbour in graph[word].keys() & degrees.keys():
                degrees[neighbour] -= 1
    return rows


def compute_modularity(graph: AdjacencyMap, labels: dict[str, str]) -> float:
    volumes = Counter()
    for word in graph:
        volumes[labels[word]] += sum(graph[word].values())
    internal_weight = sum(
        weight
        for a in graph
        for b, weight in graph[a].items()
        if labels[a] == labels[b]
    )
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def find_greedy_communities(graph: AdjacencyMap) -> dict[str, str]:
    """Repeatedly merge the two communities with the largest positive modularity gain."""
    labels = {word: word for word in graph}
    while True:
        edge_weights, volumes = Counter(), Counter()
        for a in graph:
            for b, weight in graph[a].items():
                edge_weights[labels[a], labels[b]] += weight
                volumes[labels[a]] += weight
        merges = (
            (edge_weight - volumes[a] * volumes[b] / volumes.total(), a, b)
            for (a, b), edge_weight in edge_weights.items()
            if a != b
        )
        gain, a, b = max(merges, default=(0, None, None))
        if gain <= 0:
            return labels
        labels = {word: a if label == b else label for word, label in labels.items()}


def test_connected_components_match_bfs(graph):
    expected = {}
    for scope, adjacency in GRAPHS.items():
        for word in adjacency:
            if (*scope, word) not in expected:
                component = compute_distances(adjacency, word)
                expected |= dict.fromkeys(
                    ((*scope, w) for w in component), (min(component), len(component))
                )
    assert_same_rows(
        find_word_components(graph),
        [(*key, *component) for key, component in expected.items()],
    )


def test_triangle_counts_match_edges_between_neighbours(graph):
    expected = [
        (
            *scope,
            word,
            sum(
                len(adjacency[word].keys() & adjacency[other].keys())
                for other in adjacency[word]
            )
            // 2,
        )
        for scope, adjacency in GRAPHS.items()
        for word in adjacency
    ]
    assert_same_rows(count_triangles(graph).drop("degree", "clustering"), expected)


def test_core_numbers_match_peeling(graph):
    assert_same_rows(compute_core_numbers(graph), peeled_cores(GRAPHS))


def test_page_rank_is_within_one_percent_of_exact_solution(graph):
    actual = {row[:3]: row.centrality for row in page_rank(graph).collect()}
    assert actual == pytest.approx(compute_exact_page_ranks(GRAPHS), rel=0.01)
    assert sum(actual.values()) == pytest.approx(len(GRAPHS), rel=1e-9)


def test_expansion_picks_nearest_seed_and_breaks_ties_by_word(graph, table):
    seeds = ["link02", "link12", "leaf7", "leaf30", "c0-3", "in no graph"]
    seed_distances = defaultdict(list)
    for scope, adjacency in GRAPHS.items():
        for seed in adjacency.keys() & seeds:
            for word, hops in compute_distances(adjacency, seed).items():
                seed_distances[*scope, word].append((hops, seed))
    seeds_df = table(
        "corpus string, word string", [("heb", "x"), *(("eng", word) for word in seeds)]
    )
    expected = [(*key, *min(candidates)) for key, candidates in seed_distances.items()]
    assert_same_rows(find_reachable_words(graph, seeds_df), expected)


def test_communities_recover_cliques_are_connected_and_approach_greedy_modularity(
    graph,
):
    members = group_by_key(detect_communities(graph).collect(), 2)
    labels_by_decade = {
        decade: {row[0]: row[1] for row in rows}
        for (_, decade), rows in members.items()
    }
    ring_communities = group_by_key(
        ((label, word) for word, label in sorted(labels_by_decade[RING].items())), 1
    )
    assert [
        [word for (word,) in words] for words in ring_communities.values()
    ] == CLIQUES
    for (_, decade), adjacency in GRAPHS.items():
        labels = labels_by_decade[decade]
        internal = {
            a: {b: adjacency[a][b] for b in adjacency[a] if labels[a] == labels[b]}
            for a in adjacency
        }
        for label, size, cohesion in {row[1:] for row in members["eng", decade]}:
            words = compute_distances(internal, label)
            internal_weight, volume = (
                sum(sum(edges[a].values()) for a in words)
                for edges in (internal, adjacency)
            )
            assert size == len(words) == Counter(labels.values())[label]
            assert cohesion == pytest.approx(internal_weight / volume)
    for decade in (CHAIN, RANDOM):
        adjacency = GRAPHS["eng", decade]
        assert compute_modularity(
            adjacency, labels_by_decade[decade]
        ) > 0.95 * compute_modularity(adjacency, find_greedy_communities(adjacency))


def test_community_detection_converges_independently_per_graph(spark):
    def collect_communities(edges):
        return detect_communities(graph_of(spark, edges)).collect()

    # Edge weights decrease with the ruler sequence, so each level can only merge adjacent pairs.
    weights = {i: 99 - (i & -i).bit_length() for i in range(1, 1024)}
    deep_edges = [
        ("deep", 1990, str(i - 1), str(i), weight) for i, weight in weights.items()
    ]
    shallow_edges = [edge for edge in generate_edges() if edge[1] == CHAIN]
    jobs = [
        lambda: collect_communities(shallow_edges),
        lambda: collect_communities(shallow_edges + deep_edges),
    ]
    shallow_rows, combined_rows = run_concurrently(spark, jobs)
    assert_same_rows(
        [row for row in combined_rows if row.corpus == "eng"], shallow_rows
    )
    assert min(row.theme_size for row in combined_rows if row.corpus == "deep") > 2**3


def test_corpus_centrality_and_core_numbers_match_reference(spark, awkward):
    graphs = build_adjacency_maps(select(awkward, "FROM links"))
    assert_same_rows(word_core_numbers(spark, awkward), peeled_cores(graphs))
    actual = {
        row[:3]: row.centrality for row in word_centrality(spark, awkward).collect()
    }
    assert actual == pytest.approx(compute_exact_page_ranks(graphs), rel=0.01)


def test_corpus_communities_approach_greedy_modularity_regardless_of_partitioning(
    spark, awkward, setting
):
    graphs = build_adjacency_maps(select(awkward, "FROM links"))
    actual = collocation_communities(spark, awkward).collect()
    labels_by_scope = {
        scope: dict(row[:2] for row in rows)
        for scope, rows in group_by_key(actual, 2).items()
    }
    assert len(actual) == sum(map(len, graphs.values()))
    total_modularity = sum(
        compute_modularity(adjacency, labels_by_scope[scope])
        for scope, adjacency in graphs.items()
    )
    assert total_modularity > 0.95 * sum(
        compute_modularity(adjacency, find_greedy_communities(adjacency))
        for adjacency in graphs.values()
    )
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(collocation_communities(spark, awkward), actual)


def test_sweeps_do_not_shuffle_edges_and_hub_skew_handling_preserves_communities(
    spark, monkeypatch, at_scale
):
    edges = [edge for edge in generate_edges() if edge[1] == RING]
    edges += [("eng", RING, "hub", word, 5) for clique in CLIQUES for word in clique]
    graph = graph_of(spark, edges)
    materialized_dfs = capture_materialized_tables(monkeypatch)
    single_task_rows = detect_communities(graph).collect()
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", 200, raising=False)
    assert_same_rows(detect_communities(graph), single_task_rows)
    sweep_dfs = [
        df
        for df in materialized_dfs
        if "label" in df.columns and "fit" in df.columns[-1]
    ]
    assert sweep_dfs
    for sweep_df in sweep_dfs:
        assert not any(
            columns & {"dst", "tie"} for columns in get_exchange_columns(sweep_df)
        )


@pytest.mark.parametrize(
    "hub_degree, upward", [(None, True), (7, True), (7, False), (20, False)]
)
def test_single_sweep_assigns_each_vertex_to_best_community(table, hub_degree, upward):
    adjacency = GRAPHS["eng", RANDOM]
    ids = {word: vertex for vertex, word in enumerate(adjacency)}
    strength = {ids[word]: sum(adjacency[word].values()) for word in adjacency}
    volume = {
        label: sum(s for vertex, s in strength.items() if vertex % 40 == label)
        for label in range(40)
    }
    n, expected = sum(strength.values()), []
    for word, vertex in ids.items():
        current, edge_weights = vertex % 40, Counter({vertex % 40: 0})
        for neighbour, weight in adjacency[word].items():
            edge_weights[ids[neighbour] % 40] += weight
        candidates = [
            (
                edge_weight
                - strength[vertex]
                * (volume[target] - (target == current) * strength[vertex])
                / n,
                target == current,
                target,
            )
            for target, edge_weight in edge_weights.items()
            if target == current
            or ((volume[target], target) > (volume[current], current)) == upward
        ]
        expected.append(
            (
                vertex,
                max(candidates)[2],
                (edge_weights[current] - strength[vertex] * volume[current] / n) / n,
            )
        )
    edges = [
        (ids[a], ids[b], weight)
        for a in adjacency
        for b, weight in adjacency[a].items()
    ]
    edges = table("src bigint, dst bigint, weight bigint", edges)
    state_df = table(
        "id bigint, graph bigint, degree bigint, strength bigint, n bigint, label bigint",
        [
            (vertex, 0, len(adjacency[word]), strength[vertex], n, vertex % 40)
            for word, vertex in ids.items()
        ],
    )
    state_df = communities._with_community_volume(state_df, hub_degree)
    moved_df = communities._move_vertices(
        lambda messages_df: edges.join(messages_df, "src"),
        state_df,
        2,
        hub_degree,
        1.0,
        upward,
    )
    assert_same_rows(moved_df.select("id", "label", "fit"), expected)
