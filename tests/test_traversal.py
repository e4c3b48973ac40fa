"""Test the task-local and iterative-join graph algorithms against a brute-force all-pairs reference."""

import random
from itertools import product

import pytest

from codeloom.operators import traversal
from codeloom.operators.relational import MAX_GROUP_ROWS
from tests.support.tables import assert_same_rows, settings, collect_tuples


def generate_random_arcs(seed, num_vertices, num_arcs):
    rng = random.Random(seed)
    return {
        (f"v{rng.randrange(num_vertices)}", f"v{rng.randrange(num_vertices)}")
        for _ in range(num_arcs)
    }


GRAPHS = {
    "chain": {(f"v{n}", f"v{n + 1}") for n in range(14)} | {("v3", "w"), ("w", "v5")},
    "star": {("v0", f"v{n}") for n in range(30)},
    "loop": {("v0", "v0")},
    "odd names": {
        ("v0", ""),
        ("", "𝄞"),
        ("𝄞", "\N{REPLACEMENT CHARACTER}"),
        ("\N{REPLACEMENT CHARACTER}", "𝄞"),
    },
    "sparse": generate_random_arcs(1, 20, 22),
    "dense": generate_random_arcs(2, 10, 30),
    "only seeds": set(),
}
SEEDS = ["v0", "v3", "alone"]


def get_vertices(arcs):
    return {vertex for arc in arcs for vertex in arc}


def compute_hop_distances(arcs):
    hops = dict.fromkeys(arcs, 1)
    for via, source, target in product(get_vertices(arcs), repeat=3):
        if (source, via) in hops and (via, target) in hops:
            hops[source, target] = min(
                hops.get((source, target), 999), hops[source, via] + hops[via, target]
            )
    return hops


def find_strongly_connected_components(graph_name, arcs):
    hops = compute_hop_distances(arcs)
    for vertex in get_vertices(arcs):
        component = {vertex} | {
            other
            for other in get_vertices(arcs)
            if (vertex, other) in hops and (other, vertex) in hops
        }
        yield graph_name, vertex, min(component), len(component)


@pytest.fixture(params=["1000", "3"], ids=["in tasks", "as joins"])
def links(spark, request):
    rows = [(name, *arc) for name, arcs in GRAPHS.items() for arc in arcs]
    with settings(spark, {MAX_GROUP_ROWS: request.param}):
        yield spark.createDataFrame(
            rows + rows[:9], "graph string, src string, dst string"
        )


@pytest.fixture
def seeds(spark):
    return spark.createDataFrame(
        list(product(GRAPHS, SEEDS)), "graph string, vertex string"
    )


def test_shortest_paths(links, seeds):
    expected = [
        (name, *pair, hops)
        for name, arcs in GRAPHS.items()
        for pair, hops in compute_hop_distances(arcs).items()
        if pair[0] in SEEDS
    ]
    assert_same_rows(
        collect_tuples(traversal.shortest_paths(links, seeds, ["graph"])), expected
    )
    goal_paths_df = traversal.shortest_paths(
        links.filter("graph != 'chain'"), seeds, ["graph"], goals=seeds
    )
    assert_same_rows(
        collect_tuples(goal_paths_df),
        [row for row in expected if row[0] != "chain" and row[2] in SEEDS],
    )


def test_nearest_seed(links, seeds):
    expected = []
    for name, arcs in GRAPHS.items():
        hops = compute_hop_distances(arcs) | {(seed, seed): 0 for seed in SEEDS}
        for vertex in get_vertices(arcs) | set(SEEDS):
            if candidates := [
                (hops[seed, vertex], seed) for seed in SEEDS if (seed, vertex) in hops
            ]:
                expected.append((name, min(candidates)[1], vertex, min(candidates)[0]))
    assert_same_rows(
        collect_tuples(traversal.find_nearest_seed(links, seeds, ["graph"])), expected
    )


def test_connected_components(links):
    expected = [
        row
        for name, arcs in GRAPHS.items()
        for row in find_strongly_connected_components(
            name, arcs | {arc[::-1] for arc in arcs}
        )
    ]
    assert_same_rows(
        collect_tuples(traversal.connected_components(links, ["graph"])), expected
    )


def test_strongly_connected_components(links):
    expected = [
        row
        for name, arcs in GRAPHS.items()
        for row in find_strongly_connected_components(name, arcs)
    ]
    assert_same_rows(
        collect_tuples(traversal.strong_components(links, ["graph"])), expected
    )


def test_pagerank(links):
    expected = []
    for name, arcs in GRAPHS.items():
        scores = dict.fromkeys(get_vertices(arcs), 1.0)
        out_degrees = {
            vertex: sum(source == vertex for source, _ in arcs) for vertex in scores
        }
        for _ in range(20):
            scores = {
                v: 0.15
                + 0.85 * sum(scores[s] / out_degrees[s] for s, t in arcs if t == v)
                for v in scores
            }
        expected += [(name, *vertex_score) for vertex_score in scores.items()]
    assert_same_rows(collect_tuples(traversal.pagerank(links, ["graph"])), expected)
