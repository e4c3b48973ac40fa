"""Test sorted-projection embedding deduplication against brute-force pairwise cosine similarity."""

from math import acos, cos, inf, nan, sin, sqrt

import numpy as np

from codeloom.llm.components import find_connected_components, union_find
from codeloom.llm.embedding_dedup import find_near_duplicate_vectors, passes_needed
from codeloom.operators.relational import MAX_GROUP_ROWS
from tests.llm.support import min_reachable_ids, table, with_conflicting_columns
from tests.support.tables import assert_same_rows, settings, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_with_cosine(rng, unit, cosine):
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)


def assert_matches_all_pairs(spark, vectors_by_label, **options):
    """Assert that deduplication matches an all-pairs comparison within each label. Vectors must have unit length."""
    rows, expected = [], []
    for label, vectors in enumerate(map(np.array, vectors_by_label)):
        ids = range(len(rows), len(rows) + len(vectors))
        neighbours = {
            vec_id: (ids[0] + np.flatnonzero(vectors @ unit >= 0.93)).tolist()
            for vec_id, unit in zip(ids, vectors)
        }
        component_ids = min_reachable_ids(
            ids,
            (
                (vec_id, neighbour_id)
                for vec_id in ids
                for neighbour_id in neighbours[vec_id]
            ),
        )
        expected += [
            (
                vec_id,
                len(neighbours[vec_id]) - 1,
                component_ids[vec_id],
                component_ids[vec_id] == vec_id,
            )
            for vec_id in ids
        ]
        rows += [(vec_id, unit.tolist(), label) for vec_id, unit in zip(ids, vectors)]
    assert_same_rows(
        collect_tuples(
            find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, rows), **options)
        ),
        expected,
    )


def test_isolated_pairs_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [row / np.linalg.norm(row) for row in rng.normal(size=(500, 32))]
    vectors += [
        make_vector_with_cosine(rng, vectors[n], 0.9301 if n % 2 else 0.9299)
        for n in range(100)
    ]
    vectors += [
        make_vector_with_cosine(rng, vectors[100], rng.uniform(0.94, 0.999))
        for _ in range(300)
    ]
    vectors += [vectors[101]] * 40 + [vectors[102]]
    for _ in range(30):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.95))
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = min_reachable_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [
            (n, (vector * (n % 3 + 1)).tolist(), labels[n])
            for n, vector in enumerate(vectors)
        ],
    )
    assert_same_rows(
        collect_tuples(
            find_near_duplicate_vectors(vectors_df, window=16, miss_rate=1e-5)
        ),
        expected,
    )


def test_finds_isolated_pairs_in_large_anisotropic_label_group(spark):
    rng = np.random.default_rng(3)
    vectors = [
        make_vector_with_cosine(rng, np.full(64, 1 / 8), 0.92) for _ in range(10_000)
    ]
    vectors += [make_vector_with_cosine(rng, unit, 0.9301) for unit in vectors[:500]]
    assert_matches_all_pairs(spark, [vectors])


def test_vectors_join_dense_cluster_through_single_neighbour(spark):
    rng = np.random.default_rng(4)
    inner_angle = acos(0.99)
    outer_angle = acos(0.99) + acos(0.9301)

    def make_cluster(centre):
        directions = [make_vector_with_cosine(rng, centre, 0) for _ in range(600)]
        members = [
            cos(inner_angle) * centre + sin(inner_angle) * direction
            for direction in directions
        ]
        return members + [
            cos(outer_angle) * centre + sin(outer_angle) * direction
            for direction in directions[:20]
        ]

    axes = np.eye(64)
    vectors_by_label = [
        make_cluster(axes[0]),
        make_cluster(axes[0]) + make_cluster(axes[1]) + make_cluster(axes[2]),
    ]
    assert_matches_all_pairs(spark, vectors_by_label, window=8)


def test_runs_longer_than_window_are_fully_compared_across_tiles(spark):
    rng = np.random.default_rng(5)
    vectors_by_label = [
        [row / np.linalg.norm(row) for row in rows]
        for rows in rng.normal(size=(40, 15, 64))
    ]
    vectors_by_label = [
        vectors + [make_vector_with_cosine(rng, unit, 0.9301) for unit in vectors]
        for vectors in vectors_by_label
    ]
    # Each label forms one run, and this miss rate gives a single pass, so no later pass can recover a missed pair.
    assert_matches_all_pairs(spark, vectors_by_label, window=16, miss_rate=0.5)


def test_pairs_within_sketch_error_of_threshold_use_exact_cosine(spark):
    rng = np.random.default_rng(1)
    vectors = [row / np.linalg.norm(row) for row in rng.normal(size=(100, 64))]
    neighbours = [
        make_vector_with_cosine(rng, unit, 0.93 + (1e-12 if n % 2 else -1e-12))
        for n, unit in enumerate(vectors)
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors + neighbours)],
    )
    expected = [(n, n % 2, n % 100 if n % 2 else n) for n in range(200)]
    assert_same_rows(
        collect_tuples(find_near_duplicate_vectors(vectors_df).drop("kept")), expected
    )


def test_id_shared_by_many_distinct_vectors_does_not_cause_join_explosion(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 64)).tolist()
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*((7, vector, 0) for vector in vectors), (3, [2 * x for x in vectors[0]], 0)],
    )
    expected = [(7, 0, 3, False)] * 5999 + [(7, 1, 3, False), (3, 1, 3, True)]
    assert_same_rows(collect_tuples(find_near_duplicate_vectors(vectors_df)), expected)


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(n, vector, 0, 0, n) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None, 0, 20),
        (21, [1.0, 0.0], None, 0, 21),
        (None, [1.0, 0.0], 0, 0, None),
        (22, [1.0, 0.0], 0, 3, -1),
        (22, [1.0, 0.0], 0, 3, -1),
        (-1, [1e300, 1e299], 0, 3, -1),
        (23, [1e-300, 0.0], 0, 3, -1),
        (24, [1.0, 0.0], 1, 0, 24),
        (25, [1.0, 0.0, 0.0], 0, 0, 25),
        (26, [-1.0, 0.0], 0, 0, 26),
        (27, [1.0] * 20_000, 0, 1, 27),
        (28, [2.0] * 20_000, 0, 1, 27),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "vector", "digest", "kept", "n_links"
    )
    assert_same_rows(
        collect_tuples(find_near_duplicate_vectors(vectors_df)),
        [(row[0], *row[3:], row[0] == row[4]) for row in rows],
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).count() == 0


def test_pass_count_grows_sublinearly_with_input_size():
    assert [
        passes_needed(size, 0.93, 256, 1e-3) for size in (100, 10**4, 10**6, 10**9)
    ] == [1, 10, 29, 110]


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = np.random.default_rng(0).permutation(120).tolist()
    edges = [edge for n, edge in enumerate(zip(nodes, nodes[1:])) if n % 50]
    component_ids = min_reachable_ids(nodes, edges)
    assert union_find(120, *np.array(edges).T).tolist() == [
        component_ids[node] for node in range(120)
    ]
    with settings(spark, {MAX_GROUP_ROWS: "40"}):
        result = collect_tuples(
            find_connected_components(table(spark, "src long, dst long", edges))
        )
    assert_same_rows(result, [(node, component_ids[node]) for node in nodes[1:]])
