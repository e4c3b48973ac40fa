"""Distributed graph algorithms using iterative joins and aggregations, for graphs too large for a single task.

Each function takes `arcs` (directed edges) with the `graph` key columns, `src` and `dst`, and processes all graphs
at once. A null `src` marks the arc's `dst` as a seed, and a null `dst` marks its `src` as a goal.
Every iteration ends with a reliable checkpoint. See `codeloom.operators.traversal` for a description of the results.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from codeloom.operators.relational import skew_join, union_all
from codeloom.workspace import checkpoint, run_concurrently

Solver = Callable[[DataFrame, Sequence[str]], DataFrame]

# Consolidate the search state after this many BFS levels to bound the size of the query plan.
_LEVELS_PER_BATCH = 8
_MAX_BROADCAST_ROWS = 50_000


def _rename_vertex(df: DataFrame, new_name: str) -> DataFrame:
    return df.withColumnRenamed("vertex", new_name)


def _propagate_values(
    values: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Propagate the rows of each `vertex` along all its outgoing arcs."""
    return (
        skew_join(arcs, _rename_vertex(values, "src"), [*graph, "src"])
        .drop("src")
        .withColumnRenamed("dst", "vertex")
    )


def _reverse_arcs(arcs: DataFrame, graph: Sequence[str]) -> DataFrame:
    return arcs.select(*graph, F.col("dst").alias("src"), F.col("src").alias("dst"))


def _get_vertices(arcs: DataFrame, graph: Sequence[str]) -> DataFrame:
    return arcs.select(*graph, explode(array("src", "dst")).alias("vertex")).distinct()


def _get_seeds(arcs: DataFrame, graph: Sequence[str]) -> DataFrame:
    seed = F.col("dst")
    return arcs.filter(F.col("src").isNull()).select(
        *graph, seed.alias("origin"), seed.alias("vertex")
    )


def shortest_paths(
    arcs: DataFrame, graph: Sequence[str], only_goals: bool
) -> DataFrame:
    """Run a level-synchronous breadth-first search from every seed.

    Small frontiers are broadcast, so the long tail of final levels does not shuffle the arcs.
    """
    visit_key = [*graph, "origin", "vertex"]
    is_goal = F.col("dst").isNull()
    frontier = _get_seeds(arcs, graph)
    levels = [frontier.limit(0).withColumn("hops", lit(0))]
    for hops in count(1):
        neighbours = _propagate_values(
            frontier, arcs.filter(~is_goal), graph
        ).distinct()
        frontier = checkpoint(
            neighbours.join(union_all(levels), visit_key, "left_anti")
        )
        if not (frontier_size := frontier.count()):
            break
        levels.append(frontier.withColumn("hops", lit(hops)))
        if len(levels) > _LEVELS_PER_BATCH:
            levels = [checkpoint(union_all(levels).hint("rebalance"))]
        frontier = (
            broadcast(frontier) if frontier_size <= _MAX_BROADCAST_ROWS else frontier
        )
    goals = arcs.filter(is_goal).withColumnRenamed("src", "vertex")
    return (
        skew_join(union_all(levels), goals, [*graph, "vertex"], "left_semi")
        if only_goals
        else union_all(levels)
    )


def nearest_seed(
    arcs: DataFrame, graph: Sequence[str], solve_smaller: Solver
) -> DataFrame:
    """Find each vertex's nearest seed, starting with a few levels of multi-source breadth-first search.

    Most vertices are close to a seed, but a few long chains would cost one pass per hop. The unvisited
    subgraph is therefore delegated to `solve_smaller`, with shortcut arcs from each seed to its frontier.
    """
    vertex_key = [*graph, "vertex"]
    frontier = _get_seeds(arcs, graph)
    visited = frontier.withColumn("hops", lit(0))
    for hops in range(1, _LEVELS_PER_BATCH + 1):
        neighbours = (
            _propagate_values(frontier, arcs, graph)
            .groupBy(*vertex_key)
            .agg(F.min("origin").alias("origin"))
        )
        frontier = checkpoint(neighbours.join(visited, vertex_key, "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
    unvisited = skew_join(
        arcs, _rename_vertex(visited, "dst"), [*graph, "dst"], "left_anti"
    )
    shortcuts = frontier.withColumnsRenamed({"origin": "src", "vertex": "dst"})
    paths = solve_smaller(
        union_all(
            [unvisited, shortcuts, shortcuts.select(*graph, F.col("src").alias("dst"))]
        ),
        graph,
    )
    remaining_paths = paths.filter(F.col("hops") > 1).withColumn(
        "hops", F.col("hops") - 1 + _LEVELS_PER_BATCH
    )
    return visited.unionByName(remaining_paths)


def _summarize_components(members: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Replace each vertex's `label` with the minimum vertex and the size of its component."""
    members = checkpoint(members)
    component_key = [*graph, "label"]
    summary = members.groupBy(*component_key).agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, summary, component_key).drop("label")


def connected_components(
    arcs: DataFrame, graph: Sequence[str], solve_smaller: Solver
) -> DataFrame:
    """Run one round of randomised contraction (Boegeholz, Brand and Todor, 2020).

    Each vertex is mapped to the lowest-hash vertex among itself and its neighbours. This removes a constant
    fraction of the vertices regardless of diameter. The contracted graph is delegated to `solve_smaller`.
    """
    salt = lit(arcs.count())
    min_endpoint = least(
        *(
            struct(xxhash64(col, salt), F.col(col).alias("image"))
            for col in ["src", "dst"]
        )
    )
    arcs_by_vertex = arcs.unionByName(_reverse_arcs(arcs, graph)).groupBy(
        *graph, F.col("src").alias("vertex")
    )
    mapping = checkpoint(
        arcs_by_vertex.agg(F.min(min_endpoint)["image"].alias("image"))
    )
    for col in ["src", "dst"]:
        arcs = (
            skew_join(arcs, _rename_vertex(mapping, col), [*graph, col])
            .drop(col)
            .withColumnRenamed("image", col)
        )
    components = solve_smaller(arcs.filter(F.col("src") != F.col("dst")), graph)
    members = skew_join(
        mapping, _rename_vertex(components, "image"), [*graph, "image"], "left"
    )
    return _summarize_components(
        members.select(*graph, "vertex", coalesce("component", "image").alias("label")),
        graph,
    )


def _label_by_min_ancestor(
    vertices: DataFrame, arcs: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Label each vertex with the lowest-hash vertex among itself and its ancestors."""
    vertex_key = [*graph, "vertex"]
    labels = vertices.withColumns(
        {"label": struct(xxhash64("vertex"), "vertex"), "fresh": lit(True)}
    )
    while not (updated := labels.filter("fresh")).isEmpty():
        candidates = labels.withColumn("fresh", lit(False)).unionByName(
            _propagate_values(updated, arcs, graph)
        )
        min_labels = candidates.groupBy(*vertex_key).agg(
            F.min(struct("label", "fresh")).alias("best")
        )
        labels = checkpoint(min_labels.select(*vertex_key, "best.*"))
    return labels.drop("fresh")


def strong_components(
    arcs: DataFrame, graph: Sequence[str], solve_smaller: Solver
) -> DataFrame:
    """Run one round of forward-backward labelling (Yan et al., 2014).

    A vertex whose minimum ancestor is also its minimum descendant belongs to that vertex's component. No cycle
    spans different label pairs, so the remaining vertices are partitioned by pair and delegated to `solve_smaller`.
    """
    vertices = checkpoint(_get_vertices(arcs, graph))
    passes = [
        partial(_label_by_min_ancestor, vertices, edges, graph)
        for edges in (arcs, _reverse_arcs(arcs, graph))
    ]
    ancestors, descendants = run_concurrently(arcs.sparkSession, *passes)
    labelled = checkpoint(
        ancestors.join(
            descendants.withColumnRenamed("label", "below"), [*graph, "vertex"]
        )
    )
    is_resolved = F.col("label") == F.col("below")

    unresolved = labelled.filter(~is_resolved).select(
        *graph, "vertex", xxhash64("label", "below").alias("side")
    )
    outgoing_arcs = skew_join(arcs, _rename_vertex(unresolved, "src"), [*graph, "src"])
    internal_arcs = skew_join(
        outgoing_arcs,
        _rename_vertex(unresolved, "dst"),
        [*graph, "dst", "side"],
        "left_semi",
    )
    # Add self-loops to retain vertices with no remaining arcs.
    self_loops = _rename_vertex(unresolved, "src").withColumn("dst", F.col("src"))
    subgraph_col = f"_part_{len(graph)}"
    components = solve_smaller(
        internal_arcs.unionByName(self_loops).withColumnRenamed("side", subgraph_col),
        [*graph, subgraph_col],
    )
    return _summarize_components(
        labelled.filter(is_resolved).drop("below"), graph
    ).unionByName(components.drop(subgraph_col))


def pagerank(
    arcs: DataFrame, graph: Sequence[str], iterations: int, reset: float
) -> DataFrame:
    out_degrees = arcs.groupBy(*graph, "src").agg(F.count("*").alias("out_degree"))
    arcs = checkpoint(skew_join(arcs, out_degrees, [*graph, "src"]))
    vertices = checkpoint(_get_vertices(arcs, graph))
    scores = vertices.withColumn("score", lit(1.0))
    contrib_sum = coalesce(F.sum(F.col("score") / F.col("out_degree")), lit(0.0))
    for _ in range(iterations):
        contribs = union_all([_propagate_values(scores, arcs, graph), vertices])
        scores = checkpoint(
            contribs.groupBy(*graph, "vertex").agg(
                (reset + (1 - reset) * contrib_sum).alias("score")
            )
        )
    return scores
