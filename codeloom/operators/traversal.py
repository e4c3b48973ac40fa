"""Reachability, components and centrality over many graphs at once.

A corpus contains millions of small graphs, one per file or snapshot, and possibly a few very large
ones. Each graph's size is counted first. Graphs within `spark.codeloom.maxGroupRows` are each solved in
a single task, regardless of depth; larger ones use the iterative joins in `large_graphs`. Both
strategies are exact and have no depth limit.

`links` has the `graph` key columns and the string columns `src` and `dst`; `seeds` has the `graph` key
columns and `vertex`. Duplicate rows are ignored. The searches also accept binary vertex IDs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
)
from pyspark.sql.types import DataType, StructType

from codeloom.kernels import graphs as small_graphs
from codeloom.operators import large_graphs
from codeloom.operators.large_graphs import Solver
from codeloom.operators.relational import (
    find_large_groups,
    get_max_group_rows,
    skew_join,
    spread,
    union_all,
)
from codeloom.operators.rowwise import flat_map_rows
from codeloom.schemas import DOUBLE, INT, LONG, STRING, struct
from codeloom.workspace import checkpoint, materialize

_COMPONENT_SCHEMA = struct(vertex=STRING, component=STRING, size=LONG)
_SCORE_SCHEMA = struct(vertex=STRING, score=DOUBLE)
# Seeds searched per task for a graph at the size limit. Smaller graphs get more seeds per task.
_SEARCHES_PER_TASK = 20


def shortest_paths(
    links: DataFrame,
    seeds: DataFrame,
    graph: Sequence[str],
    goals: DataFrame | None = None,
) -> DataFrame:
    """Return the minimum `hops` from each seed (`origin`) to every `vertex` reachable via one or more edges.

    If `goals` is given (same schema as `seeds`), the search traverses all vertices but returns only the goals.
    """
    arcs = _with_seeds(links, seeds, graph)
    only_goals = goals is not None
    if only_goals:
        arcs = union_all([arcs, goals.select(*graph, col("vertex").alias("src"))])
    return _solve_by_graph_size(
        arcs,
        graph,
        partial(_search_by_seed_batch, only_goals),
        partial(_search_by_component, only_goals),
    )


def find_nearest_seed(
    links: DataFrame, seeds: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Return the nearest seed by `hops` for each seed and reachable `vertex`, breaking ties by smallest `origin`."""
    return _solve_nearest_seed(_with_seeds(links, seeds, graph), graph)


def connected_components(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Label each `vertex` in `links` with its weakly connected `component` and that component's `size`.

    A component is identified by its smallest vertex. Integer vertex IDs are also supported.
    """
    vertex_type = links.schema["src"].dataType
    local_solver = _make_local_solver(
        small_graphs.connected_components,
        struct(_COMPONENT_SCHEMA, vertex=vertex_type, component=vertex_type),
    )
    distributed_solver = partial(
        large_graphs.connected_components, solve_smaller=connected_components
    )
    return _solve_by_graph_size(links, graph, local_solver, distributed_solver)


def strong_components(links: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Compute strongly connected components, with the same output columns as `connected_components`."""
    distributed_solver = partial(
        large_graphs.strong_components, solve_smaller=strong_components
    )
    return _solve_by_graph_size(
        links,
        graph,
        _make_local_solver(small_graphs.strong_components, _COMPONENT_SCHEMA),
        distributed_solver,
    )


def pagerank(
    links: DataFrame,
    graph: Sequence[str],
    iterations: int = 20,
    reset_prob: float = 0.15,
) -> DataFrame:
    """Compute the PageRank `score` of each `vertex` in `links`.

    Scores start at 1 and are not normalized; the scores of sink vertices are not redistributed.
    """
    settings = {"iterations": iterations, "reset": reset_prob}
    local_solver = _make_local_solver(
        partial(small_graphs.pagerank, **settings), _SCORE_SCHEMA
    )
    return _solve_by_graph_size(
        links, graph, local_solver, partial(large_graphs.pagerank, **settings)
    )


def _with_seeds(links: DataFrame, seeds: DataFrame, graph: Sequence[str]) -> DataFrame:
    return union_all([links, seeds.select(*graph, col("vertex").alias("dst"))])


def _build_path_schema(vertex_type: DataType) -> StructType:
    return struct(origin=vertex_type, vertex=vertex_type, hops=INT)


def _make_local_solver(kernel: Callable, schema: StructType) -> Solver:
    return lambda whole, graph: flat_map_rows(
        whole, graph, ["arcs.src", "arcs.dst"], kernel, schema
    )


def _solve_nearest_seed(arcs: DataFrame, graph: Sequence[str]) -> DataFrame:
    distributed_solver = partial(
        large_graphs.nearest_seed, solve_smaller=_solve_nearest_seed
    )
    return _solve_by_graph_size(
        arcs,
        graph,
        _make_local_solver(
            small_graphs.nearest_seed, _build_path_schema(arcs.schema["src"].dataType)
        ),
        distributed_solver,
    )


def _search_by_component(
    only_goals: bool, arcs: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Search each component separately. Paths never cross components, so only large ones need iterative joins."""
    components = connected_components(arcs.dropna(subset=["src", "dst"]), graph)
    component_arcs = skew_join(
        arcs.withColumn("vertex", coalesce("dst", "src")),
        components,
        [*graph, "vertex"],
    )
    distributed_solver = partial(large_graphs.shortest_paths, only_goals=only_goals)
    return _solve_by_graph_size(
        component_arcs,
        [*graph, "component"],
        partial(_search_by_seed_batch, only_goals),
        distributed_solver,
    ).drop("component")


def _search_by_seed_batch(
    only_goals: bool, whole: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Replicate each graph per batch of seeds and search in parallel, since cost scales with arcs times seeds."""
    num_seeds = size(F.filter("arcs.src", lambda source: source.isNull()))
    estimated_tasks = (
        num_seeds
        * (size("arcs") / get_max_group_rows(whole.sparkSession))
        / _SEARCHES_PER_TASK
    )
    replicas = whole.withColumn("shares", ceil(estimated_tasks)).filter(
        col("shares") > 0
    )
    replicas = spread(
        replicas.withColumn("share", explode(sequence(lit(0), col("shares") - 1))),
        *graph,
        "share"
    )
    search = partial(small_graphs.shortest_paths, only_goals=only_goals)
    path_schema = _build_path_schema(
        whole.schema["arcs"].dataType.elementType["src"].dataType
    )
    return flat_map_rows(
        replicas,
        graph,
        ["arcs.src", "arcs.dst", "share", "shares"],
        search,
        path_schema,
    )


def _solve_by_graph_size(
    arcs: DataFrame,
    graph: Sequence[str],
    local_solver: Solver,
    distributed_solver: Solver,
) -> DataFrame:
    """Route small graphs to `local_solver` (one row per graph) and large ones to `distributed_solver` (one row per arc)."""

    def solve_small_graphs(small_graph_arcs: DataFrame) -> DataFrame:
        return local_solver(
            small_graph_arcs.groupBy(*graph).agg(
                collect_list(F.struct("src", "dst")).alias("arcs")
            ),
            graph,
        )

    arcs = checkpoint(arcs.select(*graph, "src", "dst").distinct())
    large_graph_keys = find_large_groups(arcs, graph)
    if large_graph_keys.count() == 0:
        return solve_small_graphs(arcs)
    large_graph_keys = checkpoint(large_graph_keys)
    large_graph_results = distributed_solver(
        materialize(skew_join(arcs, large_graph_keys, graph, "left_semi"), "arcs"),
        graph,
    )
    return solve_small_graphs(
        skew_join(arcs, large_graph_keys, graph, "left_anti")
    ).unionByName(large_graph_results)
