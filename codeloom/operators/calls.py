"""Call graph analysis: function size, coupling, dead code, reachability and change impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from codeloom.operators import traversal
from codeloom.operators.elements import EXTERNAL_ROLE
from codeloom.operators.graph import Graph, full_name, has_edge_type, is_function
from codeloom.operators.ordering import ranked
from codeloom.operators.relational import skew_join, top_k_per_group, union_all
from codeloom.schemas import FILE_KEY, PARSE_KEY
from codeloom.workspace import checkpoint

# AST node kinds that each add one to a function's cyclomatic complexity.
BRANCHING_KINDS = [
    "If",
    "IfExp",
    "For",
    "AsyncFor",
    "While",
    "ExceptHandler",
    "comprehension",
    "match_case",
    "BoolOp",
]


def function_links(graph: Graph) -> DataFrame:
    """Return call edges that target a function, with the calling scope as `src` and the function name as `dst`."""
    return (
        graph.only("CALLS")
        .links(source=["qualname"], target=["kind", "qualname", "label"])
        .filter(is_function("target_kind"))
        .select(
            *FILE_KEY,
            col("source_qualname").alias("src"),
            full_name("target_").alias("dst"),
        )
    )


def external_calls(graph: Graph) -> DataFrame:
    """Return the calling `scope` and called `symbol` for each call edge not resolved within its file."""
    return (
        graph.only("CALLS")
        .links(source=["qualname"], target=["role", "label"])
        .filter(col("target_role") == EXTERNAL_ROLE)
        .select(
            *FILE_KEY,
            col("source_qualname").alias("scope"),
            col("target_label").alias("symbol"),
        )
    )


def function_metrics(graph: Graph) -> DataFrame:
    """Compute node count, cyclomatic complexity, line count, fan-out and fan-in per function name."""
    graph = graph.only("CALLS").pinned(
        ["kind", "qualname", "label", "lineno", "end_lineno"], ["callee"]
    )
    function_key = [*FILE_KEY, "function_name"]
    function_name = col("qualname").alias("function_name")
    scope_nodes = graph.nodes.select(
        *FILE_KEY, function_name, col("kind").isin(BRANCHING_KINDS).alias("branches")
    )
    definitions = graph.nodes.filter(is_function()).select(
        *FILE_KEY,
        full_name().alias("function_name"),
        lit(True).alias("defined"),
        (col("end_lineno") - col("lineno") + 1).alias("lines"),
    )
    caller = col("source_qualname")
    call_directions = array(
        struct(
            caller.alias("function_name"),
            lit(True).alias("outward"),
            col("callee").alias("partner"),
        ),
        struct(
            full_name("target_").alias("function_name"),
            lit(False).alias("outward"),
            when(is_function("target_kind"), caller).alias("partner"),
        ),
    )
    neighbors = (
        graph.links(source=["qualname"], target=["kind", "qualname", "label"])
        .select(*FILE_KEY, inline(call_directions))
        .filter(col("partner").isNotNull())
        .distinct()
    )
    return (
        union_all([scope_nodes, definitions, neighbors])
        .groupBy(*function_key)
        .agg(
            F.max("defined").alias("defined"),
            count("branches").alias("nodes"),
            (count_if("branches") + 1).alias("complexity"),
            F.max("lines").alias("lines"),
            count_if("outward").alias("fan_out"),
            count_if(~col("outward")).alias("fan_in"),
        )
        .filter("defined")
        .drop("defined")
    )


def uncalled_functions(graph: Graph) -> DataFrame:
    """Return functions that no other scope in their file calls or references, excluding dunder methods."""
    is_call = has_edge_type("CALLS")
    references = graph.only("CALLS", "DFG").edges.select(
        *FILE_KEY,
        when(is_call, col("target_id"))
        .otherwise(col("source_id"))
        .alias("function_id"),
        when(is_call, col("source_id")).otherwise(col("target_id")).alias("element_id"),
    )
    # Min and max suffice: if both are the function's own scope, every reference is a self-reference.
    referencing_scopes = (
        skew_join(references, graph.nodes, [*FILE_KEY, "element_id"])
        .groupBy(*FILE_KEY, col("function_id").alias("element_id"))
        .agg(array(F.min("qualname"), F.max("qualname")).alias("users"))
    )
    is_dunder = col("label").startswith("__") & col("label").endswith("__")
    return (
        graph.nodes.filter(is_function() & ~is_dunder)
        .join(referencing_scopes, [*FILE_KEY, "element_id"], "left")
        .filter(col("users").isNull() | (col("users") == array_repeat(full_name(), 2)))
        .select(
            *FILE_KEY,
            "element_id",
            full_name().alias("function_name"),
            col("lineno").alias("line"),
        )
    )


def external_symbol_usage(graph: Graph) -> DataFrame:
    """Rank all unresolved symbols by repository count, then by call count."""
    usage = (
        external_calls(graph)
        .groupBy("symbol", "repo")
        .agg(count("*").alias("calls"), count_distinct("file_path").alias("files"))
        .groupBy("symbol")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("files").alias("files"),
            count("*").alias("repos"),
        )
    )
    return ranked(usage, [desc("repos"), desc("calls"), asc("symbol")])


def reachable_functions(graph: Graph) -> DataFrame:
    """Return the functions that each scope calls directly or transitively, with the shortest path length."""
    call_edges = checkpoint(function_links(graph))
    paths = traversal.shortest_paths(
        call_edges, call_edges.withColumnRenamed("src", "vertex"), FILE_KEY
    )
    return paths.withColumnsRenamed({"origin": "caller", "vertex": "callee"})


def recursive_groups(graph: Graph) -> DataFrame:
    """Return directly or mutually recursive functions with their strongly connected component."""
    call_edges = checkpoint(function_links(graph))
    self_loops = (
        call_edges.filter(col("src") == col("dst"))
        .select(*FILE_KEY, col("src").alias("vertex"), "dst")
        .distinct()
    )
    calls_itself = col("dst").isNotNull()
    return (
        traversal.strong_components(call_edges, FILE_KEY)
        .join(self_loops, [*FILE_KEY, "vertex"], "left")
        .filter((col("size") > 1) | calls_itself)
        .select(
            *FILE_KEY,
            col("vertex").alias("function_name"),
            col("component").alias("group_name"),
            col("size").alias("group_size"),
            calls_itself.alias("calls_itself"),
        )
    )


def function_ranks(graph: Graph) -> DataFrame:
    """Compute the PageRank of every caller and callee in its file's call graph."""
    return traversal.pagerank(function_links(graph), FILE_KEY).withColumnRenamed(
        "vertex", "name"
    )


def change_impact(graph: Graph, node_events: DataFrame) -> DataFrame:
    """Return the functions changed by each file's latest edit, and their direct and transitive callers."""
    graph = graph.only("CALLS").pinned(["kind", "qualname", "label"])
    latest_two_parses = top_k_per_group(
        node_events.select(*PARSE_KEY).distinct(), FILE_KEY, [desc("event_time")], 2
    )
    previous_parses = latest_two_parses.filter(col("place") == 2).select(*PARSE_KEY)
    previous_ids = (
        skew_join(node_events, previous_parses, PARSE_KEY, "left_semi")
        .select(*FILE_KEY, "element_id")
        .distinct()
    )
    changed_functions = (
        skew_join(
            graph.nodes.filter(is_function()), previous_parses, FILE_KEY, "left_semi"
        )
        .join(previous_ids, [*FILE_KEY, "element_id"], "left_anti")
        .select(*FILE_KEY, full_name().alias("vertex"))
    )
    reversed_edges = function_links(graph).select(
        *FILE_KEY, col("dst").alias("src"), col("src").alias("dst")
    )
    return traversal.find_nearest_seed(
        reversed_edges, changed_functions, FILE_KEY
    ).select(
        *FILE_KEY, col("vertex").alias("name"), "hops", col("origin").alias("cause")
    )
