"""Data-flow analysis of each file's current graph: dead stores, def-use webs, taint tracking and slicing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from codeloom.operators import traversal
from codeloom.operators.graph import CompactGraph, Graph, has_edge_type
from codeloom.operators.relational import skew_join, union_all
from codeloom.schemas import ASSIGNMENT_KINDS, FILE_KEY
from codeloom.workspace import checkpoint

# AST node kinds whose value is derived from the values of their children.
VALUE_PROPAGATING_KINDS = [
    *ASSIGNMENT_KINDS,
    "Return",
    "Call",
    "keyword",
    "BinOp",
    "BoolOp",
    "UnaryOp",
    "Compare",
    "IfExp",
    "Await",
    "JoinedStr",
    "FormattedValue",
    "Attribute",
    "Subscript",
    "List",
    "Tuple",
    "Set",
    "Dict",
]
# Sources read external input; sinks execute code or commands.
TAINT_SOURCES = ("input", "os.getenv")
TAINT_SINKS = ("eval", "exec", "os.system", "subprocess.run")


def _is_read_edge() -> Column:
    return has_edge_type("DFG") & col("role").isNull()


def _may_propagate_value() -> Column:
    return _is_read_edge() | has_edge_type("AST_CHILD")


def _build_value_flow_edges(graph: CompactGraph) -> DataFrame:
    """Build edges from bindings to their reads, and from AST children to value-propagating parents.

    Only `dst` is joined to the nodes. A missing node then has no incoming edges, so no path passes through it.
    """
    is_ast_edge = has_edge_type("AST_CHILD")
    candidate_edges = graph.edges.filter(_may_propagate_value()).select(
        "file_no",
        when(is_ast_edge, col("target_id")).otherwise(col("source_id")).alias("src"),
        when(is_ast_edge, col("source_id")).otherwise(col("target_id")).alias("dst"),
        is_ast_edge.alias("upward"),
    )
    propagates_value = col("kind").isin(VALUE_PROPAGATING_KINDS).alias("carries")
    dst_nodes = graph.nodes.select(
        "file_no", col("element_id").alias("dst"), propagates_value
    )
    matched_edges = skew_join(
        candidate_edges.dropna(subset="src"), dst_nodes, ["file_no", "dst"]
    )
    return matched_edges.filter(~col("upward") | col("carries")).select(
        "file_no", "src", "dst"
    )


def find_unused_definitions(graph: Graph) -> DataFrame:
    """Return assigned names and parameters that have no data-flow edge to a read."""
    is_definition = col("role").eqNullSafe("definition")
    node_columns = ["kind", "qualname", "lineno"]
    graph = graph.only("DFG").pinned(
        [*node_columns, "arg"], ["name", "role"], col("name").isNotNull()
    )
    flow_edges = graph.links(_is_read_edge() | is_definition, source=node_columns)
    definitions_and_reads = flow_edges.select(
        *FILE_KEY,
        col("source_id").alias("element_id"),
        "name",
        *(col(f"source_{name}").alias(name) for name in node_columns),
        (~is_definition).alias("read"),
    )
    parameters = graph.nodes.filter((col("kind") == "arg") & col("arg").isNotNull())
    return (
        union_all(
            [
                definitions_and_reads,
                parameters.select(
                    *FILE_KEY, "element_id", col("arg").alias("name"), *node_columns
                ),
            ]
        )
        .groupBy(
            *FILE_KEY,
            "element_id",
            "name",
            "kind",
            "qualname",
            col("lineno").alias("line"),
        )
        .agg(count_if("read").alias("reads"))
        .filter(col("reads") == 0)
        .drop("reads")
    )


def find_def_use_webs(graph: Graph) -> DataFrame:
    """Group definitions and reads connected by data-flow edges into webs, each of which must be renamed as a unit."""
    flow_edges = (
        graph.only("DFG")
        .links()
        .withColumnsRenamed({"source_id": "src", "target_id": "dst"})
    )
    column_mapping = {"vertex": "element_id", "component": "web_id", "size": "web_size"}
    return traversal.connected_components(flow_edges, FILE_KEY).withColumnsRenamed(
        column_mapping
    )


def taint_flows(
    graph: Graph,
    sources: Sequence[str] = TAINT_SOURCES,
    sinks: Sequence[str] = TAINT_SINKS,
) -> DataFrame:
    """Return each pair of source and sink calls where the source's value can reach the sink."""
    edge_filter = _may_propagate_value() | col("callee").isin(*sources, *sinks)
    graph = graph.compact(["kind", "qualname"], ["callee", "role"], edge_filter)
    calls = graph.links(
        has_edge_type("CALLS") & col("callee").isin(*sources, *sinks),
        source=["qualname"],
    )
    calls = checkpoint(
        calls.withColumnsRenamed({"source_id": "vertex", "source_qualname": "qualname"})
    )

    def get_call_sites(callees: Sequence[str]) -> DataFrame:
        return calls.filter(col("callee").isin(*callees)).select(
            "file_no", "vertex", "qualname"
        )

    with graph.sized_shuffles():
        paths = traversal.shortest_paths(
            _build_value_flow_edges(graph),
            get_call_sites(sources),
            ["file_no"],
            get_call_sites(sinks),
        )
        paths = checkpoint(paths)
    flows = skew_join(
        paths.hint("merge"), get_call_sites(sinks).distinct(), ["file_no", "vertex"]
    ).select(
        "file_no",
        col("origin").alias("origin_id"),
        col("vertex").alias("sink_id"),
        "qualname",
        "hops",
    )
    return graph.expand(flows, "origin_id", "sink_id")


def compute_return_slices(graph: Graph) -> DataFrame:
    """Compute each return statement's backward slice: the parameters and assignments its value depends on."""
    graph = graph.compact(["kind", "qualname"], ["role"], _may_propagate_value())
    node_id, kind = col("element_id"), col("kind")
    return_nodes = graph.nodes.filter(kind == "Return").select(
        "file_no", node_id.alias("origin"), "qualname"
    )
    bindings = graph.nodes.filter(kind.isin("arg", *ASSIGNMENT_KINDS)).select(
        "file_no", node_id.alias("vertex"), kind
    )
    reversed_edges = _build_value_flow_edges(graph).select(
        "file_no", col("dst").alias("src"), col("src").alias("dst")
    )
    seeds = return_nodes.withColumnRenamed("origin", "vertex")
    with graph.sized_shuffles():
        paths = checkpoint(
            traversal.shortest_paths(reversed_edges, seeds, ["file_no"], bindings)
        )
    reachable_bindings = skew_join(paths.hint("merge"), bindings, ["file_no", "vertex"])
    slices = skew_join(reachable_bindings, return_nodes, ["file_no", "origin"]).select(
        "file_no",
        col("origin").alias("return_id"),
        col("vertex").alias("origin_id"),
        kind.alias("origin_kind"),
        "qualname",
        "hops",
    )
    return graph.expand(slices, "return_id", "origin_id")
