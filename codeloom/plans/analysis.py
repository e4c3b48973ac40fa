"""Code analysis plans built on the node and edge event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import calls, dataflow, graph_reports, hierarchy
from codeloom.operators.graph import Graph, current_graph, stored_graph
from codeloom.plans.inputs import read_graph_logs
from codeloom.schemas import DECLARATION_KINDS
from codeloom.sources.tables import read_table


def _load_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    return stored_graph(*read_graph_logs(spark, data_dir))


def _load_current_graph(spark: SparkSession, data_dir: str) -> Graph:
    return current_graph(*read_graph_logs(spark, data_dir))


def function_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call edges per caller-callee pair in the stored graph."""
    return graph_reports.count_function_calls(_load_stored_graph(spark, data_dir))


def declaration_neighbours(
    spark: SparkSession,
    data_dir: str,
    seed_kinds: Sequence[str] = DECLARATION_KINDS,
    families: Sequence[str] = ("AST", "CFG", "DFG"),
) -> DataFrame:
    """List the containment, control-flow and data-flow neighbours of each class and function."""
    return graph_reports.find_neighbours(
        _load_stored_graph(spark, data_dir), seed_kinds, families
    )


def graph_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's stored nodes, classes, functions and stale nodes from earlier parses."""
    return graph_reports.build_file_inventory(
        read_table(spark, data_dir, "node_events")
    )


def graph_schema_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored graph's edges by source kind, edge type and target kind."""
    return graph_reports.count_schema_triples(_load_stored_graph(spark, data_dir))


def graph_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct IDs for each node kind and edge type."""
    return graph_reports.compute_histograms(*read_graph_logs(spark, data_dir))


def function_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, complexity, fan-in and fan-out for each function in the current graph."""
    return calls.function_metrics(_load_current_graph(spark, data_dir))


def uncalled_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential dead code: functions not called or referenced elsewhere in their file."""
    return calls.uncalled_functions(_load_current_graph(spark, data_dir))


def external_symbol_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the library, built-in and other unresolved symbols called in the current graph."""
    return calls.external_symbol_usage(_load_current_graph(spark, data_dir))


def call_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the functions that each scope calls directly or transitively."""
    return calls.reachable_functions(_load_current_graph(spark, data_dir))


def recursive_function_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of directly or mutually recursive functions."""
    return calls.recursive_groups(_load_current_graph(spark, data_dir))


def function_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's PageRank within its file's call graph."""
    return calls.function_ranks(_load_current_graph(spark, data_dir))


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the functions changed by each file's latest edit, and their transitive callers."""
    return calls.change_impact(
        _load_current_graph(spark, data_dir), read_table(spark, data_dir, "node_events")
    )


def unused_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned names and parameters that are never read."""
    return dataflow.find_unused_definitions(_load_current_graph(spark, data_dir))


def data_flow_webs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find def-use webs: connected definitions and uses that must be renamed or refactored together."""
    return dataflow.find_def_use_webs(_load_current_graph(spark, data_dir))


def taint_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taint flows from external input to code or command execution sinks."""
    return dataflow.taint_flows(_load_current_graph(spark, data_dir))


def return_value_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters and assignments in the backward slice of each return statement."""
    return dataflow.compute_return_slices(_load_current_graph(spark, data_dir))


def syntax_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current node's AST depth, which is null for nodes orphaned by missing events."""
    return hierarchy.compute_syntax_depths(_load_current_graph(spark, data_dir))


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each class's direct and indirect base classes."""
    return hierarchy.find_class_ancestors(_load_current_graph(spark, data_dir))
