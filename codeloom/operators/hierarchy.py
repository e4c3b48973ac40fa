"""AST depth and class inheritance in each file's current graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from codeloom.operators import traversal
from codeloom.operators.graph import Graph, has_edge_type
from codeloom.operators.relational import skew_join
from codeloom.schemas import FILE_KEY


def compute_syntax_depths(graph: Graph) -> DataFrame:
    """Compute each node's minimum depth below a module node, or null if missing events make it unreachable."""
    graph = graph.compact(["kind"], where=has_edge_type("AST_CHILD"))
    nodes = graph.nodes.select("file_no", col("element_id").alias("vertex"), "kind")
    child_edges = graph.links().withColumnsRenamed(
        {"source_id": "src", "target_id": "dst"}
    )
    with graph.sized_shuffles():
        depths = traversal.find_nearest_seed(
            child_edges, nodes.filter(col("kind") == "Module"), ["file_no"]
        )
    nodes_with_depth = nodes.join(
        depths.hint("merge"), ["file_no", "vertex"], "left"
    ).select(
        "file_no", col("vertex").alias("element_id"), "kind", col("hops").alias("depth")
    )
    return graph.expand(nodes_with_depth, "element_id")


def find_class_ancestors(graph: Graph) -> DataFrame:
    """Find each class's direct and indirect base classes within the same file.

    A class has a child `Name` node that references its base, so each inheritance level is two hops. `Name` nodes
    stay in the traversal as vertices; joining through them would pair every subclass with every base.
    """
    is_ast_child = has_edge_type("AST_CHILD")
    graph = graph.pinned(["kind", "label"], where=is_ast_child | has_edge_type("DFG"))
    edges = (
        graph.links(source=["kind"], target=["kind"])
        .filter((col("source_kind") == "ClassDef") & (col("target_kind") == "Name"))
        .select(
            *FILE_KEY,
            when(is_ast_child, col("source_id"))
            .otherwise(col("target_id"))
            .alias("src"),
            when(is_ast_child, col("target_id"))
            .otherwise(col("source_id"))
            .alias("dst"),
        )
    )
    classes = graph.nodes.filter(col("kind") == "ClassDef").select(
        *FILE_KEY, "element_id", "label"
    )
    ancestors = classes.toDF(*FILE_KEY, "vertex", "ancestor_name")
    paths = traversal.shortest_paths(edges, ancestors, FILE_KEY, ancestors).filter(
        col("origin") != col("vertex")
    )
    pairs = skew_join(paths, ancestors, [*FILE_KEY, "vertex"])
    return skew_join(
        pairs, classes.toDF(*FILE_KEY, "origin", "class_name"), [*FILE_KEY, "origin"]
    ).select(
        *FILE_KEY,
        col("origin").alias("class_id"),
        col("vertex").alias("ancestor_id"),
        "class_name",
        "ancestor_name",
        (col("hops") / 2).cast("int").alias("distance"),
    )
