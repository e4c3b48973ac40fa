"""Reports on the stored graph, which retains every version of every file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from codeloom.operators.calls import function_links
from codeloom.operators.events import build_properties_object
from codeloom.operators.graph import (
    Graph,
    union_graph_elements,
    is_function,
    newest_parses,
)
from codeloom.operators.relational import latest, skew_join
from codeloom.schemas import (
    DECLARATION_KINDS,
    EDGE_PROPERTIES_SCHEMA,
    FILE_KEY,
    NODE_PROPERTIES_SCHEMA,
    SNAPSHOT_FILE_KEY,
)


def count_function_calls(graph: Graph) -> DataFrame:
    """Count the distinct call edges for each pair of calling scope and called function."""
    return (
        function_links(graph)
        .groupBy(*FILE_KEY, col("src").alias("caller"), col("dst").alias("callee"))
        .agg(count("*").alias("call_edges"))
        .withColumn("is_recursive", col("caller") == col("callee"))
    )


def find_neighbours(
    graph: Graph,
    seed_kinds: Sequence[str] = DECLARATION_KINDS,
    families: Sequence[str] = ("AST", "CFG", "DFG"),
) -> DataFrame:
    """Return one row per edge in `families` (`AST`, `CFG`, `DFG`, `CALLS`) and endpoint matching `seed_kinds`."""
    edge_type = col("edge_type")
    family = (
        when(edge_type == "AST_CHILD", "AST")
        .when(edge_type.startswith("CFG_"), "CFG")
        .when(edge_type.isin("DFG", "CALLS"), edge_type)
    )
    directions = [
        struct(
            lit(direction).alias("direction"),
            col(seed).alias("seed_id"),
            col(other).alias("neighbour_id"),
        )
        for direction, seed, other in [
            ("out", "source_id", "target_id"),
            ("in", "target_id", "source_id"),
        ]
    ]
    edges = graph.edges.filter(family.isin(*families)).select(
        "edge_id", "edge_type", inline(array(*directions))
    )
    # Join to the seeds first: few edges match, which shrinks the input to the join with all nodes.
    seeds = graph.nodes.filter(col("kind").isin(*seed_kinds)).select(
        col("element_id").alias("seed_id")
    )
    neighbour_cols = ["neighbour_id", "neighbour_kind", "neighbour_label"]
    neighbours = graph.nodes.select("element_id", "kind", "label").toDF(*neighbour_cols)
    return skew_join(
        skew_join(edges, seeds, ["seed_id"]), neighbours, ["neighbour_id"]
    ).select(
        "edge_id",
        "direction",
        "seed_id",
        family.alias("family"),
        "edge_type",
        *neighbour_cols
    )


def count_schema_triples(graph: Graph) -> DataFrame:
    """Count edges and distinct repositories per (source kind, edge type, target kind) triple."""
    triples = (
        graph.links(source=["kind"], target=["kind"])
        .groupBy("source_kind", "edge_type", "target_kind")
        .agg(count("*").alias("edges"), count_distinct("repo").alias("repos"))
    )
    # Each window partition has one row per pair of node kinds, regardless of graph size.
    return triples.withColumn(
        "share_of_type",
        col("edges") / F.sum("edges").over(Window.partitionBy("edge_type")),
    )


def build_file_inventory(node_events: DataFrame) -> DataFrame:
    """Count each file's stored nodes, declarations and stale nodes left by older parses."""
    file_nodes = node_events.groupBy(*FILE_KEY, "element_id").agg(
        F.max("seq").alias("seq"),
        F.max("event_time").alias("last_seen"),
        max_by(struct("kind", "qualname", "label"), "seq").alias("node"),
    )
    stored_nodes = skew_join(
        latest(file_nodes, ["element_id"], ["seq"]),
        newest_parses(node_events),
        FILE_KEY,
    )
    category = when(col("node.kind") == "ClassDef", "class").when(
        is_function("node.kind"), "function"
    )
    name = when(category.isNotNull(), struct("node.qualname", "node.label"))
    counts_by_name = stored_nodes.groupBy(*FILE_KEY, category.alias("sort"), name).agg(
        count("*").alias("nodes"),
        count_if(col("last_seen") < col("event_time")).alias("leftover"),
    )
    is_class = col("sort") == "class"
    is_def = col("sort") == "function"
    return counts_by_name.groupBy(*FILE_KEY).agg(
        F.sum("nodes").alias("nodes"),
        F.sum(when(is_class, col("nodes")).otherwise(0)).alias("classes"),
        F.sum(when(is_def, col("nodes")).otherwise(0)).alias("functions"),
        count_if(is_class).alias("class_names"),
        count_if(is_def).alias("function_names"),
        F.sum("leftover").alias("leftover_nodes"),
    )


def compute_histograms(node_events: DataFrame, edge_events: DataFrame) -> DataFrame:
    """Count events and distinct IDs per node kind and per edge type."""
    return (
        union_graph_elements(node_events, edge_events)
        .groupBy("element", "kind")
        .agg(count("*").alias("events"), count_distinct("id").alias("distinct_ids"))
    )


def build_bulk_load_records(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Build narrow node and edge records for bulk loading into a graph database."""

    def build_json_record(fields: list[str], properties_schema: StructType) -> Column:
        properties = build_properties_object(
            {name: col(name) for name in properties_schema.names}
        )
        event = struct(
            *fields, "file_path", "repo", "commit_sha", properties.alias("properties")
        )
        return to_json(struct(event.alias("event")))

    endpoints = ["source_id", "target_id"]
    null_endpoints = [lit(None).cast("string")] * 2
    node_json = build_json_record(["element_id", "kind"], NODE_PROPERTIES_SCHEMA)
    edge_json = build_json_record(
        ["edge_id", *endpoints, "edge_type"], EDGE_PROPERTIES_SCHEMA
    )
    nodes = graph.nodes.select(
        lit("node"),
        "element_id",
        "kind",
        *null_endpoints,
        *SNAPSHOT_FILE_KEY,
        node_json
    )
    edges = graph.plain_links().select(
        lit("edge"), "edge_id", "edge_type", *endpoints, *SNAPSHOT_FILE_KEY, edge_json
    )
    columns = ["element", "id", "kind", "src", "dst", *SNAPSHOT_FILE_KEY, "record"]
    return nodes.toDF(*columns), edges.toDF(*columns)
