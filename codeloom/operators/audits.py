"""Data quality checks for the node and edge logs, and stale element detection for graph store cleanup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from codeloom.functions.identity import edge_id
from codeloom.operators.extraction import edge_total
from codeloom.operators.graph import union_graph_elements, is_node, with_deleted_flag
from codeloom.operators.relational import latest, skew_join, union_all
from codeloom.schemas import FILE_KEY, PARSE_KEY


def find_invalid_edge_ids(edge_events: DataFrame) -> DataFrame:
    """Return edge events whose ID differs from the ID recomputed from their fields."""
    with_expected_ids = edge_events.select(
        "seq", *FILE_KEY, "edge_id", edge_id().alias("expected_id")
    )
    return with_expected_ids.filter(col("edge_id") != col("expected_id"))


def reconcile_event_counts(
    node_events: DataFrame, edge_events: DataFrame, metadata_events: DataFrame
) -> DataFrame:
    """Compare each parse's received node and edge event counts with the counts in its metadata."""
    received_counts = (
        union_graph_elements(node_events, edge_events)
        .groupBy(*PARSE_KEY)
        .agg(
            count_if(is_node()).alias("received_nodes"),
            count_if(~is_node()).alias("received_edges"),
        )
    )
    expected_counts = metadata_events.select(
        *PARSE_KEY,
        "seq",
        col("ast_node_count").alias("claimed_nodes"),
        edge_total().alias("claimed_edges"),
    )
    received_nodes = col("received_nodes")
    received_edges = col("received_edges")
    expected_nodes = col("claimed_nodes")
    expected_edges = col("claimed_edges")
    status = (
        when(col("seq").isNull(), "no_metadata")
        .when(expected_nodes.isNull() | expected_edges.isNull(), "unknown")
        .when(
            (received_nodes < expected_nodes) | (received_edges < expected_edges),
            "short",
        )
        .when(
            (received_nodes > expected_nodes) | (received_edges > expected_edges),
            "surplus",
        )
        .otherwise("complete")
    )
    return (
        received_counts.join(
            latest(expected_counts, PARSE_KEY, ["seq"]), PARSE_KEY, "left"
        )
        .withColumn("status", status)
        .drop("seq")
    )


def audit_id_uniqueness(node_events: DataFrame, edge_events: DataFrame) -> DataFrame:
    """Count events, distinct IDs, repeated IDs and ID collisions per repository and element type."""
    id_columns = ["repo", "element", "id"]
    attribute_columns = [
        "file_path",
        "kind",
        "qualname",
        "label",
        "source_id",
        "target_id",
    ]
    return (
        union_graph_elements(node_events, edge_events)
        .groupBy(*id_columns, *attribute_columns)
        .count()
        .groupBy(*id_columns)
        .agg(F.sum("count").alias("events"), count("*").alias("meanings"))
        .groupBy("repo", "element")
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("distinct_ids"),
            count_if(col("events") > 1).alias("repeated_ids"),
            F.max("events").alias("most_events"),
            count_if(col("meanings") > 1).alias("conflicting_ids"),
        )
    )


def find_stale_elements(
    node_events: DataFrame, edge_events: DataFrame, head_files: DataFrame
) -> DataFrame:
    """Return IDs that occur only in superseded parses or deleted files.

    Parses are ordered by event time, not arrival time. A file that no longer parses keeps its last valid graph.
    """
    events = union_graph_elements(node_events, edge_events).select(
        "element", "id", "seq", *PARSE_KEY
    )
    latest_parses = events.groupBy(*FILE_KEY).agg(
        F.max(when(is_node(), col("event_time"))).alias("newest")
    )
    is_stale = col("deleted") | (col("event_time") < col("newest")).eqNullSafe(True)
    return (
        skew_join(events, with_deleted_flag(latest_parses, head_files), FILE_KEY)
        .groupBy("element", "id")
        .agg(
            bool_and(is_stale).alias("stale"),
            max_by(struct(*FILE_KEY, "deleted"), "seq").alias("last"),
            F.max("event_time").alias("last_seen"),
        )
        .filter("stale")
        .select(
            "element",
            "id",
            "last.repo",
            "last.file_path",
            when(col("last.deleted"), "file_deleted")
            .otherwise("superseded")
            .alias("reason"),
            "last_seen",
        )
    )


def daily_growth(node_events: DataFrame, edge_events: DataFrame) -> DataFrame:
    """Return event counts, new ID counts and cumulative store size per repository and arrival date."""
    events = union_graph_elements(node_events, edge_events).select(
        "repo", "element", "id", to_date("arrived_at").alias("day")
    )
    first_seen = events.groupBy("repo", "element", "id").agg(F.min("day").alias("day"))
    is_new = col("new")
    daily_counts = (
        union_all(
            [
                events.withColumn("new", lit(False)),
                first_seen.withColumn("new", lit(True)),
            ]
        )
        .groupBy("repo", "day")
        .agg(
            count_if(~is_new & is_node()).alias("node_events"),
            count_if(~is_new & ~is_node()).alias("edge_events"),
            count_if(is_new & is_node()).alias("new_nodes"),
            count_if(is_new & ~is_node()).alias("new_edges"),
        )
    )
    # Each window partition has at most one row per day, regardless of repository size.
    cumulative_window = Window.partitionBy("repo").orderBy("day")
    return daily_counts.withColumns(
        {
            f"total_{element}": F.sum(f"new_{element}").over(cumulative_window)
            for element in ["nodes", "edges"]
        }
    )
