"""Plans to load, audit, repair and export the graph store and the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from codeloom.jobs import graph_loads, maintenance
from codeloom.operators import audits, graph_reports
from codeloom.operators.graph import Graph, stored_graph
from codeloom.operators.relational import union_all
from codeloom.plans.inputs import read_graph_logs, resolve_output_folder
from codeloom.schemas import (
    EDGE_PROPERTIES_SCHEMA,
    NODE_PROPERTIES_SCHEMA,
    SNAPSHOT_FILE_KEY,
    SPAN_SCHEMA,
)
from codeloom.sources.tables import read_table


def merge_node_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert node events into a table (last write wins), keeping each property's latest non-null value."""
    table = graph_loads.node_table(spark, resolve_output_folder(spark, output))
    table.upsert(table.stamped(read_table(spark, data_dir, "node_events")))
    columns = [
        "element_id",
        "kind",
        "qualname",
        "label",
        *SNAPSHOT_FILE_KEY,
        *SPAN_SCHEMA.names,
        *NODE_PROPERTIES_SCHEMA.names,
    ]
    return table.read().select(*columns, col("arrived_at").alias("updated_at"))


def merge_edge_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert edge events into a table, merging properties, and return the edges whose endpoints both exist."""
    node_events, edge_events = read_graph_logs(spark, data_dir)
    table = graph_loads.edge_table(spark, resolve_output_folder(spark, output))
    table.upsert(table.stamped(edge_events))
    columns = [
        "edge_id",
        "source_id",
        "target_id",
        "edge_type",
        *SNAPSHOT_FILE_KEY,
        *EDGE_PROPERTIES_SCHEMA.names,
    ]
    valid_edges = Graph(
        node_events.select("element_id").distinct(), table.read()
    ).plain_links()
    return valid_edges.select(*columns, col("arrived_at").alias("updated_at"))


def graph_replay_idempotence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check idempotence by counting nodes and edges after the initial load, a replay and subsequent edits."""
    return graph_loads.replay_in_stages(
        *read_graph_logs(spark, data_dir), resolve_output_folder(spark, output)
    )


def export_graph_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the merged graph as narrow node and edge records for a graph database's bulk loader."""
    nodes, edges = graph_reports.build_bulk_load_records(
        stored_graph(*read_graph_logs(spark, data_dir))
    )
    return union_all(
        maintenance.replace_tables(
            resolve_output_folder(spark, output), nodes=nodes, edges=edges
        )
    )


def stale_element_tombstones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write tombstones for graph elements from superseded parses and deleted files."""
    stale_elements = audits.find_stale_elements(
        *read_graph_logs(spark, data_dir), read_table(spark, data_dir, "head_files")
    )
    return maintenance.write_tombstones(
        stale_elements, resolve_output_folder(spark, output)
    ).select(*stale_elements.columns)


def document_store_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the store to one document per file and return the removed documents."""
    documents = read_table(spark, data_dir, "metadata_documents")
    removed_documents = maintenance.repair_documents(
        documents, resolve_output_folder(spark, output)
    )
    return removed_documents.select(
        "doc_id", "repo", "file_path", "problem", "kept_doc_id"
    )


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that cannot be stored because their source or target node is missing."""
    dangling = stored_graph(*read_graph_logs(spark, data_dir)).dangling()
    return dangling.select(
        "edge_id", "repo", "file_path", "edge_type", "source_id", "target_id", "missing"
    )


def edge_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge events whose ID does not match the ID computed from their fields."""
    return audits.find_invalid_edge_ids(read_table(spark, data_dir, "edge_events"))


def parse_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the node and edge events received for each parse against the counts in its metadata."""
    return audits.reconcile_event_counts(
        *read_graph_logs(spark, data_dir),
        read_table(spark, data_dir, "metadata_events")
    )


def graph_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct IDs and duplicate IDs, and detect ID collisions."""
    return audits.audit_id_uniqueness(*read_graph_logs(spark, data_dir))


def graph_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming events and new nodes and edges per repository and day."""
    return audits.daily_growth(*read_graph_logs(spark, data_dir))
