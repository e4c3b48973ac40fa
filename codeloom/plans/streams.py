"""Streaming plans, each of which processes all available input and then stops.

The store and the checkpoint are written under `output`. Rerunning a plan with the same `output`
reads only the files added to the input tables since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import broker, history
from codeloom.operators.graph import union_graph_elements
from codeloom.plans.inputs import resolve_output_folder
from codeloom.sources.tables import read_table, stream_table
from codeloom.streaming import monitors
from codeloom.streaming.current_graph import CurrentGraphStore
from codeloom.streaming.documents import DocumentStore, from_offsets
from codeloom.streaming.graph_store import GraphStore
from codeloom.streaming.incremental import IncrementalExtractor
from codeloom.streaming.pending_edges import EdgeBuffer


def _stream_graph_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_graph_elements(
        *(
            stream_table(spark, data_dir, name)
            for name in ["node_events", "edge_events"]
        )
    )


def _stream_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.outcomes(
        *(
            stream_table(spark, data_dir, name)
            for name in ["metadata_events", "error_events"]
        )
    )


def metadata_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = "metadata_stream",
) -> DataFrame:
    """Upsert metadata records into the document store, starting from a consumer group's committed offsets."""
    store = DocumentStore(spark, resolve_output_folder(spark, output))
    if not store.table.exists():
        store.seed(read_table(spark, data_dir, "metadata_documents"))
    offsets = broker.get_committed_offsets(
        read_table(spark, data_dir, "consumer_offsets"), group, store.topic.name
    )
    store.drain(from_offsets(stream_table(spark, data_dir, "broker_records"), offsets))
    return store.documents()


def node_sink_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the node topic into the graph store by node ID, quarantining invalid records."""
    store = GraphStore(spark, resolve_output_folder(spark, output))
    store.node_sink.drain(stream_table(spark, data_dir, "broker_records"))
    return store.nodes()


def edge_sink_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the node and edge topics into the graph store and return the edges whose endpoints both exist."""
    store = GraphStore(spark, resolve_output_folder(spark, output))
    store.drain(stream_table(spark, data_dir, "broker_records"))
    return store.edges()


def stream_incremental_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update graphs and metadata from a stream of file versions, extracting only changed files."""
    extractor = IncrementalExtractor(spark, resolve_output_folder(spark, output))
    extractor.drain(stream_table(spark, data_dir, "source_files"))
    return extractor.files()


def stream_pending_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer edges until both endpoints have arrived, and report each edge's wait time."""
    buffer = EdgeBuffer(spark, resolve_output_folder(spark, output))
    buffer.drain(_stream_graph_elements(spark, data_dir))
    return buffer.waits()


def stream_current_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a graph store with only the latest parse of each file, excluding deleted files."""
    store = CurrentGraphStore(
        spark,
        resolve_output_folder(spark, output),
        read_table(spark, data_dir, "head_files"),
    )
    store.drain(_stream_graph_elements(spark, data_dir))
    return store.elements()


def stream_file_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each file's current parse status from the metadata and error event streams."""
    monitor = monitors.HealthMonitor(spark, resolve_output_folder(spark, output))
    monitor.drain(_stream_parse_outcomes(spark, data_dir))
    return monitor.files()


def stream_parse_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize streamed parse outcomes into producer runs, with each run's totals and error rate."""
    monitor = monitors.RunMonitor(spark, resolve_output_folder(spark, output))
    monitor.drain(_stream_parse_outcomes(spark, data_dir))
    return monitor.runs.read()


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each topic's hourly throughput and partition skew, deduplicating redelivered records."""
    monitor = monitors.ThroughputMonitor(spark, resolve_output_folder(spark, output))
    monitor.drain(stream_table(spark, data_dir, "broker_records"))
    return monitor.hours()


def stream_frequent_callees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the most frequent callees in the edge stream using bounded memory."""
    monitor = monitors.CalleeMonitor(spark, resolve_output_folder(spark, output))
    monitor.drain(stream_table(spark, data_dir, "edge_events"))
    return monitor.callees()
