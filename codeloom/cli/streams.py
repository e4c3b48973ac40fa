"""CLI commands that update stores with Structured Streaming."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codeloom.cli import options
from codeloom.jobs.end_to_end import Stores
from codeloom.jobs.restore import LogRestore
from codeloom.operators.broker import get_committed_offsets
from codeloom.operators.events import Topic
from codeloom.schemas import BROKER_RECORD_SCHEMA, TABLE_SCHEMAS
from codeloom.sources import event_log, kafka, topic_folder
from codeloom.sources.databases import MongoMirror, Neo4jMirror
from codeloom.sources.tables import stream_parquet
from codeloom.streaming.documents import DocumentStore, from_offsets
from codeloom.streaming.graph_store import GraphStore, Mirror
from codeloom.streaming.incremental import IncrementalExtractor
from codeloom.streaming.sink import Sink


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder, or Kafka's bootstrap servers"
    )
    parser.add_argument(
        "--source-format",
        choices=["records", "topics", "log", "values", "kafka"],
        default="records",
        help="Parquet broker records, the same in one folder per topic, an event log, bare JSON events, or Kafka",
    )
    _add_store_args(parser)
    options.add_topics(parser)


def _add_store_args(parser: ArgumentParser) -> None:
    store = os.environ.get("CODELOOM_STORE")
    checkpoint = os.environ.get("CODELOOM_CHECKPOINT")
    parser.add_argument(
        "--store", default=store, required=not store, help="default: $CODELOOM_STORE"
    )
    parser.add_argument(
        "--checkpoint",
        default=checkpoint,
        help="default: $CODELOOM_CHECKPOINT, else in the store",
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        default="0 seconds",
        help="the interval between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all available records have been processed",
    )


def _read_record_stream(
    spark: SparkSession,
    arguments: Namespace,
    topics: Sequence[Topic],
    starting_offsets: str = "earliest",
) -> DataFrame:
    match arguments.source_format:
        case "records":
            return stream_parquet(spark, arguments.source, BROKER_RECORD_SCHEMA)
        case "topics":
            return topic_folder.stream_records(spark, arguments.source, topics)
        case "log":
            return event_log.stream_log(spark, arguments.source)
        case "values" if len(topics) == 1:
            return event_log.stream_values(spark, arguments.source, topics[0].name)
        case "kafka":
            return kafka.subscribe(spark, arguments.source, topics, starting_offsets)
    raise SystemExit(
        "bare JSON events can feed only a command that reads a single topic"
    )


def _run_stream(sink: Sink, records: DataFrame, arguments: Namespace) -> None:
    if arguments.once:
        sink.drain(records, arguments.checkpoint)
    else:
        sink.start(
            records, arguments.checkpoint, processingTime=arguments.every
        ).awaitTermination()


def _add_document_store_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-no", type=int, help="a number to stamp this run's documents with"
    )
    parser.add_argument(
        "--mongodb",
        nargs=2,
        metavar=("DATABASE", "COLLECTION"),
        help="also upsert into MongoDB",
    )


def _build_document_store(spark: SparkSession, arguments: Namespace) -> DocumentStore:
    mirror = MongoMirror(*arguments.mongodb) if arguments.mongodb else None
    return DocumentStore(
        spark,
        arguments.store,
        options.topics(arguments).metadata,
        arguments.run_no,
        mirror,
    )


def _add_resume_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed",
        help="a Parquet table of existing documents for a new store to start from",
    )
    parser.add_argument(
        "--offsets",
        help="a Parquet table of consumer offsets; earlier records are left unread",
    )
    parser.add_argument(
        "--group",
        default="metadata_stream",
        help="the group in --offsets (default: %(default)s)",
    )


def metadata_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously upsert new metadata records into the document store, keeping one document per file."""
    if arguments.offsets and arguments.source_format in ("log", "values"):
        raise SystemExit(
            "--offsets needs a source with offsets; the lines of text files have none"
        )
    store = _build_document_store(spark, arguments)
    if arguments.seed and not store.table.exists():
        store.seed(
            spark.read.schema(TABLE_SCHEMAS["metadata_documents"]).parquet(
                arguments.seed
            )
        )
    offsets, starting_offsets = {}, "latest"
    if arguments.offsets:
        offsets_df = spark.read.schema(TABLE_SCHEMAS["consumer_offsets"]).parquet(
            arguments.offsets
        )
        offsets = get_committed_offsets(offsets_df, arguments.group, store.topic.name)
        starting_offsets = kafka.format_starting_offsets(store.topic, offsets)
    _run_stream(
        store,
        from_offsets(
            _read_record_stream(spark, arguments, [store.topic], starting_offsets),
            offsets,
        ),
        arguments,
    )


def metadata_catch_up(spark: SparkSession, arguments: Namespace) -> None:
    """Load all available metadata into the document store and stop; later runs resume from the checkpoint."""
    store = _build_document_store(spark, arguments)
    store.drain(
        _read_record_stream(spark, arguments, [store.topic]), arguments.checkpoint
    )


def _add_graph_mirror_args(parser: ArgumentParser) -> None:
    help_text = "also merge the whole graph (the default) or its nodes alone into Neo4j"
    parser.add_argument(
        "--neo4j", nargs="?", const="graph", choices=["graph", "nodes"], help=help_text
    )


def _build_graph_mirrors(arguments: Namespace) -> tuple[Mirror | None, Mirror | None]:
    mirror, mode = Neo4jMirror(), arguments.neo4j
    return mirror.write_nodes if mode else None, (
        mirror.write_edges if mode == "graph" else None
    )


def node_sink(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously upsert node records into the graph store by node ID."""
    sink = GraphStore(
        spark,
        arguments.store,
        options.topics(arguments),
        *_build_graph_mirrors(arguments),
    ).node_sink
    _run_stream(sink, _read_record_stream(spark, arguments, [sink.topic]), arguments)


def graph_sink(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously upsert nodes and edges into the graph store; an edge is visible once both endpoints exist."""
    topics = options.topics(arguments)
    store = GraphStore(spark, arguments.store, topics, *_build_graph_mirrors(arguments))
    _run_stream(
        store,
        _read_record_stream(spark, arguments, [topics.nodes, topics.edges]),
        arguments,
    )


def _add_log_folder_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="a folder of JSON-lines event logs"
    )
    options.add_topics(parser)


def restore_stores(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the graph, document and error stores from event logs; later runs process only new log files."""
    restore = LogRestore(
        Stores(
            spark,
            arguments.store,
            options.topics(arguments),
            *_build_graph_mirrors(arguments),
        )
    )
    restore.run(arguments.log, arguments.checkpoint)


def _add_file_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="a folder to which Parquet files of source rows are added",
    )


def extract_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously extract and publish events for changed files in a stream of file versions."""
    publish = partial(options.send, arguments=arguments)
    extractor = IncrementalExtractor(
        spark, arguments.store, options.selection(arguments), publish
    )
    _run_stream(
        extractor,
        stream_parquet(spark, arguments.source, TABLE_SCHEMAS["source_files"]),
        arguments,
    )


COMMANDS = {
    extract_stream: [
        _add_file_stream_args,
        _add_store_args,
        _add_trigger_args,
        options.add_selection,
        options.add_event_targets,
    ],
    metadata_stream: [
        _add_stream_args,
        _add_trigger_args,
        _add_document_store_args,
        _add_resume_args,
    ],
    metadata_catch_up: [_add_stream_args, _add_document_store_args],
    node_sink: [_add_stream_args, _add_trigger_args, _add_graph_mirror_args],
    graph_sink: [_add_stream_args, _add_trigger_args, _add_graph_mirror_args],
    restore_stores: [_add_log_folder_args, _add_store_args, _add_graph_mirror_args],
}
