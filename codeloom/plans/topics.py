"""Plans to publish, decode, compact and profile topics and event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from codeloom.functions.text import byte_length, decode_utf8_lenient
from codeloom.jobs import topics as jobs
from codeloom.operators import broker, events, logs
from codeloom.operators.events import TOPICS, Topics
from codeloom.plans.inputs import read_event_logs, resolve_output_folder
from codeloom.schemas import DOCUMENT_FIELDS, RECORD_KEY
from codeloom.sources import kafka
from codeloom.sources.folders import replace_json, replace_table
from codeloom.sources.tables import read_table, read_tables


def publish_topic_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Topics = TOPICS,
    servers: str | None = None,
) -> DataFrame:
    """Write typed events as keyed JSON records, one folder per topic, and optionally publish them to Kafka."""
    event_logs = read_event_logs(spark, data_dir)
    records = jobs.publish_logs(
        event_logs, resolve_output_folder(spark, output), topics
    )
    if servers:
        kafka.publish(events.encode_events(event_logs, topics), servers)
    string_columns = [col(name).cast("string") for name in ["msg_key", "msg_value"]]
    return records.select(
        "topic", col("offset_no").alias("seq"), *string_columns, "partition_no"
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode all four topics into typed tables and return the quarantined records with their rejection reasons."""
    rejected = jobs.decode_and_quarantine(
        read_table(spark, data_dir, "broker_records"),
        resolve_output_folder(spark, output),
    )
    return rejected.select(
        *RECORD_KEY, "reason", byte_length(col("msg_value")).alias("value_bytes")
    )


def compact_metadata_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the metadata topic to the latest record per key, then write and return the retained records."""
    compacted = broker.compact(
        read_table(spark, data_dir, "broker_records"), TOPICS.metadata.name
    )
    return replace_table(compacted, resolve_output_folder(spark, output)).select(
        "partition_no",
        "offset_no",
        "appended_at",
        decode_utf8_lenient(col("msg_key")).alias("key_text"),
        broker.value_bytes(),
        "superseded",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    return broker.consumer_lag(
        *read_tables(spark, data_dir, "broker_records", "consumer_offsets")
    )


def republish_metadata_from_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the metadata events from JSON Lines logs and stage them for the document store."""
    republished = jobs.republish(
        read_table(spark, data_dir, "log_lines"), resolve_output_folder(spark, output)
    )
    return republished.events.select("log_name", "line_no", *DOCUMENT_FIELDS)


def event_log_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the logs' lines, files, topics, node kinds and edge types, and write the profile as JSON."""
    return replace_json(
        logs.profile_logs(read_table(spark, data_dir, "log_lines")),
        resolve_output_folder(spark, output),
    )
