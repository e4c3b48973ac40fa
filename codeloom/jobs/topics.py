"""Jobs that move events between typed tables, topics and logs."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get_json_object,
    lit,
    regexp_count,
)

from codeloom.operators import events, logs
from codeloom.operators.events import TOPICS, Topic, Topics
from codeloom.operators.extraction import Events
from codeloom.operators.relational import union_all
from codeloom.sources import topic_folder
from codeloom.sources.folders import replace, replace_json, replace_table
from codeloom.workspace import checkpoint, run_concurrently, materialize


def publish_logs(
    event_tables: Events, output: str, topics: Topics = TOPICS
) -> DataFrame:
    """Append the logged events to the topic folder `output` as keyed JSON, and return all its records.

    An event's `seq` becomes its offset and `arrived_at` its timestamp, so sinks see the original order.
    Events already in the folder are skipped, so reruns and retries are idempotent.
    """
    records = topic_folder.as_broker_records(
        events.encode_events(event_tables, topics), col("seq"), col("arrived_at")
    )
    topic_folder.append_records(records, output, topics, topic_folder.not_yet_stored)
    return topic_folder.read_records(records.sparkSession, output, topics)


def decode_and_quarantine(
    records: DataFrame, output: str, topics: Topics = TOPICS
) -> DataFrame:
    """Deduplicate and decode records into one typed table per topic, and return the rejected records.

    Valid records go to `<output>/<topic>`. The rest go to `<output>/rejected` with their raw bytes and a reason.
    """

    def decode_topic(topic: Topic) -> DataFrame:
        decoded_df = checkpoint(events.decode(records.distinct(), topic))
        replace_table(events.get_valid_records(decoded_df), f"{output}/{topic.name}")
        return events.get_rejected_records(decoded_df)

    rejected_dfs = run_concurrently(
        records.sparkSession, *(partial(decode_topic, topic) for topic in topics)
    )
    unmatched_df = records.filter(
        ~col("topic").isin([topic.name for topic in topics])
    ).distinct()
    rejected_dfs.append(unmatched_df.withColumn("reason", lit("unknown_topic")))
    return replace_table(union_all(rejected_dfs), f"{output}/rejected")


class RepublishResult(NamedTuple):
    events: DataFrame
    report: DataFrame


def republish(
    lines: DataFrame, output: str, topic: Topic = TOPICS.metadata
) -> RepublishResult:
    """Extract one topic's valid events from log lines into `<output>/values`, one JSON object per line.

    Malformed lines go to `<output>/malformed`. The report, also saved to `<output>/report`, counts
    the events, distinct paths and NUL bytes in the written files.
    """
    spark = lines.sparkSession
    parsed_df = materialize(logs.parse_topic_lines(lines, topic), "lines")
    valid_df = parsed_df.filter(col("reason").isNull()).select(
        "log_name", "line_no", "value.*"
    )

    def write_values() -> DataFrame:
        # Files are written in parallel, so events with the same key must share a partition to stay in order.
        sorted_df = valid_df.repartition(*topic.identity).sortWithinPartitions(
            "log_name", "line_no"
        )
        values_df = events.encode(sorted_df, topic).select("value")
        written_df = spark.read.text(
            replace(spark, f"{output}/values", values_df.write.text)
        )
        report = written_df.agg(
            count("*").alias("events"),
            count_distinct(get_json_object("value", "$.file_path")).alias("file_paths"),
            coalesce(F.sum(regexp_count("value", lit(r"\x00"))), lit(0)).alias(
                "nul_bytes"
            ),
        )
        return replace_json(report, f"{output}/report")

    malformed_df = parsed_df.filter(col("reason").isNotNull()).drop("value")
    report, _ = run_concurrently(
        spark, write_values, partial(replace_table, malformed_df, f"{output}/malformed")
    )
    return RepublishResult(valid_df, report)
