"""Kafka source and sink. Both require Spark's `spark-sql-kafka-0-10` package."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from codeloom.functions.times import instant_as_utc
from codeloom.operators.events import Topic

# Wait for acks from all in-sync replicas, batch for 10 ms, and retry a failed send up to five times.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.linger.ms": "10", "kafka.retries": "5"}
# Cap the records per micro-batch so that a failure during a backlog reprocesses a bounded amount of data.
MAX_BATCH_RECORDS = 100_000_000
_EARLIEST_OFFSET = -2


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write `topic`, `key` and `value` rows to Kafka, partitioned by key, with UTF-8 keys and values."""
    messages = records.select(
        "topic", col("key").cast("binary"), col("value").cast("binary")
    )
    options = {"kafka.bootstrap.servers": bootstrap_servers, **PRODUCER_OPTIONS}
    messages.write.format("kafka").options(**options).mode("append").save()


def format_starting_offsets(topic: Topic, offsets: Mapping[int, int]) -> str:
    """Format per-partition offsets as `startingOffsets` JSON. Omitted partitions start at the earliest offset."""
    return json.dumps(
        {
            topic.name: dict.fromkeys(range(topic.partitions), _EARLIEST_OFFSET)
            | dict(offsets)
        }
    )


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[Topic],
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream Kafka records. A new checkpoint starts at `earliest`, `latest` or `format_starting_offsets(...)`."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topic.name for topic in topics),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": MAX_BATCH_RECORDS,
    }
    return as_broker_records(spark.readStream.format("kafka").options(**options).load())


def as_broker_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        instant_as_utc(col("timestamp")).alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
