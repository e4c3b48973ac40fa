"""Maintenance and monitoring of raw broker records: compaction, consumer lag and throughput."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from codeloom.functions.text import byte_length
from codeloom.operators.relational import skew_join
from codeloom.schemas import BROKER_RECORD_SCHEMA, RECORD_KEY


def value_bytes() -> Column:
    return coalesce(byte_length(col("msg_value")), lit(0)).alias("value_bytes")


def compact(records: DataFrame, topic: str) -> DataFrame:
    """Return the latest record per partition and key, with a count of the records it `superseded`.

    Values are not decoded. A null value is a tombstone that deletes its key. Records without a key are dropped.
    """
    keyed_records = records.filter(
        (col("topic") == topic) & col("msg_key").isNotNull()
    ).distinct()
    latest_record = max_by(struct("offset_no", "appended_at", "msg_value"), "offset_no")
    return (
        keyed_records.groupBy("topic", "partition_no", "msg_key")
        .agg(latest_record.alias("last"), (count("*") - 1).alias("superseded"))
        .select("*", "last.*")
        .filter(col("msg_value").isNotNull())
        .select(*BROKER_RECORD_SCHEMA.names, "superseded")
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition by counting records, since offsets can have gaps."""
    partition_key = ["topic", "partition_no"]
    consumer_key = ["group_name", *partition_key]
    distinct_records = records.select(
        *RECORD_KEY, "appended_at", value_bytes()
    ).distinct()
    is_pending = col("next_offset").isNull() | (col("offset_no") >= col("next_offset"))
    lag_metrics = (
        skew_join(distinct_records, offsets, partition_key)
        .groupBy(*consumer_key)
        .agg(
            count("*").alias("records"),
            (F.max("offset_no") + 1).alias("end_offset"),
            count_if(is_pending).alias("lag_records"),
            F.sum(when(is_pending, col("value_bytes"))).alias("lag_bytes"),
            F.min(when(is_pending, col("appended_at"))).alias("oldest_pending_at"),
        )
    )
    return (
        offsets.select(*consumer_key)
        .join(lag_metrics, consumer_key, "left")
        .fillna(0, ["records", "lag_records", "lag_bytes"])
    )


def get_committed_offsets(
    offsets: DataFrame, group_name: str, topic: str
) -> dict[int, int]:
    """Return the offsets a consumer group resumes from, at most one per partition of the topic."""
    group_offsets = offsets.filter(
        (col("group_name") == group_name) & (col("topic") == topic)
    )
    return dict(group_offsets.select("partition_no", "next_offset").dropna().collect())
