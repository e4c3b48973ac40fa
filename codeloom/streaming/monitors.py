"""Streaming monitors for producers and topics: file health, parse runs, throughput and most frequent callees."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hour,
    inline,
    lit,
    make_dt_interval,
    pmod,
    timestamp_add,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType

from codeloom.functions.times import utc_literal
from codeloom.operators import history
from codeloom.operators.broker import value_bytes
from codeloom.operators.graph import has_edge_type
from codeloom.operators.relational import latest, skew_join
from codeloom.schemas import (
    BINARY,
    DOUBLE,
    FILE_KEY,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from codeloom.sources.folders import read_current, replace_table
from codeloom.sources.keyed_table import KeyedTable
from codeloom.streaming.sink import Sink, cached
from codeloom.workspace import checkpoint


class AttemptLog(Sink):
    """Upserts a `history.outcomes` stream into one row per parse attempt, bucketed by `keys` for lookups."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = FILE_KEY):
        super().__init__(spark, path)
        self.attempts = KeyedTable(
            spark,
            f"{path}/attempts",
            history.ATTEMPT_SCHEMA,
            history.merge_attempts,
            keys,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.attempts.upsert(batch_df)


class RunMonitor(AttemptLog):
    """Sessionizes logged attempts into producer runs per repository, recomputing only runs a batch could affect.

    A late-arriving attempt may extend a run or merge two runs, but a run never shrinks. A stored run is
    therefore superseded if and only if another run covers it, regardless of write order.
    """

    _RUN = struct(
        repo=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        attempts=LONG,
        files=LONG,
        failures=LONG,
        error_rate=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 10):
        super().__init__(spark, path, ["repo"])
        self.gap_minutes = gap_minutes
        self.runs = KeyedTable(
            spark, f"{path}/runs", self._RUN, self._uncovered, ["repo"]
        )

    @staticmethod
    def _uncovered(runs: DataFrame) -> DataFrame:
        # Runs are minutes apart, so the size of each window partition is bounded by elapsed time.
        preceding_window = (
            Window.partitionBy("repo")
            .orderBy("started_at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_covered = (
            F.max("ended_at").over(preceding_window) >= col("ended_at")
        ).eqNullSafe(True)
        deduplicated_runs = latest(
            runs, ["repo", "started_at"], ["attempts", "failures"]
        )
        return deduplicated_runs.withColumn("covered", is_covered).filter(
            ~col("covered")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().apply(batch_df, batch_id)
            min_event_times = checkpoint(
                batch_df.groupBy("repo").agg(F.min("event_time").alias("since"))
            )
        repos = min_event_times.select("repo")
        since = col("since")
        is_within_gap = since - col("ended_at") <= make_dt_interval(
            mins=lit(self.gap_minutes)
        )
        affected_runs = skew_join(
            self.runs.matching(repos), min_event_times, ["repo"]
        ).filter(is_within_gap)
        start_times = (
            min_event_times.union(affected_runs.select("repo", "started_at"))
            .groupBy("repo")
            .agg(F.min(since).alias("since"))
        )
        recent_attempts = skew_join(
            self.attempts.matching(repos), start_times, ["repo"]
        ).filter(col("event_time") >= since)
        self.runs.upsert(
            history.sessionize_attempts(
                history.merge_attempts(recent_attempts), self.gap_minutes
            )
        )


class HealthMonitor(AttemptLog):
    """Logs attempts and tracks each file's current parse status, recomputing it only for the files in each batch."""

    _STATUS = struct(
        repo=STRING,
        file_path=STRING,
        status=STRING,
        last_attempt_at=TIMESTAMP_NTZ,
        last_good_at=TIMESTAMP_NTZ,
        failures_since_good=LONG,
        error_type=STRING,
        message=STRING,
        evidence=ArrayType(LONG),
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        merge = partial(latest, keys=FILE_KEY, order=["evidence"])
        self.status = KeyedTable(spark, f"{path}/status", self._STATUS, merge, FILE_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().apply(batch_df, batch_id)
            self.status.upsert(
                history.compute_file_health(
                    self.attempts.lookup(batch_df.select(*FILE_KEY))
                )
            )

    def files(self) -> DataFrame:
        return self.status.read().drop("evidence")


OFFSETS_PER_BLOCK = 2**14
_BLOCK_KEY_SCHEMA = struct(topic=STRING, partition_no=INT, block=LONG)
_VOLUME_SCHEMA = struct(_BLOCK_KEY_SCHEMA, hour=LONG, records=LONG, value_bytes=LONG)
_STATE_SCHEMA = struct(
    bitmap=BINARY,
    hours=ArrayType(LONG),
    records=ArrayType(LONG),
    value_bytes=ArrayType(LONG),
)


def _update_block_counts(
    key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Deduplicate records against the block's offset bitmap and yield the block's updated hourly totals."""
    bitmap, *totals = (
        state.get if state.exists else (bytes(OFFSETS_PER_BLOCK // 8), [], [], [])
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
    hours, record_counts, byte_counts = (
        np.array(values, np.int64) for values in totals
    )
    for pdf in deliveries:
        relative_offsets, first_indices = np.unique(
            pdf["place"].to_numpy(), return_index=True
        )
        new_indices = first_indices[~seen[relative_offsets]]
        seen[relative_offsets] = True
        hours, hour_indices = np.unique(
            np.append(hours, pdf["hour"].to_numpy()[new_indices]), return_inverse=True
        )
        record_counts = np.bincount(
            hour_indices, np.append(record_counts, np.ones(len(new_indices)))
        ).astype(np.int64)
        byte_counts = np.bincount(
            hour_indices,
            np.append(byte_counts, pdf["value_bytes"].to_numpy()[new_indices]),
        ).astype(np.int64)
    state.update(
        (
            np.packbits(seen).tobytes(),
            hours.tolist(),
            record_counts.tolist(),
            byte_counts.tolist(),
        )
    )
    yield pd.DataFrame(
        dict(zip(_VOLUME_SCHEMA.names, [*key, hours, record_counts, byte_counts]))
    )


class ThroughputMonitor(Sink):
    """Counts broker records per partition and hour, deduplicating redeliveries no matter how late they arrive.

    The state store holds one row per block of offsets, with one bit per offset.
    """

    output_mode = "update"
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        merge = partial(
            latest, keys=[*_BLOCK_KEY_SCHEMA.names, "hour"], order=["records"]
        )
        self.volumes = KeyedTable(
            spark, f"{path}/volumes", _VOLUME_SCHEMA, merge, ["hour"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        relative_offset = pmod("offset_no", lit(OFFSETS_PER_BLOCK))
        records = stream.select(
            "topic",
            "partition_no",
            (col("offset_no") - relative_offset).alias("block"),
            relative_offset.alias("place"),
            (
                unix_date(col("appended_at").cast("date")) * 24 + hour("appended_at")
            ).alias("hour"),
            value_bytes(),
        )
        blocks = records.groupBy(*_BLOCK_KEY_SCHEMA.names)
        return blocks.applyInPandasWithState(
            _update_block_counts, _VOLUME_SCHEMA, _STATE_SCHEMA, "update", "NoTimeout"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.volumes.upsert(batch_df)

    def hours(self) -> DataFrame:
        """Return volume and partition skew metrics per topic and hour."""
        hour_start = timestamp_add("HOUR", "hour", utc_literal("1970-01-01")).alias(
            "hour_start"
        )
        return (
            self.volumes.read()
            .groupBy("topic", hour_start, "partition_no")
            .agg(
                F.sum("records").alias("records"),
                F.sum("value_bytes").alias("value_bytes"),
            )
            .groupBy("topic", "hour_start")
            .agg(
                F.sum("records").alias("records"),
                F.sum("value_bytes").alias("value_bytes"),
                count("*").alias("active_partitions"),
                F.max("records").alias("busiest_partition_records"),
            )
        )


class CalleeMonitor(Sink):
    """Tracks the most frequent callees in an edge stream using a fixed-size frequent-items sketch.

    The count error is below 0.05% of all calls, regardless of ordering or batching. The 0.75% reporting
    threshold therefore includes every callee with at least 1% of calls and none with less than 0.5%.
    """

    output_mode = "complete"
    TRACKED_NAMES = 6000
    REPORTED_SHARE = 0.0075
    _CALLEE = struct(callee=STRING, total_calls=LONG, approx_calls=LONG)

    def prepare(self, stream: DataFrame) -> DataFrame:
        calls = (
            stream.filter(has_edge_type("CALLS")).select("properties.callee").dropna()
        )
        num_candidates = lit(int(2 / self.REPORTED_SHARE))
        top_k = call_function(
            "approx_top_k", col("callee"), num_candidates, lit(self.TRACKED_NAMES)
        )
        return calls.agg(count("*").alias("total_calls"), top_k.alias("top"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        callees = batch_df.select(
            "total_calls", inline("top").alias("callee", "approx_calls")
        )
        frequent_callees = callees.filter(
            col("approx_calls") >= col("total_calls") * self.REPORTED_SHARE
        )
        replace_table(frequent_callees, f"{self.path}/callees")

    def callees(self) -> DataFrame:
        return read_current(self.spark, f"{self.path}/callees", self._CALLEE)
