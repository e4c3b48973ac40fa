"""Rebuild the stores directly from event logs when the broker no longer retains the events."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from codeloom.jobs.end_to_end import Stores
from codeloom.operators.relational import latest, union_all
from codeloom.schemas import ARRIVAL_SCHEMA, FILE_KEY, SNAPSHOT_FILE_KEY
from codeloom.sources import event_log
from codeloom.streaming.sink import RejectLog, Sink, cached
from codeloom.workspace import run_concurrently, materialize


class LogRestore(Sink):
    """Sink that merges the output of `event_log.stream_lines` into all stores.

    Conflicts are resolved by last-write-wins, ordered by log name and then line number. File modification
    times are ignored because copying logs changes them. Invalid lines go to their topic's reject log,
    or to the `strays` reject log if the topic is missing or unknown.
    """

    def __init__(self, stores: Stores):
        super().__init__(stores.spark, f"{stores.path}/restore")
        self.stores = stores
        self.strays = RejectLog(self.spark, f"{self.path}/rejected")

    def run(self, log_folder: str, checkpoint: str | None = None) -> None:
        """Ingest log files not fully processed by an earlier run, then check the graph store for duplicates."""
        self.drain(event_log.stream_lines(self.spark, log_folder), checkpoint)
        self.stores.graph.verify_unique()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            records = event_log.log_records(
                event_log.number_lines(batch_df), col("line_no"), appended_at=lit(None)
            )
            records = materialize(records, "lines")
        unmatched_df = records.filter(
            ~col("topic").isin([topic.name for topic in self.stores.topics])
        )
        reason = when(col("topic") == "", "not_an_event").otherwise("unknown_topic")
        unmatched_df = unmatched_df.withColumns(
            {"reason": reason, "msg_value": col("line").cast("binary")}
        )
        sinks = self.stores.graph, self.stores.documents, self.stores.errors
        merge_tasks = (
            partial(sink.apply, sink.prepare(records), batch_id) for sink in sinks
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(self.strays.record, unmatched_df),
            *merge_tasks,
        )

    def winners(self) -> DataFrame:
        """Return each current row with its `store` and source log line. Edges missing an endpoint are pending."""
        graph = self.stores.graph.graph()
        null_string = lit(None).cast("string")
        errors = latest(
            self.stores.errors.table.physical_rows(), FILE_KEY, ARRIVAL_SCHEMA.names
        )

        def select_lineage(
            df: DataFrame,
            store: Column,
            key: str,
            kind: Column,
            content_hash: Column = null_string,
        ) -> DataFrame:
            position_cols = ["log_name", col("offset_no").alias("line_no")]
            identity_cols = [
                store.alias("store"),
                col(key).alias("id"),
                kind.alias("kind"),
            ]
            return df.select(
                *position_cols,
                *identity_cols,
                *SNAPSHOT_FILE_KEY,
                "event_time",
                content_hash.alias("content_hash"),
            )

        edge_store = when(col("missing").isNull(), "edge").otherwise("pending_edge")
        documents = self.stores.documents.table.read()
        return union_all(
            [
                select_lineage(graph.nodes, lit("node"), "element_id", col("kind")),
                select_lineage(
                    graph.with_missing(), edge_store, "edge_id", col("edge_type")
                ),
                select_lineage(
                    documents,
                    lit("document"),
                    "file_path",
                    null_string,
                    col("content_hash"),
                ),
                select_lineage(errors, lit("error"), "file_path", col("error_type")),
            ]
        )
