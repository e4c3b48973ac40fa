"""Incremental graph and metadata updates from a stream of file versions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    when,
)

from codeloom.functions.text import byte_length, decode_source
from codeloom.operators import elements
from codeloom.operators.corpus import ALL_PYTHON_FILES, FileSelection, select_files
from codeloom.operators.events import TOPICS
from codeloom.operators.extraction import Events, extract
from codeloom.operators.relational import latest, skew_join
from codeloom.operators.syntax import STATEMENT_KINDS, Corpus
from codeloom.schemas import (
    BINARY,
    BOOLEAN,
    FILE_KEY,
    LONG,
    SNAPSHOT_FILE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from codeloom.sources.folders import Folder, replace_table
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.tables import empty_table
from codeloom.streaming.sink import Sink, cached
from codeloom.workspace import checkpoint, run_concurrently, materialize

_COUNT_COLUMNS = ["statements", "class_count", "function_count"]
# Version structs are ordered by their first two fields, so the maximum is the latest version.
_VERSION_SCHEMA = struct(
    event_time=TIMESTAMP_NTZ,
    commit_sha=STRING,
    text_id=BINARY,
    file_size_bytes=LONG,
    parse=struct(failed=BOOLEAN, **dict.fromkeys(_COUNT_COLUMNS, LONG)),
)
_FILE_STATE_SCHEMA = struct(
    repo=STRING, file_path=STRING, newest=_VERSION_SCHEMA, good=_VERSION_SCHEMA
)
_get_latest_versions = partial(
    latest, keys=FILE_KEY, order=["event_time", "commit_sha"]
)


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*FILE_KEY).agg(
        F.max("newest").alias("newest"), F.max("good").alias("good")
    )


class IncrementalExtractor(Sink):
    """Tracks each file's latest version and latest valid (`good`) version, and writes events when they change.

    Content identical to a stored version is not reparsed. Other versions are validated with a lightweight
    parse, and only those that become the latest or latest valid version are fully extracted. A file that
    no longer parses emits an error event and keeps its last valid graph. If it reverts to that content,
    only its metadata is republished.

    Events are stored exactly once. `forward` receives them at least once, since a batch retry can resend them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        selection: FileSelection = ALL_PYTHON_FILES,
        forward: Callable[[Events], None] | None = None,
    ):
        super().__init__(spark, path)
        self.selection, self.forward = selection, forward
        self.states = KeyedTable(
            spark, f"{path}/files", _FILE_STATE_SCHEMA, _merge_states, FILE_KEY
        )
        self.metadata = KeyedTable(
            spark,
            f"{path}/metadata",
            TOPICS.metadata.schema,
            _get_latest_versions,
            FILE_KEY,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_files(stream, self.selection)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stored_states = checkpoint(self.states.lookup(batch_df.select(*FILE_KEY)))
            updated_states = checkpoint(
                _merge_states(
                    _compute_file_states(batch_df, stored_states).unionByName(
                        stored_states
                    )
                )
            )
            changed_versions = checkpoint(
                _find_changed_versions(stored_states, updated_states)
            )
            if not changed_versions.isEmpty():
                events = self._events_of(batch_df, changed_versions)
                self._write_events(events, batch_id)
                self.metadata.upsert(events.metadata)
                if self.forward:
                    self.forward(events)
            # Commit the state last, so a retry either detects the same changes or finds the events fully written.
            self.states.upsert(updated_states)

    def _events_of(self, batch_df: DataFrame, changed_versions: DataFrame) -> Events:
        sources = skew_join(
            batch_df,
            changed_versions.filter(~col("restored")),
            SNAPSHOT_FILE_KEY,
            "left_semi",
        )
        events = extract(materialize(sources, "sources")).events
        restored_versions = changed_versions.filter("restored")
        stored_metadata = self.metadata.lookup(
            restored_versions.select(*FILE_KEY)
        ).drop("commit_sha", "event_time")
        restored_metadata = stored_metadata.join(restored_versions, FILE_KEY).select(
            *events.metadata.columns
        )
        return events._replace(metadata=events.metadata.union(restored_metadata))

    def _write_events(self, events: Events, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so include the query ID, which changes too, to keep paths unique.
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or "direct"
        )

        def write_if_absent(name: str, df: DataFrame) -> None:
            folder = Folder(
                self.spark, f"{self.path}/events/{name}/{query_id}-{batch_id:010d}"
            )
            if folder.current_version() is None:
                replace_table(df, folder.path)

        run_concurrently(
            self.spark,
            *(partial(write_if_absent, *item) for item in events._asdict().items()),
        )

    def events(self) -> Events:
        """Return all events written so far."""
        tables = []
        for name, topic in TOPICS._asdict().items():
            folder = Folder(self.spark, f"{self.path}/events/{name}")
            committed_paths = [
                version.path
                for batch_dir in folder.names()
                if (version := (folder / batch_dir).current_version())
            ]
            reader = self.spark.read.schema(topic.schema)
            tables.append(
                reader.parquet(*committed_paths)
                if committed_paths
                else empty_table(self.spark, topic.schema)
            )
        return Events(*tables)

    def current_events(self) -> Events:
        """Return the nodes, edges and metadata of each file's latest valid version, and errors for failing files."""
        events = self.events()
        extracted_versions = _get_latest_versions(
            events.nodes.filter(col("kind") == "Module")
        )
        nodes = skew_join(
            events.nodes, extracted_versions, SNAPSHOT_FILE_KEY, "left_semi"
        )
        edges = skew_join(
            events.edges, extracted_versions, SNAPSHOT_FILE_KEY, "left_semi"
        )
        failing_files = self.states.read().filter("newest.parse.failed")
        return Events(
            nodes,
            edges,
            _get_latest_versions(events.metadata),
            _get_latest_versions(events.errors).join(
                failing_files, FILE_KEY, "left_semi"
            ),
        )

    def files(self) -> DataFrame:
        """Return each file's latest version, with the size and counts of its latest valid version."""
        return self.states.read().select(
            *FILE_KEY,
            "newest.commit_sha",
            col("newest.parse.failed").alias("has_error"),
            col("good.commit_sha").alias("good_commit_sha"),
            "good.file_size_bytes",
            *(f"good.parse.{name}" for name in _COUNT_COLUMNS),
        )


def _compute_file_states(batch_df: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Compute one unmerged file state row for each version in the batch."""
    corpus = Corpus(batch_df)
    stored_parses = (
        stored_states.select(*FILE_KEY, inline(array("newest", "good")))
        .select(*FILE_KEY, "text_id", "parse")
        .distinct()
    )
    versions = corpus.files(
        byte_length(decode_source(col("content"))).alias("file_size_bytes")
    )
    versions = checkpoint(
        skew_join(versions, stored_parses, [*FILE_KEY, "text_id"], "left")
    )
    new_parses = (
        corpus.restricted_to(versions.filter(col("parse").isNull()))
        .syntax(["Module", *STATEMENT_KINDS])
        .groupBy("text_id")
        .agg((count("failure") > 0).alias("failed"), *elements.declaration_counts())
        .select("text_id", F.struct("failed", *_COUNT_COLUMNS).alias("new_parse"))
    )
    version = F.struct(*_VERSION_SCHEMA.names)
    return (
        skew_join(versions, new_parses, ["text_id"], "left")
        .withColumn("parse", coalesce("parse", "new_parse"))
        .select(
            *FILE_KEY,
            version.alias("newest"),
            when(~col("parse.failed"), version).alias("good"),
        )
    )


def _find_changed_versions(
    stored_states: DataFrame, updated_states: DataFrame
) -> DataFrame:
    """Return `newest` and `good` versions whose content changed. `restored` flags a revert to the stored `good` one."""
    joined_states = updated_states.join(
        stored_states.toDF(*FILE_KEY, "old_newest", "old_good"), FILE_KEY, "left"
    )
    version_cols = [
        when(
            ~col(f"{field}.text_id").eqNullSafe(col(f"old_{field}.text_id")), col(field)
        )
        for field in ["newest", "good"]
    ]
    changed_versions = joined_states.withColumn(
        "version", explode(array_distinct(array_compact(array(*version_cols))))
    )
    is_restored = col("version.text_id").eqNullSafe(col("old_good.text_id"))
    return changed_versions.select(
        *FILE_KEY,
        "version.commit_sha",
        "version.event_time",
        is_restored.alias("restored"),
    )
