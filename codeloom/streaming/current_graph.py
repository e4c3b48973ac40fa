"""A graph store that holds only the latest parse of each non-deleted file."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from codeloom.operators.graph import (
    Graph,
    union_graph_elements,
    is_node,
    exclude_deleted_files,
    newest_parses,
    stored_graph,
    with_deleted_flag,
)
from codeloom.operators.relational import broadcast_if_small, latest, skew_join
from codeloom.schemas import (
    FILE_KEY,
    PARSE_KEY,
    SNAPSHOT_FILE_KEY,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP_NTZ,
    struct,
)
from codeloom.sources.keyed_table import KeyedTable, WideTable
from codeloom.streaming.sink import Sink, cached
from codeloom.workspace import checkpoint, run_concurrently


class CurrentGraphStore(Sink):
    """Stores nodes and edges from a `union_graph_elements` stream, dropping those made stale by edits or deletions.

    `parses` tracks each file's latest parse. A newer parse immediately hides the file's older elements, and the
    same batch rewrites the buckets that contain them. A parse may span any number of batches. Edges that are
    newer than their file's nodes are stored but stay hidden until the matching nodes arrive.
    """

    def __init__(self, spark: SparkSession, path: str, head_files: DataFrame):
        super().__init__(spark, path)
        self.head_files = head_files
        parse_schema = struct(repo=STRING, file_path=STRING, event_time=TIMESTAMP_NTZ)
        self.parses = KeyedTable(
            spark, f"{path}/parses", parse_schema, newest_parses, FILE_KEY
        )
        self.nodes = self._table("nodes", "node_events", "element_id")
        self.edges = self._table("edges", "edge_events", "edge_id")

    def _table(self, name: str, event_table: str, id_column: str) -> KeyedTable:
        merge = partial(latest, order=["seq"])
        return WideTable(
            self.spark,
            f"{self.path}/{name}",
            TABLE_SCHEMAS[event_table],
            merge,
            [*PARSE_KEY, id_column],
            FILE_KEY,
        )

    def start(
        self, stream: DataFrame, checkpoint: str | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        self.drop_deleted_files()
        return super().start(stream, checkpoint, **trigger)

    def drop_deleted_files(self) -> None:
        """Delete the stored elements of files that are no longer listed in `head_files`."""
        for table in (self.nodes, self.edges):
            files = with_deleted_flag(
                table.physical_rows().select(*FILE_KEY).distinct(), self.head_files
            )
            if (
                table.exists()
                and not (
                    deleted_files := files.filter("deleted").select(*FILE_KEY)
                ).isEmpty()
            ):
                table.remove(deleted_files)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            nodes = batch_df.filter(is_node())
            edges = batch_df.filter(~is_node())
            self.parses.upsert(nodes)
            update = partial(
                self._update,
                checkpoint(
                    self.parses.lookup(batch_df.select(*FILE_KEY)).toDF(
                        *FILE_KEY, "newest"
                    )
                ),
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(update, self.nodes, nodes),
                partial(update, self.edges, edges),
            )

    def _update(
        self, latest_parses: DataFrame, table: KeyedTable, df: DataFrame
    ) -> None:
        is_superseded = (col("event_time") < col("newest")).eqNullSafe(True)
        files = exclude_deleted_files(
            df.select(*FILE_KEY).distinct(), self.head_files
        ).join(latest_parses, FILE_KEY, "left")
        stale_df = skew_join(
            table.matching(latest_parses.select(*FILE_KEY)), latest_parses, FILE_KEY
        ).filter(is_superseded)
        current_df = skew_join(df, broadcast_if_small(files), FILE_KEY).filter(
            ~is_superseded
        )
        table.upsert(current_df, replacing=stale_df.select(*PARSE_KEY))

    def graph(self) -> Graph:
        current_parses = broadcast_if_small(
            exclude_deleted_files(self.parses.read(), self.head_files)
        )
        tables = self.nodes, self.edges
        return stored_graph(
            *(
                skew_join(table.physical_rows(), current_parses, PARSE_KEY, "left_semi")
                for table in tables
            )
        )

    def elements(self) -> DataFrame:
        """Return the nodes and edges as one DataFrame, excluding dangling edges."""
        graph = self.graph()
        elements = union_graph_elements(graph.nodes, graph.plain_links())
        return elements.select(
            "element", "id", "kind", *SNAPSHOT_FILE_KEY, "event_time"
        )
