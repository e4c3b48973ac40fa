"""Graph views over the node and edge event logs.

The *stored* graph is the state of an upsert-only store: the latest event for every ID. The *current*
graph contains only the latest parse of each file. In both, an edge is valid only if both endpoints exist.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from codeloom.functions.identity import pack_ids, unpack_ids
from codeloom.operators.relational import (
    broadcast_if_small,
    latest,
    scale_shuffle_partitions,
    skew_join,
    union_all,
)
from codeloom.schemas import FILE_KEY, FUNCTION_KINDS, PARSE_KEY
from codeloom.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class Graph:
    """Nodes and edges with IDs that are unique within the `scope` columns.

    Spans and properties are flattened into top-level columns. `edges` may contain dangling edges;
    `links` excludes them.
    """

    nodes: DataFrame
    edges: DataFrame
    scope: Sequence[str] = ()

    def only(self, *edge_types: str) -> "Graph":
        """Return a graph with the same nodes and only the edges of the given types."""
        return Graph(
            self.nodes,
            self.edges.filter(col("edge_type").isin(*edge_types)),
            self.scope,
        )

    def pinned(
        self,
        node_cols: Sequence[str] = (),
        edge_cols: Sequence[str] = (),
        where: Column | None = None,
    ) -> "Graph":
        """Checkpoint the given columns for reuse, keeping only the edges that match `where`.

        Without a checkpoint, each use of `nodes` or `edges` scans and deduplicates its log again.
        """
        return Graph(*self._computed(FILE_KEY, node_cols, edge_cols, where), self.scope)

    def compact(
        self,
        node_cols: Sequence[str] = (),
        edge_cols: Sequence[str] = (),
        where: Column | None = None,
    ) -> "CompactGraph":
        """Checkpoint the graph like `pinned`, but with compact keys for shuffle-heavy workloads."""
        graph = self._numbered()
        with graph.sized_shuffles():
            nodes, edges = graph._computed(["file_no"], node_cols, edge_cols, where)
        return replace(graph, nodes=nodes, edges=edges)

    def links(
        self,
        where: Column | None = None,
        source: Sequence[str] = (),
        target: Sequence[str] = (),
    ) -> DataFrame:
        """Join edges matching `where` to their endpoints, adding the given columns as `source_*` and `target_*`."""
        edges = self.edges if where is None else self.edges.filter(where)
        for endpoint, columns in [("target", target), ("source", source)]:
            edges = skew_join(
                edges, self._as_end(endpoint, columns), [*self.scope, f"{endpoint}_id"]
            )
        return edges

    def plain_links(self) -> DataFrame:
        """Return the same rows as `links()`.

        Shuffles only IDs, unless very many endpoints are missing, at the cost of reading the edges twice.
        """
        edges = self.edges.dropna(subset=[*self.scope, "source_id", "target_id"])
        missing_ids = self._absent_ends()
        for endpoint in ["source", "target"]:
            join_keys = [*self.scope, f"{endpoint}_id"]
            edges = skew_join(
                edges, missing_ids.toDF(*join_keys), join_keys, "left_anti"
            )
        return edges.select(*self.edges.columns)

    def with_missing(self) -> DataFrame:
        """Return all edges with a `missing` endpoint column: `source`, `target`, `both` or null."""
        edges = self.edges
        missing_ids = self._absent_ends()
        missing_flags = []
        for endpoint in ["source", "target"]:
            keys = [*self.scope, f"{endpoint}_id"]
            edges = skew_join(
                edges,
                missing_ids.toDF(*keys).withColumn(f"_no_{endpoint}", lit(True)),
                keys,
                "left",
            )
            missing_flags.append(
                reduce(or_, map(isnull, keys), col(f"_no_{endpoint}").isNotNull())
            )
        no_source, no_target = missing_flags
        missing = (
            when(no_source & no_target, "both")
            .when(no_source, "source")
            .when(no_target, "target")
        )
        return edges.select(*self.edges.columns, missing.alias("missing"))

    def dangling(self) -> DataFrame:
        """Return the dangling edges, with a `missing` column identifying the missing endpoint."""
        return self.with_missing().dropna(subset="missing")

    def _computed(
        self,
        file_key: Sequence[str],
        node_cols: Sequence[str],
        edge_cols: Sequence[str],
        where: Column | None,
    ) -> list[DataFrame]:
        filtered_edges = self.edges if where is None else self.edges.filter(where)
        tables = [
            self.nodes.select(*self.scope, "element_id", *node_cols),
            filtered_edges.select(
                *file_key, "source_id", "target_id", "edge_type", *edge_cols
            ),
        ]
        return run_concurrently(
            self.nodes.sparkSession, *(partial(checkpoint, table) for table in tables)
        )

    def _numbered(self) -> "CompactGraph":
        files = _with_file_no(self.nodes.select(*FILE_KEY).distinct())
        tables = (
            pack_ids(skew_join(df, files, FILE_KEY)) for df in (self.nodes, self.edges)
        )
        return CompactGraph(*tables, ["file_no"], files=files)

    def _absent_ends(self) -> DataFrame:
        """Return endpoint IDs with no matching node. There are usually few enough to broadcast, avoiding a shuffle."""
        keys = [*self.scope, "element_id"]
        endpoints = self.edges.select(
            *self.scope, explode(array("source_id", "target_id")).alias("element_id")
        )
        all_ids = pack_ids(
            union_all([endpoints, self.nodes.select(*keys, lit(True).alias("exists"))])
        )
        missing_ids = (
            all_ids.groupBy(*keys)
            .agg(F.max("exists").alias("exists"))
            .filter(col("exists").isNull())
        )
        return broadcast_if_small(unpack_ids(missing_ids.select(*keys)))

    def _as_end(self, endpoint: str, columns: Sequence[str]) -> DataFrame:
        prefixed_cols = (col(name).alias(f"{endpoint}_{name}") for name in columns)
        return self.nodes.select(
            *self.scope, col("element_id").alias(f"{endpoint}_id"), *prefixed_cols
        )


@dataclass(frozen=True, kw_only=True)
class CompactGraph(Graph):
    """Per-file graphs with packed IDs and a `file_no` surrogate key in place of repository and path.

    `logged_rows` is the row count of the larger event log, if the graphs were built from logs.
    """

    files: DataFrame
    logged_rows: int = 0

    def sized_shuffles(self) -> AbstractContextManager:
        """Return a context manager that sizes shuffle partitions so that each task can sort in memory."""
        return scale_shuffle_partitions(self.files.sparkSession, self.logged_rows)

    def expand(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Restore repository and path as the leading columns and unpack `id_cols`."""
        joined = skew_join(df, self.files.select("file_no", *FILE_KEY), ["file_no"])
        return unpack_ids(joined, id_cols).select(
            *FILE_KEY, *df.drop("file_no").columns
        )


@dataclass(frozen=True, kw_only=True)
class _LogBackedGraph(Graph):
    """A graph that retains its source event logs. If `parses` is given, only events from those parses are used."""

    node_events: DataFrame
    edge_events: DataFrame
    parses: DataFrame | None

    def only(self, *edge_types: str) -> Graph:
        """Push the edge type filter down to the scan.

        An ID's latest event determines its type, so the ID and `seq` of events of other types are still shuffled.
        """
        type_filter = col("edge_type").isin(*edge_types)
        edges = _get_latest_events(
            self.edge_events.filter(type_filter), [*self.scope, "edge_id"], self.parses
        )
        keys = [*(self.scope if self.parses is None else PARSE_KEY), "edge_id"]
        excluded = (
            self.edge_events.filter(~type_filter)
            .groupBy(*keys)
            .agg(F.max("seq").alias("overruled_at"))
        )
        current = edges.join(excluded, keys, "left").filter(
            ~(col("overruled_at") > col("seq")).eqNullSafe(True)
        )
        return Graph(self.nodes, current.select(*edges.columns), self.scope)

    def _numbered(self) -> CompactGraph:
        """Compact the event keys before deduplicating.

        Few events within a parse share an ID. Map-side deduplication would save little and would sort
        entire input splits, spilling to disk when they are large.
        """
        if self.parses is None or list(self.scope) != FILE_KEY:
            return super()._numbered()
        files = _with_file_no(
            self.parses.groupBy(*FILE_KEY).agg(collect_set("event_time").alias("times"))
        )
        in_parses = array_contains("times", col("event_time"))
        logs = {"element_id": self.node_events, "edge_id": self.edge_events}
        packed_logs = {
            key: pack_ids(skew_join(log, files, FILE_KEY).filter(in_parses))
            for key, log in logs.items()
        }
        graph = stored_graph(
            *(log.repartition("file_no", key) for key, log in packed_logs.items()),
            ["file_no"],
        )
        logged_rows = max(log.count() for log in logs.values())
        return CompactGraph(
            graph.nodes, graph.edges, graph.scope, files=files, logged_rows=logged_rows
        )

    def _absent_ends(self) -> DataFrame:
        """Find missing endpoints without deduplicating the logs; extra IDs from superseded events are harmless."""
        logs = (
            _filter_by_parses(events, self.parses)
            for events in (self.node_events, self.edge_events)
        )
        return Graph(*logs, self.scope)._absent_ends()


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the `span` and `properties` structs into top-level columns."""
    return events.select(
        *(
            f"{name}.*" if name in ("span", "properties") else name
            for name in events.columns
        )
    )


def _with_file_no(files: DataFrame) -> DataFrame:
    """Add a `file_no` surrogate key, checkpointed so that it is stable across uses."""
    return broadcast_if_small(
        files.withColumn("file_no", monotonically_increasing_id())
    )


def _filter_by_parses(events: DataFrame, parses: DataFrame | None) -> DataFrame:
    return (
        events if parses is None else skew_join(events, parses, PARSE_KEY, "left_semi")
    )


def _get_latest_events(
    events: DataFrame, keys: Sequence[str], parses: DataFrame | None
) -> DataFrame:
    return latest(flatten(_filter_by_parses(events, parses)), keys, ["seq"])


def stored_graph(
    node_events: DataFrame,
    edge_events: DataFrame,
    scope: Sequence[str] = (),
    parses: DataFrame | None = None,
) -> Graph:
    nodes = _get_latest_events(node_events, [*scope, "element_id"], parses)
    edges = _get_latest_events(edge_events, [*scope, "edge_id"], parses)
    return _LogBackedGraph(
        nodes,
        edges,
        scope,
        node_events=node_events,
        edge_events=edge_events,
        parses=parses,
    )


def newest_parses(node_events: DataFrame) -> DataFrame:
    """Return the `event_time` of each file's latest parse that produced nodes."""
    return node_events.groupBy(*FILE_KEY).agg(F.max("event_time").alias("event_time"))


def current_graph(node_events: DataFrame, edge_events: DataFrame) -> Graph:
    return stored_graph(node_events, edge_events, FILE_KEY, newest_parses(node_events))


def union_graph_elements(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Union nodes and edges (batch or streaming), adding `element` and `id` and using the edge type as `kind`."""
    return union_all(
        [
            nodes.withColumns({"element": lit("node"), "id": col("element_id")}),
            edges.withColumns(
                {"element": lit("edge"), "id": col("edge_id"), "kind": col("edge_type")}
            ),
        ]
    )


def is_node() -> Column:
    return col("element") == "node"


def is_function(kind_col: str = "kind") -> Column:
    return col(kind_col).isin(FUNCTION_KINDS)


def full_name(prefix: str = "") -> Column:
    """Build a definition's full dotted name. `qualname` alone identifies only the enclosing scope."""
    return concat_ws(".", f"{prefix}qualname", f"{prefix}label")


def has_edge_type(edge_type: str) -> Column:
    return col("edge_type") == edge_type


def with_deleted_flag(files: DataFrame, head_files: DataFrame) -> DataFrame:
    """Add a `deleted` flag, true when `head_files` contains the row's repository but not its path."""
    repos = head_files.select("repo").distinct().withColumn("_repo_listed", lit(True))
    paths = head_files.select(*FILE_KEY).withColumn("_path_listed", lit(True))
    joined = skew_join(
        skew_join(files, repos, ["repo"], "left"), paths, FILE_KEY, "left"
    )
    is_deleted = col("_repo_listed").isNotNull() & col("_path_listed").isNull()
    return joined.select(*files.columns, is_deleted.alias("deleted"))


def exclude_deleted_files(files: DataFrame, head_files: DataFrame) -> DataFrame:
    """Filter out rows whose file has been deleted."""
    return with_deleted_flag(files, head_files).filter(~col("deleted")).drop("deleted")
