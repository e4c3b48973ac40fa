"""Load the node and edge logs into tables and verify that the loads are idempotent."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from codeloom.operators.graph import Graph, union_graph_elements, flatten
from codeloom.operators.relational import broadcast_if_small, skew_join, union_all
from codeloom.schemas import (
    EDGE_PROPERTIES_SCHEMA,
    FILE_KEY,
    LONG,
    NODE_PROPERTIES_SCHEMA,
    PARSE_KEY,
    TABLE_SCHEMAS,
    struct,
)
from codeloom.sources.keyed_table import WideTable
from codeloom.sources.tables import empty_table
from codeloom.workspace import checkpoint, run_concurrently


class ElementTable(WideTable):
    """Node or edge table keyed by ID. Keeps the latest event and the latest non-null value of each property.

    Each property is stored with the `seq` that set it, so loads are idempotent and order-independent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        log: str,
        id_column: str,
        properties: Sequence[str],
    ):
        self.id_column = id_column
        self.stamps = {name: f"{name}_seq" for name in properties}
        event_schema = flatten(empty_table(spark, TABLE_SCHEMAS[log])).schema
        schema = struct(event_schema, **dict.fromkeys(self.stamps.values(), LONG))
        super().__init__(spark, path, schema, self._merge_rows, [id_column])

    def stamped(self, events: DataFrame) -> DataFrame:
        """Flatten events and add a sequence column per property to match the table schema."""
        seq_exprs = {
            seq_col: when(col(name).isNotNull(), col("seq"))
            for name, seq_col in self.stamps.items()
        }
        return flatten(events).withColumns(seq_exprs)

    def _merge_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge rows by key. Columns are aggregated separately so unused ones are pruned before the shuffle."""
        event_cols = [
            name
            for name in df.columns
            if name not in (*keys, *self.stamps, *self.stamps.values())
        ]
        return df.groupBy(*keys).agg(
            *(max_by(name, "seq").alias(name) for name in event_cols),
            *(
                max_by(name, seq_col).alias(name)
                for name, seq_col in self.stamps.items()
            ),
            *(F.max(seq_col).alias(seq_col) for seq_col in self.stamps.values()),
        )


def node_table(spark: SparkSession, store_path: str) -> ElementTable:
    return ElementTable(
        spark,
        f"{store_path}/nodes",
        "node_events",
        "element_id",
        NODE_PROPERTIES_SCHEMA.names,
    )


def edge_table(spark: SparkSession, store_path: str) -> ElementTable:
    return ElementTable(
        spark,
        f"{store_path}/edges",
        "edge_events",
        "edge_id",
        EDGE_PROPERTIES_SCHEMA.names,
    )


def replay_in_stages(
    node_events: DataFrame, edge_events: DataFrame, store_path: str
) -> DataFrame:
    """Load each file's first parse, reload it, then load the rest. Return node and edge counts by file and stage."""
    spark = node_events.sparkSession
    nodes = node_table(spark, store_path)
    edges = edge_table(spark, store_path)
    if nodes.exists() or edges.exists():
        raise ValueError(
            f"the replay needs an empty store, but {store_path} holds a graph"
        )
    first_parses = checkpoint(
        node_events.groupBy(*FILE_KEY).agg(F.min("event_time").alias("event_time"))
    )
    first_parse_keys = broadcast_if_small(first_parses)

    def upsert_events(table: ElementTable, log: DataFrame, how: str) -> None:
        table.upsert(table.stamped(skew_join(log, first_parse_keys, PARSE_KEY, how)))
        table.verify_unique(table.id_column)

    stage_dfs = []
    for stage, how in [
        ("first", "left_semi"),
        ("repeat", "left_semi"),
        ("edited", "left_anti"),
    ]:
        run_concurrently(
            spark,
            partial(upsert_events, nodes, node_events, how),
            partial(upsert_events, edges, edge_events, how),
        )
        # Part files are immutable, so later loads do not affect this stage's snapshot.
        graph = Graph(nodes.read(), edges.read())
        elements_df = union_graph_elements(graph.nodes, graph.plain_links()).select(
            *FILE_KEY, "element"
        )
        files_df = first_parses.select(*FILE_KEY, lit("file").alias("element"))
        stage_dfs.append(elements_df.union(files_df).withColumn("stage", lit(stage)))

    counts = [
        count_if(col("element") == element).alias(f"{element}s")
        for element in ["file", "node", "edge"]
    ]
    return (
        union_all(stage_dfs)
        .groupBy(*FILE_KEY, "stage")
        .agg(*counts)
        .filter(col("files") > 0)
        .drop("files")
    )
