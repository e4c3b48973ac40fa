"""Capacity estimates that use mergeable, bounded-size sketches to avoid shuffling IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from codeloom.operators.graph import union_graph_elements
from codeloom.operators.history import get_latest_metadata
from codeloom.schemas import FILE_KEY

# Theta sketches retain the 2^14 smallest hashes. Counts are exact below that size and have a 0.8%
# standard error above it. Event order and duplicates do not affect the result.
SKETCH_LG_NOM_ENTRIES = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SIZE_METRICS = ["file_size_bytes", "line_count", "ast_node_count", "function_count"]


def _build_theta_sketch(*columns: str) -> Column:
    # Sketches ignore empty strings, so values are hashed first.
    return theta_sketch_agg(
        when(col(columns[0]).isNotNull(), xxhash64(*columns)), SKETCH_LG_NOM_ENTRIES
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_column, SKETCH_LG_NOM_ENTRIES))


def estimate_graph_size(node_events: DataFrame, edge_events: DataFrame) -> DataFrame:
    """Count events and estimate distinct nodes and edges, per repository and overall."""
    sketches = (
        union_graph_elements(node_events, edge_events)
        .groupBy("repo")
        .agg(
            count("element_id").alias("node_events"),
            count("edge_id").alias("edge_events"),
            _build_theta_sketch("element_id").alias("nodes"),
            _build_theta_sketch("edge_id").alias("edges"),
        )
    )
    aggregations = [
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["node_events", "edge_events"]
        ),
        *(
            _estimate_distinct_count(name).alias(f"approx_{name}")
            for name in ["nodes", "edges"]
        ),
    ]
    per_repo = sketches.groupBy(lit("repo").alias("level"), "repo").agg(*aggregations)
    return per_repo.union(sketches.agg(lit("all"), lit(""), *aggregations))


def estimate_working_set(node_events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count events and estimate distinct nodes and files over a trailing window, for each day with events."""
    daily_sketches = node_events.groupBy(to_date("arrived_at").alias("seen")).agg(
        count("*").alias("events"),
        _build_theta_sketch("element_id").alias("nodes"),
        _build_theta_sketch(*FILE_KEY).alias("files"),
    )
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("seen", "age").alias("day"))
        .agg(
            F.min("age").alias("age"),
            F.sum("events").alias("events"),
            _estimate_distinct_count("nodes").alias("approx_nodes"),
            _estimate_distinct_count("files").alias("approx_files"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def estimate_metric_quantiles(metadata_events: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of each size metric, per repository and overall."""
    metric_values = get_latest_metadata(metadata_events, *SIZE_METRICS).unpivot(
        "repo", SIZE_METRICS, "metric", "value"
    )
    metric_stats = (
        metric_values.filter(col("value").isNotNull())
        .groupingSets([["metric", "repo"], ["metric"]], "metric", "repo")
        .agg(
            count("*").alias("files"),
            F.max("value").alias("largest"),
            percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return metric_stats.select(
        when(col("repo").isNull(), "all").otherwise("repo").alias("level"),
        coalesce("repo", lit("")).alias("repo"),
        "metric",
        "files",
        "largest",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
