"""Cluster duplicates using connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
)

from codeloom.kernels import graphs
from codeloom.operators import traversal
from codeloom.operators.relational import get_max_group_rows, skew_join
from codeloom.operators.rowwise import flat_map_rows
from codeloom.schemas import LONG, struct
from codeloom.workspace import materialize

_COMPONENT_SCHEMA = struct(vertex=LONG, component=LONG, size=LONG)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given integer `src` and `dst` edges, return each vertex `id` with the smallest connected ID as `component`.

    Duplicate clusters are mostly star graphs, so contracting every vertex into its smallest neighbour resolves
    nearly all of them in one pass, regardless of size. The remaining edges are processed in a single task if
    their count is within `spark.codeloom.maxGroupRows`, and by the general solver otherwise.
    """
    endpoints = edges.select(
        explode(array("src", "dst")).alias("id"), least("src", "dst").alias("vertex")
    )
    min_neighbours = materialize(
        endpoints.groupBy("id").agg(F.min("vertex").alias("vertex")), "moves"
    )
    for endpoint in ["src", "dst"]:
        edges = (
            skew_join(
                edges, min_neighbours.withColumnRenamed("id", endpoint), [endpoint]
            )
            .drop(endpoint)
            .withColumnRenamed("vertex", endpoint)
        )
    remaining_edges = materialize(edges.filter(col("src") != col("dst")), "links")
    if remaining_edges.count() <= get_max_group_rows(edges.sparkSession):
        edge_list = remaining_edges.agg(
            collect_list(F.struct("src", "dst")).alias("arcs")
        )
        components = flat_map_rows(
            edge_list,
            [],
            ["arcs.src", "arcs.dst"],
            graphs.connected_components,
            _COMPONENT_SCHEMA,
        )
    else:
        components = traversal.connected_components(
            remaining_edges.withColumn("graph", lit(0)), ["graph"]
        )
    components = skew_join(
        min_neighbours, materialize(components, "components"), ["vertex"], "left"
    )
    return components.select("id", coalesce("component", "vertex").alias("component"))


def union_find(num_vertices: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run in-memory union-find over the pairs and return the smallest vertex in each vertex's component."""
    roots = np.arange(num_vertices)
    while (unmerged := (left := roots[left]) != (right := roots[right])).any():
        left, right = (
            np.maximum(left, right)[unmerged],
            np.minimum(left, right)[unmerged],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
