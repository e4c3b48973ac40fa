"""Pointer-doubling traversal of chains in which every vertex has at most one successor.

A *path* row has `repo`, a start `vertex`, its current `end` and its length in `steps`. Any other columns
are integer counters summed along the path. A vertex without a successor has a zero-length path to itself.
Each iteration uses one join to append the path starting at `end`, so n steps take log n iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, count, lit, struct

from codeloom.operators import traversal
from codeloom.operators.relational import skew_join
from codeloom.workspace import checkpoint, materialize

_START_KEY = ["repo", "vertex"]
_END_KEY = ["repo", "end"]


def follow_chains(paths: DataFrame, enough: float = float("inf")) -> DataFrame:
    """Extend single-step paths until each reaches the end of its chain or has at least `enough` steps."""
    paths, stride = checkpoint(paths), 1
    # A path shorter than the stride has already reached the end of its chain.
    while stride < enough and not paths.filter(col("steps") == stride).isEmpty():
        paths = _extend_paths(paths, col("steps") == stride, paths)
        stride *= 2
    return paths


def follow_chains_with_limits(paths: DataFrame, limits: DataFrame) -> DataFrame:
    """Follow the chain from each vertex in `limits` for at most `limit` steps, using binary lifting."""
    jump_table = checkpoint(paths)
    paths = checkpoint(limits).withColumns(
        {"end": col("vertex"), **dict.fromkeys(_counter_columns(jump_table), lit(0))}
    )
    for bit in range((paths.agg(F.max("limit")).first()[0] or 0).bit_length()):
        paths = _extend_paths(paths, bit_get("limit", lit(bit)) == 1, jump_table)
        jump_table = _extend_paths(jump_table, lit(True), jump_table)
    return paths.drop("limit")


def find_cycle_limits(paths: DataFrame) -> DataFrame | None:
    """Return a step `limit` for each vertex whose chain reaches a cycle, or None if there are no cycles.

    The limit is the maximum number of steps that can be taken without revisiting a vertex.
    """
    # Every component contains either one terminal vertex or one cycle.
    paths = checkpoint(paths)
    components = _components(paths).filter(col("vertex") == col("component"))
    component_count, max_component_size = components.agg(
        count("*"), F.max("size")
    ).first()
    if component_count == paths.filter(col("steps") == 0).count():
        return None
    # A path with as many steps as its component has vertices must revisit one, so it ends on the cycle.
    cyclic_paths = follow_chains(paths, enough=max_component_size).filter(
        col("steps") >= max_component_size
    )
    cycles = _components(
        paths.join(
            cyclic_paths.select(*_END_KEY).distinct().toDF(*_START_KEY),
            _START_KEY,
            "left_semi",
        )
    )
    terminal_paths = cycles.select(
        *_START_KEY, col("vertex").alias("end"), lit(0).alias("steps")
    )
    acyclic_paths = follow_chains(
        paths.join(cycles, _START_KEY, "left_anti").unionByName(terminal_paths)
    )
    paths_to_cycles = skew_join(
        acyclic_paths, cycles.withColumnRenamed("vertex", "end"), _END_KEY
    )
    return paths_to_cycles.select(
        *_START_KEY, (col("steps") + col("size") - 1).alias("limit")
    )


def _components(paths: DataFrame) -> DataFrame:
    return traversal.connected_components(
        paths.withColumnsRenamed({"vertex": "src", "end": "dst"}), ["repo"]
    )


def _counter_columns(paths: DataFrame) -> list[str]:
    return [name for name in paths.columns if name not in (*_START_KEY, "end")]


def _extend_paths(
    paths: DataFrame, condition: Column, jump_table: DataFrame
) -> DataFrame:
    """Extend each path that matches `condition` with the `jump_table` path that starts at its end."""
    counter_columns = _counter_columns(jump_table)
    suffixes = jump_table.select(*_START_KEY, struct("end", *counter_columns)).toDF(
        *_END_KEY, "rest"
    )
    updated_counters = {name: col(name) + col("rest")[name] for name in counter_columns}
    extended_paths = skew_join(paths.filter(condition), suffixes, _END_KEY).withColumns(
        {"end": col("rest.end"), **updated_counters}
    )
    return materialize(
        paths.filter(~condition)
        .unionByName(extended_paths.drop("rest"))
        .hint("rebalance"),
        "trails",
    )
