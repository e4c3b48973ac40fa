"""Row numbers, lag/lead values and running totals over ordered groups of any size.

A window function processes each group in a single task. When a group is too large for that, the rows
are range-partitioned by sort order and each partition is processed independently. The few groups that
span a partition boundary are then corrected using one summary row per group and partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from codeloom.operators.relational import find_large_groups
from codeloom.workspace import checkpoint


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. Reads only the key columns."""
    return find_large_groups(df, keys).count() > 0


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    split: bool,
    carry: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sequence columns within each group. Rows must be unique by `keys` and `order`.

    Adds `position` (1-based), `group_size`, the running `totals` of non-null values, and the structs
    `previous` and `following` with the adjacent rows' `order` and `carry` columns. Pass the result of
    `has_large_group` as `split`; it affects only the execution strategy, not the output.
    """
    totals = {"position": lit(1), **(totals or {})}
    carry_struct = struct(order, *carry)
    if not split:
        return _with_window_columns(df, keys, order, carry_struct, totals)

    local_keys = ["_slice", *keys]
    partitioned = df.repartitionByRange(*keys, order).withColumn(
        "_slice", spark_partition_id()
    )
    local_results = checkpoint(
        _with_window_columns(
            partitioned.withColumn("_own", carry_struct),
            local_keys,
            order,
            carry_struct,
            totals,
        )
    )
    summaries = (
        local_results.filter(col("previous").isNull() | col("following").isNull())
        .groupBy(*local_keys)
        .agg(
            min_by("_own", "position").alias("first"),
            max_by("_own", "position").alias("last"),
            *(max_by(name, "position").alias(name) for name in totals),
        )
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_struct = struct(
        lag("last").over(ordered_window).alias("previous"),
        lead("first").over(ordered_window).alias("following"),
        F.sum("position").over(group_window).alias("group_size"),
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
    )
    boundaries = summaries.select(*local_keys, boundary_struct.alias("_seam")).filter(
        col("_seam.previous").isNotNull() | col("_seam.following").isNotNull()
    )
    corrected_cols = {
        "previous": coalesce("previous", "_seam.previous"),
        "following": coalesce("following", "_seam.following"),
        "group_size": coalesce("_seam.group_size", "group_size"),
        **{name: col(name) + coalesce(col("_seam")[name], lit(0)) for name in totals},
    }
    # Only a partition's first and last groups can span a boundary, so at most two rows per partition are broadcast.
    return (
        local_results.join(broadcast(boundaries), local_keys, "left")
        .withColumns(corrected_cols)
        .drop("_slice", "_own", "_seam")
    )


def _with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry_struct: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "previous": lag(carry_struct).over(ordered_window),
            "following": lead(carry_struct).over(ordered_window),
            "group_size": count("*").over(group_window),
            **{
                name: F.sum(value).over(running_window)
                for name, value in totals.items()
            },
        }
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    *,
    split: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the first row of each maximal run of consecutive rows with the same `value_col`.

    Adds `run_no` (1-based), `run_length`, `row_before` (the `order` value of the row preceding the run),
    and `previous` and `following`, which describe the first rows of the adjacent runs.
    """
    run_starts = (
        with_sequence_columns(df, keys, order, split=split, carry=[value_col])
        .filter(
            col("previous").isNull()
            | ~col("previous")[value_col].eqNullSafe(col(value_col))
        )
        .select(
            *df.columns,
            col("previous")[order].alias("row_before"),
            col("position").alias("_start"),
            (col("group_size") + 1).alias("_end"),
        )
    )
    return with_sequence_columns(
        run_starts, keys, order, split=split, carry=[*carry, "_start"]
    ).select(
        *df.columns,
        col("position").alias("run_no"),
        (coalesce("following._start", "_end") - col("_start")).alias("run_length"),
        "row_before",
        "previous",
        "following",
    )


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global 1-based row number as `place`, avoiding a single-partition sort."""
    partitioned = df.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    local_ranks = checkpoint(
        partitioned.withColumn(
            "place", row_number().over(Window.partitionBy("_slice").orderBy(*order))
        )
    )
    # Collects only one count per shuffle partition.
    partition_sizes = dict(local_ranks.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
            initial=0,
        )
    )
    offset = get(lit(offsets).cast("array<long>"), col("_slice"))
    return local_ranks.withColumn("place", col("place") + offset).drop("_slice")
