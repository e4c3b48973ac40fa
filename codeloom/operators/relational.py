"""Relational operators that keep tasks balanced under key skew."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit, octet_length, xxhash64

from codeloom.session import default_settings, get_task_parallelism
from codeloom.workspace import checkpoint

MAX_GROUP_ROWS = "spark.codeloom.maxGroupRows"
MAX_BROADCAST_BYTES = 64 * 2**20
# Number of narrow rows that a small task can sort or aggregate in memory without spilling to disk.
TASK_ROWS = 400_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that a single task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds `get_max_group_rows`."""
    return (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > get_max_group_rows(rows.sparkSession))
        .select(*keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix window partition keys with their hash to speed up sorting.

    Spark sorts by the first eight bytes of the first key and compares whole rows on a tie. Our keys
    start with a repository or a file, so most prefixes tie, whereas hashes rarely collide.
    """
    return [xxhash64(*keys), *keys]


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with the row number in `place`.

    No task receives a whole group: Spark plans this as a partial `WindowGroupLimit` before the shuffle,
    so even the hottest key sends at most `k` rows from each map task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(*order)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the highest `order` value for each key, treating nulls as lowest.

    Rows are reduced before the shuffle as with `max_by`, but unused columns are also pruned from the scan.
    """
    return top_k_per_group(rows, keys, [desc(column) for column in order], 1).drop(
        "place"
    )


def earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the lowest `order` value for each key. See `latest`."""
    return top_k_per_group(rows, keys, order, 1).drop("place")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. The first key column should be a hash.

    Duplicates are dropped map-side before the single shuffle, and only key columns are compared.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    return rows.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. Neither holds next to an aggregate on the same keys,
    which is common here. Adding a hash join key that no other operator partitions by forces dedicated
    shuffles for the join. Spark may still broadcast a side that turns out to be small at runtime.
    """
    key_hash = xxhash64(lit("join"), *on)
    joined = left.withColumn("_key", key_hash).join(
        right.withColumn("_key", key_hash), ["_key", *on], how
    )
    return joined.drop("_key")


def join_one_to_many(
    build_df: DataFrame, probe_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner `skew_join` as a shuffle hash join, streaming `probe_df` without sorting or broadcasting it.

    Spark estimates a Python stage's output to be as small as its input, and would otherwise broadcast it.
    """
    return skew_join(build_df.hint("shuffle_hash"), probe_df, on)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size of each row in bytes."""
    return (
        octet_length(
            concat_ws(" ", *(col(name).cast("string") for name in rows.columns))
        )
        + 32
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint narrow `rows` and hint a broadcast join if they are small, or a sort-merge join otherwise."""
    rows = checkpoint(rows)
    (size_bytes,) = rows.agg(F.sum(estimate_row_bytes(rows))).first()
    return rows.hint(
        "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed for the given number of narrow rows."""
    return max(get_task_parallelism(spark), ceil(rows / TASK_ROWS))


def scale_shuffle_partitions(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily scale up the initial shuffle partitions to fit the row count. AQE still coalesces small partitions."""
    num_partitions = ceil(rows / TASK_ROWS)
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    return default_settings(
        spark,
        (
            settings
            if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
            else {}
        ),
    )


def repartition_by_key(
    rows: DataFrame, key: str, width: int | None = None
) -> DataFrame:
    """Hash-partition by `key` into `width` partitions, or let Spark choose the count if `width` is not set."""
    return rows.repartition(width, key) if width else rows.repartition(key)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows with unique `keys` across all cores before a compute-intensive stage.

    AQE sizes partitions by bytes and would coalesce this work into too few tasks.
    """
    return rows.repartition(get_task_parallelism(rows.sparkSession), *keys)
