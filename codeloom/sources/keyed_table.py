"""A Parquet table with one row per key that supports upserts without requiring a table format.

Rows are hash-partitioned into buckets on a subset of the key columns. Each write creates a version folder with
one *part* (`v000007/bucket=12`) per affected bucket and a manifest of all parts that make up the table as of
that version. Lookups read only the buckets of the requested keys. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from codeloom.functions.identity import pack_ids, unpack_ids
from codeloom.operators.relational import (
    broadcast_if_small,
    estimate_row_bytes,
    skew_join,
)
from codeloom.session import get_task_parallelism
from codeloom.sources.folders import Folder
from codeloom.sources.tables import GRAPH_COMPRESSION, empty_table
from codeloom.workspace import checkpoint

# Number of buckets for a new table. Defaults to the number of shuffle partitions, or of local cores.
NUM_BUCKETS_CONF = "spark.codeloom.storeBuckets"
_MANIFEST_FILE = "_parts.json"
# Broadcast lookup keys up to this size, so that their buckets are scanned without a shuffle.
_MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum number of tasks that write a single bucket of a `WideTable`.
_NUM_SLICES = 8

# One mapping per bucket from relative part path to size in bytes, oldest part first.
_Manifest = list[dict[str, int]]


class KeyedTable:
    """A bucketed table whose `merge` function reduces rows to one per key, regardless of order or duplicates.

    This is required for idempotent batch retries. Rows with the same key must have the same `bucket_by` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[str],
    ):
        self.spark = spark
        self.schema = schema
        self.bucket_by = list(bucket_by)
        self._folder = Folder(spark, path)
        self._merge = merge

    def exists(self) -> bool:
        return bool(self._listing())

    def read(self) -> DataFrame:
        """Return one row per key, merging only the buckets that have multiple parts."""
        manifest = self._listing()
        compacted_df = self._scan(
            [part for parts in manifest if len(parts) == 1 for part in parts]
        )
        unmerged_parts = [
            part for parts in manifest if len(parts) > 1 for part in parts
        ]
        return (
            compacted_df.union(self._merged(self._scan(unmerged_parts)))
            if unmerged_parts
            else compacted_df
        )

    def physical_rows(self) -> DataFrame:
        """Return the stored rows without merging. A key may appear in multiple parts of its bucket."""
        return self._scan([part for parts in self._listing() for part in parts])

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the physical rows on all columns of `keys`, which includes at least the `bucket_by` columns."""
        if not any(manifest := self._listing()):
            return self._scan([])
        keys, parts = self._locate(keys, manifest)
        return skew_join(self._scan(parts), keys, keys.columns, "left_semi").select(
            *self.schema.names
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the result of `matching`, merged to one row per key."""
        return self._merged(self.matching(keys))

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `df` and, in the same commit, delete the existing rows that match the keys in `replacing`.

        If `replacing` lacks a `bucket_by` column, this requires a full table scan of its key columns.
        """
        manifest = self._listing() or [{}] * int(
            self.spark.conf.get(NUM_BUCKETS_CONF, None)
            or get_task_parallelism(self.spark)
        )
        df, parts_to_rewrite = self._conformed(df), []
        if replacing is not None and any(manifest):
            keys, parts_to_rewrite = self._locate(replacing, manifest)
            df = df.unionByName(
                skew_join(self._scan(parts_to_rewrite), keys, keys.columns, "left_anti")
            )
        manifest = self._write(df, manifest, parts_to_rewrite)
        if parts_to_compact := [
            part for parts in manifest for part in _select_parts_to_compact(parts)
        ]:
            self._write(self._scan(parts_to_compact), manifest, parts_to_compact)

    def remove(self, keys: DataFrame) -> None:
        self.upsert(self._scan([]), replacing=keys)

    def verify_unique(self, *key_cols: str) -> None:
        """Raise an error if readers would see duplicate keys."""
        if (
            duplicate_count := pack_ids(self.read())
            .groupBy(*key_cols)
            .count()
            .filter(col("count") > 1)
            .count()
        ):
            raise RuntimeError(
                f"{duplicate_count} values of {', '.join(key_cols)} are stored more than once in {self._folder.path}"
            )

    def current_parts(self) -> list[str]:
        """Return the part paths in the current manifest. A retention policy may expire all other parts."""
        return [
            f"{self._folder.path}/{part}" for parts in self._listing() for part in parts
        ]

    def _locate(
        self, keys: DataFrame, manifest: _Manifest
    ) -> tuple[DataFrame, list[str]]:
        """Return the distinct keys, broadcast if their measured size is small, and the parts of their buckets."""
        if not set(self.bucket_by) <= set(keys.columns):
            keys = broadcast_if_small(keys.distinct())
            matched_buckets = skew_join(
                self.physical_rows(), keys, keys.columns, "left_semi"
            ).select(self._bucket(manifest))
            return keys, [
                part
                for (bucket,) in matched_buckets.distinct().collect()
                for part in manifest[bucket]
            ]
        keys = checkpoint(keys.distinct())
        key_bytes_by_bucket = dict(
            keys.groupBy(self._bucket(manifest))
            .agg(F.sum(estimate_row_bytes(keys)))
            .collect()
        )
        parts = [part for bucket in key_bytes_by_bucket for part in manifest[bucket]]
        return (
            broadcast(keys)
            if sum(key_bytes_by_bucket.values()) <= _MAX_BROADCAST_BYTES
            else keys
        ), parts

    def _write(
        self, df: DataFrame, manifest: _Manifest, replaced_parts: Sequence[str]
    ) -> _Manifest:
        version = self._folder.next_version()
        obsolete_parts = set(replaced_parts)
        bucketed_df = self._dealt(df, self._bucket(manifest)).sortWithinPartitions(
            "bucket", *self.bucket_by
        )
        bucketed_df.write.partitionBy("bucket").parquet(
            version.path, compression=GRAPH_COMPRESSION
        )
        manifest = [
            {part: size for part, size in parts.items() if part not in obsolete_parts}
            for parts in manifest
        ]
        for name in version.names():
            if name.startswith("bucket="):
                manifest[int(name.removeprefix("bucket="))][
                    f"{version.name}/{name}"
                ] = (version / name).size()
        (version / _MANIFEST_FILE).write_text(json.dumps(manifest))
        return manifest

    def _dealt(self, df: DataFrame, bucket: Column) -> DataFrame:
        """Merge the rows and repartition them by `bucket`."""
        return self._merged(df).withColumn("bucket", bucket).hint("rebalance", "bucket")

    def _listing(self) -> _Manifest:
        """Return the latest fully written manifest, or an empty one if there is none."""
        manifest_files = (
            version / _MANIFEST_FILE for version in self._folder.versions()
        )
        contents = (file.read_text() for file in manifest_files if file.exists())
        return json.loads(next((text for text in contents if text.endswith("]")), "[]"))

    def _bucket(self, manifest: _Manifest) -> Column:
        return pmod(xxhash64(lit("bucket"), *self.bucket_by), lit(len(manifest)))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._conformed(self._merge(self._conformed(df)))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{part}" for part in parts]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )


class WideTable(KeyedTable):
    """A table of full event records, where merging removes too few rows to justify a separate shuffle.

    Rows are shuffled once, into their buckets, and merged there, so `merge` must also accept the grouping `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[..., DataFrame],
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ):
        super().__init__(
            spark, path, schema, partial(merge, keys=keys), bucket_by or keys
        )
        self._keys = list(keys)

    def _dealt(self, df: DataFrame, bucket: Column) -> DataFrame:
        partition_cols = {
            "bucket": bucket,
            "slice": pmod(xxhash64(*self._keys), lit(_NUM_SLICES)),
        }
        bucketed_df = unpack_ids(
            pack_ids(self._conformed(df).withColumns(partition_cols)).repartition(
                *partition_cols
            )
        )
        return self._merge(bucketed_df, keys=["bucket", *self._keys, "slice"]).select(
            *self.schema.names, "bucket"
        )


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Return the oldest part that is no larger than all newer parts combined, along with those newer parts.

    Compacting these keeps a bucket's part count and write amplification logarithmic in its size.
    """
    sizes = list(parts.values())
    return next(
        (
            list(parts)[index:]
            for index, size in enumerate(sizes)
            if size <= sum(sizes[index + 1 :])
        ),
        [],
    )
