"""File lineage: trace each file back through commits and renames to its origin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from codeloom.operators import chains
from codeloom.operators.corpus import get_scanned_snapshots
from codeloom.operators.relational import skew_join
from codeloom.operators.snapshots import Comparison, with_predecessors
from codeloom.schemas import SNAPSHOT_KEY
from codeloom.workspace import checkpoint


def trace_file_lineage(comparison: Comparison) -> DataFrame:
    """Return each file version's origin and the number of generations, renames and edits since then.

    If parent links form a cycle, the traversal stops before revisiting a commit.
    """
    steps = _build_version_steps(comparison)
    cycle_limits = chains.find_cycle_limits(_build_commit_steps(comparison))
    if cycle_limits is None:
        lineage = chains.follow_chains(steps)
    else:
        with_commit = steps.withColumn("commit_sha", col("vertex.commit_sha"))
        joined = checkpoint(
            skew_join(
                with_commit,
                cycle_limits.toDF(*SNAPSHOT_KEY, "limit"),
                SNAPSHOT_KEY,
                "left",
            )
        )
        unbounded = joined.filter(col("limit").isNull())
        bounded = joined.filter(col("limit").isNotNull())
        lineage = chains.follow_chains(unbounded.select(*steps.columns)).unionByName(
            chains.follow_chains_with_limits(
                bounded.select(*steps.columns),
                bounded.select("repo", "vertex", "limit"),
            )
        )
    return lineage.select(
        "repo",
        "vertex.*",
        col("end.commit_sha").alias("origin_commit"),
        col("end.file_path").alias("origin_path"),
        col("steps").alias("generations"),
        "renames",
        "edits",
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _build_commit_steps(comparison: Comparison) -> DataFrame:
    commits = get_scanned_snapshots(comparison.files).join(
        comparison.pairs, SNAPSHOT_KEY, "left"
    )
    return commits.select(
        "repo",
        col("commit_sha").alias("vertex"),
        coalesce("parent_sha", "commit_sha").alias("end"),
        _indicator(col("parent_sha").isNotNull()).alias("steps"),
    )


def _build_version_steps(comparison: Comparison) -> DataFrame:
    predecessor = struct(
        coalesce("old_commit", "commit_sha").alias("commit_sha"),
        coalesce("old_path", "file_path").alias("file_path"),
    )
    return with_predecessors(
        comparison.files, comparison.before, comparison.renames
    ).select(
        "repo",
        struct("commit_sha", "file_path").alias("vertex"),
        predecessor.alias("end"),
        _indicator(col("old_path").isNotNull()).alias("steps"),
        _indicator(col("old_path") != col("file_path")).alias("renames"),
        _indicator(col("old_blob") != col("blob")).alias("edits"),
    )
