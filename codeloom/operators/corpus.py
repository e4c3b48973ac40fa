"""Select, summarize and decode the files of a corpus."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from codeloom.functions import paths, text
from codeloom.functions.identity import content_hash
from codeloom.operators.relational import latest, skew_join, top_k_per_group
from codeloom.schemas import SNAPSHOT_KEY, SNAPSHOT_FILE_KEY
from codeloom.workspace import checkpoint

# Directories that hold caches, environments, build artifacts or run output rather than source code.
EXCLUDED_DIRECTORIES = (
    "__pycache__",
    ".venv",
    ".git",
    "build",
    "dist",
    ".mypy_cache",
    ".pytest_cache",
    "checkpoints",
    "evidence",
    "logs",
    "output",
    "screenshots",
)


@dataclass(frozen=True)
class FileSelection:
    """Rules for filtering the file paths of a corpus. All comparisons are case-sensitive.

    `directories` are excluded at any depth and `top_levels` only as the first component. `patterns`
    are literal substrings of the path.
    """

    include_tests: bool = False
    patterns: Sequence[str] = ()
    top_levels: Sequence[str] = ()
    directories: Sequence[str] = EXCLUDED_DIRECTORIES

    def verdict(self, path: Column) -> Column:
        """Return the name of the first exclusion rule that matches the path, or `kept` if none does."""
        parts = paths.split_path(path)
        excluded_directories = lit(list(self.directories)).cast("array<string>")
        is_test = array_contains(parts, "tests") | paths.file_name(path).startswith(
            "test_"
        )
        return (
            when(~paths.is_python(path), "not_python")
            .when(arrays_overlap(parts, excluded_directories), "directory")
            .when(paths.top_level(path).isin(*self.top_levels), "top_level")
            .when(reduce(or_, map(path.contains, self.patterns), lit(False)), "pattern")
            .when(is_test & lit(not self.include_tests), "test")
            .otherwise("kept")
        )

    def keeps(self, path: Column) -> Column:
        return paths.is_python(path) & (self.verdict(path) == "kept")


ALL_PYTHON_FILES = FileSelection(include_tests=True, directories=())


def filter_python_files(sources: DataFrame) -> DataFrame:
    return sources.filter(paths.is_python(col("file_path")))


def select_files(sources: DataFrame, selection: FileSelection) -> DataFrame:
    return sources.filter(selection.keeps(col("file_path")))


def get_scanned_snapshots(sources: DataFrame) -> DataFrame:
    return sources.select(*SNAPSHOT_KEY).distinct()


def require_single_snapshots(sources: DataFrame) -> DataFrame:
    """Return each repository's snapshot, raising ValueError if any repository has more than one."""
    snapshots = checkpoint(get_scanned_snapshots(sources))
    if ambiguous := snapshots.groupBy("repo").count().filter(col("count") > 1).first():
        raise ValueError(f"the sources hold several snapshots of {ambiguous.repo}")
    return snapshots


def get_latest_commits(sources: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest scanned commit for each repository."""
    scanned_commits = commits.join(
        get_scanned_snapshots(sources), SNAPSHOT_KEY, "left_semi"
    )
    return latest(scanned_commits, ["repo"], ["committed_at", "commit_sha"])


def get_latest_snapshots(sources: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the source rows of each repository's latest scanned commit."""
    return skew_join(
        sources, get_latest_commits(sources, commits), SNAPSHOT_KEY, "left_semi"
    )


def classify_paths(sources: DataFrame, selection: FileSelection) -> DataFrame:
    """Return each path's selection `verdict` and, for Python files, its module name."""
    path = col("file_path")
    return (
        sources.select(*SNAPSHOT_FILE_KEY)
        .distinct()
        .withColumn("verdict", selection.verdict(path))
        .withColumn("module_name", when(paths.is_python(path), paths.module_name(path)))
    )


def summarize_snapshots(
    sources: DataFrame,
    selection: FileSelection,
    test_modes: Sequence[bool],
    sample_size: int = 10,
) -> DataFrame:
    """Summarize the selected files for each snapshot and `include_tests` value.

    Each summary has the total file count, counts by top-level path component and the first `sample_size` paths.
    Counting and sample truncation happen map-side, so no task receives a whole snapshot.
    """
    group_key = [*SNAPSHOT_KEY, "include_tests"]
    path = col("file_path")
    verdict = col("verdict")
    classified_paths = (
        classify_paths(sources, replace(selection, include_tests=False))
        .withColumn("include_tests", explode(lit(list(test_modes))))
        .withColumn(
            "kept", (verdict == "kept") | (col("include_tests") & (verdict == "test"))
        )
    )

    # Only the aggregated top-level counts are collected, so the list is no larger than the output.
    top_level_counts = sort_array(
        collect_list(when(col("files") > 0, struct("top_level", "files")))
    )
    totals = (
        classified_paths.groupBy(
            *group_key, when(col("kept"), paths.top_level(path)).alias("top_level")
        )
        .agg(count_if("kept").alias("files"))
        .groupBy(*group_key)
        .agg(F.sum("files").alias("total_files"), top_level_counts.alias("levels"))
    )
    samples = (
        top_k_per_group(
            classified_paths.filter("kept"),
            group_key,
            [paths.split_path(path)],
            sample_size,
        )
        .groupBy(*group_key)
        .agg(
            sort_array(collect_list(struct("place", "file_path")))["file_path"].alias(
                "first_paths"
            )
        )
    )
    return totals.join(samples, group_key, "left").select(
        *group_key,
        "total_files",
        col("levels.top_level").alias("top_levels"),
        col("levels.files").alias("top_level_files"),
        coalesce("first_paths", array()).alias("sample_files"),
    )


def _distinct_texts(sources: DataFrame) -> DataFrame:
    files = sources.select(*SNAPSHOT_FILE_KEY, "content").distinct()
    return files.withColumn("text", text.decode_source(col("content")))


def decode_source_files(sources: DataFrame) -> DataFrame:
    """Return each file's decoded text, size and line count, and whether invalid bytes were replaced."""
    return _distinct_texts(sources).select(
        *SNAPSHOT_FILE_KEY,
        "text",
        text.has_invalid_utf8(col("content")).alias("had_bad_bytes"),
        text.byte_length(col("text")).alias("file_size_bytes"),
        text.line_count(col("text")).alias("line_count"),
    )


def normalize_files(sources: DataFrame) -> DataFrame:
    """Return each file's normalized text and content hash."""
    return (
        _distinct_texts(sources)
        .select(
            *SNAPSHOT_FILE_KEY,
            text.normalize_text(col("text")).alias("normalized_text"),
        )
        .withColumn(
            "content_hash", content_hash(col("file_path"), col("normalized_text"))
        )
    )
