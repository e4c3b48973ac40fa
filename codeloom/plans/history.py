"""File history plans built on the event logs."""

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators import history, logged_changes
from codeloom.plans.inputs import read_event_logs, resolve_output_folder
from codeloom.sources.folders import replace_table
from codeloom.sources.tables import read_table, read_tables


def latest_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each file's latest metadata by parse time, so late-arriving older events cannot overwrite it."""
    metadata = history.build_metadata_table(
        read_table(spark, data_dir, "metadata_events")
    )
    return replace_table(metadata, resolve_output_folder(spark, output))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest metrics of non-deleted files by repository and folder."""
    return history.compute_folder_totals(
        *read_tables(spark, data_dir, "metadata_events", "head_files")
    )


def metadata_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's content versions with validity intervals (SCD Type 2) and line count deltas."""
    return history.build_content_versions(
        read_table(spark, data_dir, "metadata_events")
    )


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently changed files in each repository."""
    return history.churn_hotspots(read_table(spark, data_dir, "metadata_events"))


def broken_file_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which a file failed to parse, and when it was fixed."""
    return history.find_failure_periods(
        *read_tables(spark, data_dir, "metadata_events", "error_events")
    )


def logged_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's published IDs as added, removed or stable between its last two parses."""
    return logged_changes.get_latest_id_changes(read_event_logs(spark, data_dir))


def logged_replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and stable IDs per re-parse, noting errors in the baseline or replay parse."""
    return logged_changes.summarize_reparses(read_event_logs(spark, data_dir))


def node_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's validity intervals to support point-in-time graph queries."""
    return logged_changes.node_lifetimes(read_table(spark, data_dir, "node_events"))
