"""Input and output helpers shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from codeloom.operators.corpus import filter_python_files
from codeloom.operators.extraction import Events
from codeloom.operators.snapshots import Comparison
from codeloom.sources.tables import read_table, read_tables
from codeloom.workspace import scratch_folder


def read_python_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_python_files(read_table(spark, data_dir, "source_files"))


def load_commit_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison.of_commits(
        *read_tables(spark, data_dir, "source_files", "repo_commits", "file_renames")
    )


def read_graph_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "node_events", "edge_events")


def read_event_logs(spark: SparkSession, data_dir: str) -> Events:
    return Events(
        *read_tables(
            spark,
            data_dir,
            "node_events",
            "edge_events",
            "metadata_events",
            "error_events",
        )
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "output")
