"""Capacity planning estimates and models trained on the event logs."""

from pyspark.sql import DataFrame, SparkSession

from codeloom.functions.times import utc_literal
from codeloom.models import call_habits, embeddings, graph_size, next_change, styles
from codeloom.operators import estimates
from codeloom.operators.graph import current_graph
from codeloom.plans.inputs import read_graph_logs, resolve_output_folder
from codeloom.sources.tables import read_table
from codeloom.workspace import checkpoint


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph store's node and edge counts, per repository and overall."""
    return estimates.estimate_graph_size(*read_graph_logs(spark, data_dir))


def approx_weekly_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct nodes and files written to the store in each trailing one-week window."""
    return estimates.estimate_working_set(read_table(spark, data_dir, "node_events"))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of file and graph sizes, per repository and overall."""
    return estimates.estimate_metric_quantiles(
        read_table(spark, data_dir, "metadata_events")
    )


def graph_size_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model predicting node count from byte and line counts, and identify unusually dense files."""
    file_metrics = checkpoint(
        graph_size.get_latest_file_metrics(
            read_table(spark, data_dir, "metadata_events")
        )
    )
    model = graph_size.SizeModel.fit(file_metrics)
    model.save(spark, resolve_output_folder(spark, output))
    return model.densities(file_metrics)


def file_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into five clusters by graph structure."""
    return styles.cluster_by_style(read_table(spark, data_dir, "metadata_events"))


def next_change_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-05-01"
) -> DataFrame:
    """Train on history before `cutoff` to predict which files will have changed at their next parse."""
    return next_change.forecast_changes(
        read_table(spark, data_dir, "metadata_events"), utc_literal(cutoff)
    )


def callee_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for external calls that co-occur in a scope, and count the scopes violating each rule."""
    return call_habits.mine_association_rules(
        current_graph(*read_graph_logs(spark, data_dir))
    )


def function_graph_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an embedding model, and embed each current function for structural code search."""
    token_counts = embeddings.token_counts(
        current_graph(*read_graph_logs(spark, data_dir))
    )
    model = embeddings.EmbeddingModel.fit(token_counts)
    model.save(resolve_output_folder(spark, output))
    return model.embed(token_counts)
