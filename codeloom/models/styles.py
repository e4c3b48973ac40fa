"""Cluster files by graph structure, e.g. scripts, class-heavy modules, settings and data tables."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt

from codeloom.operators.history import get_latest_metadata
from codeloom.schemas import FILE_KEY
from codeloom.workspace import checkpoint, run_concurrently

# A file's feature vector consists of these counts, normalized by its AST node count.
SHAPE_COUNTS = [
    "cfg_edge_count",
    "dfg_edge_count",
    "call_edge_count",
    "class_count",
    "function_count",
    "import_count",
]


def cluster_by_style(
    metadata_events: DataFrame,
    num_clusters: int = 5,
    min_nodes: int = 20,
    num_runs: int = 4,
) -> DataFrame:
    """Return each file's `cluster` and `distance` to its centroid, using the lowest-cost k-means run."""
    node_count = col("ast_node_count")
    ratios = [col(name) / node_count for name in SHAPE_COUNTS]
    files = (
        get_latest_metadata(metadata_events, "ast_node_count", *SHAPE_COUNTS)
        .dropna()
        .filter(node_count >= min_nodes)
    )
    files = checkpoint(files).withColumn("features", array_to_vector(array(*ratios)))
    if files.isEmpty():
        return files.select(
            *FILE_KEY, node_count, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    # One initialization step per cluster finds enough centroids even when outliers dominate. Only the
    # row solver handles fewer distinct vectors than clusters.
    kmeans_params = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "solver": "row",
        "maxIter": 100,
        "predictionCol": "cluster",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, tol=1e-5, **kmeans_params).fit, files)
        for seed in range(num_runs)
    ]
    models = run_concurrently(files.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(files)

    centroids = predictions.groupBy("cluster").agg(
        array(*map(avg, ratios)).alias("mean")
    )
    distance = sqrt(
        sum((ratio - col("mean")[index]) ** 2 for index, ratio in enumerate(ratios))
    )
    # `centroids` has one row per cluster, so it is safe to broadcast.
    return predictions.join(broadcast(centroids), "cluster").select(
        *FILE_KEY, node_count, "cluster", distance.alias("distance")
    )
