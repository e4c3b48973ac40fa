"""Function embeddings for structural code similarity search.

Each node in a function contributes tokens for its kind, each typed edge to a neighbour's kind, and its
whole neighbourhood (one step of Weisfeiler-Lehman relabelling). Local names are ignored, but the
external symbols that a function calls are included. Tokens are weighted by TF-IDF, feature-hashed to a
fixed width, and projected onto the principal components of the corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    signum,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from codeloom.operators.elements import EXTERNAL_ROLE
from codeloom.operators.graph import Graph, full_name, is_function
from codeloom.operators.relational import broadcast_if_small, skew_join, union_all
from codeloom.schemas import DOUBLE, FILE_KEY, INT, LONG, struct
from codeloom.sources.folders import Folder, replace_table
from codeloom.workspace import checkpoint

_FUNCTION_KEY = [*FILE_KEY, "function_name"]
HASHED_WIDTH = 256
_TABLES = {
    "tokens": struct(token=LONG, rarity=DOUBLE),
    "cells": struct(cell=INT, direction=ArrayType(DOUBLE)),
}


def token_counts(graph: Graph) -> DataFrame:
    """Count the occurrences of each structural `token` in each function."""
    node_token = when(
        col("role") == EXTERNAL_ROLE, xxhash64("role", "label")
    ).otherwise(xxhash64("kind"))
    # A definition belongs to the function it defines; any other node belongs to its enclosing scope.
    function_name = when(is_function(), full_name()).otherwise(col("qualname"))
    graph = graph.compact(["kind", "qualname", "label", "role"])
    function_key = ["file_no", "function_name"]
    nodes = graph.nodes.withColumns(
        {"look": node_token, "function_name": function_name}
    )

    endpoint_columns = ["look", "function_name"]
    endpoint_tokens = [
        F.struct(
            col(f"{side}_function_name").alias("function_name"),
            col(f"{side}_id").alias("element_id"),
            xxhash64(
                lit(side), f"{side}_look", "edge_type", f"{other_side}_look"
            ).alias("token"),
        )
        for side, other_side in [("source", "target"), ("target", "source")]
    ]
    links = Graph(nodes, graph.edges, graph.scope).links(
        source=endpoint_columns, target=endpoint_columns
    )
    edge_tokens = checkpoint(links.select("file_no", inline(array(*endpoint_tokens))))
    # A sum of hashes identifies the multiset of a node's edges without collecting them.
    neighbourhood_token = xxhash64(F.sum(shiftright("token", 32))).alias("token")
    tokens = [
        nodes.withColumnRenamed("look", "token"),
        edge_tokens,
        edge_tokens.groupBy(*function_key, "element_id").agg(neighbourhood_token),
    ]
    counts = (
        union_all(df.select(*function_key, "token") for df in tokens)
        .groupBy(*function_key, "token")
        .count()
    )
    functions = nodes.filter(is_function()).select(*function_key).distinct()
    return checkpoint(
        graph.expand(skew_join(counts, functions.hint("merge"), function_key))
    )


class EmbeddingModel(NamedTuple):
    """The IDF (`rarity`) of each known `token` and the projection vector (`direction`) of each hash bucket (`cell`)."""

    tokens: DataFrame
    cells: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame, dimensions: int = 32) -> "EmbeddingModel":
        """Fit the IDF weights and PCA projection on the output of `token_counts`."""
        num_functions = counts.select(*_FUNCTION_KEY).distinct().count()
        token_idf = checkpoint(
            counts.groupBy("token").agg(
                log1p(num_functions / count("*")).alias("rarity")
            )
        )
        # PCA requires at least two functions, so default to a truncated identity matrix.
        projection = np.eye(HASHED_WIDTH, dimensions)
        if num_functions > 1:
            pca_model = PCA(k=dimensions, inputCol="unit").fit(
                checkpoint(_unit_vectors(_compute_hashed_tfidf(counts, token_idf)))
            )
            projection = pca_model.pc.toArray()
        return cls(
            token_idf,
            counts.sparkSession.createDataFrame(
                list(enumerate(projection.tolist())), _TABLES["cells"]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingModel":
        if (version := Folder(spark, path).current_version()) is None:
            raise FileNotFoundError(f"no model has been saved at {path}")
        saved = spark.read.schema(struct(*_TABLES.values())).parquet(version.path)
        return cls(
            *(saved.select(*schema.names).dropna() for schema in _TABLES.values())
        )

    def save(self, path: str) -> None:
        """Save both tables as a single version, so readers never mix tables from different fits."""
        replace_table(union_all(self), path)

    def embed(self, counts: DataFrame) -> DataFrame:
        """Compute an L2-normalized `embedding` per function from `token_counts` output. Unknown tokens have zero weight."""
        axes = range(self.cells.select(size("direction")).first()[0])
        sums = array(*(F.sum(col("weight") * col("direction")[axis]) for axis in axes))
        grouped = (
            _compute_hashed_tfidf(counts, self.tokens)
            .join(broadcast(self.cells), "cell")
            .groupBy(*_FUNCTION_KEY)
        )
        norm = sqrt(aggregate("sums", lit(0.0), lambda acc, value: acc + value * value))
        normalized = when(
            col("length") > 0, transform("sums", lambda value: value / col("length"))
        )
        embedding = normalized.otherwise(
            lit([float(axis == 0) for axis in axes])
        ).alias("embedding")
        return (
            grouped.agg(sums.alias("sums"))
            .withColumn("length", norm)
            .select(*_FUNCTION_KEY, embedding)
        )


def _compute_hashed_tfidf(counts: DataFrame, token_idf: DataFrame) -> DataFrame:
    """Sum TF-IDF weights per function and hash bucket (`cell`). Signed hashing lets collisions cancel out."""
    weight = (1 + log("count")) * coalesce("rarity", lit(0.0)) * signum("token")
    bucket = pmod("token", lit(HASHED_WIDTH)).cast("int").alias("cell")
    # Repartition by function so this aggregation and the downstream per-function one share a single shuffle.
    joined = skew_join(
        counts, broadcast_if_small(token_idf), ["token"], "left"
    ).repartition(*_FUNCTION_KEY)
    return joined.groupBy(*_FUNCTION_KEY, bucket).agg(F.sum(weight).alias("weight"))


def _unit_vectors(hashed_tfidf: DataFrame) -> DataFrame:
    weights_by_bucket = map_from_entries(collect_list(F.struct("cell", "weight")))
    buckets = sequence(lit(0), lit(HASHED_WIDTH - 1))
    dense = array_to_vector(
        transform(buckets, lambda bucket: coalesce(col("by_cell")[bucket], lit(0.0)))
    )
    vectors = (
        hashed_tfidf.groupBy(*_FUNCTION_KEY)
        .agg(weights_by_bucket.alias("by_cell"))
        .select(dense.alias("dense"))
    )
    return (
        Normalizer(inputCol="dense", outputCol="unit").transform(vectors).select("unit")
    )


def find_most_similar(
    embeddings: DataFrame, query_vector: Sequence[float], k: int = 10
) -> DataFrame:
    """Return the top `k` functions by cosine `similarity` to `query_vector`, in a single scan."""
    similarity = sum(
        col("embedding")[index] * value for index, value in enumerate(query_vector)
    )
    scored = embeddings.select(*_FUNCTION_KEY, similarity.alias("similarity"))
    return scored.orderBy(desc("similarity"), *_FUNCTION_KEY).limit(k)
