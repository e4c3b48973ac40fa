"""Optional replication of the stores to MongoDB and Neo4j through their public Spark connectors.

Connection URIs and credentials come from each connector's Spark configuration and never pass through
this library. Every write is an idempotent upsert.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from codeloom.schemas import DOCUMENT_FIELDS, FILE_KEY

_NEO4J = "org.neo4j.spark.DataSource"


@dataclass(frozen=True)
class MongoMirror:
    """Upserts documents by repository and file path, replacing existing documents in full."""

    database: str
    collection: str

    def options(self) -> dict[str, str]:
        return {
            "database": self.database,
            "collection": self.collection,
            "idFieldList": ",".join(FILE_KEY),
            "operationType": "replace",
            "upsertDocument": "true",
        }

    def __call__(self, documents: DataFrame) -> None:
        documents.select(*DOCUMENT_FIELDS).write.format("mongodb").options(
            **self.options()
        ).mode("append").save()


@dataclass(frozen=True)
class Neo4jMirror:
    """Upserts nodes and edges by unique `id`, using one label and relationship type; `kind` stores the element type."""

    label: str = "CPGNode"
    relationship: str = "CPG_EDGE"

    def node_options(self) -> dict[str, str]:
        return {
            "labels": f":{self.label}",
            "node.keys": "id",
            "schema.optimization.node.keys": "UNIQUE",
        }

    def edge_options(self) -> dict[str, str]:
        options = {
            "relationship": self.relationship,
            "relationship.save.strategy": "keys",
            "relationship.keys": "id",
        }
        options["schema.optimization.relationship.keys"] = "UNIQUE"
        for endpoint, column in [("source", "src"), ("target", "dst")]:
            options[f"relationship.{endpoint}.labels"] = f":{self.label}"
            options[f"relationship.{endpoint}.save.mode"] = "Match"
            options[f"relationship.{endpoint}.node.keys"] = f"{column}:id"
        return options

    def write_nodes(self, nodes: DataFrame) -> None:
        # In the Neo4j connector, `overwrite` mode runs a MERGE by key and does not delete existing data.
        nodes.write.format(_NEO4J).options(**self.node_options()).mode(
            "overwrite"
        ).save()

    def write_edges(self, edges: DataFrame) -> None:
        # Partition by file to avoid lock contention: edges from different files never share a node.
        edges.repartition(*FILE_KEY).write.format(_NEO4J).options(
            **self.edge_options()
        ).mode("overwrite").save()
