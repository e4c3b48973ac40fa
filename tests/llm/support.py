"""Synthetic documents and reference implementations shared by the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import collect_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def words(seed, count):
    """Generate random words from a vocabulary large enough that unrelated texts share no phrases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgklmnprstaeiou", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def make_text(seed, word_count):
    return " ".join(words(seed, word_count))


# Exceeds the slice size, so it is processed in a slice of its own.
VERY_LONG_TEXT = " ".join(words("long", 20_000) * 40)


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts):
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns that collide with the operator's column names, plus some with edge-case names and types."""
    extra_columns = {
        name: lit("mine")
        for name in [*names, "id", "row", "key", "count", "size", "_", "a.b c"]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_dicts(df)}


def min_reachable_ids(ids, edges):
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
