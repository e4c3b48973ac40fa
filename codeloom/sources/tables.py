"""Readers for the input tables, each stored as a `<name>.parquet` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from codeloom.schemas import TABLE_SCHEMAS

# Soft cap on micro-batch size, so that a failure during a backlog reprocesses a bounded amount of data.
MAX_BATCH_BYTES = 64 * 2**30
# Graph tables are mostly hex IDs. Spark's default Parquet codec does not compress them; zstd halves their size.
GRAPH_COMPRESSION = "zstd"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they are added to a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The streaming file source only accepts a single file when the path is a glob pattern.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])
