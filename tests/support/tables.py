"""Helpers for writing and reading small test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from codeloom.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 4, 1, 12)


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(data_dir, **tables):
    """Append dictionary rows to each named table as one Parquet file, and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_source_rows(files, repo="r", commit="c", time=NOON):
    """Build `source_files` rows from a mapping of paths to text, bytes or None."""
    return [
        {
            "repo": repo,
            "commit_sha": commit,
            "file_path": path,
            "event_time": time,
            "content": content.encode() if isinstance(content, str) else content,
        }
        for path, content in files.items()
    ]


def sources(spark, files, **header):
    return make_df(spark, "source_files", make_source_rows(files, **header))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir`, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def extract_floats(rows):
        return [
            value
            for row in sorted(rows, key=non_float_key)
            for value in row
            if isinstance(value, float)
        ]

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9
    ), "the floating-point values differ"


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert expected, "the comparison would prove nothing"
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
