"""Tests that the Feistel shuffle is an invertible bijection and produces balanced shards for any input."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from codeloom.llm import plans
from codeloom.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, settings, collect_tuples


def assert_balanced_and_contiguous(df, num_shards):
    assignments = sorted(collect_tuples(df, "slot", "shard"))
    assert assignments == [
        divmod(position, num_shards) for position in range(len(assignments))
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    ids, permuted, restored = zip(
        *collect_tuples(permuted_df.withColumn("back", permutation.backward(col("to"))))
    )
    assert sorted(permuted) == list(range(size))
    assert restored == ids


def test_permutation_is_uncorrelated_and_invertible_for_trillion_rows(spark):
    perm_a, perm_b = (FeistelPermutation(10**12 + 7, seed) for seed in (0, 1))
    id_col = col("id")
    columns = [
        id_col,
        perm_a.forward(id_col),
        perm_b.forward(id_col),
        perm_a.backward(perm_a.forward(id_col)),
    ]
    values = np.array(
        collect_tuples(
            spark.range(10**12 - 5000, 10**12 + 7).select(*columns).toDF(*"abcd")
        )
    ).T
    assert (values[0] == values[3]).all() and values.max() < 10**12 + 7
    assert np.abs(np.corrcoef(values[:3]) - np.eye(3)).max() < 0.06


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, VERY_LONG_TEXT),
        (1, "a"),
        *[(2, "same")] * 20,
        *((n, "x") for n in range(3, 40)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "shard", "SLOT", "row_number"
    )
    sharded_df = assign_shards(docs_df, 8)
    assert_balanced_and_contiguous(sharded_df, 8)
    assert sharded_df.filter(
        row_number_at(col("shard"), col("slot"), len(rows), 8) != col("row_number")
    ).isEmpty()
    columns = "doc_id", "text", "key", "shard", "slot"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_tuples(assign_shards(docs_df.repartition(5), 8), *columns),
            collect_tuples(sharded_df, *columns),
        )
    assert_same_rows(collect_tuples(sharded_df, "doc_id", "text"), rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 8)) == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["x"] * 30), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def test_shuffled_shards_plan_on_sample_data(spark, sample_dir):
    result_df = plans.shuffled_shards(spark, sample_dir)
    assert_balanced_and_contiguous(result_df, 8)
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
