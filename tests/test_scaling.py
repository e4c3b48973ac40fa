"""Test scalability properties: scan pruning, skew handling and avoiding redundant computation."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, when, xxhash64

from codeloom.operators import chains, events, ordering
from codeloom.operators.graph import current_graph, stored_graph
from codeloom.operators.relational import latest, skew_join, top_k_per_group
from codeloom.operators.rowwise import BATCH_ROWS, flat_map_rows
from codeloom.operators.syntax import Corpus
from codeloom.plans.catalog import PLANS
from codeloom.plans.inputs import read_graph_logs
from codeloom.schemas import LONG, TABLE_SCHEMAS, struct
from codeloom.sources.tables import read_table
from tests.support.events import edge, node
from tests.support.side_by_side import run_checks
from tests.support.tables import (
    assert_same_rows,
    settings,
    sources,
    collect_tuples,
    write_tables,
)

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as a skewed partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, about a third of which have key 0."""
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).otherwise(id_col % 500)
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), id_col, xxhash64(id_col).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, skewed, plan_of, how
):
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = skew_join(
            skewed,
            latest(skewed, ["key"], ["id"]).toDF("key", "last_id", "last_value"),
            ["key"],
            how,
        )
        totals = joined.groupBy("key").agg(count("*"), F.max(xxhash64(*joined.columns)))
        assert sum(row[1] for row in totals.collect()) == 30_000
        assert "skew=true" in plan_of(totals)


def test_top_k_applies_partial_limit_before_shuffle(skewed, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(top_k_per_group(skewed, ["key"], ["value"], 3)),
    )
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(latest(skewed, ["key"], ["id"]).filter("value > 0")),
    )


def test_splitting_skewed_group_preserves_sequence_columns(skewed, tiny_tasks):
    options = {"carry": ["id"], "totals": {"ids": col("id")}}
    unsplit_df, split_df = (
        ordering.with_sequence_columns(skewed, ["key"], "value", split=split, **options)
        for split in (False, True)
    )
    assert ordering.has_large_group(skewed, ["key"])
    assert_same_rows(
        split_df.select(*unsplit_df.columns).collect(), unsplit_df.collect()
    )


def test_global_ranking_avoids_single_partition(skewed, tiny_tasks, plan_of):
    ranked = ordering.ranked(skewed, [desc("id")])
    assert "SinglePartition" not in plan_of(ranked)
    assert set(collect_tuples(ranked, col("id") + col("place"))) == {(30_000,)}


def test_follow_chains_scales_to_long_history(spark):
    id_col = col("id")
    links = spark.range(50_000).select(
        lit("r"), id_col, greatest(id_col - 1, lit(0)), least(id_col, lit(1))
    )
    resolved = chains.follow_chains(links.toDF("repo", "vertex", "end", "steps"))
    assert resolved.filter("end = 0 AND steps = vertex").count() == 50_000


def test_source_texts_are_deduplicated_before_parsing(spark):
    duplicates = sources(spark, {f"{i}.py": "x = 1\n" for i in range(50)})
    both_commits = duplicates.union(duplicates.withColumn("commit_sha", lit("next")))
    assert (
        Corpus(both_commits).texts().count(),
        Corpus(both_commits, with_ids=True).texts().count(),
    ) == (1, 50)


@pytest.mark.parametrize("step", [6, BATCH_ROWS // 2 + 1, BATCH_ROWS])
def test_flat_map_rows_expands_one_row_across_batches(spark, step):
    def generate_rows(size):
        return zip(range(size))

    expanded = flat_map_rows(
        spark.range(4, numPartitions=1),
        ["id"],
        [col("id") * step],
        generate_rows,
        struct(n=LONG),
    )
    assert collect_tuples(expanded) == [
        (row_id, n) for row_id in range(4) for n in range(row_id * step)
    ]


def count_content_shuffles(plan):
    return len(re.findall(r"\) Exchange\nInput .*\b(?:content|text)#", plan))


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("select_corpus_files", "content"),
        ("function_call_graph", "span|properties|arrived_at|commit_sha"),
        ("uncalled_functions", "properties|col_offset"),
        ("dangling_edges", "kind|label|qualname|properties"),
        ("approx_graph_size", "file_path|source_id"),
        ("consumer_lag", "msg_key"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(PLANS[name](spark, sample_dir)))
    assert schemas and not re.search(unread, " ".join(schemas))


@pytest.mark.parametrize(
    "name",
    ["file_metadata", "def_use_edges", "resolved_call_edges", "import_dependencies"],
)
def test_source_filter_is_pushed_down_and_parsing_runs_in_one_stage(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(PLANS[name](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)) == 1
    assert all(
        "StringEndsWith(file_path,.py)" in pushed
        for pushed in re.findall("PushedFilters: .*", plan)
    )


@pytest.mark.parametrize("view", [stored_graph, current_graph])
def test_edge_type_filter_is_pushed_down_and_respects_latest_event(
    spark, tmp_path, plan_of, view
):
    type_histories = {
        "stays": ["CALLS"],
        "becomes": ["DFG", "CALLS"],
        "ceases": ["CALLS", "DFG"],
    }
    edges = [
        edge("a", target, edge_type)
        for target, history in type_histories.items()
        for edge_type in history
    ]
    calls = view(
        *read_graph_logs(
            spark, write_tables(tmp_path, node_events=[node("a")], edge_events=edges)
        )
    ).only("CALLS")
    assert sorted(collect_tuples(calls.edges, "target_id")) == [
        ("becomes",),
        ("stays",),
    ]
    assert "EqualTo(edge_type,CALLS)" in plan_of(calls.edges)


def test_filtering_decoded_records_does_not_reparse_json(spark, sample_dir, plan_of):
    decoded = events.decode(
        read_table(spark, sample_dir, "broker_records"), events.TOPICS.nodes
    )
    filtered_plan = plan_of(
        events.get_valid_records(decoded).filter("kind = 'Call' AND span.lineno > 1")
    )
    assert filtered_plan.count("from_json") == plan_of(decoded).count("from_json")
    assert "EqualTo(topic,cpg.nodes)" in filtered_plan


@pytest.fixture(scope="module")
def results_of_nothing(spark, request, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    return run_checks(request, lambda name: collect_tuples(PLANS[name](spark, folder)))


@pytest.mark.parametrize("name", PLANS)
def test_every_plan_accepts_empty_tables(results_of_nothing, name):
    expected_by_plan = {
        "approx_graph_size": [("all", "", 0, 0, 0, 0)],
        "event_log_profile": [
            ("total", metric, 0)
            for metric in ["event_lines", "other_lines", "unique_files"]
        ],
    }
    assert_same_rows(results_of_nothing[name].result(), expected_by_plan.get(name, []))
