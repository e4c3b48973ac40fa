"""Tests for streaming jobs with out-of-order data, restarts and failures."""

import ast
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from codeloom.operators import history
from codeloom.operators.graph import union_graph_elements
from codeloom.operators.syntax import Corpus
from codeloom.plans import streams, streams_sql
from codeloom.sources.keyed_table import KeyedTable
from codeloom.streaming.current_graph import CurrentGraphStore
from codeloom.streaming.incremental import IncrementalExtractor
from codeloom.streaming.monitors import RunMonitor, ThroughputMonitor
from tests.support import brute_force
from tests.support.events import edge, make_logged_event, node, record
from tests.support.tables import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_rows,
    settings,
    sources,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = {
    "metadata_stream_upsert": ["broker_records"],
    "node_sink_stream": ["broker_records"],
    "edge_sink_stream": ["broker_records"],
    "stream_topic_throughput": ["broker_records"],
    "stream_pending_edges": ["node_events", "edge_events"],
    "stream_current_graph": ["node_events", "edge_events"],
    "stream_file_health": ["metadata_events", "error_events"],
    "stream_parse_runs": ["metadata_events", "error_events"],
}


@pytest.fixture
def run_in_parts(spark, odd_dir, tmp_path, monkeypatch):
    """Write tables in three shuffled batches and run a plan after each, optionally failing the second run once."""

    def upsert_and_fail(table, rows, replacing=None, original_upsert=KeyedTable.upsert):
        original_upsert(table, rows, replacing)
        raise OSError("a made-up failure after a write")

    def run(plan, table_names, inject_failure=True):
        static_tables = ["head_files", "consumer_offsets", "metadata_documents"]
        input_dir = write_tables(
            tmp_path / "tables",
            **{name: read_rows(odd_dir, name) for name in static_tables},
        )
        tables = {name: read_rows(odd_dir, name) for name in table_names}
        for rows in tables.values():
            random.Random(0).shuffle(rows)
        for batch_id in range(3):
            write_tables(
                input_dir, **{name: rows[batch_id::3] for name, rows in tables.items()}
            )
            if inject_failure and batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up failure"
                ):
                    patch.setattr(KeyedTable, "upsert", upsert_and_fail)
                    plan(spark, input_dir, str(tmp_path / "store"))
            result_df = plan(spark, input_dir, str(tmp_path / "store"))
        return result_df

    return run


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_despite_reordering_restarts_and_failures(
    run_in_parts, odd_dir, name
):
    result_df = run_in_parts(getattr(streams, name), STREAMED_TABLES[name])
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_incremental_extraction_converges_to_latest_file_versions(
    spark, run_in_parts, odd_dir, tmp_path
):
    result_df = run_in_parts(streams.stream_incremental_extract, ["source_files"])
    source_rows = brute_force.read_source_table(odd_dir)
    versions_by_file = defaultdict(list)
    for (repo, commit, path), file in brute_force.load_python_files(odd_dir).items():
        versions_by_file[repo, path].append(
            (source_rows[repo, commit, path]["event_time"], commit, file)
        )
    expected, edge_ids = [], []
    for file_key, versions in versions_by_file.items():
        last_valid_fields = (None,) * 5
        if parsed_versions := [version for version in versions if version[2].tree]:
            _, commit, file = max(parsed_versions)
            counts = [
                file.metadata[name]
                for name in ["file_size_bytes", "class_count", "function_count"]
            ]
            last_valid_fields = (
                commit,
                counts[0],
                len(file.of_type(ast.stmt)),
                *counts[1:],
            )
            edge_ids += [
                (*file_key, edge_event["edge_id"]) for edge_event in file.edges
            ]
        expected.append(
            (
                *file_key,
                max(versions)[1],
                bool(max(versions)[2].error),
                *last_valid_fields,
            )
        )
    assert_same_rows(collect_tuples(result_df), expected)
    current_events = IncrementalExtractor(
        spark, str(tmp_path / "store")
    ).current_events()
    assert_same_rows(
        collect_tuples(current_events.edges, "repo", "file_path", "edge_id"), edge_ids
    )
    assert_same_rows(
        collect_tuples(current_events.errors, "repo", "file_path"),
        [row[:2] for row in expected if row[3]],
    )


def test_skips_unchanged_content_and_retains_graph_on_parse_error(
    spark, tmp_path, monkeypatch
):
    parsed_texts = []

    def spy_on_texts(corpus, *args, original_texts=Corpus.texts):
        parsed_texts.extend(
            text for (text,) in collect_tuples(original_texts(corpus), "text")
        )
        return original_texts(corpus, *args)

    extractor = IncrementalExtractor(spark, str(tmp_path))
    extractor.apply(
        sources(spark, {"same.py": "a = 1\n", "breaks.py": "b = 2\n"}, commit="c1"), 0
    )
    monkeypatch.setattr(Corpus, "texts", spy_on_texts)
    extractor.apply(
        sources(spark, {"same.py": "a = 1\n", "breaks.py": "b = (\n"}, commit="c2"), 1
    )
    assert set(parsed_texts) == {"b = (\n"}
    files = collect_tuples(
        extractor.files(), "file_path", "has_error", "good_commit_sha"
    )
    assert sorted(files) == [("breaks.py", True, "c1"), ("same.py", False, "c2")]
    assert [df.count() for df in extractor.events()] == [8, 8, 2, 1]
    assert extractor.current_events().nodes.filter("label = 'b'").count() == 1

    extractor.apply(sources(spark, {"breaks.py": "b = 2\n"}, commit="c3"), 2)
    assert set(parsed_texts) == {"b = (\n"}
    assert [df.count() for df in extractor.events()] == [8, 8, 3, 1]
    assert [df.count() for df in extractor.current_events()] == [8, 8, 2, 0]
    assert sorted(
        collect_tuples(extractor.current_events().metadata, "commit_sha")
    ) == [("c1",), ("c3",)]


def test_frequent_callees_stay_within_error_bounds_above_sketch_capacity(
    spark, tmp_path
):
    calls = (
        [f"rare{n}" for n in range(40_000)]
        + ["hot"] * 20_000
        + ["warm"] * 620
        + [""] * 700
        + ["cool"] * 290
    )
    random.Random(0).shuffle(calls)
    for batch_id in range(3):
        rows = [
            edge("a", "b", "CALLS", callee=callee)
            for callee in [*calls[batch_id::3], None]
        ]
        input_dir = write_tables(
            tmp_path / "tables",
            edge_events=[*rows, edge("a", "b", "DFG", callee="hot")],
        )
        actual = collect_tuples(
            streams.stream_frequent_callees(spark, input_dir, str(tmp_path / "store"))
        )
    exact_counts = Counter(calls)
    assert {callee for callee, _, _ in actual} == {"hot", "warm", ""}
    for callee, total, estimated_count in actual:
        assert total == len(calls)
        assert abs(estimated_count - exact_counts[callee]) <= total * 0.0025


def make_element_batch(spark, nodes=(), edges=()):
    return union_graph_elements(
        make_df(spark, "node_events", nodes), make_df(spark, "edge_events", edges)
    )


def test_purges_stale_elements_and_ignores_late_parse(spark, tmp_path):
    head_files_df = make_df(
        spark, "head_files", [{"repo": "r", "commit_sha": "c", "file_path": "m.py"}]
    )
    store = CurrentGraphStore(spark, str(tmp_path), head_files_df)
    next_day = {"event_time": NOON + timedelta(days=1)}
    first_parse_df = make_element_batch(
        spark, [node("old"), node("deleted", file_path="gone.py")], [edge("old", "old")]
    )
    second_parse_dfs = make_element_batch(
        spark, [], [edge("new", "new") | next_day]
    ), make_element_batch(spark, [node("new") | next_day])
    batches = [first_parse_df, *second_parse_dfs, first_parse_df]
    snapshots = []
    for batch_id, batch_df in enumerate(batches):
        store.apply(batch_df, batch_id)
        snapshots.append(
            sorted(
                element_id for (element_id,) in collect_tuples(store.elements(), "id")
            )
        )
    assert snapshots == [["old", "old>old"]] * 2 + [["new", "new>new"]] * 2
    assert collect_tuples(store.nodes.physical_rows(), "element_id") == [("new",)]
    assert collect_tuples(store.edges.physical_rows(), "edge_id") == [("new>new",)]


def test_evicts_nodes_after_smaller_reparse_and_file_deletion(spark, tmp_path):
    store = CurrentGraphStore(spark, str(tmp_path), make_df(spark, "head_files", []))
    store.apply(make_element_batch(spark, [node(str(i)) for i in range(5000)]), 0)
    store.apply(
        make_element_batch(spark, [node("new", event_time=NOON + timedelta(days=1))]), 1
    )
    assert store.nodes.physical_rows().count() == 1
    head_files_df = make_df(
        spark, "head_files", [{"repo": "r", "commit_sha": "c", "file_path": "other.py"}]
    )
    CurrentGraphStore(spark, str(tmp_path), head_files_df).drop_deleted_files()
    assert store.nodes.physical_rows().isEmpty()


def test_late_attempt_merges_only_adjacent_runs(spark, tmp_path):
    monitor = RunMonitor(spark, str(tmp_path))
    snapshots = []
    batches = [([0, 30, 50, 90], []), ([40], [50]), ([100, 111], []), ([20], [])]
    for batch_id, (success_minutes, failure_minutes) in enumerate(batches):
        event_dfs = [
            make_df(
                spark,
                name,
                [
                    make_logged_event(event_time=NOON + timedelta(minutes=minute))
                    for minute in minutes
                ],
            )
            for name, minutes in [
                ("metadata_events", success_minutes),
                ("error_events", failure_minutes),
            ]
        ]
        monitor.apply(history.outcomes(*event_dfs), batch_id)
        snapshots.append(
            collect_tuples(
                monitor.runs.read().orderBy("started_at"), "attempts", "failures"
            )
        )
    assert snapshots == [
        [(1, 0), (1, 0), (1, 0), (1, 0)],
        [(1, 0), (3, 1), (1, 0)],
        [(1, 0), (3, 1), (2, 0), (1, 0)],
        [(1, 0), (4, 1), (2, 0), (1, 0)],
    ]


def test_throughput_keeps_state_per_offset_block_and_deduplicates_late_redeliveries(
    spark, tmp_path
):
    for offsets in [range(0, 20_000, 2), [10**12], [0, 1, 19_998]]:
        input_dir = write_tables(
            tmp_path / "tables",
            broker_records=[record("t", offset) for offset in offsets],
        )
        hourly_df = streams.stream_topic_throughput(
            spark, input_dir, str(tmp_path / "store")
        )
    assert collect_tuples(hourly_df, "hour_start", "records", "value_bytes") == [
        (NOON, 10_002, 20_004)
    ]
    with settings(spark, ThroughputMonitor.settings):
        assert (
            spark.read.format("statestore")
            .load(str(tmp_path / "store/checkpoint"))
            .count()
            == 3
        )
