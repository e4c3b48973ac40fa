"""Tests for the jobs' broadcasts, shuffles and writes. All sources and events here are synthetic."""

import gzip
import json
import re
from collections import Counter
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from codeloom.functions.identity import pack_ids, unpack_ids
from codeloom.operators import relational
from codeloom.operators.events import encode_events, encode_extraction
from codeloom.plans.catalog import PLANS
from tests.support.events import edge, node
from tests.support.tables import (
    NOON,
    settings,
    make_source_rows,
    sources,
    collect_tuples,
    write_tables,
)

KEPT = "x = 1\nf(x, x)\n"
OLD = "a = 1\nb = a\n"
NEW = "a = 1\nc = a\n"


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    snapshots = {
        "c1": {"kept.py": KEPT, "edited.py": OLD},
        "c2": {"kept.py": KEPT, "edited.py": NEW},
    }
    files = [
        row
        for commit, contents in snapshots.items()
        for row in make_source_rows(contents, commit=commit)
    ]
    commits = [
        {"repo": "r", "commit_sha": "c2", "parent_sha": "c1", "committed_at": NOON}
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        source_files=files,
        repo_commits=commits,
        file_renames=[],
    )


@pytest.fixture
def traced(spark, capsys, monkeypatch):
    """Run a plan by name, returning its rows and the physical plans of its writes, checkpoints and result."""

    def patch_with_explain(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_explain(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_with_explain(DataFrameWriter, "text", lambda writer: writer._df)
    patch_with_explain(DataFrameWriter, "json", lambda writer: writer._df)
    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)

    def run_plan(name, *args):
        result_df = PLANS[name](spark, *map(str, args))
        result_df.explain("formatted")
        return collect_tuples(result_df), capsys.readouterr().out

    return run_plan


def count_shuffles(plans, *column_patterns):
    """Count the shuffles whose input has a column matching each of the regex patterns."""
    inputs = re.findall(r"\) Exchange\nInput (.*)", plans)
    assert inputs
    return sum(
        all(re.search(rf"\b(?:{pattern})#", columns) for pattern in column_patterns)
        for columns in inputs
    )


def test_syntax_rows_are_never_broadcast(traced, history):
    rows, plans = traced("containment_edges", history)
    assert len(rows) == 26
    assert "BroadcastExchange" not in plans


def read_log_lines(log_dir):
    return sorted(
        b"".join(
            gzip.decompress(file.read_bytes()) for file in log_dir.rglob("part-*.gz")
        ).splitlines()
    )


def test_id_packing_round_trips(spark):
    ids = [
        "0a" * 20,
        "0A" * 20,
        "0a" * 20 + "\n",
        "0a" * 19,
        "#" + "\n" * 20,
        "\n" * 20,
        "é",
        "",
        None,
    ]
    packed_df = pack_ids(spark.createDataFrame(zip(ids), "edge_id string"))
    assert (
        len(set(collect_tuples(packed_df))) == len(ids)
        and len(packed_df.first().edge_id) == 21
    )
    assert collect_tuples(unpack_ids(packed_df)) == list(zip(ids))


def test_repo_event_log_is_written_without_shuffling_events(traced, history, tmp_path):
    rows, plans = traced("parse_repo_to_event_log", history, tmp_path)
    assert count_shuffles(plans, "value") == 0
    assert len(read_log_lines(tmp_path)) == sum(
        files + nodes + edges for _, _, files, *_, nodes, edges in rows
    )


def get_scanned_columns(plans):
    return set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plans))))


def parses(plans):
    return len(re.findall(r"^\(\d+\) MapInArrow", plans, re.MULTILINE))


def get_repartition_counts(plans, key):
    """Return the partition counts of the explicit repartitions by `key`."""
    return set(
        map(
            int, re.findall(rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION", plans)
        )
    )


def test_ids_are_materialized_only_in_event_log(traced, history, tmp_path):
    _, plans = traced("parse_repo_to_event_log", history, tmp_path)
    assert count_shuffles(plans, "element_id|edge_id") == 0
    assert not get_scanned_columns(plans) & {"element_id", "fingerprint", "line_text"}
    assert parses(plans) == 2


def test_edge_is_logged_after_its_node(traced, tmp_path):
    traced(
        "parse_repo_to_event_log",
        write_tables(tmp_path, source_files=make_source_rows({"m.py": OLD})),
        tmp_path / "log",
    )
    parts = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in (tmp_path / "log").rglob("part-*.gz")
    ]
    (events,) = (
        [json.loads(line)["value"] for line in part] for part in parts if len(part) > 1
    )
    assert [event.get("kind") or event["edge_type"] for event in events] == [
        *[
            "Module",
            "Assign",
            "AST_CHILD",
            "Constant",
            "AST_CHILD",
            "Name",
            "AST_CHILD",
            "DFG",
        ],
        *[
            "Assign",
            "AST_CHILD",
            "CFG_NEXT",
            "Name",
            "AST_CHILD",
            "DFG",
            "Name",
            "AST_CHILD",
            "DFG",
        ],
    ]


def test_partition_count_scales_with_syntax_rows(spark, traced, tmp_path, monkeypatch):
    num_statements = spark.sparkContext.defaultParallelism + 2
    data_dir = write_tables(
        tmp_path, source_files=make_source_rows({"m.py": "pass\n" * num_statements})
    )
    monkeypatch.setattr(relational, "TASK_ROWS", 1)
    assert num_statements + 1 in get_repartition_counts(
        traced("parse_repo_to_event_log", data_dir)[1], "text_id"
    )


def get_compression_codecs(output_dir):
    footers = map(pq.read_metadata, output_dir.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_graph_tables_count_duplicate_ids_without_further_shuffles(
    traced, history, tmp_path
):
    rows, plans = traced("corpus_graph_tables", history, tmp_path)
    assert count_shuffles(
        plans, "edge_id", "occurrences"
    ) == 0 and get_compression_codecs(tmp_path) == {"ZSTD"}
    duplicates = Counter((row[2], row[5], row[-1]) for row in rows if row[-1] > 1)
    assert duplicates == {
        ("kept.py", kind, 2): 2 for kind in ["Name", "AST_CHILD", "DFG"]
    }
    assert len({row[:5] for row in rows}) == len(rows)


def test_stores_are_loaded_with_one_shuffle_and_validated_without_reshuffling_edges(
    traced, history, tmp_path
):
    rows, plans = traced("sources_to_stores", history, tmp_path)
    assert [row[:9] for row in rows] == [("r", "c2", 2, 0, 0, 0, 0, 2, 0)]
    assert (
        count_shuffles(plans, "element_id", "properties", "offset_no")
        == count_shuffles(plans, "source_id", "target_id")
        == 1
    )
    assert (
        get_compression_codecs(tmp_path / "topics")
        == get_compression_codecs(tmp_path / "graph")
        == {"ZSTD"}
    )


def digest(name):
    return sha1(name.encode()).hexdigest()


@pytest.fixture
def logs(spark, tmp_path_factory):
    """Write event logs for `def f(): x = input(); return eval(x)` with one missing node.

    Automatic broadcast joins are disabled so that Spark plans the queries as if the logs were large.
    """
    kinds = {
        "m": "Module",
        "f": "FunctionDef",
        "=": "Assign",
        "input": "Call",
        "return": "Return",
        "eval": "Call",
    }
    children = {
        "m": ["f"],
        "f": ["=", "return", "lost"],
        "=": ["input"],
        "return": ["eval"],
        "eval": ["x"],
    }
    nodes = [
        node(digest(name), kind, label=name)
        for name, kind in (kinds | {"x": "Name"}).items()
    ]
    edges = [
        edge(digest(parent), digest(child))
        for parent, names in children.items()
        for child in names
    ]
    edges += [
        edge(digest(name), digest("m"), "CALLS", callee=name)
        for name in ["input", "eval"]
    ]
    edges.append(edge(digest("="), digest("x"), "DFG", name="x"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_tables(
            tmp_path_factory.mktemp("logs"),
            node_events=nodes,
            edge_events=edges,
            head_files=[],
        )


def test_replay_stages_are_selected_without_shuffling_logs(traced, logs):
    rows, plans = traced("graph_replay_idempotence", logs)
    assert sorted(rows) == [
        ("r", "m.py", stage, 7, 9) for stage in ["edited", "first", "repeat"]
    ]
    assert count_shuffles(plans, "seq", "_key") == 0


def test_incremental_stream_writes_edges_without_shuffling(traced, history, tmp_path):
    rows, plans = traced("stream_incremental_extract", history, tmp_path)
    assert sorted(row[1:4] for row in rows) == [
        ("edited.py", "c2", False),
        ("kept.py", "c2", False),
    ]
    assert not re.search(
        r"Exchange\nInput .*\bedge_id#", plans
    ) and get_compression_codecs(tmp_path / "events") == {"ZSTD"}


def test_current_graph_shuffles_full_events_once(traced, logs):
    rows, plans = traced("stream_current_graph", logs)
    assert Counter(row[0] for row in rows) == {"node": 7, "edge": 9}
    assert (
        count_shuffles(plans, "element_id", "properties")
        == count_shuffles(plans, "edge_id", "properties")
        == 1
    )


def test_taint_flows_do_not_shuffle_file_paths_with_ids(traced, logs, monkeypatch):
    rows, plans = traced("taint_flows", logs)
    assert rows == [("r", "m.py", digest("input"), digest("eval"), "m", 3)]
    assert count_shuffles(plans, "file_path", "element_id|source_id|src") == 0
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    assert traced("taint_flows", logs)[0] == rows


def test_function_embeddings_do_not_shuffle_file_paths_with_ids(traced, logs):
    rows, plans = traced("function_graph_embeddings", logs)
    assert [(*row[:3], len(row[3])) for row in rows] == [("r", "m.py", "m.f", 32)]
    assert count_shuffles(plans, "file_path", "element_id|source_id") == 0


def test_exported_edges_are_shuffled_only_for_merge(traced, logs, monkeypatch):
    rows, plans = traced("export_graph_records", logs)
    assert Counter(row[0] for row in rows) == {"node": 7, "edge": 9}
    assert count_shuffles(plans, "edge_id") == 1
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    assert Counter(traced("export_graph_records", logs)[0]) == Counter(rows)


def test_return_slices_do_not_shuffle_file_paths_with_ids(traced, logs):
    rows, plans = traced("return_value_slices", logs)
    assert rows == [("r", "m.py", digest("return"), digest("="), "Assign", "m", 3)]
    assert count_shuffles(plans, "file_path", "element_id|source_id|src") == 0


def test_return_slices_use_one_lookup_and_scale_partitions_with_log_size(
    spark, traced, logs, monkeypatch
):
    monkeypatch.setattr(relational, "TASK_ROWS", 1)
    rows, plans = traced("return_value_slices", logs)
    assert rows == [("r", "m.py", digest("return"), digest("="), "Assign", "m", 3)]
    assert count_shuffles(plans, "source_id|src", "_key") == 1
    assert get_repartition_counts(plans, "file_no") >= {10}
    assert set(re.findall(r"hashpartitioning\(.*\bdst#.*, (\d+)\), ENSURE", plans)) == {
        "10"
    }
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_dataflow_does_not_propagate_through_missing_nodes(traced, tmp_path):
    kinds = {
        "return": "Return",
        "eval": "Call",
        "=": "Assign",
        "input": "Call",
        "p": "arg",
        "read": "Name",
    }
    edges = [
        edge("return", "eval"),
        edge("eval", "lost"),
        edge("eval", "read"),
        edge("=", "input"),
    ]
    edges += [
        edge("=", "lost", "DFG"),
        edge("lost", "read", "DFG"),
        edge("p", "read", "DFG"),
    ]
    edges += [edge(name, "p", "CALLS", callee=name) for name in ["input", "eval"]]
    edges.append(edge("nothing", "read", "DFG") | {"source_id": None})
    data_dir = write_tables(
        tmp_path, node_events=[node(*item) for item in kinds.items()], edge_events=edges
    )
    assert traced("return_value_slices", data_dir)[0] == [
        ("r", "m.py", "return", "p", "arg", "m", 3)
    ]
    assert traced("taint_flows", data_dir)[0] == []


def test_pending_status_is_computed_without_shuffling_edges(traced, logs):
    rows, plans = traced("stream_pending_edges", logs)
    assert Counter(row[4] for row in rows) == {"immediate": 9, "pending": 1}
    # The two remaining joins look up the arrival times for the report.
    assert count_shuffles(plans, "edge_id", "_key") == 2


def test_merged_edges_are_shuffled_once(traced, logs):
    rows, plans = traced("merge_edge_properties", logs)
    assert len(rows) == 9 and digest("lost") not in {row[2] for row in rows}
    assert count_shuffles(plans, "edge_id") == 1


def test_syntax_depth_does_not_shuffle_file_paths_with_ids(spark, traced, logs):
    rows, plans = traced("syntax_depth", logs)
    depths = {"m": 0, "f": 1, "=": 2, "return": 2, "input": 3, "eval": 3, "x": 4}
    assert {row[2]: row[4] for row in rows} == {
        digest(name): depth for name, depth in depths.items()
    }
    assert count_shuffles(plans, "file_path", "element_id|source_id|src") == 0
    with settings(spark, {relational.MAX_GROUP_ROWS: "3"}):
        assert sorted(traced("syntax_depth", logs)[0]) == sorted(rows)
