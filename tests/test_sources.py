"""Test checkouts, logs, versioned outputs, keyed tables, and connector rows and options."""

import os
from datetime import UTC, datetime
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, sha1, substring_index
from pyspark.sql.streaming import DataStreamReader

from codeloom.operators.corpus import FileSelection
from codeloom.operators.events import TOPICS
from codeloom.operators.relational import latest
from codeloom.schemas import DOCUMENT_FIELDS, LONG, STRING, struct
from codeloom.sources import checkouts, kafka
from codeloom.sources.databases import MongoMirror, Neo4jMirror
from codeloom.sources.folders import Folder, read_current, replace_table
from codeloom.sources.keyed_table import NUM_BUCKETS_CONF, KeyedTable
from codeloom.workspace import (
    run_concurrently,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.tables import make_df, settings, sources, collect_tuples

EDGE_CASE_PATHS = [
    "__init__.py",
    "_private/x.py",
    ".hidden/x.py",
    "a b/[c]#%20{d}.py",
    "ví_dụ/数据.py",
    "d.py/x.gz.py",
]


def scan_checkouts(checkouts_df, **options):
    files = checkouts.read_files(
        checkouts.list_files(checkouts_df, **options), lit(None)
    )
    return dict(collect_tuples(files, "file_path", "content"))


def test_checkout_round_trip_preserves_valid_files(spark, tmp_path):
    valid_files = {name: name.encode() for name in EDGE_CASE_PATHS} | {
        "empty.py": b"",
        "a/" * 12 + "deep.py": b"\xff",
    }
    invalid_paths = [
        "../escape.py",
        "/absolute.py",
        "a//b.py",
        "./dot.py",
        "nul\0.py",
        "é" * 127 + ".py",
        "d.py",
    ]
    files = (
        valid_files
        | dict.fromkeys([*invalid_paths, "upper.PY", "text.txt"], b"x")
        | {"missing.py": None}
    )
    checkouts_df = checkouts.write_checkouts(
        sources(spark, files, repo="../owner/name"), f"file:{tmp_path}/trees"
    )
    assert scan_checkouts(checkouts_df) == valid_files
    assert scan_checkouts(checkouts_df, folders_per_step=3) == valid_files
    assert [path.name for path in tmp_path.iterdir()] == ["trees"]


def test_scan_skips_excluded_and_symlinked_folders(spark, tmp_path):
    for name in ["keep.py", "build/x.py", "tests/x.py"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "circle").symlink_to(tmp_path)
    (tmp_path / "dead.py").symlink_to(tmp_path / "nowhere")
    checkouts_df = spark.createDataFrame(
        [("r", "c", str(tmp_path))], checkouts.CHECKOUT_SCHEMA
    )
    assert scan_checkouts(checkouts_df, selection=FileSelection()) == {"keep.py": b""}


def test_scan_reports_non_utf8_paths_as_unreadable_and_raises_on_missing_root(
    spark, tmp_path
):
    (tmp_path / os.fsdecode(b"folder\xff")).mkdir()
    (tmp_path / os.fsdecode(b"file\xff.py")).touch()
    checkouts_df = spark.createDataFrame(
        [("r", "c", str(tmp_path))], checkouts.CHECKOUT_SCHEMA
    )
    assert scan_checkouts(checkouts_df) == {
        "file\N{REPLACEMENT CHARACTER}.py": None,
        "folder\N{REPLACEMENT CHARACTER}/*.py": None,
    }
    with pytest.raises(PythonException, match="FileNotFoundError"):
        scan_checkouts(checkouts_df.withColumn("root", lit(f"{tmp_path}/absent")))


def test_root_without_uri_scheme_uses_default_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "uri", f"file:{tmp_path}/shared/")
    checkouts_df = checkouts.write_checkouts(
        sources(spark, {"m.py": "x"}), f"{tmp_path}/trees"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["shared"]
    assert scan_checkouts(
        checkouts_df.withColumn("root", substring_index("root", "/shared", -1))
    ) == {"m.py": b"x"}


def test_uncommitted_version_does_not_replace_committed_version(spark, tmp_path):
    path, schema = str(tmp_path), struct(id=LONG)
    assert read_current(spark, path, schema).isEmpty()
    replace_table(spark.range(1), path)
    (tmp_path / "v000002").mkdir()
    assert read_current(spark, path, schema).count() == 1
    replace_table(spark.range(3), path)
    assert read_current(spark, path, schema).count() == 3
    assert Folder(spark, path).superseded_versions() == [
        f"{path}/v000001",
        f"{path}/v000002",
    ]


def make_versioned_df(spark, num_rows, version):
    return (
        spark.range(num_rows)
        .select(sha1(col("id").cast("string")), lit(version))
        .toDF("key", "version")
    )


@pytest.fixture
def table(spark, tmp_path):
    merge = partial(latest, keys=["key"], order=["version"])
    keyed_table = KeyedTable(
        spark, str(tmp_path), struct(key=STRING, version=LONG), merge, ["key"]
    )
    with settings(spark, {NUM_BUCKETS_CONF: "4"}):
        keyed_table.upsert(make_versioned_df(spark, 2000, 1))
    return keyed_table


def test_keyed_table_appends_small_upserts_and_compacts_on_large_upserts(spark, table):
    table.upsert(make_versioned_df(spark, 5, 3))
    assert table.physical_rows().count() == 2005
    table.upsert(make_versioned_df(spark, 5, 3))
    assert dict(collect_tuples(table.read().groupBy("version").count())) == {
        1: 1995,
        3: 5,
    }
    assert (
        sorted(
            collect_tuples(
                table.lookup(make_versioned_df(spark, 6, 0).select("key")), "version"
            )
        )
        == [(1,)] + [(3,)] * 5
    )
    table.upsert(make_versioned_df(spark, 4000, 2))
    assert dict(collect_tuples(table.physical_rows().groupBy("version").count())) == {
        2: 3995,
        3: 5,
    }
    assert len(table.current_parts()) == 4


def test_single_key_operations_access_one_bucket(spark, table):
    single_row_df = make_versioned_df(spark, 1, 2)
    initial_parts = set(table.current_parts())
    assert len(table.lookup(single_row_df.select("key")).inputFiles()) == 1
    table.upsert(single_row_df)
    assert (
        initial_parts < set(table.current_parts()) and len(table.current_parts()) == 5
    )
    table.remove(single_row_df.select("key"))
    assert len(initial_parts & set(table.current_parts())) == 3
    assert collect_tuples(table.physical_rows().groupBy("version").count()) == [
        (1, 1999)
    ]


def test_keyed_table_ignores_partial_write_and_detects_duplicate_keys(
    spark, table, tmp_path
):
    table.upsert(make_versioned_df(spark, 1, 2))
    (tmp_path / "v000003").mkdir()
    (tmp_path / "v000003/_parts.json").write_text('[{"v000003/bucket=0": 1}')
    assert table.read().count() == 2000
    table.verify_unique("key")
    for file in list(tmp_path.glob("v000001/*/*.parquet")):
        file.with_name("copy.parquet").write_bytes(file.read_bytes())
    with pytest.raises(RuntimeError, match="stored more than once"):
        table.verify_unique("key")


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    create_folder = partial(scratch_folder, spark, "test")
    existing_path = create_folder()
    with scratch_scope():
        scoped_paths = run_concurrently(spark, create_folder, create_folder)
    assert [
        Folder(spark, path).exists()
        for path in [existing_path, *scoped_paths, create_folder()]
    ] == [True, False, False, True]
    assert existing_path.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def writes(monkeypatch):
    """Capture the options and DataFrame of each connector write without executing it."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: calls.append([options]) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: calls[-1].append(writer._df)
    )
    return calls


def test_kafka_publish_uses_utf8_and_reliable_producer_settings(spark, writes):
    kafka.publish(
        spark.createDataFrame(
            [("t", "é", "{}", 5)], ["topic", "key", "value", "extra"]
        ),
        "b:1",
    )
    ((options, written_df),) = writes
    assert options == {
        "kafka.bootstrap.servers": "b:1",
        "kafka.acks": "all",
        "kafka.linger.ms": "10",
        "kafka.retries": "5",
    }
    assert collect_tuples(written_df) == [("t", "é".encode(), b"{}")]


def test_partitions_without_saved_offset_start_at_earliest():
    assert (
        kafka.format_starting_offsets(TOPICS.metadata, {1: 70})
        == '{"source.metadata": {"0": -2, "1": 70, "2": -2}}'
    )


def test_kafka_subscribe_returns_utc_timestamps_regardless_of_session_time_zone(
    spark, monkeypatch
):
    timestamp = datetime(2025, 11, 2, 6, 30, 0, 123456, UTC)
    options = {}
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = spark.createDataFrame([(b"k", b"v", "t", 1, 2, timestamp)], schema)
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: messages)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        records = kafka.subscribe(spark, "b:1", TOPICS[:2], "latest")
        assert collect_tuples(records) == [
            ("t", 1, 2, timestamp.replace(tzinfo=None), b"k", b"v")
        ]
    assert (options["subscribe"], options["startingOffsets"]) == (
        "cpg.nodes,cpg.edges",
        "latest",
    )


def test_database_mirrors_upsert_by_key(spark, writes):
    MongoMirror("code", "files")(make_df(spark, "metadata_documents", []))
    Neo4jMirror().write_nodes(spark.range(0))
    Neo4jMirror().write_edges(make_df(spark, "head_files", []))
    (mongo_options, documents_df), (node_options, _), (edge_options, _) = writes
    assert (mongo_options["idFieldList"], mongo_options["operationType"]) == (
        "repo,file_path",
        "replace",
    )
    assert documents_df.columns == DOCUMENT_FIELDS
    assert node_options["node.keys"] == edge_options["relationship.keys"] == "id"
    assert (
        node_options["schema.optimization.node.keys"]
        == edge_options["schema.optimization.relationship.keys"]
        == "UNIQUE"
    )
    assert (
        edge_options["relationship.source.save.mode"]
        == edge_options["relationship.target.save.mode"]
        == "Match"
    )
