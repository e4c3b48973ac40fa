"""Tests for event encoding, publishing and export, and for maintenance job outputs."""

import json

from pyspark.sql.functions import col, length

from codeloom.jobs import graph_loads
from codeloom.operators import broker, events
from codeloom.operators.events import TOPICS
from codeloom.plans import stores, stores_sql, topics
from codeloom.sources.folders import resolve_current_path
from codeloom.sources.tables import read_table
from tests.support.brute_force import digest
from tests.support.events import record
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    run_sql,
    collect_tuples,
    write_tables,
)

TOPIC_BY_EVENT_TABLE = dict(
    zip(["node_events", "edge_events", "metadata_events", "error_events"], TOPICS)
)


def drop_null_properties(properties):
    return {
        name: value for name, value in (properties or {}).items() if value is not None
    }


def read_current_table(spark, path):
    return spark.read.parquet(resolve_current_path(spark, str(path)))


def test_topics_can_be_renamed(spark, odd_dir):
    records_df = topics.publish_topic_records(
        spark, odd_dir, topics=TOPICS.renamed(nodes="n", errors="e")
    )
    assert set(collect_tuples(records_df, "topic")) == {
        ("n",),
        ("cpg.edges",),
        ("source.metadata",),
        ("e",),
    }


def test_edge_id_audit(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "edge_events"):
        fields = [
            row[name]
            for name in ["repo", "file_path", "edge_type", "source_id", "target_id"]
        ]
        if (
            expected_id := digest(
                *fields, json.dumps(drop_null_properties(row["properties"]))
            )
        ) != row["edge_id"]:
            expected.append(
                (row["seq"], row["repo"], row["file_path"], row["edge_id"], expected_id)
            )
    assert_same_rows(collect_tuples(stores.edge_id_audit(spark, data_dir)), expected)


def test_exported_records(spark, odd_dir, tmp_path):
    expected = []
    fields_by_element_type = {
        "node": ["element_id", "kind"],
        "edge": ["edge_id", "edge_type", "source_id", "target_id"],
    }
    for element_type, fields in fields_by_element_type.items():
        columns, rows = run_sql(
            odd_dir, f"WITH {stores_sql.STORED_GRAPH} FROM {element_type}s"
        )
        for row in (dict(zip(columns, values)) for values in rows):
            file_key = {name: row[name] for name in ["repo", "commit_sha", "file_path"]}
            event = (
                {name: row[name] for name in fields}
                | file_key
                | {"properties": drop_null_properties(row["properties"])}
            )
            element_values = (
                row[fields[0]],
                row[fields[1]],
                row.get("source_id"),
                row.get("target_id"),
            )
            expected.append(
                (
                    element_type,
                    *element_values,
                    *file_key.values(),
                    json.dumps({"event": event}, sort_keys=True),
                )
            )
    actual = collect_tuples(stores.export_graph_records(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True))
            for row in actual
        ],
        expected,
    )
    for element_type in fields_by_element_type:
        assert set(
            collect_tuples(
                read_current_table(spark, tmp_path / f"{element_type}s"), "element"
            )
        ) == {(element_type,)}


def test_every_distinct_record_is_either_accepted_or_rejected(spark, odd_dir, tmp_path):
    topics.quarantine_bad_records(spark, odd_dir, str(tmp_path))
    payload_by_offset = {
        row["offset_no"]: row["msg_value"]
        for row in read_rows(odd_dir, "broker_records")
    }
    rejected = collect_tuples(
        read_current_table(spark, tmp_path / "rejected"), "offset_no", "msg_value"
    )
    accepted = [
        row
        for topic in TOPICS
        for row in collect_dicts(read_current_table(spark, tmp_path / topic.name))
    ]
    assert sorted(
        [offset for offset, _ in rejected] + [row["offset_no"] for row in accepted]
    ) == sorted(payload_by_offset)
    assert all(payload == payload_by_offset[offset] for offset, payload in rejected)
    assert all(
        row["commit_sha"]
        == json.loads(payload_by_offset[row["offset_no"]]).get("commit_sha")
        for row in accepted
    )


def test_oversized_json_follows_standard_validation_rules(spark, tmp_path):
    cases = [
        (f'"properties": {{"line_text": "{"x" * 21_000_000}"}}', None, 21_000_000),
        (f'"unknown": {"7" * 5000}', None, None),
        (f'"unknown": {"[" * 1200}{"]" * 1200}', None, None),
        (f'"schema_version": {"7" * 1500}', "wrong_type", None),
        (f'"unknown": {"7" * 1500}, "span": {{"lineno": true}}', "wrong_type", None),
        (f'"unknown": [{"7" * 1500}, NaN]', "not_json_object", None),
    ]
    payloads = [f'{{"element_id": "a", {field}}}'.encode() for field, _, _ in cases]
    rows = [
        record("cpg.nodes", offset) | {"msg_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    input_dir = write_tables(tmp_path, broker_records=rows)
    decoded_df = events.decode(
        read_table(spark, input_dir, "broker_records"), TOPICS.nodes
    )
    actual = collect_tuples(
        decoded_df, "offset_no", "reason", length("properties.line_text")
    )
    assert_same_rows(actual, [(offset, *case[1:]) for offset, case in enumerate(cases)])


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    topics.compact_metadata_topic(spark, odd_dir, str(tmp_path))
    compacted_df = read_current_table(spark, tmp_path).drop("superseded")
    assert compacted_df.exceptAll(
        read_table(spark, odd_dir, "broker_records")
    ).isEmpty()
    assert_same_rows(
        collect_tuples(broker.compact(compacted_df, "source.metadata")),
        [(*row, 0) for row in collect_tuples(compacted_df)],
    )


def test_tombstones_are_keyed_by_id_with_null_value(spark, odd_dir, tmp_path):
    stale_elements = collect_tuples(
        stores.stale_element_tombstones(spark, odd_dir, str(tmp_path)), "element", "id"
    )
    expected = [
        (f"cpg.{element_type}s", element_id, None)
        for element_type, element_id in stale_elements
    ]
    assert_same_rows(
        collect_tuples(read_current_table(spark, tmp_path), "topic", "key", "value"),
        expected,
    )


def test_batched_node_upserts_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    events_df = read_table(spark, odd_dir, "node_events")
    full_table, batched_table = (
        graph_loads.node_table(spark, str(tmp_path / name))
        for name in ["once", "parts"]
    )
    full_table.upsert(full_table.stamped(events_df))
    for batch_id in [2, 0, 2, 1]:
        batched_table.upsert(
            batched_table.stamped(events_df.filter(col("seq") % 3 == batch_id))
        )
    assert_same_rows(
        collect_tuples(batched_table.read()), collect_tuples(full_table.read())
    )
