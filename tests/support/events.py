"""Factories for events and broker records, with defaults for the fields a test doesn't set."""

import json
from itertools import count

from tests.support.tables import NOON

_seq_counter = count()


def make_logged_event(**fields):
    header = {
        "schema_version": 1,
        "event_time": NOON,
        "repo": "r",
        "commit_sha": "c",
        "file_path": "m.py",
    }
    return {"seq": next(_seq_counter), "arrived_at": NOON} | header | fields


def node(element_id, kind="Name", **fields):
    return (
        make_logged_event(
            element_id=element_id, kind=kind, qualname="m", label=element_id
        )
        | fields
    )


def edge(source, target, edge_type="AST_CHILD", **properties):
    endpoints = {"source_id": source, "target_id": target}
    return make_logged_event(
        edge_id=f"{source}>{target}",
        edge_type=edge_type,
        properties=properties,
        **endpoints,
    )


def record(topic, offset_no, **event):
    metadata = {
        "topic": topic,
        "partition_no": 0,
        "offset_no": offset_no,
        "appended_at": NOON,
    }
    return metadata | {"msg_value": json.dumps(event).encode()}
