"""Small random tables with nulls, ties, duplicates, conflicts, cycles and corrupt records.

All data here, including the corrupt records, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from codeloom.operators.events import TOPICS
from codeloom.schemas import (
    HEADER_SCHEMA,
    METADATA_EVENT_SCHEMA,
    NODE_PROPERTIES_SCHEMA,
    SPAN_SCHEMA,
)
from tests.support import odd_sources

# The first few hours span the US daylight saving time gap.
_START = datetime(2025, 3, 9, 1, 50)
_REPOS = ["big", "big", "Big", "unlisted"]
_PATHS = ["a.py", "pkg/b.py", "pkg/sub/é.py"]
_SCOPES = ["m", "m", "m.f", "m.g", "m.h", "m.f.g"]
_LABELS = ["f", "g", "h", "__init__", "é"]
_KINDS = ["Module", "If", "Return", "Assign", "arg", "Call", "AsyncFunctionDef"]
_KINDS += ["FunctionDef", "ClassDef", "Name"] * 3
_METRIC_COLUMNS = [
    name for name in METADATA_EVENT_SCHEMA.names if name not in HEADER_SCHEMA.names
]
_EDGE_TYPES = ["CFG_NEXT", "CFG_LOOP", "OTHER", *["AST_CHILD", "DFG", "CALLS"] * 4]
_CONSUMERS = [
    ("metadata_stream", "source.metadata"),
    ("other", "source.metadata"),
    ("sink", "cpg.nodes"),
]
_CALLEES = [None, "input", "eval", "os.system", "", 'a"\\\n\x7fé𝄞']


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def time(self, steps):
        return _START + timedelta(
            minutes=5 * self.randrange(steps),
            days=self.choice([0, 0, 3, 45, 60]) * (steps > 5),
        )

    def header(self, time_steps):
        return {
            "schema_version": self.choice([1, 1, 2]),
            "event_time": self.time(time_steps),
            "repo": self.choice(_REPOS),
            "commit_sha": self.choice(["HEAD", "c1", "c2"]),
            "file_path": self.choice(_PATHS),
        }

    def node(self):
        properties = {
            name: self.maybe(self.choice(["", "x", "y"]), 0.4)
            for name in NODE_PROPERTIES_SCHEMA.names
        }
        properties["role"] = self.choice(
            [None, "assignment_target", "external_symbol", "external_symbol"]
        )
        return self.header(3) | {
            "element_id": f"n{self.randrange(30)}",
            "kind": self.choice(_KINDS),
            "qualname": self.choice(_SCOPES),
            "label": self.choice(_LABELS),
            "span": self.maybe(
                {name: self.maybe(self.randrange(9)) for name in SPAN_SCHEMA.names}
            ),
            "properties": self.maybe(properties),
        }

    def edge(self):
        properties = {
            "callee": self.choice(_CALLEES),
            "name": self.choice([None, "", "x", "y"]),
            "role": self.choice([None, None, None, "definition", "other"]),
        }
        return self.header(4) | {
            "edge_id": f"e{self.randrange(2000)}",
            "source_id": f"n{self.randrange(32)}",
            "target_id": f"n{self.randrange(32)}",
            "edge_type": self.choice(_EDGE_TYPES),
            "properties": self.maybe(properties),
        }

    def metadata(self):
        counts = {
            name: self.maybe(self.randrange(60), 0.08) for name in _METRIC_COLUMNS
        }
        path = self.choice([self.choice(_PATHS), f"more/{self.randrange(14)}.py"])
        content_hash = self.maybe(self.choice(["h1", "h2", "h3"]))
        return (
            self.header(self.choice([4, 30]))
            | counts
            | {"file_path": path, "content_hash": content_hash}
        )

    def error(self):
        return self.header(30) | {
            "error_type": self.choice(["SyntaxError", "TabError"]),
            "message": self.choice(["bad", "worse é"]),
            "properties": self.maybe(
                {"lineno": self.maybe(3), "offset": self.maybe(0)}
            ),
        }

    def log(self, make_event, size, **isolated_fields):
        """Generate events with shuffled sequence numbers, including duplicates and a few events in isolated files."""
        events = [make_event() for _ in range(size)]
        events += self.sample(events, size // 10)
        events += [
            make_event()
            | {"file_path": f"{make_event.__name__}_only/{n % 2}.py"}
            | isolated_fields
            for n in range(3)
        ]
        seq_numbers = self.sample(range(10 * len(events)), len(events))
        return [
            {"seq": seq, "arrived_at": self.time(400)} | event
            for seq, event in zip(seq_numbers, events)
        ]

    def wire(self, event):
        """Serialize an event to JSON, sometimes changing, adding or dropping a field."""
        fields = event | {"event_time": event["event_time"].isoformat() + "Z"}
        if self.random() < 0.3:
            target = (
                fields["properties"]
                if fields.get("properties") and self.random() < 0.3
                else fields
            )
            name = self.choice([*target, "unknown"])
            target[name] = self.choice(
                [None, "7", 7, 7.0, True, [], {}, 2**31, 2**63, -(2**31), ""]
            )
            if self.random() < 0.2:
                del target[name]
        return json.dumps(
            fields, ensure_ascii=self.random() < 0.5, sort_keys=self.random() < 0.5
        )

    def damaged(self, text):
        if self.random() < 0.8:
            return text
        suffixes = [text, "x", "]", "}", ",{}", "\0", " \t"]
        replacements = [
            "",
            " ",
            "null",
            "42",
            "[]",
            f"[{text}]",
            json.dumps(text),
            text[: len(text) // 2],
            f" {text}",
        ]
        return self.choice(
            [
                *(text + suffix for suffix in suffixes),
                *replacements,
                text.replace('"', "'"),
            ]
        )


def build(seed=1):
    """Generate all twelve tables as lists of dictionaries, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    event_factories = dict(
        zip(
            (topic.name for topic in TOPICS),
            [rng.node, rng.edge, rng.metadata, rng.error],
        )
    )
    event_factories["other.topic"] = rng.error

    records, lines = [], []
    for i in range(900):
        topic = rng.choice(list(event_factories))
        value = rng.damaged(rng.wire(event_factories[topic]())).encode()
        records.append(
            {
                "topic": topic,
                "partition_no": rng.randrange(3),
                "offset_no": 10**11 + 7 * i,
                "appended_at": rng.time(30),
                "msg_key": rng.maybe(rng.choice(_PATHS).encode()),
                "msg_value": rng.maybe(
                    value.replace(b"HEAD", b"\xff") if rng.random() < 0.05 else value,
                    0.05,
                ),
            }
        )
        event = rng.damaged(rng.wire(event_factories[topic]()))
        envelope = (
            f'{{"value": {event}, "topic": {json.dumps(rng.maybe(topic, 0.05))}}}'
        )
        lines.append(
            {
                "log_name": f"log{i % 2}",
                "line_no": i // 2,
                "line": rng.damaged(envelope),
            }
        )

    documents = []
    for i in range(60):
        key = {
            "repo": rng.maybe(rng.choice([*_REPOS, "quiet"])),
            "file_path": rng.maybe(rng.choice(_PATHS)),
        }
        documents.append(
            rng.metadata() | key | {"doc_id": i, "event_time": "2025-02-01T00:00:00Z"}
        )

    return odd_sources.build_tables(seed) | {
        "node_events": rng.log(rng.node, 1500, element_id=""),
        "edge_events": rng.log(rng.edge, 9000, edge_id="lone"),
        "metadata_events": rng.log(rng.metadata, 600),
        "error_events": rng.log(rng.error, 120),
        "head_files": [
            {"repo": repo, "commit_sha": "c2", "file_path": path}
            for repo in ["big", "Big"]
            for path in _PATHS[1:]
        ],
        "broker_records": records + rng.sample(records, 90),
        "consumer_offsets": [
            {
                "group_name": group,
                "topic": topic,
                "partition_no": partition,
                "next_offset": offset,
            }
            for group, topic in _CONSUMERS
            for partition, offset in zip(
                [0, 1, 7], [10**11 + rng.randrange(8000), None, 5]
            )
        ],
        "metadata_documents": [*documents, {"doc_id": 99}],
        "log_lines": lines,
    }
