"""Event serialization: topic routing, JSON encoding and strict decoding."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    ltrim,
    map_concat,
    pmod,
    rtrim,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from codeloom.operators import strict_json
from codeloom.operators.extraction import (
    Events,
    Extraction,
    error_events,
    metadata_events,
)
from codeloom.operators.relational import union_all
from codeloom.schemas import (
    BROKER_RECORD_SCHEMA,
    EDGE_EVENT_SCHEMA,
    ERROR_EVENT_SCHEMA,
    FILE_KEY,
    HEADER_SCHEMA,
    METADATA_EVENT_SCHEMA,
    NODE_EVENT_SCHEMA,
    RECORD_KEY,
    SPAN_SCHEMA,
    STRING,
    to_wire_schema,
    struct,
)

REJECTED_RECORD_SCHEMA = struct(BROKER_RECORD_SCHEMA, reason=STRING, log_name=STRING)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


@dataclass(frozen=True)
class Topic:
    """Topic configuration, including the event schema, message key field and fields required by consumers."""

    name: str
    partitions: int
    schema: StructType
    key: str
    required: Sequence[str]

    @property
    def identity(self) -> Sequence[str]:
        """The upsert key: a later event replaces an earlier one with the same values in these fields."""
        return FILE_KEY if self.key in FILE_KEY else [self.key]

    def lacks_key(self, event: Column) -> Column:
        return reduce(or_, (event[name].isNull() for name in self.required))


class Topics(NamedTuple):
    """The four topics, in the same order as the fields of `Events`."""

    nodes: Topic = Topic(
        "cpg.nodes", 6, NODE_EVENT_SCHEMA, "element_id", ["element_id"]
    )
    edges: Topic = Topic(
        "cpg.edges",
        6,
        EDGE_EVENT_SCHEMA,
        "edge_id",
        ["edge_id", "source_id", "target_id"],
    )
    metadata: Topic = Topic(
        "source.metadata", 3, METADATA_EVENT_SCHEMA, "file_path", FILE_KEY
    )
    errors: Topic = Topic("parser.errors", 3, ERROR_EVENT_SCHEMA, "file_path", FILE_KEY)

    def renamed(self, **names: str) -> "Topics":
        """Return a copy with the given topics renamed, e.g. `renamed(nodes="staging.nodes")`."""
        return self._replace(
            **{
                field: replace(getattr(self, field), name=name)
                for field, name in names.items()
            }
        )


TOPICS = Topics()


def build_properties_object(entries: Mapping[str, Column]) -> Column:
    """Build a column that serializes to a JSON object of the non-null entries, which must share one type."""
    if not entries:
        return F.struct()
    entry_maps = [
        when(value.isNull(), create_map()).otherwise(create_map(lit(name), value))
        for name, value in entries.items()
    ]
    return map_concat(*entry_maps)


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as it appears in an encoded event."""
    return btrim(to_json(array(timestamp), _JSON_OPTIONS), lit('["]'))


def _build_record_columns(
    topic: Topic,
    excluded_fields: Collection[str] = (),
    get_field: Callable[[str], Column] = col,
) -> dict[str, Column]:
    """Build the `topic`, `key`, JSON-encoded `value` and `partition_no` columns for an event."""
    fields = {
        name: get_field(name)
        for name in topic.schema.names
        if name not in excluded_fields
    }
    property_keys = (
        topic.schema["properties"].dataType.names if "properties" in fields else []
    )
    fields["properties"] = build_properties_object(
        {key: get_field("properties")[key] for key in property_keys}
    )
    if "span" in fields:
        fields["span"] = F.struct(
            *(get_field("span")[name].alias(name) for name in SPAN_SCHEMA.names)
        )
    return {
        "topic": lit(topic.name),
        "key": get_field(topic.key),
        "value": to_json(F.struct(*_alias_columns(fields)), _JSON_OPTIONS),
        "partition_no": pmod(F.hash(get_field(topic.key)), lit(topic.partitions)),
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def encode(events: DataFrame, topic: Topic) -> DataFrame:
    """Replace the event columns with `topic`, `key`, JSON `value` and `partition_no`, preserving other columns."""
    return events.select(
        *_alias_columns(_build_record_columns(topic)),
        *events.drop(*topic.schema.names, "properties").columns,
    )


def encode_events(events: Events, topics: Topics = TOPICS) -> DataFrame:
    """Encode all four event tables as keyed JSON records, assigning `partition_no` by key hash within each topic."""
    return union_all(map(encode, events, topics))


def encode_extraction(extraction: Extraction, topics: Topics = TOPICS) -> DataFrame:
    """Return the same records as `encode_events(extraction.events)`, with less serialization work.

    A source text has the same nodes and edges in every snapshot that contains it, so these are encoded once
    and concatenated with each file's header. Each node is followed by its edges, which keeps repeated
    endpoint IDs close together for better compression.
    """
    node_columns = _build_record_columns(
        topics.nodes, HEADER_SCHEMA.names, col("node").getField
    )
    edge_columns = _build_record_columns(topics.edges, HEADER_SCHEMA.names)
    record_columns = {
        name: when(col("node").isNull(), edge_columns[name]).otherwise(
            node_columns[name]
        )
        for name in node_columns
    }
    payloads = extraction.complete_elements.select(
        "text_id", *FILE_KEY, "receivers", *_alias_columns(record_columns)
    )
    payloads = extraction.with_headers(
        payloads.withColumn("value", ltrim("value", lit("{")))
    )
    header = rtrim(to_json(F.struct(*HEADER_SCHEMA.names), _JSON_OPTIONS), lit("}"))
    return union_all(
        [
            payloads.select(
                "topic",
                "key",
                concat(header, lit(","), "value").alias("value"),
                "partition_no",
            ),
            encode(extraction.long_line_events, topics.nodes),
            encode(metadata_events(extraction.outcomes), topics.metadata),
            encode(error_events(extraction.outcomes), topics.errors),
        ]
    )


def decode(records: DataFrame, topic: Topic) -> DataFrame:
    """Decode a topic's records into typed event fields. Invalid records get a `reason` and keep their raw bytes.

    Broker records store the event directly in `msg_value`. Event log records wrap it in a JSON envelope in `line`.
    """
    topic_records = records.filter(col("topic") == topic.name)
    schema = to_wire_schema(topic.schema)
    if "line" in records.columns:
        json_text = col("line")
        schema = struct(topic=STRING, value=schema)
        event = when(col("value.topic") == topic.name, col("value.value"))
    else:
        json_text, event = col("msg_value").cast("string"), col("value")
    rejection_reason = coalesce(
        when(json_text.isNull(), "no_value"),
        "fault",
        when(topic.lacks_key(event), "missing_key"),
    )
    raw_columns = {"msg_key": col("msg_key"), "msg_value": json_text.cast("binary")}
    return strict_json.decode(topic_records, json_text, schema).select(
        *RECORD_KEY,
        "appended_at",
        (
            "log_name"
            if "log_name" in records.columns
            else lit(None).cast(STRING).alias("log_name")
        ),
        *(event[name].alias(name) for name in topic.schema.names),
        rejection_reason.alias("reason"),
        *(
            when(rejection_reason.isNotNull(), value).alias(name)
            for name, value in raw_columns.items()
        ),
    )


def get_valid_records(decoded_records: DataFrame) -> DataFrame:
    """Return the valid records with their partition, offset and event fields."""
    return decoded_records.filter(col("reason").isNull()).drop(
        "topic", "reason", "msg_key", "msg_value"
    )


def get_rejected_records(decoded_records: DataFrame) -> DataFrame:
    """Return the invalid records with their raw bytes and rejection reason."""
    return decoded_records.filter(col("reason").isNotNull()).select(
        *REJECTED_RECORD_SCHEMA.names
    )
