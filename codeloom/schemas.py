"""Explicit schemas for events and tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()

SCHEMA_VERSION = 1

FILE_KEY = ["repo", "file_path"]
PARSE_KEY = ["repo", "file_path", "event_time"]
SNAPSHOT_KEY = ["repo", "commit_sha"]
SNAPSHOT_FILE_KEY = ["repo", "commit_sha", "file_path"]
RECORD_KEY = ["topic", "partition_no", "offset_no"]

FUNCTION_KINDS = ["FunctionDef", "AsyncFunctionDef"]
DECLARATION_KINDS = ["ClassDef", *FUNCTION_KINDS]
ASSIGNMENT_KINDS = ["Assign", "AnnAssign", "AugAssign"]


def struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Merge `schemas`, then `fields`, into one schema. A duplicate field keeps its first position and last type."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def to_wire_schema(event_schema: StructType) -> StructType:
    """Return the schema of an event's JSON wire format, in which `event_time` is a string."""
    return struct(event_schema, event_time=STRING)


HEADER_SCHEMA = struct(
    schema_version=INT,
    event_time=TIMESTAMP_NTZ,
    repo=STRING,
    commit_sha=STRING,
    file_path=STRING,
)
SPAN_SCHEMA = struct(lineno=INT, col_offset=INT, end_lineno=INT, end_col_offset=INT)
NODE_PROPERTIES_SCHEMA = struct(
    node_type=STRING, line_text=STRING, fingerprint=STRING, arg=STRING, role=STRING
)
EDGE_PROPERTIES_SCHEMA = struct(callee=STRING, name=STRING, role=STRING)

NODE_EVENT_SCHEMA = struct(
    HEADER_SCHEMA,
    element_id=STRING,
    kind=STRING,
    qualname=STRING,
    label=STRING,
    span=SPAN_SCHEMA,
    properties=NODE_PROPERTIES_SCHEMA,
)
EDGE_EVENT_SCHEMA = struct(
    HEADER_SCHEMA,
    edge_id=STRING,
    source_id=STRING,
    target_id=STRING,
    edge_type=STRING,
    properties=EDGE_PROPERTIES_SCHEMA,
)
METADATA_EVENT_SCHEMA = struct(
    HEADER_SCHEMA,
    file_size_bytes=LONG,
    line_count=LONG,
    content_hash=STRING,
    ast_node_count=LONG,
    ast_edge_count=LONG,
    cfg_edge_count=LONG,
    dfg_edge_count=LONG,
    call_edge_count=LONG,
    class_count=LONG,
    function_count=LONG,
    import_count=LONG,
)
ERROR_EVENT_SCHEMA = struct(
    HEADER_SCHEMA,
    error_type=STRING,
    message=STRING,
    properties=struct(lineno=INT, offset=INT),
)

DOCUMENT_SCHEMA = to_wire_schema(METADATA_EVENT_SCHEMA)
DOCUMENT_FIELDS = [
    *FILE_KEY,
    *(name for name in DOCUMENT_SCHEMA.names if name not in FILE_KEY),
]
EDGE_COUNT_COLUMNS = [
    "ast_edge_count",
    "cfg_edge_count",
    "dfg_edge_count",
    "call_edge_count",
]

# Sort key that defines arrival order. `log_name` is set only for records read from a log file.
ARRIVAL_SCHEMA = struct(
    appended_at=TIMESTAMP_NTZ, log_name=STRING, partition_no=INT, offset_no=LONG
)
LOG_POSITION_SCHEMA = struct(seq=LONG, arrived_at=TIMESTAMP_NTZ)
SOURCE_FILE_SCHEMA = struct(
    repo=STRING,
    commit_sha=STRING,
    file_path=STRING,
    event_time=TIMESTAMP_NTZ,
    content=BINARY,
)
BROKER_RECORD_SCHEMA = struct(
    topic=STRING,
    partition_no=INT,
    offset_no=LONG,
    appended_at=TIMESTAMP_NTZ,
    msg_key=BINARY,
    msg_value=BINARY,
)

TABLE_SCHEMAS = {
    "source_files": SOURCE_FILE_SCHEMA,
    "repo_commits": struct(
        repo=STRING, commit_sha=STRING, parent_sha=STRING, committed_at=TIMESTAMP_NTZ
    ),
    "file_renames": struct(
        repo=STRING, commit_sha=STRING, new_path=STRING, old_path=STRING
    ),
    "node_events": struct(LOG_POSITION_SCHEMA, NODE_EVENT_SCHEMA),
    "edge_events": struct(LOG_POSITION_SCHEMA, EDGE_EVENT_SCHEMA),
    "metadata_events": struct(LOG_POSITION_SCHEMA, METADATA_EVENT_SCHEMA),
    "error_events": struct(LOG_POSITION_SCHEMA, ERROR_EVENT_SCHEMA),
    "head_files": struct(repo=STRING, commit_sha=STRING, file_path=STRING),
    "broker_records": BROKER_RECORD_SCHEMA,
    "consumer_offsets": struct(
        group_name=STRING, topic=STRING, partition_no=INT, next_offset=LONG
    ),
    "metadata_documents": struct(struct(doc_id=LONG), DOCUMENT_SCHEMA),
    "log_lines": struct(log_name=STRING, line_no=LONG, line=STRING),
}
