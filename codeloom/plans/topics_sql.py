"""DuckDB SQL equivalents of the topic and log plans. In these queries, `v` is an event's JSON payload."""

from pyspark.sql.types import DataType, StructType

from codeloom.operators.events import TOPICS, Topic
from codeloom.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS, STRING, to_wire_schema


def _type_check_sql(data_type: DataType, path: str = "$") -> str:
    """Build a SQL predicate checking that the JSON value at `path` is missing, null or of the given type."""
    actual_type = f"json_type(v, '{path}')"
    if isinstance(data_type, StructType):
        field_checks = (
            _type_check_sql(field.dataType, f"{path}.{field.name}")
            for field in data_type
        )
        type_matches = " AND ".join([f"{actual_type} = 'OBJECT'", *field_checks])
    elif data_type == STRING:
        type_matches = f"{actual_type} = 'VARCHAR'"
    else:
        in_range = f"TRY_CAST(v ->> '{path}' AS {data_type.simpleString()}) IS NOT NULL"
        type_matches = f"{actual_type} IN ('BIGINT', 'UBIGINT') AND {in_range}"
    return f"(coalesce({actual_type}, 'NULL') = 'NULL' OR {type_matches})"


def _field_error_sql(topic: Topic) -> str:
    has_missing_field = " OR ".join(
        f"(v ->> '$.{name}') IS NULL" for name in topic.required
    )
    has_valid_types = _type_check_sql(to_wire_schema(topic.schema))
    return f"CASE WHEN NOT {has_valid_types} THEN 'wrong_type' WHEN {has_missing_field} THEN 'missing_key' END"


def _json_object_or_null_sql(column: str) -> str:
    """Build a SQL expression that returns `column` if it holds exactly one JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"


DOCUMENT_COLUMNS = ", ".join(
    f"TRY_CAST(v ->> '$.{name}' AS {DOCUMENT_SCHEMA[name].dataType.simpleString()}) AS {name}"
    for name in DOCUMENT_FIELDS
)

JUDGED_RECORDS = f"""
objects AS MATERIALIZED (
    SELECT *, {_json_object_or_null_sql("text")} AS v FROM (SELECT DISTINCT *, try(decode(msg_value)) AS text FROM broker_records)),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN topic NOT IN {tuple(topic.name for topic in TOPICS)} THEN 'unknown_topic'
                   WHEN msg_value IS NULL THEN 'no_value'
                   WHEN v IS NULL THEN 'not_json_object'
                   {" ".join(f"WHEN topic = '{topic.name}' THEN {_field_error_sql(topic)}" for topic in TOPICS)}
              END AS reason
    FROM objects)
"""

_LOGGED_EVENTS = f"""
objects AS MATERIALIZED (SELECT log_name, line_no, {_json_object_or_null_sql("line")} AS envelope FROM log_lines),
logged AS MATERIALIZED (
    SELECT log_name, line_no, envelope ->> '$.topic' AS topic, envelope -> '$.value' AS v FROM objects
    WHERE json_type(envelope, '$.topic') = 'VARCHAR' AND json_type(envelope, '$.value') = 'OBJECT')
"""

QUARANTINE_BAD_RECORDS = f"""
WITH {JUDGED_RECORDS}
SELECT topic, partition_no, offset_no, reason, octet_length(msg_value) AS value_bytes
FROM judged WHERE reason IS NOT NULL
"""

COMPACT_METADATA_TOPIC = """
SELECT partition_no, offset_no, appended_at, decode(msg_key, 'replace') AS key_text,
       octet_length(msg_value) AS value_bytes, count(*) OVER (PARTITION BY partition_no, msg_key) - 1 AS superseded
FROM (SELECT DISTINCT * FROM broker_records WHERE topic = 'source.metadata' AND msg_key IS NOT NULL)
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY partition_no, msg_key) AND msg_value IS NOT NULL
"""

CONSUMER_LAG = """
SELECT group_name, topic, partition_no, count(offset_no) AS records, max(offset_no) + 1 AS end_offset,
       count(offset_no) FILTER (pending) AS lag_records,
       coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS lag_bytes,
       min(appended_at) FILTER (pending) AS oldest_pending_at
FROM (
    SELECT *, next_offset IS NULL OR offset_no >= next_offset AS pending
    FROM consumer_offsets LEFT JOIN (SELECT DISTINCT * FROM broker_records) USING (topic, partition_no))
GROUP BY ALL
"""

REPUBLISH_METADATA_FROM_LOG = f"""
WITH {_LOGGED_EVENTS}
SELECT log_name, line_no, {DOCUMENT_COLUMNS}
FROM logged WHERE topic = 'source.metadata' AND ({_field_error_sql(TOPICS.metadata)}) IS NULL
"""

EVENT_LOG_PROFILE = f"""
WITH {_LOGGED_EVENTS}
SELECT 'total' AS section, 'event_lines' AS name, count(*) AS amount FROM logged
UNION ALL
SELECT 'total', 'other_lines', count(*) FROM log_lines ANTI JOIN logged USING (log_name, line_no)
UNION ALL
SELECT 'total', 'unique_files', count(DISTINCT (v ->> '$.repo', v ->> '$.file_path')) FROM logged
WHERE json_type(v, '$.repo') = 'VARCHAR' AND json_type(v, '$.file_path') = 'VARCHAR'
UNION ALL
SELECT 'topic', topic, count(*) FROM logged GROUP BY topic
UNION ALL
(SELECT 'node_kind', v ->> '$.kind', count(*) FROM logged
 WHERE topic = 'cpg.nodes' AND json_type(v, '$.kind') = 'VARCHAR' GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20)
UNION ALL
SELECT 'edge_type', v ->> '$.edge_type', count(*) FROM logged
WHERE topic = 'cpg.edges' AND json_type(v, '$.edge_type') = 'VARCHAR' GROUP BY 2
"""
