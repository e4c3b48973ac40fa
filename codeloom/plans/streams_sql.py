"""DuckDB SQL queries that compute the final state of the streaming plans."""

from codeloom.plans.history_sql import ATTEMPTS
from codeloom.plans.stores_sql import IS_DELETED
from codeloom.plans.topics_sql import DOCUMENT_COLUMNS, JUDGED_RECORDS

_LAST_ARRIVAL_FIRST = "ORDER BY appended_at DESC, partition_no DESC, offset_no DESC"
_PROVENANCE = """
v ->> '$.repo' AS repo, v ->> '$.commit_sha' AS commit_sha, v ->> '$.file_path' AS file_path, appended_at AS updated_at
"""

_STREAMED_NODES = f"""
{JUDGED_RECORDS},
nodes AS (
    SELECT v ->> '$.element_id' AS id, v ->> '$.kind' AS kind, v ->> '$.label' AS label, {_PROVENANCE}
    FROM judged WHERE topic = 'cpg.nodes' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id {_LAST_ARRIVAL_FIRST}) = 1)
"""

METADATA_STREAM_UPSERT = f"""
WITH {JUDGED_RECORDS},
streamed AS (
    SELECT {DOCUMENT_COLUMNS}
    FROM judged LEFT JOIN (FROM consumer_offsets WHERE group_name = 'metadata_stream') USING (topic, partition_no)
    WHERE topic = 'source.metadata' AND reason IS NULL AND coalesce(offset_no >= next_offset, true)
    QUALIFY row_number() OVER (PARTITION BY repo, file_path {_LAST_ARRIVAL_FIRST}) = 1)
SELECT * FROM streamed
UNION ALL BY NAME
SELECT * EXCLUDE (doc_id) FROM metadata_documents ANTI JOIN streamed USING (repo, file_path)
WHERE repo IS NOT NULL AND file_path IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY repo, file_path)
"""

NODE_SINK_STREAM = f"WITH {_STREAMED_NODES} SELECT * FROM nodes"

EDGE_SINK_STREAM = f"""
WITH {_STREAMED_NODES},
edges AS (
    SELECT v ->> '$.edge_id' AS id, v ->> '$.source_id' AS src, v ->> '$.target_id' AS dst,
           v ->> '$.edge_type' AS kind, {_PROVENANCE}
    FROM judged WHERE topic = 'cpg.edges' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id {_LAST_ARRIVAL_FIRST}) = 1)
SELECT * FROM edges WHERE src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)
"""

STREAM_PENDING_EDGES = """
WITH nodes AS (SELECT element_id, min(arrived_at) AS since FROM node_events GROUP BY ALL),
edges AS (SELECT * FROM edge_events QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY arrived_at, seq) = 1)
SELECT edge_id, source_id, target_id, arrived_at,
       CASE WHEN s.since IS NULL OR t.since IS NULL THEN 'pending'
            WHEN greatest(s.since, t.since) <= arrived_at THEN 'immediate' ELSE 'delayed' END AS status,
       CASE WHEN status <> 'pending' THEN greatest(s.since, t.since, arrived_at) END AS stored_at
FROM edges LEFT JOIN nodes s ON s.element_id = source_id LEFT JOIN nodes t ON t.element_id = target_id
"""

STREAM_CURRENT_GRAPH = f"""
WITH newest AS (
    SELECT * FROM (SELECT repo, file_path, max(event_time) AS event_time FROM node_events GROUP BY ALL) f
    WHERE NOT {IS_DELETED}),
nodes AS (
    SELECT * FROM node_events SEMI JOIN newest USING (repo, file_path, event_time)
    QUALIFY seq = max(seq) OVER (PARTITION BY element_id)),
edges AS (
    SELECT * FROM edge_events SEMI JOIN newest USING (repo, file_path, event_time)
    QUALIFY seq = max(seq) OVER (PARTITION BY edge_id))
SELECT 'node' AS element, element_id AS id, kind, repo, commit_sha, file_path, event_time FROM nodes
UNION ALL
SELECT 'edge', edge_id, edge_type, repo, commit_sha, file_path, event_time FROM edges
WHERE source_id IN (SELECT element_id FROM nodes) AND target_id IN (SELECT element_id FROM nodes)
"""

STREAM_FILE_HEALTH = f"""
WITH {ATTEMPTS},
dated AS (
    SELECT *, max(event_time) FILTER (NOT failed) OVER (PARTITION BY repo, file_path) AS last_good_at FROM attempts)
SELECT repo, file_path,
       CASE WHEN NOT failed THEN 'healthy' WHEN last_good_at IS NULL THEN 'never_parsed' ELSE 'broken' END AS status,
       event_time AS last_attempt_at, last_good_at,
       count(*) FILTER (coalesce(event_time > last_good_at, true)) OVER file AS failures_since_good,
       error_type, message
FROM dated WINDOW file AS (PARTITION BY repo, file_path)
QUALIFY event_time = max(event_time) OVER file
"""

STREAM_PARSE_RUNS = f"""
WITH {ATTEMPTS},
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY repo ORDER BY event_time) + INTERVAL 10 MINUTE AS opens
    FROM attempts),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY repo ORDER BY event_time) AS run FROM gaps)
SELECT repo, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS attempts,
       count(DISTINCT file_path) AS files, count(*) FILTER (failed) AS failures, avg(failed::INT) AS error_rate
FROM numbered GROUP BY repo, run
"""

STREAM_TOPIC_THROUGHPUT = """
WITH partitions AS (
    SELECT topic, date_trunc('hour', appended_at) AS hour_start, partition_no, count(*) AS n,
           sum(octet_length(msg_value)) AS size
    FROM (SELECT DISTINCT * FROM broker_records) GROUP BY ALL)
SELECT topic, hour_start, sum(n)::BIGINT AS records, coalesce(sum(size), 0)::BIGINT AS value_bytes,
       count(*) AS active_partitions, max(n) AS busiest_partition_records
FROM partitions GROUP BY ALL
"""
