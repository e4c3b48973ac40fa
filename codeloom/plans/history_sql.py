"""DuckDB SQL equivalents of the history plans."""

from codeloom.plans.stores_sql import IS_DELETED

ATTEMPTS = """
attempts AS (
    SELECT repo, file_path, event_time, failed, error_type, message FROM (
        SELECT repo, file_path, event_time, seq, true AS failed, error_type, message FROM error_events
        UNION ALL
        SELECT repo, file_path, event_time, seq, false, NULL, NULL FROM metadata_events)
    QUALIFY row_number() OVER (PARTITION BY repo, file_path, event_time ORDER BY failed DESC, seq DESC) = 1)
"""

_BY_TIME = "WINDOW by_time AS (PARTITION BY repo, file_path ORDER BY event_time)"

_STEPS = f"""
parses AS (SELECT * FROM metadata_events QUALIFY seq = max(seq) OVER (PARTITION BY repo, file_path, event_time)),
steps AS (
    SELECT *, lag(content_hash) OVER by_time AS old_hash, lag(line_count) OVER by_time AS old_lines
    FROM parses WHERE content_hash IS NOT NULL {_BY_TIME})
"""

_ID_SETS = f"""
ids AS (
    SELECT repo, file_path, event_time, element_id AS id FROM node_events
    UNION SELECT repo, file_path, event_time, edge_id FROM edge_events
    UNION SELECT repo, file_path, event_time, 'metadata:' || file_path FROM metadata_events
    UNION SELECT repo, file_path, event_time, 'error:' || file_path FROM error_events),
errors AS (SELECT repo, file_path, event_time, arg_max(error_type, seq) AS error_type FROM error_events GROUP BY ALL),
id_sets AS (
    SELECT *, lag(new_ids) OVER by_time AS old_ids, lag(event_time) OVER by_time AS old_time,
           lag(error_type) OVER by_time AS old_error, lead(event_time) OVER by_time AS next_time
    FROM (SELECT repo, file_path, event_time, list(id) AS new_ids FROM ids GROUP BY ALL)
    LEFT JOIN errors USING (repo, file_path, event_time) {_BY_TIME})
"""

LATEST_METADATA = """
SELECT repo, file_path, seq, schema_version, event_time, commit_sha, file_size_bytes, line_count, content_hash,
       ast_node_count, ast_edge_count, cfg_edge_count, dfg_edge_count, call_edge_count,
       class_count, function_count, import_count,
       count(*) OVER (PARTITION BY repo, file_path) AS events,
       seq < max(seq) OVER (PARTITION BY repo, file_path) AS last_arrival_is_stale
FROM metadata_events
QUALIFY row_number() OVER (PARTITION BY repo, file_path ORDER BY event_time DESC, seq DESC) = 1
"""

DIRECTORY_ROLLUP = f"""
WITH newest AS (
    SELECT *, string_split(file_path, '/') AS parts FROM metadata_events
    QUALIFY row_number() OVER (PARTITION BY repo, file_path ORDER BY event_time DESC, seq DESC) = 1),
levels AS (SELECT *, unnest(range(len(parts))) AS depth FROM newest f WHERE NOT {IS_DELETED})
SELECT repo, IF(depth = 0, '', array_to_string(parts[1:depth], '/') || '/') AS folder, count(*) AS files,
       coalesce(sum(file_size_bytes), 0)::BIGINT AS bytes, coalesce(sum(line_count), 0)::BIGINT AS lines,
       coalesce(sum(ast_node_count), 0)::BIGINT AS nodes, coalesce(sum(class_count), 0)::BIGINT AS classes,
       coalesce(sum(function_count), 0)::BIGINT AS functions
FROM levels GROUP BY ALL
"""

METADATA_VERSION_HISTORY = f"""
WITH {_STEPS},
numbered AS (
    SELECT *, (count(*) FILTER (content_hash IS DISTINCT FROM old_hash) OVER by_time)::INT AS version_no
    FROM steps {_BY_TIME}),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY repo, file_path, version_no) AS run_length FROM numbered
    QUALIFY content_hash IS DISTINCT FROM old_hash)
SELECT repo, file_path, version_no, content_hash, commit_sha, event_time AS valid_from,
       lead(event_time) OVER by_time AS valid_to, run_length AS parses, line_count,
       line_count - lag(line_count) OVER by_time AS line_delta
FROM versions {_BY_TIME}
"""

CHURN_HOTSPOTS = f"""
WITH {_STEPS},
churn AS (
    SELECT repo, file_path, count(*) AS changes, coalesce(sum(abs(line_count - old_lines)), 0)::BIGINT AS line_churn,
           max(event_time) AS last_changed
    FROM steps WHERE content_hash <> old_hash GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY repo ORDER BY changes DESC, line_churn DESC, file_path))::INT AS place
FROM churn QUALIFY place <= 10
"""

BROKEN_FILE_EPISODES = f"""
WITH {ATTEMPTS},
framed AS (
    SELECT *, max(event_time) FILTER (NOT failed) OVER by_time AS last_good_at,
           min(event_time) FILTER (NOT failed) OVER (PARTITION BY repo, file_path ORDER BY event_time DESC) AS fixed_at
    FROM attempts {_BY_TIME})
SELECT repo, file_path, min(event_time) AS broken_at, count(*) AS failures,
       arg_min(error_type, event_time) AS error_type, fixed_at, last_good_at
FROM framed WHERE failed GROUP BY ALL
"""

LOGGED_ID_CHANGES = f"""
WITH {_ID_SETS},
last_parses AS (SELECT * FROM id_sets WHERE next_time IS NULL),
older AS (SELECT repo, file_path, unnest(coalesce(old_ids, new_ids)) AS id, true AS was FROM last_parses),
newer AS (SELECT repo, file_path, unnest(new_ids) AS id, true AS remains FROM last_parses)
SELECT repo, file_path, id, CASE WHEN was AND remains THEN 'stable' WHEN was THEN 'removed' ELSE 'added' END AS status
FROM older FULL JOIN newer USING (repo, file_path, id)
"""

LOGGED_REPLAY_SUMMARY = f"""
WITH {_ID_SETS},
compared AS (SELECT *, len(list_intersect(old_ids, new_ids)) AS shared FROM id_sets WHERE old_time IS NOT NULL)
SELECT repo, file_path, event_time AS after_time, old_time AS before_time,
       len(old_ids) AS before_events, len(new_ids) AS after_events,
       len(new_ids) - shared AS added_events, len(old_ids) - shared AS removed_events, shared AS stable_event_ids,
       [note FOR note IN ['baseline parse had error: ' || old_error, 'replay parse had error: ' || error_type]
             IF note IS NOT NULL] AS notes
FROM compared
"""

NODE_LIFETIMES = f"""
WITH parses AS (
    SELECT *, row_number() OVER by_time AS parse_no, lead(event_time) OVER by_time AS next_time
    FROM (SELECT DISTINCT repo, file_path, event_time FROM node_events) {_BY_TIME}),
present AS (
    SELECT *, parse_no - row_number() OVER (PARTITION BY repo, file_path, element_id ORDER BY event_time) AS missed
    FROM (SELECT DISTINCT repo, file_path, event_time, element_id FROM node_events)
    JOIN parses USING (repo, file_path, event_time))
SELECT repo, file_path, element_id, min(event_time) AS valid_from,
       last(next_time ORDER BY event_time) AS valid_to, count(*) AS parses
FROM present GROUP BY repo, file_path, element_id, missed
"""
