"""DuckDB SQL equivalents of the store plans."""

STORED_GRAPH = """
nodes AS (SELECT * FROM node_events QUALIFY seq = max(seq) OVER (PARTITION BY element_id)),
last_edges AS (SELECT * FROM edge_events QUALIFY seq = max(seq) OVER (PARTITION BY edge_id)),
edges AS (
    SELECT * FROM last_edges
    WHERE source_id IN (SELECT element_id FROM nodes) AND target_id IN (SELECT element_id FROM nodes))
"""

ELEMENTS = """
elements AS (
    SELECT 'node' AS element, element_id AS id, kind, seq, arrived_at, event_time, repo, file_path,
           [file_path, kind, qualname, label] AS meaning
    FROM node_events
    UNION ALL
    SELECT 'edge', edge_id, edge_type, seq, arrived_at, event_time, repo, file_path,
           [file_path, source_id, target_id, edge_type]
    FROM edge_events)
"""

# SQL predicate that is true if the file has been deleted. Expects the outer table to be aliased as `f`.
IS_DELETED = """
(f.repo IN (SELECT repo FROM head_files)
 AND NOT EXISTS (SELECT 1 FROM head_files h WHERE h.repo = f.repo AND h.file_path = f.file_path))
"""


def _last_non_null_values_sql(*properties: str) -> str:
    return ", ".join(
        f"arg_max(properties.{name}, seq) FILTER (properties.{name} IS NOT NULL) AS {name}"
        for name in properties
    )


MERGE_NODE_PROPERTIES = f"""
WITH {STORED_GRAPH},
merged AS (
    SELECT element_id, {_last_non_null_values_sql("node_type", "line_text", "fingerprint", "arg", "role")}
    FROM node_events GROUP BY element_id)
SELECT element_id, kind, qualname, label, repo, commit_sha, file_path,
       span.lineno, span.col_offset, span.end_lineno, span.end_col_offset,
       node_type, line_text, fingerprint, arg, role, arrived_at AS updated_at
FROM nodes JOIN merged USING (element_id)
"""

MERGE_EDGE_PROPERTIES = f"""
WITH {STORED_GRAPH},
merged AS (SELECT edge_id, {_last_non_null_values_sql("callee", "name", "role")} FROM edge_events GROUP BY edge_id)
SELECT edge_id, source_id, target_id, edge_type, repo, commit_sha, file_path, callee, name, role,
       arrived_at AS updated_at
FROM edges JOIN merged USING (edge_id)
"""

GRAPH_REPLAY_IDEMPOTENCE = """
WITH first_parses AS (
    SELECT repo, file_path, min(event_time) AS event_time, true AS is_first FROM node_events GROUP BY ALL),
nodes AS (
    SELECT * FROM (
        SELECT *, unnest(IF(is_first, ['first', 'repeat', 'edited'], ['edited'])) AS stage
        FROM node_events LEFT JOIN first_parses USING (repo, file_path, event_time))
    QUALIFY seq = max(seq) OVER (PARTITION BY stage, element_id)),
last_edges AS (
    SELECT * FROM (
        SELECT *, unnest(IF(is_first, ['first', 'repeat', 'edited'], ['edited'])) AS stage
        FROM edge_events LEFT JOIN first_parses USING (repo, file_path, event_time))
    QUALIFY seq = max(seq) OVER (PARTITION BY stage, edge_id)),
node_counts AS (SELECT repo, file_path, stage, count(*) AS n FROM nodes GROUP BY ALL),
edge_counts AS (
    SELECT e.repo, e.file_path, e.stage, count(*) AS n FROM last_edges e
    SEMI JOIN nodes s ON s.stage = e.stage AND s.element_id = e.source_id
    SEMI JOIN nodes t ON t.stage = e.stage AND t.element_id = e.target_id
    GROUP BY ALL)
SELECT repo, file_path, stage, coalesce(node_counts.n, 0) AS nodes, coalesce(edge_counts.n, 0) AS edges
FROM (SELECT repo, file_path, unnest(['first', 'repeat', 'edited']) AS stage FROM first_parses)
LEFT JOIN node_counts USING (repo, file_path, stage)
LEFT JOIN edge_counts USING (repo, file_path, stage)
"""

STALE_ELEMENT_TOMBSTONES = f"""
WITH {ELEMENTS},
newest AS (SELECT repo, file_path, max(event_time) AS newest_time FROM node_events GROUP BY ALL),
judged AS (
    SELECT f.*, {IS_DELETED} AS deleted, coalesce(event_time < newest_time, false) AS superseded
    FROM elements f LEFT JOIN newest USING (repo, file_path))
SELECT element, id, arg_max(repo, seq) AS repo, arg_max(file_path, seq) AS file_path,
       IF(arg_max(deleted, seq), 'file_deleted', 'superseded') AS reason, max(event_time) AS last_seen
FROM judged GROUP BY element, id HAVING bool_and(deleted OR superseded)
"""

DOCUMENT_STORE_REPAIR = """
WITH kept AS (
    SELECT * FROM metadata_documents WHERE repo IS NOT NULL AND file_path IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY repo, file_path))
SELECT d.doc_id, d.repo, d.file_path,
       CASE WHEN k.doc_id IS NULL THEN 'no_key' WHEN d.content_hash = k.content_hash THEN 'copy'
            ELSE 'outdated' END AS problem,
       k.doc_id AS kept_doc_id
FROM metadata_documents d LEFT JOIN kept k USING (repo, file_path)
WHERE d.doc_id IS DISTINCT FROM k.doc_id
"""

DANGLING_EDGES = f"""
WITH {STORED_GRAPH}
SELECT edge_id, repo, file_path, edge_type, source_id, target_id,
       CASE WHEN source_id IN (SELECT element_id FROM nodes) THEN 'target'
            WHEN target_id IN (SELECT element_id FROM nodes) THEN 'source' ELSE 'both' END AS missing
FROM last_edges ANTI JOIN edges USING (edge_id)
"""

PARSE_DELIVERY_AUDIT = f"""
WITH {ELEMENTS},
received AS (
    SELECT repo, file_path, event_time,
           count(*) FILTER (element = 'node') AS received_nodes, count(*) FILTER (element = 'edge') AS received_edges
    FROM elements GROUP BY ALL),
claims AS (
    SELECT repo, file_path, event_time, seq, ast_node_count AS claimed_nodes,
           ast_edge_count + cfg_edge_count + dfg_edge_count + call_edge_count AS claimed_edges
    FROM metadata_events QUALIFY seq = max(seq) OVER (PARTITION BY repo, file_path, event_time))
SELECT * EXCLUDE (seq),
       CASE WHEN seq IS NULL THEN 'no_metadata'
            WHEN claimed_nodes IS NULL OR claimed_edges IS NULL THEN 'unknown'
            WHEN received_nodes < claimed_nodes OR received_edges < claimed_edges THEN 'short'
            WHEN received_nodes > claimed_nodes OR received_edges > claimed_edges THEN 'surplus'
            ELSE 'complete' END AS status
FROM received LEFT JOIN claims USING (repo, file_path, event_time)
"""

GRAPH_UNIQUENESS_AUDIT = f"""
WITH {ELEMENTS},
ids AS (SELECT repo, element, id, count(*) AS n, count(DISTINCT meaning) AS meanings FROM elements GROUP BY ALL)
SELECT repo, element, sum(n)::BIGINT AS events, count(*) AS distinct_ids, count(*) FILTER (n > 1) AS repeated_ids,
       max(n) AS most_events, count(*) FILTER (meanings > 1) AS conflicting_ids
FROM ids GROUP BY ALL
"""

GRAPH_GROWTH_DAILY = f"""
WITH {ELEMENTS},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY repo, element, id ORDER BY arrived_at) = 1 AS is_new FROM elements),
days AS (
    SELECT repo, arrived_at::DATE AS day,
           count(*) FILTER (element = 'node') AS node_events, count(*) FILTER (element = 'edge') AS edge_events,
           count(*) FILTER (element = 'node' AND is_new) AS new_nodes,
           count(*) FILTER (element = 'edge' AND is_new) AS new_edges
    FROM marked GROUP BY ALL)
SELECT *, (sum(new_nodes) OVER so_far)::BIGINT AS total_nodes, (sum(new_edges) OVER so_far)::BIGINT AS total_edges
FROM days WINDOW so_far AS (PARTITION BY repo ORDER BY day)
"""
