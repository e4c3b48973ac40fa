"""DuckDB SQL equivalents of the analysis plans. In `links`, structs `s` and `t` are the source and target nodes."""

from codeloom.plans.stores_sql import ELEMENTS, STORED_GRAPH

_STORED_LINKS = f"""
{STORED_GRAPH},
links AS (
    SELECT e.*, s, t FROM edges e JOIN nodes s ON s.element_id = e.source_id JOIN nodes t ON t.element_id = e.target_id)
"""

CURRENT_LINKS = """
newest AS (SELECT repo, file_path, max(event_time) AS event_time FROM node_events GROUP BY ALL),
nodes AS (
    SELECT * FROM node_events SEMI JOIN newest USING (repo, file_path, event_time)
    QUALIFY seq = max(seq) OVER (PARTITION BY repo, file_path, element_id)),
edges AS (
    SELECT * FROM edge_events SEMI JOIN newest USING (repo, file_path, event_time)
    QUALIFY seq = max(seq) OVER (PARTITION BY repo, file_path, edge_id)),
links AS (
    SELECT e.*, s, t FROM edges e
    JOIN nodes s ON s.repo = e.repo AND s.file_path = e.file_path AND s.element_id = e.source_id
    JOIN nodes t ON t.repo = e.repo AND t.file_path = e.file_path AND t.element_id = e.target_id)
"""

_FUNCTION_KINDS = "('FunctionDef', 'AsyncFunctionDef')"

_CALLS = f"""
calls AS (
    SELECT repo, file_path, s.qualname AS src, t.qualname || '.' || t.label AS dst, count(*) AS call_edges
    FROM links WHERE edge_type = 'CALLS' AND t.kind IN {_FUNCTION_KINDS} GROUP BY ALL)
"""

_FLOWS = """
flows AS (
    SELECT repo, file_path, source_id AS src, target_id AS dst FROM links
    WHERE edge_type = 'DFG' AND properties.role IS NULL
    UNION
    SELECT repo, file_path, target_id, source_id FROM links
    WHERE edge_type = 'AST_CHILD' AND s.kind IN (
        'Assign', 'AnnAssign', 'AugAssign', 'Return', 'Call', 'keyword', 'BinOp', 'BoolOp', 'UnaryOp', 'Compare',
        'IfExp', 'Await', 'JoinedStr', 'FormattedValue', 'Attribute', 'Subscript', 'List', 'Tuple', 'Set', 'Dict'))
"""


def _shortest_paths_cte(edge_table: str) -> str:
    """Build the recursive `paths` CTE: per-file shortest paths of one or more hops over `edge_table`."""
    return f"""
paths(repo, file_path, src, dst, hops) USING KEY (repo, file_path, src, dst) AS (
    SELECT DISTINCT repo, file_path, src, dst, 1 FROM {edge_table}
    UNION ALL
    SELECT DISTINCT p.repo, p.file_path, p.src, a.dst, p.hops + 1
    FROM paths p JOIN {edge_table} a ON a.repo = p.repo AND a.file_path = p.file_path AND a.src = p.dst
    ANTI JOIN recurring.paths known
      ON known.repo = p.repo AND known.file_path = p.file_path AND known.src = p.src AND known.dst = a.dst)
"""


FUNCTION_CALL_GRAPH = f"""
WITH {_STORED_LINKS}, {_CALLS}
SELECT repo, file_path, src AS caller, dst AS callee, call_edges, src = dst AS is_recursive FROM calls
"""

DECLARATION_NEIGHBOURS = f"""
WITH {_STORED_LINKS},
views AS (
    SELECT edge_id, edge_type, 'out' AS direction, s AS seed, t AS other FROM links
    UNION ALL
    SELECT edge_id, edge_type, 'in', t, s FROM links)
SELECT edge_id, direction, seed.element_id AS seed_id, edge_type[1:3] AS family, edge_type,
       other.element_id AS neighbour_id, other.kind AS neighbour_kind, other.label AS neighbour_label
FROM views
WHERE seed.kind IN ('ClassDef', 'FunctionDef', 'AsyncFunctionDef')
  AND (edge_type IN ('AST_CHILD', 'DFG') OR starts_with(edge_type, 'CFG_'))
"""

GRAPH_FILE_INVENTORY = f"""
WITH {STORED_GRAPH},
fresh AS (
    SELECT DISTINCT repo, file_path, element_id, true AS is_fresh FROM node_events
    QUALIFY event_time = max(event_time) OVER (PARTITION BY repo, file_path))
SELECT repo, file_path, count(*) AS nodes,
       count(*) FILTER (kind = 'ClassDef') AS classes, count(*) FILTER (kind IN {_FUNCTION_KINDS}) AS functions,
       count(DISTINCT (qualname, label)) FILTER (kind = 'ClassDef') AS class_names,
       count(DISTINCT (qualname, label)) FILTER (kind IN {_FUNCTION_KINDS}) AS function_names,
       count(*) FILTER (is_fresh IS NULL) AS leftover_nodes
FROM nodes LEFT JOIN fresh USING (repo, file_path, element_id) GROUP BY ALL
"""

GRAPH_SCHEMA_TRIPLES = f"""
WITH {_STORED_LINKS}
SELECT s.kind AS source_kind, edge_type, t.kind AS target_kind, count(*) AS edges, count(DISTINCT repo) AS repos,
       count(*) / sum(count(*)) OVER (PARTITION BY edge_type) AS share_of_type
FROM links GROUP BY 1, 2, 3
"""

GRAPH_HISTOGRAMS = f"""
WITH {ELEMENTS}
SELECT element, kind, count(*) AS events, count(DISTINCT id) AS distinct_ids FROM elements GROUP BY ALL
"""

FUNCTION_METRICS = f"""
WITH {CURRENT_LINKS}, {_CALLS},
functions AS (
    SELECT repo, file_path, qualname || '.' || label AS function_name, max(span.end_lineno - span.lineno + 1) AS lines
    FROM nodes WHERE kind IN {_FUNCTION_KINDS} GROUP BY ALL),
members AS (
    SELECT repo, file_path, qualname AS function_name, count(*) AS size,
           count(*) FILTER (kind IN ('If', 'IfExp', 'For', 'AsyncFor', 'While', 'ExceptHandler', 'comprehension',
                                     'match_case', 'BoolOp')) AS branches
    FROM nodes GROUP BY ALL),
outward AS (
    SELECT repo, file_path, s.qualname AS function_name, count(DISTINCT properties.callee) AS callees
    FROM links WHERE edge_type = 'CALLS' GROUP BY ALL),
inward AS (SELECT repo, file_path, dst AS function_name, count(*) AS callers FROM calls GROUP BY ALL)
SELECT repo, file_path, function_name, coalesce(size, 0) AS nodes, 1 + coalesce(branches, 0) AS complexity, lines,
       coalesce(callees, 0) AS fan_out, coalesce(callers, 0) AS fan_in
FROM functions
LEFT JOIN members USING (repo, file_path, function_name)
LEFT JOIN outward USING (repo, file_path, function_name)
LEFT JOIN inward USING (repo, file_path, function_name)
"""

UNCALLED_FUNCTIONS = f"""
WITH {CURRENT_LINKS},
used AS (
    SELECT repo, file_path, target_id AS element_id FROM links
    WHERE edge_type = 'CALLS' AND s.qualname <> t.qualname || '.' || t.label
    UNION
    SELECT repo, file_path, source_id FROM links WHERE edge_type = 'DFG' AND t.qualname <> s.qualname || '.' || s.label)
SELECT repo, file_path, element_id, qualname || '.' || label AS function_name, span.lineno AS line
FROM nodes ANTI JOIN used USING (repo, file_path, element_id)
WHERE kind IN {_FUNCTION_KINDS} AND NOT (starts_with(label, '__') AND ends_with(label, '__'))
"""

EXTERNAL_SYMBOL_USAGE = f"""
WITH {CURRENT_LINKS},
usage AS (
    SELECT t.label AS symbol, count(*) AS calls,
           count(DISTINCT (repo, file_path)) AS files, count(DISTINCT repo) AS repos
    FROM links WHERE edge_type = 'CALLS' AND t.properties.role = 'external_symbol' GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY repos DESC, calls DESC, symbol) AS place FROM usage
"""

CALL_REACHABILITY = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_CALLS}, {_shortest_paths_cte("calls")}
SELECT repo, file_path, src AS caller, dst AS callee, hops FROM paths
"""

RECURSIVE_FUNCTION_GROUPS = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_CALLS}, {_shortest_paths_cte("calls")}
SELECT p.repo, p.file_path, p.src AS function_name, min(p.dst) AS group_name, count(*) AS group_size,
       bool_or(p.src = p.dst AND p.hops = 1) AS calls_itself
FROM paths p SEMI JOIN paths back
  ON back.repo = p.repo AND back.file_path = p.file_path AND back.src = p.dst AND back.dst = p.src
GROUP BY ALL
"""

FUNCTION_PAGERANK = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_CALLS},
vertices AS (SELECT DISTINCT repo, file_path, unnest([src, dst]) AS name FROM calls),
shares AS (
    SELECT repo, file_path, src, dst, count(*) OVER (PARTITION BY repo, file_path, src) AS callees FROM calls
    UNION ALL
    SELECT repo, file_path, name, name, NULL FROM vertices),
scores AS (
    SELECT *, 1::DOUBLE AS score, 0 AS iteration FROM vertices
    UNION ALL
    SELECT v.repo, v.file_path, a.dst, 0.15 + 0.85 * coalesce(sum(v.score / a.callees), 0), v.iteration + 1
    FROM scores v JOIN shares a ON a.repo = v.repo AND a.file_path = v.file_path AND a.src = v.name
    WHERE v.iteration < 20 GROUP BY v.repo, v.file_path, a.dst, v.iteration)
SELECT repo, file_path, name, score FROM scores WHERE iteration = 20
"""

CHANGE_IMPACT = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_CALLS}, {_shortest_paths_cte("calls")},
previous AS (
    SELECT repo, file_path, element_id FROM node_events
    QUALIFY dense_rank() OVER (PARTITION BY repo, file_path ORDER BY event_time DESC) = 2),
changed AS (
    SELECT DISTINCT repo, file_path, qualname || '.' || label AS dst FROM nodes
    SEMI JOIN previous a USING (repo, file_path) ANTI JOIN previous b USING (repo, file_path, element_id)
    WHERE kind IN {_FUNCTION_KINDS})
SELECT * FROM (
    SELECT repo, file_path, dst AS name, 0 AS hops, dst AS cause FROM changed
    UNION ALL
    SELECT repo, file_path, src, hops, dst FROM paths SEMI JOIN changed USING (repo, file_path, dst))
QUALIFY row_number() OVER (PARTITION BY repo, file_path, name ORDER BY hops, cause) = 1
"""

UNUSED_DEFINITIONS = f"""
WITH {CURRENT_LINKS},
unused AS (
    (SELECT repo, file_path, source_id AS element_id, properties.name FROM links
     WHERE edge_type = 'DFG' AND properties.role = 'definition'
     UNION
     SELECT repo, file_path, element_id, properties.arg FROM nodes WHERE kind = 'arg')
    EXCEPT
    SELECT repo, file_path, source_id, properties.name FROM links WHERE edge_type = 'DFG' AND properties.role IS NULL)
SELECT repo, file_path, element_id, name, kind, qualname, span.lineno AS line
FROM unused JOIN nodes USING (repo, file_path, element_id) WHERE name IS NOT NULL
"""

DATA_FLOW_WEBS = f"""
WITH RECURSIVE {CURRENT_LINKS},
ties AS (
    SELECT repo, file_path, unnest([source_id, target_id]) AS src, unnest([target_id, source_id]) AS dst
    FROM links WHERE edge_type = 'DFG'),
{_shortest_paths_cte("ties")}
SELECT repo, file_path, src AS element_id, min(dst) AS web_id, count(*) AS web_size FROM paths GROUP BY ALL
"""

TAINT_FLOWS = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_FLOWS}, {_shortest_paths_cte("flows")},
origins AS (
    SELECT DISTINCT repo, file_path, source_id AS src FROM links
    WHERE edge_type = 'CALLS' AND properties.callee IN ('input', 'os.getenv')),
sinks AS (
    SELECT DISTINCT repo, file_path, source_id AS dst, s.qualname FROM links
    WHERE edge_type = 'CALLS' AND properties.callee IN ('eval', 'exec', 'os.system', 'subprocess.run'))
SELECT repo, file_path, src AS origin_id, dst AS sink_id, qualname, hops
FROM paths JOIN origins USING (repo, file_path, src) JOIN sinks USING (repo, file_path, dst)
"""

RETURN_VALUE_SLICES = f"""
WITH RECURSIVE {CURRENT_LINKS}, {_FLOWS}, {_shortest_paths_cte("flows")}
SELECT p.repo, p.file_path, p.dst AS return_id, p.src AS origin_id, o.kind AS origin_kind, r.qualname, hops
FROM paths p
JOIN nodes o ON o.repo = p.repo AND o.file_path = p.file_path AND o.element_id = p.src
JOIN nodes r ON r.repo = p.repo AND r.file_path = p.file_path AND r.element_id = p.dst
WHERE r.kind = 'Return' AND o.kind IN ('arg', 'Assign', 'AnnAssign', 'AugAssign')
"""

SYNTAX_DEPTH = f"""
WITH RECURSIVE {CURRENT_LINKS},
children AS (SELECT repo, file_path, source_id AS src, target_id AS dst FROM links WHERE edge_type = 'AST_CHILD'),
{_shortest_paths_cte("children")},
modules AS (SELECT repo, file_path, element_id AS src FROM nodes WHERE kind = 'Module'),
depths AS (
    SELECT repo, file_path, dst AS element_id, min(hops) AS hops
    FROM paths SEMI JOIN modules USING (repo, file_path, src) GROUP BY ALL)
SELECT repo, file_path, element_id, kind, IF(kind = 'Module', 0, hops) AS depth
FROM nodes LEFT JOIN depths USING (repo, file_path, element_id)
"""

CLASS_ANCESTORS = f"""
WITH RECURSIVE {CURRENT_LINKS},
mentions AS (SELECT * FROM links WHERE s.kind = 'ClassDef' AND t.kind = 'Name'),
bases AS (
    SELECT repo, file_path, c.source_id AS src, b.source_id AS dst
    FROM mentions c JOIN mentions b USING (repo, file_path, target_id)
    WHERE c.edge_type = 'AST_CHILD' AND b.edge_type = 'DFG'),
{_shortest_paths_cte("bases")}
SELECT p.repo, p.file_path, p.src AS class_id, p.dst AS ancestor_id, c.label AS class_name, a.label AS ancestor_name,
       hops AS distance
FROM paths p
JOIN nodes c ON c.repo = p.repo AND c.file_path = p.file_path AND c.element_id = p.src
JOIN nodes a ON a.repo = p.repo AND a.file_path = p.file_path AND a.element_id = p.dst
WHERE p.src <> p.dst
"""
