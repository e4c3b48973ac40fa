"""DuckDB SQL equivalents of the commit plans that do not require parsing."""

_SIDES = """
files AS (SELECT DISTINCT repo, commit_sha, file_path, content FROM source_files),
pairs AS (
    SELECT repo, commit_sha, parent_sha FROM repo_commits c
    WHERE EXISTS (SELECT 1 FROM files f WHERE f.repo = c.repo AND f.commit_sha = c.commit_sha)
      AND EXISTS (SELECT 1 FROM files f WHERE f.repo = c.repo AND f.commit_sha = c.parent_sha)),
newer AS (
    SELECT p.*, f.file_path, f.content FROM pairs p JOIN files f ON f.repo = p.repo AND f.commit_sha = p.commit_sha
    WHERE ends_with(f.file_path, '.py')),
older AS (
    SELECT p.*, f.file_path, f.content FROM pairs p JOIN files f ON f.repo = p.repo AND f.commit_sha = p.parent_sha
    WHERE ends_with(f.file_path, '.py'))
"""

SNAPSHOT_FILE_CHANGES = f"""
WITH {_SIDES},
moves AS (
    SELECT r.repo, r.commit_sha, r.new_path AS file_path, r.old_path FROM file_renames r
    SEMI JOIN older o ON o.repo = r.repo AND o.commit_sha = r.commit_sha AND o.file_path = r.old_path),
present AS (
    SELECT n.repo, n.commit_sha, n.file_path, n.parent_sha, o.file_path AS old_path,
           CASE WHEN o.file_path IS NULL THEN 'added'
                WHEN o.file_path = n.file_path THEN IF(o.content IS DISTINCT FROM n.content, 'modified', 'unchanged')
                ELSE IF(o.content IS DISTINCT FROM n.content, 'renamed_modified', 'renamed') END AS change
    FROM newer n
    LEFT JOIN moves m USING (repo, commit_sha, file_path)
    LEFT JOIN older o
      ON o.repo = n.repo AND o.commit_sha = n.commit_sha AND o.file_path = coalesce(m.old_path, n.file_path))
SELECT * FROM present
UNION ALL
SELECT repo, commit_sha, file_path, parent_sha, NULL, 'deleted' FROM older o
WHERE NOT EXISTS (
    SELECT 1 FROM present p
    WHERE p.repo = o.repo AND p.commit_sha = o.commit_sha AND o.file_path IN (p.file_path, p.old_path))
"""

UNDECLARED_MOVES = f"""
WITH {_SIDES},
declared AS (SELECT repo, commit_sha, unnest([new_path, old_path]) AS file_path FROM file_renames),
appeared AS (
    SELECT * FROM newer
    ANTI JOIN older USING (repo, commit_sha, file_path) ANTI JOIN declared USING (repo, commit_sha, file_path)),
gone AS (
    SELECT * FROM older
    ANTI JOIN newer USING (repo, commit_sha, file_path) ANTI JOIN declared USING (repo, commit_sha, file_path))
SELECT repo, commit_sha, a.file_path AS new_path, min(g.file_path) AS old_path, count(*) AS candidates
FROM appeared a JOIN gone g USING (repo, commit_sha, content)
WHERE octet_length(content) > 0
GROUP BY ALL
"""

FILE_LINEAGE = """
WITH RECURSIVE files AS (SELECT DISTINCT repo, commit_sha, file_path, content FROM source_files),
steps AS (
    SELECT f.repo, f.commit_sha, f.file_path, p.commit_sha AS old_commit, p.file_path AS old_path,
           p.content IS DISTINCT FROM f.content AS edited
    FROM files f
    JOIN repo_commits c ON c.repo = f.repo AND c.commit_sha = f.commit_sha
    LEFT JOIN file_renames r ON r.repo = f.repo AND r.commit_sha = f.commit_sha AND r.new_path = f.file_path
    JOIN files p ON p.repo = f.repo AND p.commit_sha = c.parent_sha AND p.file_path IN (r.old_path, f.file_path)
    QUALIFY row_number() OVER (PARTITION BY f.repo, f.commit_sha, f.file_path ORDER BY p.file_path = f.file_path) = 1),
trails AS (
    SELECT repo, commit_sha, file_path, commit_sha AS origin_commit, file_path AS origin_path,
           0 AS generations, 0 AS renames, 0 AS edits, [commit_sha] AS visited
    FROM files
    UNION ALL
    SELECT t.repo, t.commit_sha, t.file_path, s.old_commit, s.old_path, generations + 1,
           renames + (s.old_path <> s.file_path)::INT, edits + s.edited::INT, list_append(visited, s.old_commit)
    FROM trails t JOIN steps s ON s.repo = t.repo AND s.commit_sha = t.origin_commit AND s.file_path = t.origin_path
    WHERE NOT list_contains(visited, s.old_commit))
SELECT * EXCLUDE (visited) FROM trails
QUALIFY row_number() OVER (PARTITION BY repo, commit_sha, file_path ORDER BY generations DESC) = 1
"""
