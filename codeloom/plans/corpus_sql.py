"""DuckDB SQL equivalents of the corpus plans."""

_PATHS = """
paths AS (
    SELECT *,
           ends_with(file_path, '.py') AS is_python,
           list_has_any(parts, ['__pycache__', '.venv', '.git', 'build', 'dist', '.mypy_cache', '.pytest_cache',
                                'checkpoints', 'evidence', 'logs', 'output', 'screenshots']) AS is_generated,
           list_contains(parts, 'tests') OR starts_with(parts[-1], 'test_') AS is_test
    FROM (SELECT DISTINCT repo, commit_sha, file_path, string_split(file_path, '/') AS parts FROM source_files))
"""

DISCOVER_SOURCES = f"""
WITH {_PATHS},
judged AS (
    SELECT *, is_python AND NOT is_generated AND (include_tests OR NOT is_test) AS kept
    FROM (SELECT *, unnest([false, true]) AS include_tests FROM paths)),
listed AS (
    SELECT repo, commit_sha, include_tests,
           coalesce(list(parts[1]) FILTER (kept), []) AS firsts,
           coalesce(list(file_path ORDER BY parts) FILTER (kept), []) AS ordered
    FROM judged GROUP BY ALL),
levels AS (SELECT *, list_sort(list_distinct(firsts)) AS top_levels FROM listed)
SELECT repo, commit_sha, include_tests, len(ordered) AS total_files, top_levels,
       [len([f FOR f IN firsts IF f = level]) FOR level IN top_levels] AS top_level_files,
       ordered[1:10] AS sample_files
FROM levels
"""

SELECT_CORPUS_FILES = rf"""
WITH {_PATHS}
SELECT repo, commit_sha, file_path,
       CASE WHEN NOT is_python THEN 'not_python'
            WHEN is_generated THEN 'directory'
            WHEN parts[1] = 'vendor' THEN 'top_level'
            WHEN regexp_matches(file_path, '__pycache__|\.venv|build|dist|\.git') THEN 'pattern'
            WHEN is_test THEN 'test'
            ELSE 'kept' END AS verdict,
       CASE WHEN is_python THEN replace(regexp_replace(file_path, '\.py$', ''), '/', '.') END AS module_name
FROM paths
"""
