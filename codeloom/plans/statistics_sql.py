"""DuckDB SQL equivalent of the association rule plan, whose results are exact."""

from codeloom.plans.analysis_sql import CURRENT_LINKS

CALLEE_ASSOCIATION_RULES = f"""
WITH {CURRENT_LINKS},
items AS (
    SELECT DISTINCT [repo, file_path, s.qualname] AS basket, t.label FROM links
    WHERE edge_type = 'CALLS' AND t.properties.role = 'external_symbol'),
antecedents AS (
    SELECT basket, a.label AS first_label, b.label AS last_label, count(*) OVER (PARTITION BY a.label, b.label) AS given
    FROM items a JOIN items b USING (basket) WHERE a.label <= b.label),
consequents AS (SELECT basket, label AS consequent, count(*) OVER (PARTITION BY label) AS alone FROM items),
rules AS (
    SELECT first_label, last_label, consequent, given, alone, count(*) AS support
    FROM antecedents JOIN consequents USING (basket) WHERE consequent NOT IN (first_label, last_label) GROUP BY ALL),
sized AS (SELECT *, (SELECT count(DISTINCT basket) FROM items) AS baskets FROM rules)
SELECT first_label, last_label, consequent, support, support / given AS confidence,
       (support / given) / (alone / baskets) AS lift, given - support AS violations
FROM sized WHERE support >= 3 AND support * 200 >= baskets AND support * 5 >= given * 3
"""
