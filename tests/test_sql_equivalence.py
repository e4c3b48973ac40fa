"""Test that each plan with an SQL equivalent returns the same rows as that query."""

import pytest

from codeloom.plans import (
    analysis_sql,
    commits_sql,
    corpus_sql,
    history_sql,
    statistics_sql,
    stores_sql,
    streams_sql,
    topics_sql,
)
from codeloom.plans.catalog import PLANS
from tests.support.side_by_side import run_checks
from tests.support.tables import assert_matches_sql, settings

MODULES = (
    corpus_sql,
    commits_sql,
    topics_sql,
    stores_sql,
    history_sql,
    analysis_sql,
    streams_sql,
    statistics_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in PLANS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def sql_checks(spark, request):
    folder = request.getfixturevalue(request.param)
    return run_checks(
        request,
        lambda name: assert_matches_sql(
            PLANS[name](spark, folder), folder, STATEMENTS[name]
        ),
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql(sql_checks, name):
    sql_checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "metadata_version_history",
        "churn_hotspots",
        "broken_file_episodes",
        "logged_replay_summary",
        "node_lifetimes",
        "external_symbol_usage",
        "call_reachability",
        "change_impact",
    ],
)
def test_splitting_large_groups_preserves_results(spark, odd_dir, tiny_tasks, name):
    assert_matches_sql(PLANS[name](spark, odd_dir), odd_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["graph_growth_daily", "stream_parse_runs", "stream_topic_throughput"]
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(PLANS[name](spark, odd_dir), odd_dir, STATEMENTS[name])
