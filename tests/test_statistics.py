"""Test that estimates stay within their error bounds, and validate models against exact or held-out results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count
from codeloom.models import graph_size, styles
from codeloom.operators import estimates
from codeloom.plans import statistics
from codeloom.sources.tables import read_table
from tests.support.events import make_logged_event
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    make_df,
    read_rows,
    sources,
    collect_tuples,
)

CUTOFF = datetime(2025, 5, 1)


def get_latest_rows_by_file(folder):
    rows = sorted(
        read_rows(folder, "metadata_events"),
        key=lambda row: (row["event_time"], row["seq"]),
    )
    return {(row["repo"], row["file_path"]): row for row in rows}


def is_close(estimate, values):
    return abs(estimate - len(set(values))) <= max(3, 0.05 * len(set(values)))


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_graph_size_estimates(spark, folder):
    ids = defaultdict(lambda: ([], []))
    for table_index, (table, column) in enumerate(
        [("node_events", "element_id"), ("edge_events", "edge_id")]
    ):
        for repo, element_id in collect_tuples(
            read_table(spark, folder, table), "repo", column
        ):
            ids["repo", repo][table_index].append(element_id)
            ids["all", ""][table_index].append(element_id)
    actual = collect_tuples(statistics.approx_graph_size(spark, folder))
    assert sorted(row[:4] for row in actual) == sorted(
        (*group, *map(len, id_lists)) for group, id_lists in ids.items()
    )
    assert all(
        is_close(row[4], ids[row[:2]][0]) and is_close(row[5], ids[row[:2]][1])
        for row in actual
    )


def test_duplicate_events_do_not_affect_estimates(spark, large_sample_dir):
    logs = [
        read_table(spark, large_sample_dir, name)
        for name in ["node_events", "edge_events"]
    ]
    logs_with_duplicates = [
        log.union(log.filter("seq % 3 = 0")).repartition(5) for log in logs
    ]
    columns = ["repo", "approx_nodes", "approx_edges"]
    assert_same_rows(
        collect_tuples(estimates.estimate_graph_size(*logs_with_duplicates), *columns),
        collect_tuples(estimates.estimate_graph_size(*logs), *columns),
    )


def test_weekly_working_set(spark, folder):
    events_by_day = defaultdict(list)
    for row in read_rows(folder, "node_events"):
        events_by_day[row["arrived_at"].date()].append(
            (row["element_id"], (row["repo"], row["file_path"]))
        )
    actual = collect_tuples(statistics.approx_weekly_working_set(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(events_by_day)
    for day, event_count, approx_nodes, approx_files in actual:
        window_events = [
            event
            for days_ago in range(7)
            for event in events_by_day.get(day - timedelta(days=days_ago), [])
        ]
        assert event_count == len(window_events)
        assert all(map(is_close, [approx_nodes, approx_files], zip(*window_events)))


def test_metric_quantiles(spark, folder):
    groups = defaultdict(list)
    for (repo, _), row in get_latest_rows_by_file(folder).items():
        for metric in (
            metric for metric in estimates.SIZE_METRICS if row[metric] is not None
        ):
            groups["repo", repo, metric].append(row[metric])
            groups["all", "", metric].append(row[metric])
    actual = collect_tuples(statistics.approx_metric_quantiles(spark, folder))
    expected = [(*group, len(values), max(values)) for group, values in groups.items()]
    assert_same_rows([row[:5] for row in actual], expected)
    for row in actual:
        values = sorted(groups[row[:3]])
        for q, estimate in zip([0.5, 0.9, 0.99], row[5:]):
            min_rank = math.floor((q - 0.005) * len(values))
            max_rank = math.ceil((q + 0.005) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_size_model_matches_least_squares_and_can_be_loaded(spark, folder, tmp_path):
    fields = ["file_size_bytes", "line_count", "ast_node_count"]
    sizes_by_file = {
        key: [row[name] for name in fields]
        for key, row in get_latest_rows_by_file(folder).items()
    }
    valid_files = {key: sizes for key, sizes in sizes_by_file.items() if all(sizes)}
    log_sizes = np.log(list(valid_files.values()))
    design_matrix = np.column_stack([np.ones(len(log_sizes)), log_sizes[:, :2]])
    predicted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, log_sizes[:, 2])[0]
    ).tolist()
    expected = [
        (*key, sizes[2], prediction, sizes[2] / prediction)
        for (key, sizes), prediction in zip(valid_files.items(), predicted)
    ]
    assert_same_rows(
        collect_tuples(statistics.graph_size_model(spark, folder, str(tmp_path))),
        expected,
    )
    features_df = spark.createDataFrame(
        [next(iter(valid_files.values()))[:2]], fields[:2]
    )
    loaded_model = graph_size.SizeModel.load(spark, str(tmp_path))
    assert collect_tuples(features_df, loaded_model.predicted_nodes()) == [
        pytest.approx(predicted[:1])
    ]


@pytest.mark.parametrize(
    "sizes",
    [[(10 * n, n, n * n) for n in range(1, 6)], [(7, 7, 4)] * 3, [(70, 3, 9)], []],
)
def test_size_model_accepts_collinear_and_constant_features(spark, sizes):
    rows = [("r", str(i), *size) for i, size in enumerate(sizes)]
    schema = "repo string, file_path string, file_size_bytes long, line_count long, ast_node_count long"
    files = spark.createDataFrame(rows, schema)
    densities = collect_tuples(
        graph_size.SizeModel.fit(files).densities(files), "density"
    )
    assert [density for (density,) in densities] == pytest.approx([1] * len(sizes))


def compute_best_kmeans_cost(points, num_clusters, num_restarts=60):
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_style_clustering_converges_with_low_cost(spark, folder):
    vectors = {
        key: [row[name] / row["ast_node_count"] for name in styles.SHAPE_COUNTS]
        for key, row in get_latest_rows_by_file(folder).items()
        if (row["ast_node_count"] or 0) >= 20
        and None not in map(row.get, styles.SHAPE_COUNTS)
    }
    actual = collect_dicts(statistics.file_style_clusters(spark, folder))
    assert sorted((row["repo"], row["file_path"]) for row in actual) == sorted(vectors)
    points = np.array([vectors[row["repo"], row["file_path"]] for row in actual])
    labels = np.array([row["cluster"] for row in actual])
    assert set(labels) == set(range(5))
    distances = np.linalg.norm(
        points[:, None]
        - [points[labels == cluster].mean(axis=0) for cluster in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row["distance"] for row in actual] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.2 * compute_best_kmeans_cost(points, 5)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    feature_values = [*range(distinct), *[0] * 200 * bool(distinct)]
    rows = [
        make_logged_event(
            file_path=str(i),
            ast_node_count=20,
            **dict.fromkeys(styles.SHAPE_COUNTS, value)
        )
        for i, value in enumerate(feature_values)
    ]
    actual = collect_tuples(
        styles.cluster_by_style(make_df(spark, "metadata_events", rows)),
        "cluster",
        "distance",
    )
    assert {cluster for cluster, _ in actual} == set(range(distinct))
    assert [distance for _, distance in actual] == pytest.approx(
        [0] * len(feature_values)
    )


def area_under_curve(scores_and_labels):
    positives = np.array([score for score, label in scores_and_labels if label is True])
    negatives = np.array(
        [score for score, label in scores_and_labels if label is False]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_change_model_meets_baseline_auc_on_held_out_parses(spark, large_sample_dir):
    hashes_by_file = defaultdict(dict)
    for row in sorted(
        read_rows(large_sample_dir, "metadata_events"),
        key=lambda row: (row["event_time"], row["seq"]),
    ):
        hashes_by_file[row["repo"], row["file_path"]][row["event_time"]] = row[
            "content_hash"
        ]
    expected, baseline = [], []
    for key, hashes in hashes_by_file.items():
        train = [
            content_hash
            for time, content_hash in hashes.items()
            if content_hash and time < CUTOFF
        ]
        holdout = [
            content_hash
            for time, content_hash in hashes.items()
            if content_hash and time >= CUTOFF
        ]
        if train:
            expected.append(
                (*key, len(train), holdout[0] != train[-1] if holdout else None)
            )
            baseline.append(
                (
                    (sum(a != b for a, b in pairwise(train)) + 1) / (len(train) + 1),
                    expected[-1][3],
                )
            )
    actual = collect_tuples(statistics.next_change_model(spark, large_sample_dir))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row[4] <= 1 for row in actual)
    assert (
        area_under_curve([(row[4], row[3]) for row in actual])
        >= area_under_curve(baseline) - 0.02
    )


def test_change_model_runs_in_session_with_observed_metrics(spark, odd_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert collect_tuples(statistics.next_change_model(spark, odd_dir), "probability")


EXTRA_STATEMENTS = [
    "",
    "    print(1)\n",
    "    note = 'x'\n",
    "    assert ready\n",
    "    import os\n",
]
FUNCTION_BODY_TEMPLATES = [
    "    {b} = 0\n    for {c} in {a}:\n        {b} += {c}\n{extra}    return {b}\n",
    "    try:\n        with open({a}) as {b}:\n            return load({b})\n    except OSError: pass\n{extra}",
    "    if {a} < 0:\n        raise ValueError({a})\n    elif {a} > 9:\n        return None\n{extra}    return {a}\n",
    "    {b} = [{c} * 2 for {c} in {a} if {c}]\n{extra}    return {{'items': {b}, 'size': len({b})}}\n",
    "    while {a}.next:\n        {a} = {a}.next\n        yield {a}.value\n{extra}",
]
