"""Test curriculum mixing: source targets against exact fractions, and training order against the weight schedules."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from codeloom.llm import plans
from codeloom.llm.mixing import apply_curriculum, plan_curriculum
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    settings,
    collect_tuples,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining = {}, Fraction(sum(sizes.values()))
    while capped_sources := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(plan):
    sizes = Counter()
    sampled_words = Counter()
    max_row_words = Counter()
    for row in plan:
        n_words = row["size"] * row.get("repeats", 1)
        sizes[row["source"]] += n_words
        sampled_words[row["source"]] += row["taken"]
        max_row_words[row["source"]] = max(max_row_words[row["source"]], n_words)
        assert row["taken"] in [epochs * n_words for epochs in range(4)]
    targets = exact_targets(sizes)
    assert all(
        row["target"] == pytest.approx(targets[row["source"]], rel=1e-12)
        for row in plan
    )
    assert all(row["source_size"] == sizes[row["source"]] for row in plan)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_row_words[source] / 2
        for source in sizes
    )


def test_source_mix_follows_schedules_throughout_training(spark):
    sources = ["fading", "rising", "late", "unscheduled"]
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "five words in each text", None, sources[n % 4]) for n in range(1200)],
    )
    schedules = table(
        spark,
        SCHEDULE_SCHEMA,
        [("fading", [2, 1, 0]), ("rising", [0, 1, 2]), ("late", [0, 0, 4])],
    )
    mix = collect_tuples(
        apply_curriculum(docs, plan_curriculum(docs, schedules)),
        "position",
        "source",
        "doc_id",
        "epoch",
    )
    assert [row[0] for row in mix] == sorted(row[0] for row in mix)
    assert Counter(row[3] for row in mix) == {0: 900, 1: 300}
    assert all(
        abs(position - 5 * index) <= 15 for index, (position, *_) in enumerate(mix)
    )
    for progress in (0.1, 0.3, 0.5, 0.7, 1.0):
        shares = {
            "fading": 1 - (1 - progress) ** 2,
            "rising": progress**2,
            "late": max(2 * progress - 1, 0) ** 2,
        }
        cumulative_counts = Counter(
            row[1] for row in mix[: round(400 * sum(shares.values()))]
        )
        assert all(
            abs(cumulative_counts[source] - 400 * share) <= 2
            for source, share in shares.items()
        )


def test_edge_case_rows_epoch_caps_and_determinism(spark):
    rows = [(n, "w " * (n % 7 * 300), None, "big") for n in range(200)] + [
        (200, VERY_LONG_TEXT, None, "big")
    ]
    rows += [
        (201, "a\tb\nc", None, "Z"),
        (202, None, None, "empty"),
        (203, " ", None, "empty"),
        (None, "x", None, "é"),
    ]
    rows += [(204, "twice here", None, None)] * 2 + [(204, "same id", None, "")]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "position", "epoch", "target", "positions"
    )
    plan = plans.curriculum(docs)
    assert_meets_targets(collect_dicts(plan))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_tuples(plans.curriculum(docs.repartition(5))), collect_tuples(plan)
        )
    mix = collect_tuples(apply_curriculum(docs, plan), "text", "key")
    assert sum(len(text.split()) for text, _ in mix) == sum(
        sampled_words for (sampled_words,) in collect_tuples(plan, "taken")
    )
    assert [
        mix.count((text, "mine")) for text in ["twice here", "same id", "x", " "]
    ] == [6, 3, 3, 0]


def test_empty_input_and_negative_schedule_weights(spark):
    empty_docs = documents(spark, [])
    assert (
        collect_tuples(apply_curriculum(empty_docs, plans.curriculum(empty_docs))) == []
    )
    with pytest.raises(ValueError, match="non-negative"):
        plan_curriculum(empty_docs, table(spark, SCHEDULE_SCHEMA, [("a", [1, -1])]))


def test_curriculum_mix_on_sample_data(spark, sample_dir):
    plan = collect_dicts(plans.curriculum_mix(spark, sample_dir))
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in read_rows(sample_dir, "documents")
    }
    assert_same_rows([(row["doc_id"], row["size"]) for row in plan], sizes.items())
    assert_meets_targets(plan)
