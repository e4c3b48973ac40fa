"""Test the corpus pipeline stages with injected spam, duplicates and benchmark leaks. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import collect_dicts, collect_tuples

BENCHMARK_ITEM = make_text("item", 30)
JUNK = range(40, 50)
COPY = 50
NEAR_COPY = 51
LEAK = 52
BRIEF_QUOTE = 53
TEXTS = [
    *(make_text(n, 60 + 20 * n) for n in range(40)),
    *("CLICK!! HERE!! " * (10 * n) for n in range(1, 11)),
    make_text(3, 120),
    make_text(4, 140) + " and more",
    f"{make_text('leak', 100)} {BENCHMARK_ITEM}",
    f"{make_text('quote', 700)} {BENCHMARK_ITEM}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(
            spark,
            DOCUMENT_SCHEMA,
            [(n, text, "xx", "web") for n, text in enumerate(TEXTS)],
        ),
        "labels": table(
            spark,
            "doc_id long, quality int",
            [(n, int(n not in JUNK)) for n in range(50)],
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_filters_injected_documents_and_shards_clean_ones(spark, corpus_dir):
    result = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert sorted((row["doc_id"], row["text"]) for row in result) == [
        (n, TEXTS[n]) for n in [*range(40), BRIEF_QUOTE]
    ]
    assert sorted((row["slot"], row["shard"]) for row in result) == [
        divmod(n, 8) for n in range(41)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, stage
):
    rows = [
        (None, TEXTS[5], None, None),
        (1, None),
        (2, ""),
        (3, VERY_LONG_TEXT),
        (4, TEXTS[6]),
        (4, TEXTS[6]),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "component_id",
        "contaminated",
        "items",
        "position",
    )
    result = stage(spark, docs, corpus_dir)
    assert result.columns == docs.columns + (
        ["row_number", "slot", "shard"] if name == "sharding" else []
    )
    row_counts = Counter(collect_tuples(result, "doc_id", "score", "position"))
    assert row_counts[4, "mine", "mine"] == 2 and row_counts[None, "mine", "mine"] == 1
    if name != "quality":
        assert [row_counts[doc_id, "mine", "mine"] for doc_id in (1, 2, 3)] == (
            [0, 0, 1] if name == "mixing" else [1, 1, 1]
        )
    assert collect_tuples(stage(spark, docs.limit(0), corpus_dir)) == []
