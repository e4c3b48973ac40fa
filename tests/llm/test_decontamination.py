"""Test the FM-index and benchmark contamination search against brute-force scans. All texts are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from codeloom.llm import plans
from codeloom.llm.decontamination import find_contamination
from codeloom.llm.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def tokens(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(texts, items, window=13):
    """Yield (word count, matched word count, matched item IDs, contaminated flag) for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokens(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokens, texts):
        hits, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(hits), sorted(matched_ids - {"None"}), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize(
    "alphabet, length", [(1, 0), (1, 1), (1, 200), (2, 63), (3, 500), (70_000, 127)]
)
def test_fm_index_locates_every_occurrence(alphabet, length):
    rng = np.random.default_rng(length)
    text = rng.integers(1, alphabet + 1, length).tolist()
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(length + 1), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text), sample_rate=8)
    symbols = np.array([*text, -1, *reversed(text), 1])
    ends = np.arange(1, len(symbols) + 1, 3)
    lengths = np.minimum(ends, rng.integers(1, 8, len(ends)))
    for end, size, first, count in zip(
        ends, lengths, *index.search(symbols, ends, lengths)
    ):
        pattern = symbols[end - size : end].tolist()
        expected = [
            start for start in range(length) if text[start : start + size] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_overlapping_and_shared_ngrams_match_brute_force_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(0)

    def make_random_text(max_words):
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "c-", "é ", "É_", "7 "], k=rng.randint(0, max_words)
            )
        )

    texts = [make_random_text(60) for _ in range(150)]
    items = [(rng.choice([n, n, 3, None]), make_random_text(9)) for n in range(40)] + [
        (50, None),
        (51, "?!"),
    ]
    docs = documents(spark, texts).repartition(3)
    benchmark = table(spark, ITEM_SCHEMA, items * 2)
    result = find_contamination(docs, benchmark, window=4, block_bytes=block_bytes)
    columns = "doc_id", "n_words", "n_hit", "items", "contaminated"
    assert_same_rows(
        collect_tuples(result, *columns),
        [(n, *row) for n, row in enumerate(brute_force_contamination(texts, items, 4))],
    )


def test_edge_case_rows(spark):
    item = make_text("item", 13)
    first_word, remainder = item.split(" ", 1)
    texts = [
        None,
        "",
        first_word,
        remainder,
        f"😀 ({item.upper()}) end",
        f"{VERY_LONG_TEXT} {item}",
    ]
    texts += [f"{make_text('other', count)} {item}" for count in (247, 247, 248)]
    docs = with_conflicting_columns(
        documents(spark, texts).coalesce(1), "items", "spans", "n_words", "cleaned"
    )
    result = collect_by_id(
        find_contamination(docs, table(spark, ITEM_SCHEMA, [(10, item), (9, item)]))
    )
    assert [result[n]["n_hit"] for n in range(9)] == [0] * 4 + [13] * 5
    assert [n for n in range(9) if result[n]["contaminated"]] == [4, 6, 7]
    assert [result[n]["cleaned"] for n in range(6)] == [
        *texts[:4],
        "😀 () end",
        f"{VERY_LONG_TEXT} ",
    ]
    assert result[4]["spans"] == [
        {"first_word": 1, "end_word": 14, "start": 3, "end": 3 + len(item)}
    ]
    assert (result[4]["items"], result[4]["key"]) == (["10", "9"], "mine")


def test_empty_input_and_null_text(spark):
    empty_benchmark = table(spark, ITEM_SCHEMA, [])
    benchmark = table(spark, ITEM_SCHEMA, [(1, "a")])
    assert collect_tuples(
        find_contamination(documents(spark, ["a b"]), empty_benchmark),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert collect_tuples(
        find_contamination(documents(spark, [None]), benchmark), "n_words", "n_hit"
    ) == [(0, 0)]
    assert collect_tuples(find_contamination(documents(spark, []), benchmark)) == []


def test_benchmark_contamination_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc, (n_words, n_hit, item_ids, contaminated) in zip(
            docs, brute_force_contamination([doc["text"] for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_tuples(plans.benchmark_contamination(spark, sample_dir).drop("spans")),
        expected,
    )
