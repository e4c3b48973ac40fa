"""Test the Jaccard similarity join against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from codeloom.llm import jaccard, plans, shingles
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    min_reachable_ids,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, read_rows, collect_tuples


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets, threshold_pct):
    for left, right in combinations(sorted(sets), 2):
        a, b = sets[left], sets[right]
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
                yield left, right


def expected_groups(texts, width, threshold_pct):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    component_ids = min_reachable_ids(
        sets, brute_force_similar_pairs(sets, threshold_pct)
    )
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


def make_near_duplicate_texts():
    """Generate exact duplicates, near-duplicates around the threshold, an overlapping chain, and texts sharing boilerplate."""
    rng, texts = random.Random(1), []
    for cluster_id, (length, n_variants) in enumerate(
        [(6, 6), (15, 10), (36, 20), (68, 20), (130, 120), (260, 15)]
    ):
        for variant in range(n_variants):
            edited = words(cluster_id, length)[: length - rng.randint(0, length // 8)]
            for _ in range(rng.randint(0, length // 30 + 1)):
                edited[rng.randrange(len(edited))] = f"edit{variant}"
            texts.append(" ".join(edited))
    texts += [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [
        f"{make_text('footer', 80)} {make_text(f'own{n}', 3 + n)}" for n in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(1), Fraction(17, 20), Fraction(4, 5), Fraction(3, 10)]
)
def test_similar_sets_always_share_a_key_and_pass_the_bitmap_bound(threshold):
    rng = np.random.default_rng(0)
    for n_union in [*range(1, 150), 255, 256, 257, 1000]:
        values = rng.integers(2**64, size=n_union, dtype=np.uint64)
        n_shared = -(-n_union * threshold.numerator // threshold.denominator)
        n_left_only = rng.integers(n_union - n_shared + 1)
        sets = sorted(
            [np.sort(values[: n_left_only + n_shared]), np.sort(values[n_left_only:])],
            key=len,
        )
        partitions = shingles.partition_sets(sets, threshold)
        keys = defaultdict(set)
        for set_index, key in zip(
            np.repeat(partitions.sets, partitions.needed),
            partitions.keys[partitions.first(partitions.keys % 5)],
        ):
            keys[set_index].add(key)
        assert keys[0] & keys[1]
        assert list(
            shingles.find_similar_in_tile(sets, np.arange(2), threshold, True)
        ) == [(0, 1, n_shared)]


def test_bitmaps_prune_unrelated_sets_and_near_duplicates_need_one_intersection_each(
    monkeypatch,
):
    overlap_calls = []

    def spy_overlap(left, right, overlap=shingles.overlap):
        overlap_calls.append(1)
        return overlap(left, right)

    monkeypatch.setattr(shingles, "overlap", spy_overlap)
    unrelated = list(
        np.sort(
            np.random.default_rng(0).integers(2**64, size=(200, 100), dtype=np.uint64)
        )
    )
    sets = [
        np.delete(unrelated[0], drop_index) for drop_index in range(100)
    ] + unrelated
    assert (
        len(
            list(
                shingles.find_similar_in_tile(
                    sets, np.arange(300), Fraction(4, 5), False
                )
            )
        )
        == len(overlap_calls)
        == 100
    )


def test_groups_are_exact_when_blocks_are_split_into_many_chunks(spark):
    texts = make_near_duplicate_texts()
    result = jaccard.find_similar_groups(
        documents(spark, texts).repartition(3), 4, 0.85, piece_weight=4000
    )
    expected = expected_groups(dict(enumerate(texts)), 4, 85)
    assert 20 < len({row[2] for row in expected}) < len(texts) / 2
    assert_same_rows(collect_tuples(result), expected)


def test_finds_all_pairs_without_broadcasts_or_common_keys(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(jaccard, "_MAX_COMMON_KEYS", 3)
    texts = make_near_duplicate_texts()
    result = jaccard.find_similar_pairs(documents(spark, texts), piece_weight=12_000)
    sets = [shingle_set(text, 5) for text in texts]
    assert_same_rows(
        collect_tuples(result.members),
        [
            (doc_id, sets.index(doc_shingles))
            for doc_id, doc_shingles in enumerate(sets)
        ],
    )
    expected_pairs = brute_force_similar_pairs(
        {sets.index(doc_shingles): doc_shingles for doc_shingles in sets}, 80
    )
    assert_same_rows(
        collect_tuples(result.pairs),
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in expected_pairs
        ],
    )


def test_edge_case_rows(spark):
    at_threshold = words("tie", 23)
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "One\vTWO", 1, -5),
        (-5, " one two ", 1, -5),
        (6, "one\N{NO-BREAK SPACE}two", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (None, "one two", 1, None),
        (9, " ".join(at_threshold), 20, 9),
        (10, " ".join(at_threshold[:20]), 17, 9),
        (10, " ".join(at_threshold[:20]), 17, 9),
        (11, " ".join(at_threshold[4:]), 16, 11),
        (9, "", 0, 9),
        (11, "", 0, 11),
        (12, VERY_LONG_TEXT, 20_000, 12),
        (2**62, VERY_LONG_TEXT + " more", 20_001, 12),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [row[:2] for row in rows]),
        "component_id",
        "n_shingles",
        "block",
    )
    assert_same_rows(
        collect_tuples(jaccard.find_similar_groups(docs, 4, 0.85)),
        [(row[0], *row[2:]) for row in rows],
    )


def test_empty_input(spark):
    assert jaccard.find_similar_groups(documents(spark, [])).count() == 0


def test_near_duplicate_groups_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert_same_rows(
        collect_tuples(plans.near_duplicate_groups(spark, sample_dir)),
        expected_groups(texts, 4, 85),
    )
