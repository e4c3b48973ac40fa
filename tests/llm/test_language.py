"""Test rank-order n-gram language identification against a reference implementation. All sentences are synthetic."""

import re
import zlib
from collections import Counter

import pytest

from codeloom.llm import plans
from codeloom.llm.language import Profiles, identify_language, learn_profiles
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support.tables import read_rows, collect_tuples

TRAINING_SAMPLES = [
    ("The weather is fine, and the children are in the garden.", "en"),
    ("They think that this is the thing.", "en"),
    ("They think that this is the thing.", "en"),
    ("Über den Dächern scheint die Sonne, und die Kinder spielen draußen.", "de"),
    ("Über den Dächern scheint die Sonne, und die Kinder spielen draußen.", "gsw"),
    ("Сегодня хорошая погода 𝒳 и дети играют в саду.", "ru"),
    ("nothing is learned from this", None),
    (None, "xx"),
    ("123", "xx"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        counts.update(
            f" {word} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) + 3 - n)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_language(text, profiles, size):
    if not (text_profile := build_ngram_profile([text or ""], size)):
        return "und", 0
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                for rank, ngram in enumerate(text_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, pytest.approx(1 - distance / len(text_profile) / size)


def test_profiles_and_distances_on_edge_case_rows(spark):
    profiles = learn_profiles(
        with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, [(None, *row) for row in TRAINING_SAMPLES]),
            "gram",
        ),
        size=60,
    )
    languages = ["de", "en", "gsw", "ru"]
    assert profiles.ranked == {
        language: build_ngram_profile(
            [text for text, lang in TRAINING_SAMPLES if lang == language], 60
        )
        for language in languages
    }

    mixed_language_text = "the thing " * 100_000 + "хорошая погода " * 150_000
    texts = [
        None,
        "",
        "12 + 3 😀",
        "THE THING",
        "THE THING",
        "die Dächer",
        "погода",
        "中文",
        "a",
        mixed_language_text,
    ]
    result = collect_by_id(
        identify_language(
            with_conflicting_columns(documents(spark, texts), "score", "lang_pred"),
            profiles,
        )
    )
    predictions = [
        (result[n]["lang_pred"], result[n]["score"]) for n in range(len(texts))
    ]
    assert predictions == [
        find_nearest_language(text, profiles.ranked, 60) for text in texts
    ]
    assert [predictions[n][0] for n in (2, 3, 5, 7, 9)] == [
        "und",
        "en",
        "de",
        "de",
        "ru",
    ]


def test_empty_input(spark):
    empty_profiles = learn_profiles(documents(spark, []))
    assert collect_tuples(
        identify_language(documents(spark, ["word"]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_tuples(identify_language(documents(spark, []), empty_profiles)) == []


@pytest.mark.parametrize("lessons", [TRAINING_SAMPLES, []])
def test_profiles_save_load_round_trip(spark, tmp_path, lessons):
    profiles = learn_profiles(
        table(spark, "text string, lang string", lessons), size=40
    )
    profiles.save(spark, str(tmp_path))
    assert Profiles.load(spark, str(tmp_path)) == profiles


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    result = collect_by_id(plans.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    held_out = [
        row
        for row in read_rows(sample_dir, "documents")
        if result[row["doc_id"]]["held_out"]
    ]
    assert sum(
        result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
