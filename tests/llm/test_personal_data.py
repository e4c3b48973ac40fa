"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from codeloom.llm import plans
from codeloom.llm.disguises import IDENTIFIER_PREFILTER, normalise
from codeloom.llm.personal_data import find_personal_data, find_spans
from tests.llm.support import (
    VERY_LONG_TEXT,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, collect_tuples


def luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    checksum = sum(
        digit if index % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for index, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(re.sub(r"\D", "", candidate)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    "disguised, kind, value",
    [
        ("kim [at] example [dot] org", "email", "kim@example.org"),
        ("kim(AT)mail.example.org", "email", "kim@mail.example.org"),
        ("kim dot lee at example dot co dot uk", "email", "kim.lee@example.co.uk"),
        ("kim_at_example_dot_org", "email", "kim@example.org"),
        ("kim AT example.org", "email", "kim@example.org"),
        ("kim.63 at mail1.example.org", "email", "kim.63@mail1.example.org"),
        ("kim @ example.org", "email", "kim@example.org"),
        (
            "k\N{ZERO WIDTH SPACE}im＠ex\N{CYRILLIC SMALL LETTER A}mple。org",
            "email",
            "kim@example.org",
        ),
        ("ﬁn@example.org", "email", "fin@example.org"),
        ("one nine two dot zero dot two dot Seven", "ip", "192.0.2.7"),
        ("192[.]0[.]2[.]7", "ip", "192.0.2.7"),
        ("４１１１ 𝟏𝟏𝟏𝟏 ١١١١–1111", "card", "4111 1111 1111-1111"),
        ("four one one one 1111 1111 one-one-one-one", "card", "4111 1111 1111 1111"),
        (
            "plus one (five five five) zero one zero, nine nine nine nine",
            "phone",
            "+1 (555) 0109999",
        ),
        ("five five five zero one zero nine nine nine nine", "phone", "5550109999"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(disguised, kind, value):
    prefix = "😀 ﬂy\N{SOFT HYPHEN}ing, two or three: "
    spans = [span for span in find_spans(f"{prefix}{disguised}; ok") if span.disguised]
    assert spans == [(kind, len(prefix), len(prefix + disguised), value, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Read more at example.org today.",
        "We met at noon, at the dot of twelve; one or two came.",
        "SEE US AT EXAMPLE.ORG",
        "Order 5550109999 costs nine euros.",
        "Это обычный текст. Version 1.2.3 at last.",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_random_texts_match_reference_spans_without_prefilter_false_negatives():
    rng = random.Random(0)
    fragments = [
        *"@..-+ (a",
        "b.c",
        "1",
        "25",
        "256",
        "00",
        "4111",
        "1111",
        "+12345",
        "1.2.",
        " at ",
        " dot ",
        "[at]",
    ]
    fragments += [
        "(.)",
        "_at_",
        "-dot-",
        " AT ",
        " one ",
        "plus ",
        "\N{ZERO WIDTH SPACE}",
        "７",
        "é",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(20_000)
    ]
    span_count = 0
    for text, passes_prefilter in zip(
        texts,
        pc.match_substring_regex(pa.array(texts), IDENTIFIER_PREFILTER).to_pylist(),
    ):
        spans = find_spans(text)
        assert [
            span[:3] for span in spans if not span.disguised
        ] == find_reference_spans(text)
        assert passes_prefilter or not spans
        assert all(0 <= span.start < span.end <= len(text) for span in spans)
        span_count += len(spans)
    assert span_count > 500


def test_unchanged_characters_map_to_source_offsets():
    text = "ﬁ x [at] y\N{ZERO WIDTH SPACE} dot z seven w"
    normalised = normalise(text)
    for letter in "xyzw":
        offset = normalised.text.index(letter)
        assert normalised.source_span(offset, offset + 1) == (
            text.index(letter),
            text.index(letter) + 1,
        )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1", " at a", "a."])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert not [span for span in find_spans(unit * 100_000) if span.kind != "ip"]


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a@b.c 192.0.2.7",
        "a@b.c 192.0.2.7",
        f"{VERY_LONG_TEXT} k\N{CYRILLIC SMALL LETTER A}t@example.org",
    ]
    result = collect_by_id(
        find_personal_data(
            with_conflicting_columns(documents(spark, texts), "SPANS", "redacted")
        )
    )
    assert [result[n]["redacted"] for n in range(5)] == [
        None,
        "",
        *["[EMAIL] [IP]"] * 2,
        f"{VERY_LONG_TEXT} [EMAIL]",
    ]
    assert [len(result[n]["spans"]) for n in range(5)] == [0, 0, 2, 2, 2]
    assert result[0]["key"] == "mine"
    assert collect_tuples(find_personal_data(documents(spark, []))) == []


def test_personal_data_spans_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = find_reference_spans(row["text"] or "")
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
                0,
            )
        )
    assert_same_rows(
        collect_tuples(plans.personal_data_spans(spark, sample_dir)), expected
    )
