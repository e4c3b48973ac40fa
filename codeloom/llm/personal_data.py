"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original text and the text normalised by the transducers in `disguises`.
Additional matches from the second pass are mapped back to original offsets. All steps run in linear time.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import ArrayType

from codeloom.llm.batches import with_kernel_columns, sanitize_text
from codeloom.llm.disguises import IDENTIFIER_PREFILTER, normalise
from codeloom.schemas import BOOLEAN, LONG, STRING, struct

KINDS = ["email", "ip", "card", "phone"]
SPAN = struct(kind=STRING, start=LONG, end=LONG, value=STRING, disguised=BOOLEAN)

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `spans` and `redacted`, the text with each span replaced by a placeholder such as `[EMAIL]`.

    Each span has a `kind`, `start` and exclusive `end` code-point offsets into the original text, the
    normalised identifier as `value`, and a `disguised` flag for obfuscated matches. Spans are sorted in
    `KINDS` order, then by position. Unobfuscated spans of the same kind never overlap. Overlapping spans
    are merged under the first span's placeholder.

    Texts are never truncated. Null and empty texts have no spans and are returned unchanged. Rows are
    processed independently, so duplicates get identical results and empty input produces empty output.
    Existing `spans` and `redacted` columns are overwritten.
    """
    scanned = with_kernel_columns(
        docs,
        _scan,
        [sanitize_text(text)],
        struct(spans=ArrayType(SPAN), redacted=STRING),
    )
    return scanned.withColumn(
        "redacted", coalesce("redacted", col(text).cast("string"))
    )


def find_spans(text: str) -> list[Span]:
    spans = {
        (kind, start, end): (text[start:end], False)
        for kind, start, end in _detect_identifiers(text)
    }
    normalised = normalise(text)
    if normalised.text != text:
        matches = list(_detect_identifiers(normalised.text))
        for kind, start, end in matches + list(
            _find_unprefixed_phones(normalised.text, matches)
        ):
            source_start, source_end = normalised.source_span(start, end)
            value = normalised.text[start:end]
            if value != text[source_start:source_end]:
                spans.setdefault((kind, source_start, source_end), (value, True))
    return sorted(
        (Span(*key, *details) for key, details in spans.items()),
        key=lambda s: (KINDS.index(s.kind), s),
    )


def redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _scan(texts: pa.Array) -> tuple[list, list]:
    """Return the spans and redacted text for each row. Unchanged texts are None to avoid sending them back."""
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, IDENTIFIER_PREFILTER)
    ).to_pylist():
        text = texts[index].as_py()
        if row_spans := find_spans(text):
            spans[index], redacted[index] = row_spans, redact(text, row_spans)
    return spans, redacted


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_emails(text))
    yield from (
        ("ip", *match.span()) for match in _IP.finditer(text) if _is_ip(match[0])
    )
    yield from (
        ("card", *match.span())
        for match in _NUMBER.finditer(text)
        if _is_card(match[0])
    )
    yield from (
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if _is_phone(match[0])
    )


def _find_unprefixed_phones(
    text: str, existing_matches: list[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    """Yield phone-length numbers without a leading plus sign. The caller keeps only those that were obfuscated."""
    matched_ends = {end for _, _, end in existing_matches}
    for match in _NUMBER.finditer(text):
        if (
            match.end() not in matched_ends
            and match[0].isdigit()
            and _is_phone(match[0])
        ):
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain. A forward search is quadratic in word length."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _digits(number: str) -> list[int]:
    return [int(character) for character in number if character in digits]


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    values = _digits(number)
    doubled = (sum(divmod(2 * value, 10)) for value in values[-2::-2])
    return 13 <= len(values) <= 19 and (sum(values[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= len(_digits(number)) <= 15
