"""Transducers that deobfuscate identifiers and map each output character back to its source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

DIGIT_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]

# Cyrillic and Greek letters, and a full stop, that resemble ASCII but are not mapped to it by Unicode normalisation.
HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικορυν", "aikopuv")),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ")),
    "。": ".",
}


class Edit(NamedTuple):
    """Maps the output span `[start, end)` to the input span `[source_start, source_end)` that it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites each match of `pattern` from left to right, leaving all other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = self.output(match)
            if replacement != match[0]:
                start = edits[-1].end + match.start() - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


class NormalisedText(NamedTuple):
    """The output of a chain of transducers, with the edits made at each stage."""

    text: str
    stages: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to its span in the original text."""
        for edits in reversed(self.stages):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _normalise_glyph(match: re.Match) -> str:
    glyph = match[0]
    category = unicodedata.category(glyph)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if category == "Nd":
        return str(unicodedata.decimal(glyph))
    normalised = HOMOGLYPHS.get(glyph) or unicodedata.normalize("NFKC", glyph)
    return normalised if normalised.isascii() else glyph


def _bracketed_pattern(content: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{content}) ?[\])}}>] {{0,3}}"


def _compile(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


# Matches any character except ASCII and the accented Latin-1 letters.
_GLYPH = r"[^\x00-\x7f\xc0-\xff]"
_DIGIT_WORD = "|".join(DIGIT_WORDS)
_LABEL = r"[a-z0-9-]{1,63}+"
_DOT = rf"(?:{_bracketed_pattern(r'dot|[.]')}|[ _-]dot[ _-])(?=[a-z0-9])"
_MAILBOX_END = _compile(
    r"(?:^|[^\w@.-])[a-z]+(?:[0-9]|[._][a-z0-9])(?:[\w.]*[a-z0-9])?\Z"
)


def _normalise_at_sign(match: re.Match) -> str:
    """Replace an obfuscated at sign with "@".

    Ordinary prose also contains "at example.org", so " at " before an unobfuscated domain is replaced only
    if it is uppercase after a non-uppercase character, or follows what looks like an email local part.
    """
    if match["plain"] is None:
        return "@"
    preceding_text = match.string[max(match.start() - 64, 0) : match.start()]
    is_uppercase_marker = match[0] == " AT " and not preceding_text[-1].isupper()
    return (
        "@" if is_uppercase_marker or _MAILBOX_END.search(preceding_text) else match[0]
    )


GLYPHS = Transducer(re.compile(_GLYPH), _normalise_glyph)
# Each match also consumes the separator before the next spelled-out digit, so "one nine two" becomes 192.
SPELLED_DIGITS = Transducer(
    _compile(rf"\b({_DIGIT_WORD})\b(?:(?:,? |-)(?=(?:{_DIGIT_WORD})\b))?"),
    lambda match: str(DIGIT_WORDS.index(match[1].lower())),
)
SPELLED_PLUS = Transducer(_compile(r"\bplus ?(?=[0-9])"), lambda _: "+")
AT_SIGNS = Transducer(
    _compile(
        rf"(?<=[a-z0-9])(?:{_bracketed_pattern('at|@')}| @ |[ _-]at[ _-](?=(?:{_LABEL}\.){{0,8}}[a-z0-9-]{{1,63}}?{_DOT})"
        rf"|(?P<plain> at )(?=(?:{_LABEL}\.){{1,8}}[a-z]{{2,24}}+(?![\w@/]|\.\w)))"
    ),
    _normalise_at_sign,
)
DOTS = Transducer(_compile(rf"(?<=[a-z0-9]){_DOT}"), lambda _: ".")

TRANSDUCERS = (GLYPHS, SPELLED_DIGITS, SPELLED_PLUS, AT_SIGNS, DOTS)

# Every identifier contains a digit or an at sign. Text not matching this RE2 pattern has none, even after normalisation.
IDENTIFIER_PREFILTER = rf"[0-9@]|{_GLYPH}|(?i:\b(?:{_DIGIT_WORD})\b|[\[({{<] ?at|[ _-]at[ _-][a-z0-9-]+(?:\.\S| *[\[({{<]|[ _-]dot))"


def normalise(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalisedText:
    stages = []
    for transducer in transducers:
        text, edits = transducer.rewrite(text)
        stages.append(edits)
    return NormalisedText(text, stages)
