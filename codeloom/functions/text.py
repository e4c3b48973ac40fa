"""Decode, measure and normalise source text using Python's Unicode rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
)

# Line terminators recognised by `str.splitlines`, other than LF.
_OTHER_LINE_ENDS = r"\x0b\f\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}"
# The remaining whitespace that `str.strip` removes: tab, unit separator and Unicode space separators.
_HORIZONTAL_WHITESPACE = r"[\t\x1f \xa0[\x{1680}-\x{3000}&&\p{Zs}]]"


def _replace_with_lf(text: Column, line_ending: str) -> Column:
    return replace(text, lit(line_ending), lit("\n"))


def decode_utf8_lenient(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def has_invalid_utf8(content: Column) -> Column:
    return ~is_valid_utf8(content.cast("string"))


def decode_source(content: Column) -> Column:
    """Decode a file leniently as UTF-8 and convert CRLF and CR to LF, preserving any byte-order mark."""
    return _replace_with_lf(
        _replace_with_lf(decode_utf8_lenient(content), "\r\n"), "\r"
    )


def byte_length(value: Column) -> Column:
    return octet_length(value).cast("long")


def line_count(text: Column) -> Column:
    """Count lines, ignoring a trailing line terminator. Empty text counts as one line."""
    return (
        regexp_count(
            _replace_with_lf(text, "\r\n"), lit(rf"[\n{_OTHER_LINE_ENDS}](?!\z)")
        ).cast("long")
        + 1
    )


def normalize_text(text: Column) -> Column:
    """Strip the text, remove trailing whitespace from each line and convert line endings to LF."""
    lf_text = regexp_replace(
        _replace_with_lf(text, "\r\n"), f"[{_OTHER_LINE_ENDS}]", "\n"
    )
    # Match only from the start of a whitespace run to keep the regex linear-time on very long runs.
    trimmed = regexp_replace(
        lf_text,
        rf"{_HORIZONTAL_WHITESPACE}(?<!{_HORIZONTAL_WHITESPACE}.){_HORIZONTAL_WHITESPACE}*+(?=\n|\z)",
        "",
    )
    return regexp_replace(
        rtrim(trimmed, lit("\n")), rf"\A[\n{_HORIZONTAL_WHITESPACE}]++", ""
    )
