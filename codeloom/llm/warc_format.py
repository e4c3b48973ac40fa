"""Minimal WARC (ISO 28500) and HTTP support for parsing and serializing individual records."""

import base64
import codecs
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

RECORD_END = "\r\n\r\n"
# Decompressed size limit. Bodies that exceed it are reported as errors instead of being fully decompressed.
MAX_BODY_BYTES = 2**28

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9A-Fa-f]{1,16})[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    values: dict[str, str]
    rest: bytes


def parse_message(data: bytes) -> Message:
    """Parse a WARC record or HTTP response.

    `fields` preserves header order, case and duplicates. `values` maps each lowercased name to its first value.
    """
    head, *rest = _BLANK_LINE.split(data, 1)
    try:
        first_line, *lines = head.decode().split("\n")
    except UnicodeDecodeError:
        first_line, *lines = head.decode("latin-1").split("\n")
    fields = []
    for line in lines:
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return Message(
        first_line.strip(),
        fields,
        {name.lower(): value for name, value in fields[::-1]},
        b"".join(rest),
    )


def block_length(record: Message) -> int | None:
    length = record.values.get("content-length", "")
    is_valid = (
        record.first_line.startswith("WARC/")
        and length.isascii()
        and length.isdigit()
        and len(length) < 19
    )
    return int(length) if is_valid else None


def format_record(fields: Mapping[str, str | None], block: str) -> str:
    """Serialize a WARC record, omitting empty fields and adding the digest and length of its UTF-8 block."""
    data = block.encode()
    fields = {
        **fields,
        "WARC-Block-Digest": digest(data),
        "Content-Length": str(len(data)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n{block}{RECORD_END}"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def has_digest_mismatch(expected: str | None, data: bytes) -> bool:
    """Return whether a hex or Base32 digest differs from that of `data`. Missing digests and unknown algorithms return False."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message) -> bytes:
    """Decode the body's transfer and content encodings. Raise ValueError if decoding fails."""
    body = response.rest
    if "chunked" in response.values.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE.match(body):
        chunks, position = [], 0
        while (chunk_header := _CHUNK_SIZE.match(body, position)) and (
            size := int(chunk_header[1], 16)
        ):
            position = min(chunk_header.end() + size, len(body))
            chunks.append(body[chunk_header.end() : position])
        body = b"".join(chunks)
    encoding = response.values.get("content-encoding", "").lower()
    if not body or encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(window_bits)
            try:
                decompressed = decompressor.decompress(body, MAX_BODY_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return decompressed
    raise ValueError(f"cannot undo the content encoding {encoding}")


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header or meta tag charset, in that order, defaulting to UTF-8. Invalid bytes become U+FFFD."""
    bom_charsets = (
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    charset = next(bom_charsets, charset_match[1] if charset_match else "utf-8")
    try:
        # Re-encode to replace the lone surrogates that some codecs produce.
        return body.decode(charset, "replace").encode(errors="replace").decode()
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def split_records(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield the records of a plain or gzip WARC file. Bytes outside any record are yielded as separate fragments."""
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(2).startswith(b"\x1f\x8b")
        else file
    )
    buffer = []
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/") and buffer:
                yield b"".join(buffer)
                buffer = []
            if buffer or line.strip():
                buffer.append(line)
            if buffer and not line.strip():
                remaining = block_length(parse_message(b"".join(buffer))) or 0
                while remaining and (chunk := stream.read(min(remaining, 2**20))):
                    buffer.append(chunk)
                    remaining -= len(chunk)
                yield b"".join(buffer) + (b"" if remaining else RECORD_END.encode())
                buffer = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # Emit a final fragment, even if empty, to signal that the file is truncated or corrupt.
        buffer.append(b"")
    if buffer:
        yield b"".join(buffer)
