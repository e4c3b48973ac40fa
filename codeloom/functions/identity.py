"""Deterministic, content-based identifiers that are independent of position, commit and time."""

from collections.abc import Collection, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    lit,
    lower,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substr,
    substring,
    unhex,
    url_decode,
    when,
)

from codeloom.schemas import EDGE_PROPERTIES_SCHEMA

ID_COLUMNS = (
    "element_id",
    "parent_id",
    "edge_id",
    "source_id",
    "target_id",
    "commit_sha",
)
# The first byte of a packed ID is a tag that identifies the payload encoding.
_DIGEST, _VERBATIM = b"#", b"="
# The control characters for which JSON has a two-character escape.
_SHORT_ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def stable_hash(*parts: Column) -> Column:
    """Return the hex SHA-1 of the NUL-terminated parts. A null part is hashed as the string `None`."""
    return sha1(
        concat_ws("\0", *(coalesce(part, lit("None")) for part in parts), lit(""))
    )


def content_hash(path: Column, normalized_text: Column) -> Column:
    """Hash a file's path and text, so copies at different paths hash differently. Null text returns null."""
    return when(normalized_text.isNotNull(), stable_hash(path, normalized_text))


def blob_id(content: Column) -> Column:
    """Return a binary SHA-256 of the content for use as a join key. Null content returns empty bytes."""
    return unhex(coalesce(sha2(content, 256), lit("")))


def canonical_json(entries: Mapping[str, Column]) -> Column:
    """Serialise non-null strings like `json.dumps(entries, sort_keys=True)`, with its spacing and ASCII escapes."""
    members = [
        concat(lit(f'"{name}": '), _quote(entries[name])) for name in sorted(entries)
    ]
    text = concat(lit("{"), concat_ws(", ", *members), lit("}"))
    return when(
        concat_ws("", *entries.values()).rlike("[^ -~]"), _escape_to_ascii(text)
    ).otherwise(text)


def _quote(text: Column) -> Column:
    for char in '\\"':
        text = replace(text, lit(char), lit(f"\\{char}"))
    return concat(lit('"'), text, lit('"'))


def _escape_to_ascii(json_text: Column) -> Column:
    """Unicode-escape every UTF-16 code unit, then restore printable ASCII and short escapes via URL decoding.

    This avoids a per-character lambda, so the expression remains eligible for whole-stage codegen.
    """
    escaped = regexp_replace(
        lower(F.hex(encode(json_text, "UTF-16BE"))), "....", r"\\u$0"
    )
    for char, short_escape in _SHORT_ESCAPES.items():
        escaped = replace(escaped, lit(f"\\u{ord(char):04x}"), lit(quote(short_escape)))
    return url_decode(regexp_replace(escaped, r"\\u00([2-6].|7[^f])", "%$1"))


def edge_id() -> Column:
    """Compute the edge ID from the columns of an edge event."""
    properties = canonical_json(
        {name: col("properties")[name] for name in EDGE_PROPERTIES_SCHEMA.names}
    )
    return stable_hash(
        *map(col, ["repo", "file_path", "edge_type", "source_id", "target_id"]),
        properties,
    )


def pack_id(identifier: Column) -> Column:
    """Losslessly encode an ID as binary. This halves the size of a hex SHA-1, which compresses poorly in shuffles."""
    digest = when(
        identifier.rlike(r"\A[0-9a-f]{40}\z"), concat(lit(_DIGEST), unhex(identifier))
    )
    return digest.otherwise(concat(lit(_VERBATIM), identifier.cast("binary")))


def unpack_id(packed: Column) -> Column:
    """Decode an ID encoded by `pack_id`."""
    payload = substr(packed, lit(2))
    return when(
        substring(packed, 1, 1) == lit(_DIGEST), lower(F.hex(payload))
    ).otherwise(payload.cast("string"))


def pack_ids(df: DataFrame, columns: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Apply `pack_id` to each of `columns` present in the DataFrame."""
    return df.withColumns(
        {name: pack_id(col(name)) for name in df.columns if name in columns}
    )


def unpack_ids(df: DataFrame, columns: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Decode the ID columns encoded by `pack_ids`."""
    return df.withColumns(
        {name: unpack_id(col(name)) for name in df.columns if name in columns}
    )
