"""Web archive derivatives: a metadata record (WAT) and a plain-text conversion (WET) for each response."""

import io
import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left

from codeloom.llm import warc_format
from codeloom.llm.batches import SLICE_BYTES, with_kernel_columns, make_row_kernel
from codeloom.llm.html_text import Page, parse_page
from codeloom.llm.warc_format import (
    Message,
    has_digest_mismatch,
    digest,
    format_record,
    parse_message,
)
from codeloom.schemas import BINARY, STRING, struct
from codeloom.sources.checkouts import FileSystemCache
from codeloom.workspace import materialize, scratch_scope


class Derivatives(NamedTuple):
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    metadata_id: str | None = None
    metadata_record: str | None = None
    conversion_id: str | None = None
    conversion_record: str | None = None
    problem: str | None = None


def build_derivatives(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Add the `Derivatives` fields as string columns to a DataFrame with one WARC record per row, without a shuffle.

    Both derived records reference their response in `WARC-Refers-To` and keep its URI and date. The metadata
    record references the conversion in `WARC-Concurrent-To`. Its JSON contains all of the response's WARC and HTTP
    headers and digests, plus the page's title, meta tags and links. IDs are deterministic, so reruns are
    byte-identical and duplicate rows get the same results. Pages are converted in full regardless of length; an
    empty body produces an empty conversion.

    No rows are dropped; errors are reported in `problem`. `malformed` (including null and empty records) and
    `not_a_response` rows have no derivatives. `not_text` and `undecodable` rows have metadata only. `truncated` and
    `digest_mismatch` rows are converted as is. Empty input produces empty output, and existing columns with the
    same names are replaced.
    """
    schema = struct(**dict.fromkeys(Derivatives._fields, STRING))
    return with_kernel_columns(
        records, make_row_kernel(derive), [col(record_column).cast("binary")], schema
    )


def read_records(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """Read plain or gzip WARC files into one row per record, with `path` and `record` columns.

    Spark lists the files and assigns them to tasks by size. Tasks stream each file through Arrow, buffering a few
    megabytes of records regardless of file size. Disable `stream` for file systems that only Hadoop can
    open; each file is then loaded fully into memory and must be under 2 GB.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystemCache()
        for batch in batches:
            for row, uri in enumerate(batch["path"].to_pylist()):
                raw = (
                    _open_input_stream(file_systems, uri)
                    if stream
                    else pa.BufferReader(batch["content"][row].as_buffer())
                )
                with io.BufferedReader(raw, SLICE_BYTES) as file:
                    for records in _batch_records(warc_format.split_records(file)):
                        yield pa.record_batch(
                            {"path": [uri] * len(records), "record": records}
                        )

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(["path"] if stream else ["path", "content"])
    )
    return files.mapInArrow(split_files, struct(path=STRING, record=BINARY))


def write_derivatives(derivatives: DataFrame, path: str) -> None:
    """Write the records as gzip WARC files to new `metadata` and `conversion` directories under `path`."""
    with scratch_scope():
        derivatives = materialize(
            derivatives.select("metadata_record", "conversion_record"), "derivatives"
        )
        for column in derivatives.columns:
            # Strip each record's trailing line feed, since the text writer appends one.
            lines = derivatives.dropna(subset=column).select(
                left(column, F.length(column) - 1)
            )
            lines.write.text(
                f"{path}/{column.removesuffix('_record')}",
                compression="gzip",
                lineSep="\n",
            )


def derive(data: bytes | None) -> Derivatives:
    record = parse_message(data or b"")
    warc_headers = record.values
    length = warc_format.block_length(record)
    refers_to = warc_headers.get("warc-record-id")
    uri = warc_headers.get("warc-target-uri")
    if length is None or not refers_to:
        return Derivatives(refers_to, uri, problem="malformed")
    if warc_headers.get("warc-type") != "response":
        return Derivatives(refers_to, uri, problem="not_a_response")

    block = record.rest[:length]
    non_http_response = Message(
        "", [], {"content-type": warc_headers.get("content-type", "")}, block
    )
    response = parse_message(block) if block.startswith(b"HTTP/") else non_http_response
    block_digest = warc_headers.get("warc-block-digest") or digest(block)
    payload_digest = warc_headers.get("warc-payload-digest") or digest(response.rest)
    page, problem = _parse_response_page(response)
    if len(block) < length or "warc-truncated" in warc_headers:
        problem = problem or "truncated"
    elif has_digest_mismatch(block_digest, block):
        problem = problem or "digest_mismatch"

    def build_headers(record_type: str) -> dict[str, str | None]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {block_digest} {record_type}').urn}>",
            "WARC-Date": warc_headers.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
        }

    conversion_id = conversion = None
    if page:
        fields = build_headers("conversion") | {
            "Content-Type": "text/plain; charset=utf-8"
        }
        conversion_id = fields["WARC-Record-ID"]
        conversion = format_record(fields, page.text)
    fields = build_headers("metadata") | {
        "WARC-Concurrent-To": conversion_id,
        "Content-Type": "application/json",
    }
    payload = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest,
        "HTTP-Response-Metadata": _build_metadata(response, payload_digest, page),
    }
    envelope = {
        "Format": record.first_line,
        "WARC-Header-Metadata": _group_fields_by_name(record),
        "Payload-Metadata": payload,
    }
    metadata = format_record(fields, json.dumps({"Envelope": envelope}))
    metadata_id = fields["WARC-Record-ID"]
    return Derivatives(
        refers_to,
        uri,
        payload_digest,
        metadata_id,
        metadata,
        conversion_id,
        conversion,
        problem,
    )


def _parse_response_page(response: Message) -> tuple[Page | None, str | None]:
    """Return `(page, None)` on success or `(None, problem)` on failure. The content type defaults to HTML."""
    content_type = response.values.get("content-type", "").lower() or "text/html"
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    if not is_html and not content_type.startswith("text/"):
        return None, "not_text"
    try:
        text = warc_format.decode_text(warc_format.decode_body(response), content_type)
    except ValueError:
        return None, "undecodable"
    return parse_page(text) if is_html else Page(text, None, [], []), None


def _build_metadata(response: Message, payload_digest: str, page: Page | None) -> dict:
    metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
        ),
        "Headers": _group_fields_by_name(response),
        "Entity-Length": len(response.rest),
        "Entity-Digest": payload_digest,
    }
    if page:
        metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return metadata


def _group_fields_by_name(message: Message) -> dict[str, str | list[str]]:
    """Map each header name to its value, or to a list of values if the header is repeated."""
    values_by_name = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _open_input_stream(file_systems: FileSystemCache, uri: str) -> pa.NativeFile:
    file_system, location = file_systems.locate(*uri.rsplit("/", 1))
    return file_system.open_input_stream(location, compression=None)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
