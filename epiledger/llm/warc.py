"""Build WARC 1.1 records from pages, and read and write standard WARC files.

A record is stored as two binary columns. ``head`` is the WARC header and any HTTP header, byte for
byte, and ``payload`` is the rest of its content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    left,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    when,
)

from epiledger.llm.batches import MAX_SLICE_BYTES

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema({"head": pa.binary(), "payload": pa.binary()})
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def build_record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """Build a deterministic record id from which ``parse_page_id`` can recover the page id."""
    capture_hash = left(sha2(concat_ws(" ", digest, url), 256), lit(32))
    return format_string("<urn:page:%s:%s>", page_id.cast("string"), capture_hash)


def parse_page_id(record_id: Column) -> Column:
    """Return the page id from an id created by ``build_record_id``, or null if there is none."""
    return regexp_extract(record_id, r"\A<urn:page:(-?[0-9]+):", 1).try_cast("long")


def build_page_headers(
    record_id: Column,
    url: Column,
    digest: Column,
    payload_size: Column,
    refers_to: Column,
    date: datetime,
) -> Column:
    """Build the headers of an HTML response, or of a revisit record if ``refers_to`` is not null.

    Line breaks in the URL are percent-encoded, and a null URL becomes ``about:blank``.
    """
    is_revisit = refers_to.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    target_uri = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
            "WARC-Date": lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha256:"), digest),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": refers_to,
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(payload_size),
        },
    )
    return concat(warc_header, http_header).cast("binary")


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null. Field names are case-insensitive."""
    warc_header = substring_index(head.cast("string"), RECORD_END, 1)
    value = regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory, using Spark's commit protocol."""
    serialized = records.select(concat("head", "payload").cast("string"))
    serialized.write.text(path, compression=compression, lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all plain or gzipped WARC files under ``path``. Raises on a corrupt file.

    A task loads a whole raw file into memory, then decompresses and parses it in small batches.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = io.BytesIO(content)
            for record in _iter_records(
                gzip.open(stream) if content[:2] == _GZIP_MAGIC else stream
            ):
                records.append(record)
                batch_bytes += len(record["head"]) + len(record["payload"])
                if batch_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select("content").mapInArrow(
        parse_files, "head binary, payload binary"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def _iter_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"A WARC record is cut short: {header[:200]!r}")
        payload_offset = (
            _BLANK_LINE_PATTERN.search(block).end()
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else 0
        )
        yield {
            "head": header + block[:payload_offset],
            "payload": block[payload_offset:],
        }
