"""Read and write WARC archives that store each record as a separate gzip member.

Tasks stream archives through PyArrow filesystems, so a file can be much larger than memory.
The directory must be accessible from every executor. Reads are parallelized across files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from plantgauge.llm.sparse_join import sparse_lookup
from plantgauge.sources import files
from plantgauge.sources.workspace import materialize

ARCHIVE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 30

# Constants defined by the WARC 1.1 and gzip formats.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "refers_to_page": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new archives in ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a
    response record, and the others become revisit records with no payload. Duplicate rows produce
    duplicate records. Null IDs sort last. A null ``html`` becomes an empty payload, a null ``url``
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored.

    An archive is renamed to its final path only when complete, and a retried task overwrites its own
    archives, so executor loss leaves no partial or duplicate archives.

    Returns:
        ``archive`` and ``n_records`` for each file written. Files roll over at ``archive_bytes``.
    """
    spark = pages_df.sparkSession
    files.make_folder(spark, output_dir)
    prefix = f"{files.qualify_path(spark, output_dir)}/{uuid.uuid4().hex}"
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", unhex(sha2("payload", 256)))
    originals_df = materialize(
        payloads_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            archive_uri = f"{prefix}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            n_records = _write_archive(
                archive_uri, chain([first_member], members), archive_bytes
            )
            yield pa.record_batch({"archive": [archive_uri], "n_records": [n_records]})

    records_df = sparse_lookup(payloads_df, originals_df, "content", "left").drop(
        "content"
    )
    return materialize(
        records_df.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in a directory or glob pattern, returning one row per record.

    Each record is validated against its ``Content-Length`` and any declared block and payload digests.
    A record that is invalid, truncated or larger than ``max_record_bytes`` produces a row with only
    ``archive``, ``offset`` and ``error`` set, and reading resumes at the next gzip member.

    Returns:
        Those three columns, then ``record_type``, ``record_id``, ``page_id``, ``url``, ``date``,
        ``refers_to`` (a record ID), ``refers_to_page``, ``payload_bytes``, ``payload_digest`` and
        ``payload``. Revisit records have the original payload's size and digest, but a null payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive_uri in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for record, record_bytes in _read_records(archive_uri, max_record_bytes):
                records.append(record)
                buffered_bytes += record_bytes
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    archives_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return archives_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it references, leaving it null if that record is missing."""
    records_df = materialize(records_df)
    referenced_ids_df = (
        records_df.where(col("record_type") == "revisit").select("refers_to").distinct()
    )
    payloads_df = records_df.select(
        col("record_id").alias("refers_to"), "payload"
    ).join(referenced_ids_df, "refers_to", "left_semi")
    payloads_df = materialize(
        payloads_df.groupBy("refers_to").agg(any_value("payload").alias("stored"))
    )
    joined_df = sparse_lookup(records_df, payloads_df, "refers_to", "left")
    return joined_df.withColumn("payload", coalesce("payload", "stored")).select(
        *records_df.columns
    )


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original not in (None, page_id)
    payload_digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )

    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{payload_digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields |= {
            "WARC-Refers-To": build_record_id(original),
            "Refers-To-Page-ID": original,
        }
    return gzip.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def _write_archive(
    archive_uri: str, members: Iterator[bytes], archive_bytes: int
) -> int:
    """Write gzip members until the archive reaches ``archive_bytes``, and return the number written."""
    filesystem, path = _resolve_filesystem(archive_uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.open")
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            n_records += 1
            if stream.tell() >= archive_bytes:
                break
    filesystem.move(temp_path, path)
    return n_records


def _read_records(
    archive_uri: str, max_record_bytes: int
) -> Iterator[tuple[dict, int]]:
    """Yield each record in an archive as a row, along with its size in bytes."""
    filesystem, path = _resolve_filesystem(archive_uri)
    with filesystem.open_input_file(path) as stream:
        buffer, in_corrupt_region = b"", False
        while buffer := buffer or stream.read(_READ_BYTES):
            location = {"archive": archive_uri, "offset": stream.tell() - len(buffer)}
            try:
                record, buffer = _decompress_member(stream, buffer, max_record_bytes)
            except zlib.error as error:
                # Corrupt bytes can resemble a gzip header, so report each corrupt region only once.
                if not in_corrupt_region:
                    yield {**location, "error": str(error)}, _READ_BYTES
                buffer, in_corrupt_region = (
                    _find_next_member(stream, location["offset"] + 1),
                    True,
                )
                continue
            in_corrupt_region = False
            try:
                yield location | _parse_record(record), len(record)
            except ValueError as error:
                yield {**location, "error": str(error)}, len(record)


def _decompress_member(
    stream: pa.NativeFile, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts with ``buffer``. Return the record and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    record = bytearray()
    while buffer:
        record += decompressor.decompress(buffer, max_bytes + 1 - len(record))
        if len(record) > max_bytes:
            raise zlib.error(f"the record has more than {max_bytes} bytes")
        if decompressor.eof:
            return bytes(record), decompressor.unused_data
        buffer = stream.read(_READ_BYTES)
    raise zlib.error("the archive ends within a record")


def _find_next_member(stream: pa.NativeFile, offset: int) -> bytes:
    """Scan from ``offset`` for the gzip magic bytes and return the buffered bytes from the match onward."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            return window[window.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/1."):
        raise ValueError("the member is not a WARC record")
    fields, body = _split_header(record)
    content_length = _parse_bigint(fields.get("content-length"))
    if (
        content_length is None
        or content_length < 0
        or body[content_length:] != _BLANK_LINE
    ):
        raise ValueError("the record does not end where its Content-Length says")

    block = body[:content_length]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)
    is_revisit = fields.get("warc-type") == "revisit"
    _verify_digest(block, fields, "warc-block-digest")
    if not is_revisit:
        _verify_digest(payload, fields, "warc-payload-digest")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_bigint(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_page": _parse_bigint(fields.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_bigint(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": None if is_revisit else payload,
    }


def _verify_digest(data: bytes, fields: Mapping[str, str], field_name: str) -> None:
    if field_name in fields:
        algorithm, _, expected = fields[field_name].partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
        if expected.upper().rstrip("=") not in (
            actual.hex().upper(),
            base64.b32encode(actual).decode().rstrip("="),
        ):
            raise ValueError(f"{field_name} does not match")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the message body. The first line is skipped."""
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_bigint(text: str | None) -> int | None:
    """Parse a field as a bigint, returning None if it is missing, malformed or out of range."""
    number = int(text) if text and text.removeprefix("-").isdecimal() else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
