"""Build WARC 1.1 (ISO 28500) records from web pages, and read and write WARC files.

A record is a row with two binary columns. `head` holds the WARC header and, for HTTP traffic, the
HTTP header, each with its terminating blank line. `payload` holds the rest of the record's block.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader, BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.archive import Archive, content_address
from daybook.llm.corpus import shuffle_cleanup, materialise_step
from daybook.llm.grams import CHUNK_BYTES, Batches
from daybook.llm.tasks import map_batches
from daybook.operators.joins import lookup_join
from daybook.sources.files import Folder
from daybook.sources.scratch import temporary_tables

PAGE_ID_FIELD = "Daybook-Page-ID"

_BLANK_LINE = "\r\n\r\n"
_GZIP_LEVEL = 6
# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def archive_pages(
    pages: DataFrame,
    archive: Archive,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Add one record to the archive for each row of `pages` (`page_id`, `url`, `html`).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a `response`, and the others become `revisit` records that refer to it and have no
    payload.

    Null `html` is treated as empty, a null URL becomes `about:blank`, and whitespace in URLs is
    percent-encoded. Null ids sort first. Rows that tie for the largest id are all responses, and
    duplicate rows produce identical records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    with temporary_tables():
        captures = materialise_step(_capture_metadata(pages, payload, captured_at))
        latest = F.max(F.struct("page_id", "uri", "record_id")).alias("original")
        captures = lookup_join(
            captures, captures.groupBy("address").agg(latest), ["address"]
        )
        is_revisit = F.expr(
            f"size >= {min_revisit_bytes} AND NOT page_id <=> original.page_id"
        )
        address = F.when(is_revisit, content_address(F.lit(b""))).otherwise(
            F.col("address")
        )
        heads = captures.select(
            _build_record_head(is_revisit).alias("head"), address.alias("address")
        )
        archive.add(heads, pages.select(payload.alias("payload")))


def _capture_metadata(
    pages: DataFrame, payload: Column, captured_at: datetime
) -> DataFrame:
    """Return the metadata needed to build each page's header, without the payload."""
    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("sha1"),
        content_address(payload).alias("address"),
    )
    name_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "date", "sha1"))
    # Format as a name-based (version 3) UUID, setting the version and variant digits.
    uuid = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn(
        "record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))
    )


def _build_record_head(is_revisit: Column) -> Column:
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("date"),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def _base32(sha1: str) -> Column:
    """Convert a column of 40-digit hex digests to base 32, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _DIGITS, _BASE32)


def header_field(name: str) -> Column:
    """Extract a WARC header field from the `head` column, or null if it is missing."""
    header = F.substring_index(F.col("head").cast("string"), _BLANK_LINE, 1)
    matches = F.regexp_extract_all(
        header, F.lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)")
    )
    return F.get(matches, 0)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return one row of page metadata per record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and
    `url`. Size and digest (SHA-1 in base 32) are computed from the payload. A revisit inherits them
    from the referenced response, whose page id is `refers_to`; they are null if it is missing.
    """
    metadata = records.select(
        header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        F.coalesce(
            header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
        ).alias("capture"),
        F.length("payload").cast("bigint").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    metadata = materialise_step(metadata)
    payload_info = F.struct("page_id", "size", "sha1")
    responses = metadata.filter("record_type = 'response'").groupBy("capture")
    metadata = lookup_join(
        metadata, responses.agg(F.max(payload_info).alias("original")), ["capture"]
    )
    is_revisit = F.col("record_type") == "revisit"
    return metadata.withColumn(
        "full", F.when(is_revisit, F.col("original")).otherwise(payload_info)
    ).select(
        "page_id",
        F.col("full.size").alias("payload_bytes"),
        _base32("full.sha1").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
        "url",
    )


def write_warc(records: DataFrame, folder: str, file_records: int = 2000) -> None:
    """Write the records to a new folder as `.warc.gz` files. Null payloads are written as empty.

    Each record is a separate gzip member, so that indexers and replay tools can seek to it.
    Spark's text writer commits the files, which makes task retries safe. It appends a line separator
    to every row, which here supplies the member's last byte. It also sets the file extension, so
    the files are renamed afterwards.
    """
    parts = (F.coalesce(name, F.lit(b"")) for name in ("head", "payload"))
    serialised = records.select(
        F.concat(*parts, F.lit(_BLANK_LINE.encode())).alias("record")
    )
    members = map_batches(serialised, _compress_batches, "member binary").selectExpr(
        "string(member)"
    )
    with shuffle_cleanup(records):
        members.write.option("maxRecordsPerFile", file_records).text(
            folder, "none", lineSep="\0"
        )
    files = Folder(records.sparkSession, folder)
    for name in files.names():
        files.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def _compress_batches(batches: Batches) -> Batches:
    for batch in batches:
        members = [
            _gzip_without_last_byte(record.as_py()) for record in batch["record"]
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is
    non-zero for records of 16 MiB or more, so an empty member is appended to provide the zero.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files that are uncompressed, gzipped per record or gzipped as a whole.

    Each file must be under 2 GB. A task holds one raw file and a few megabytes of parsed records in
    memory. A truncated or non-WARC file fails the read with an error that names the file.
    """

    def parse_files(batches: Batches) -> Batches:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _batch_records(_parse_records(content.as_py()))
                except (EOFError, OSError, ValueError) as error:
                    raise ValueError(
                        f"{file_path} is not a sound WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "head binary, payload binary")


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream: BinaryIO = BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = BufferedReader(gzip.GzipFile(fileobj=stream), 2**20)
    while first_line := stream.readline():
        if first_line.isspace():
            continue
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        if not header.startswith(b"WARC/") or not (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            raise ValueError("a record has no version or no length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("the last record is cut short")
        http_header_end = (
            block.find(_BLANK_LINE.encode())
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else -1
        )
        payload_start = (
            http_header_end + len(_BLANK_LINE) if http_header_end >= 0 else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Batches:
    heads, payloads, batch_bytes = [], [], 0
    for head, payload in records:
        heads.append(head)
        payloads.append(payload)
        batch_bytes += len(head) + len(payload)
        if batch_bytes >= CHUNK_BYTES:
            yield pa.record_batch({"head": heads, "payload": payloads})
            heads, payloads, batch_bytes = [], [], 0
    if heads:
        yield pa.record_batch({"head": heads, "payload": payloads})
