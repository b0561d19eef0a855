"""Tests that records round-trip byte for byte through the archive and WARC files."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1, sha256

import pytest

from daybook.llm.archive import Archive
from daybook.llm.warc import archive_pages, describe_pages, read_warc, write_warc
from tests.comparison import assert_same_rows
from tests.llm.texts import table, with_conflicting_columns

CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
# Synthetic pages, including one whose body looks like the start of another WARC record.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>ño 🙂</p>")
        for page_id in (3, 9, 9, 4, None)
    ),
    (1, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    (5, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"),
    (5, "http://example.org/long", "<br>" * 500_000),
]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def record(
    warc_type: bytes, block: bytes, content_type: bytes = b"application/http"
) -> bytes:
    headers = b"warc-type:  %b\r\ncontent-type: %b\r\nCONTENT-LENGTH: %d" % (
        warc_type,
        content_type,
        len(block),
    )
    return b"WARC/1.0\r\nX-Odd: \xff\r\n%b\r\n\r\n%b" % (headers, block)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, archive, tmp_path, min_revisit_bytes
):
    archive_pages(pages(spark, PAGES), archive, CAPTURE_TIME, min_revisit_bytes)
    write_warc(archive.records(), str(tmp_path / "files"), file_records=4)
    records = read_warc(spark, str(tmp_path / "files"))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(describe_pages(records).drop("url"), expected)
    assert_same_rows(records, archive.records())
    assert archive.payloads().count() == 4


def test_external_warc_files_are_deduplicated_and_rebuilt_exactly(
    spark, archive, tmp_path
):
    image = bytes(range(256)) * 9
    originals = [
        record(b"warcinfo", b"software: made up\r\n\r\n", b"application/warc-fields"),
        record(b"response", b"HTTP/1.0 200 OK\r\n\r\n" + image),
        record(b"response", b"HTTP/1.1 200 Fine\r\nA: b\r\n\r\n" + image),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(raw_record + b"\r\n\r\n" for raw_record in originals)
    )
    members = (gzip.compress(raw_record + b"\r\n\r\n") for raw_record in originals)
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    for name in ("plain.warc", "members.warc.gz"):
        archive.add_records(read_warc(spark, str(tmp_path / name)))
    assert archive.payloads().count() == 2
    rebuilt = sorted(row.head + row.payload for row in archive.records().collect())
    assert rebuilt == sorted(originals * 2)
    write_warc(archive.records(), str(tmp_path / "files"))
    assert_same_rows(read_warc(spark, str(tmp_path / "files")), archive.records())


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    blocks = [b"", b"\0", bytes(range(256)), b"x" * 2**24]
    originals = [
        record(b"resource", block, b"application/octet-stream") for block in blocks
    ]
    records = table(
        spark,
        [(raw_record, None) for raw_record in originals],
        "head binary, payload binary",
    )
    write_warc(records.coalesce(1), str(tmp_path / "files"))
    (warc_path,) = (tmp_path / "files").glob("part-*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(
        raw_record + b"\r\n\r\n" for raw_record in originals
    )
    sizes = read_warc(spark, str(warc_path)).selectExpr("length(payload)")
    assert_same_rows(sizes, [(len(block),) for block in blocks])


@pytest.mark.parametrize("stored", [[], [b"altered"]])
def test_read_fails_on_missing_or_corrupt_payload(spark, archive, stored):
    content_hash = sha256(b"original").digest()
    headers = table(spark, [(b"head", content_hash)], "head binary, address binary")
    headers.write.parquet(f"{archive.path}/heads")
    payloads = table(
        spark,
        [(content_hash, payload) for payload in stored],
        "address binary, payload binary",
    )
    payloads.write.parquet(f"{archive.path}/payloads")
    with pytest.raises(Exception, match="lost or altered"):
        archive.records().collect()


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "torn.warc").write_bytes(record(b"resource", b"0123456789")[:-3])
    with pytest.raises(Exception, match="torn.warc is not a sound WARC file"):
        read_warc(spark, str(tmp_path / "torn.warc")).collect()


def test_empty_input_produces_no_records(spark, archive, tmp_path):
    archive_pages(pages(spark, []), archive, CAPTURE_TIME)
    write_warc(archive.records(), str(tmp_path / "files"))
    assert describe_pages(read_warc(spark, str(tmp_path / "files"))).collect() == []
