"""Tests for WARC archive round trips and corrupt record handling."""

import gzip
from datetime import datetime, timezone

import pytest

from plantgauge.llm.warc import read_archives, restore_payloads, write_archives
from tests.llm.corpus import documents, prose
from tests.support import sort_rows, collect_tuples

RECORD_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, "same page"),
    (2, "same page"),
    (None, "same page"),
    (7, None),
    (6, ""),
    (8, RECORD_LIKE_TEXT, "http://example.org/a b\r\nWARC-Type: forged"),
    *[(9, prose(0, 300_000))] * 2,
]


def pages(spark, rows):
    column_mapping = {"doc_id": "page_id", "text": "html", "lang": "url"}
    return documents(spark, rows, extra=["payload", "original"]).withColumnsRenamed(
        column_mapping
    )


def test_round_trip_preserves_payloads(spark, tmp_path):
    archive_dir = str(tmp_path / "with blank")
    archives = write_archives(
        pages(spark, PAGES), archive_dir, archive_bytes=500
    ).collect()
    assert len(archives) > 3 and sum(row.n_records for row in archives) == len(PAGES)

    records = restore_payloads(read_archives(spark, archive_dir))
    original_ids = {5: 2, None: 2, 7: 6}
    expected = [
        (
            row[0],
            payload := (row[1] or "").encode(),
            len(payload),
            original_ids.get(row[0]),
        )
        for row in PAGES
    ]
    assert sort_rows(
        collect_tuples(records, "page_id", "payload", "payload_bytes", "refers_to_page")
    ) == sort_rows(expected)
    urls = {url for (url,) in collect_tuples(records, "url")}
    assert urls == {"about:blank", "http://example.org/a%20b%0D%0AWARC-Type:%20forged"}


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    write_archives(pages(spark, PAGES[:5]), str(tmp_path), min_revisit_bytes=1)
    revisits = read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert sort_rows(collect_tuples(revisits, "page_id")) == [(5,), (None,)]


@pytest.fixture(scope="module")
def record(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archives(
        pages(spark, [(1, "hello")]),
        str(archive_dir),
        captured_at=datetime(2023, 1, 2, tzinfo=timezone.utc),
    )
    (archive,) = archive_dir.iterdir()
    return gzip.decompress(archive.read_bytes())


def test_record_follows_warc_format(record):
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(b"\r\n\r\nhello\r\n\r\n")
    assert b"WARC-Date: 2023-01-02T00:00:00Z\r\n" in record
    assert b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n" in record


def test_reader_reports_corrupt_records_and_continues(spark, record, tmp_path):
    valid = gzip.compress(record)
    # Deliberately corrupted gzip members, keyed by the expected error substring.
    corrupt = {
        "warc-block-digest": gzip.compress(record.replace(b"hello", b"jello")),
        "warc-payload-digest": gzip.compress(
            record.replace(b"sha1:VL2M", b"sha1:AAAA")
        ),
        "Content-Length": gzip.compress(record.replace(b"hello", b"hello!")),
        "not a WARC": gzip.compress(b"something else"),
        "data check": valid[:-8] + bytes(4) + valid[-4:],
        "more than 5000 bytes": gzip.compress(bytes(10_000_000)),
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member + valid for member in corrupt.values()) + valid[:-20]
    )
    rows = read_archives(spark, str(tmp_path), max_record_bytes=5000).collect()
    assert [row.payload for row in rows[1::2]] == [b"hello"] * len(corrupt)
    assert all(
        reason in row.error
        for reason, row in zip([*corrupt, "ends within"], rows[::2], strict=True)
    )
    assert rows[1].offset == len(corrupt["warc-block-digest"])


def test_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
