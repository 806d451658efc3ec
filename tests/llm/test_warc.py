"""Tests for writing and reading WARC files. All input is synthetic; some is deliberately truncated."""

import gzip
import io
import random
import tracemalloc
from datetime import datetime
from hashlib import sha1
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from churnlake.llm import warc
from churnlake.session import create_local_df
from tests.llm.corpora import generate_text, with_conflicting_columns

LONG_TEXT = generate_text(random.Random(0), 3000)
PAGES = [
    (1, "http://example.com/a", LONG_TEXT),
    (7, "http://example.com/b", LONG_TEXT),
    (None, None, LONG_TEXT),
    (2, "http://example.com/ñ x\r\nWARC-Type: evil", "\r\n\r\nWARC/1.1\r\n"),
    (3, "http://example.com/c", None),
    *[(4, "http://example.com/d", "x" * 999)] * 2,
    (5, "http://example.com/e", "x" * 999),
    (5, "http://example.com/e", "y" * 1000),
    (6, "http://example.com/f", "y" * 1000),
]


def make_page_chunks(spark, rows):
    pages = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    return warc.build_page_chunks(pages, datetime(2024, 12, 15), chunk_bytes=500)


def test_pages_round_trip_in_chunks_with_running_digests(
    spark, tmp_path, no_broadcasts
):
    folder = tmp_path / "with space"
    manifest = warc.write_archives(
        make_page_chunks(spark, PAGES), str(folder), archive_bytes=900
    )
    assert manifest.count() > 1
    (folder / "left by a lost executor.warc.gz").write_text("cut off")
    chunks_df = warc.read_archives(
        warc.read_manifest(spark, str(folder)), chunk_bytes=700
    )

    records = []
    for record_id, rows in groupby(
        chunks_df.orderBy("record_id", "chunk_no").collect(), lambda r: r[1]
    ):
        payload = b""
        for chunk_no, row in enumerate(rows):
            payload += row.data
            assert len(row.data) <= 700 and row.chunk_no == chunk_no
            assert row.running_bytes == len(payload)
            assert row.running_digest == sha1(payload).hexdigest()
        assert row.is_last and row.record_date == "2024-12-15T00:00:00Z"
        if row.record_type == "response":
            assert row.payload_digest == row.running_digest
        original_id = row.refers_to and row.refers_to.split(":")[2]
        records.append(
            (record_id.split(":")[2], row.payload_bytes, payload.decode(), original_id)
        )
    size = len(LONG_TEXT.encode())
    assert sorted(records) == [
        ("", size, "", "7"),
        ("1", size, "", "7"),
        ("2", 14, "\r\n\r\nWARC/1.1\r\n", None),
        ("3", 0, "", None),
        ("4", 999, "x" * 999, None),
        ("5", 999, "x" * 999, None),
        ("5", 1000, "", "6"),
        ("6", 1000, "y" * 1000, None),
        ("7", size, LONG_TEXT, None),
    ]


def test_writes_standard_record_format_and_rejects_overwrite(spark, tmp_path):
    chunks = make_page_chunks(spark, [(1, "http://example.com/ñ\n", "abc")])
    warc.write_archives(chunks, str(tmp_path))
    (path,) = Path(tmp_path).glob("*.warc.gz")
    header, _, body = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1"
    assert fields["WARC-Target-URI"] == "http://example.com/%C3%B1%0A"
    assert fields["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert (
        body.endswith(b"\r\n\r\nabc\r\n\r\n")
        and len(body) == int(fields["Content-Length"]) + 4
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks, str(tmp_path))


def test_write_fails_on_missing_chunk(spark, tmp_path):
    with pytest.raises(Exception, match="aren't its declared payload"):
        warc.write_archives(
            make_page_chunks(spark, PAGES[:1]).where("chunk_no != 2"), str(tmp_path)
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    manifest = warc.write_archives(make_page_chunks(spark, []), str(tmp_path))
    assert warc.read_archives(manifest).collect() == []


def record(block: bytes, *fields: bytes) -> bytes:
    header_lines = [b"WARC/1.0", *fields, b"Content-Length: %d" % len(block)]
    return b"\r\n".join(header_lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reads_third_party_records():
    archive = record(
        b"software: other", b"warc-type: warcinfo", b"Content-Type: text/", b"\tplain"
    )
    archive += record(b"", b"WARC-Type: revisit", b"Content-Type: application/http")
    rows = list(warc.read_chunks(io.BytesIO(archive), 100))
    assert [
        (r["record_type"], r["payload_type"], r["payload_bytes"], r["data"])
        for r in rows
    ] == [
        ("warcinfo", "text/ plain", 15, b"software: other"),
        ("revisit", None, None, b""),
    ]


@pytest.mark.parametrize(
    "archive", [record(b"payload")[:-6], b"<html>", b"WARC/1.1\r\nWARC-Ty"]
)
def test_corrupt_archive_raises(archive):
    with pytest.raises((ValueError, EOFError)):
        list(warc.read_chunks(io.BytesIO(archive), 100))


def test_streams_large_record_with_bounded_memory():
    payload = b"0123456789abcdef" * (2 << 20)
    stream = gzip.open(io.BytesIO(gzip.compress(record(payload), compresslevel=1)))
    tracemalloc.start()
    (last_chunk,) = (
        row for row in warc.read_chunks(stream, warc.CHUNK_BYTES) if row["is_last"]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_chunk["running_digest"] == sha1(payload).hexdigest()
    assert peak_bytes < len(payload) / 20
