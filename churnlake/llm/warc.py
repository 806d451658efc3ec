"""Read and write web archives (WARC, ISO 28500) as DataFrames of payload chunks.

A record has one row per payload chunk, keyed by ``record_id`` and a zero-based ``chunk_no``. A
record without a payload has one empty chunk. Every row repeats the record's ``RECORD_FIELDS``.
Reads and writes are streamed, so a task buffers a batch of chunks rather than a whole record, and
digests are computed incrementally.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlake.operators.joins import lookup_join
from churnlake.session import materialize
from churnlake.sources.files import HadoopFileSystem, join

RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, record_date string, "
    "refers_to string, payload_type string, payload_bytes long, payload_digest string"
)
READ_CHUNKS_SCHEMA = (
    f"path string, {RECORD_FIELDS}, chunk_no int, data binary, "
    "running_bytes long, running_digest string, is_last boolean"
)
MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
GZIP_WINDOW_BITS = 31


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) to the chunks of one WARC record.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response
    record, and the others become revisit records that refer to it and store no payload. Null ids
    sort first. A naive ``fetched_at`` is treated as UTC.

    Record ids have the form ``urn:page:<page_id>:<hash of url and payload>``, with an empty string
    for a null id. Different pages that share an id therefore get separate records, while duplicate
    rows map to the same record.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("content"),
    )
    page_id_str = coalesce(col("page_id").cast("string"), lit(""))
    page_hash = md5(concat_ws(" ", "content", "url"))
    pages = pages.withColumn(
        "record_id", concat_ws(":", lit("urn:page"), page_id_str, page_hash)
    )
    page_metadata = materialize(pages.drop("url", "payload"))
    originals = (
        page_metadata.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id")).alias("page"),
            count("*").alias("n_pages"),
        )
        .where(col("n_pages") > 1)
        .select("content", col("page.record_id").alias("original"))
    )
    if fetched_at.tzinfo:
        fetched_at = fetched_at.astimezone(timezone.utc)
    is_revisit = col("original") != col("record_id")
    records = lookup_join(
        pages, originals, ["content"], stored_keys=page_metadata
    ).select(
        "record_id",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        col("url").alias("target_uri"),
        lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}").alias("record_date"),
        when(is_revisit, col("original")).alias("refers_to"),
        lit("text/html; charset=utf-8").alias("payload_type"),
        "payload_bytes",
        sha1("payload").alias("payload_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    starts = sequence(lit(1), greatest(length("payload"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("payload", start, chunk_bytes))
    return records.select("*", posexplode(chunks).alias("chunk_no", "data")).drop(
        "payload"
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write response and revisit records to a new ``folder``, and return its manifest.

    Each record is one gzip member, and the writer rolls over to a new file once an archive reaches
    ``archive_bytes``. A missing target URI defaults to the record id. Duplicate chunks are written
    once. The job fails if a response's chunks don't match its ``payload_bytes`` and
    ``payload_digest``.

    Each task attempt writes uniquely named files, and Spark commits manifest entries only for
    successful attempts, so orphaned files from a lost executor are never read. The folder must be
    on a file system that Arrow can access from the executors.
    """
    spark = chunks.sparkSession
    folder = HadoopFileSystem(spark).qualified(folder)
    write_partition = partial(
        _write_partition, folder, archive_bytes, compression_level
    )
    sorted_chunks = (
        chunks.select(*StructType.fromDDL(RECORD_FIELDS).names, "chunk_no", "data")
        .repartition("record_id")
        .sortWithinPartitions(xxhash64("record_id"), "record_id", "chunk_no")
    )
    sorted_chunks.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        join(folder, "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``n_records`` and ``n_bytes`` of each archive written to ``folder``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(join(folder, "manifest"))


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records as chunks from each distinct, non-null ``path`` in ``archives``.

    Files ending in ``.gz`` are decompressed. The payload of an HTTP record is its raw body; for any
    other record it is the entire content block. ``running_bytes`` and ``running_digest`` (a hex
    SHA-1) are cumulative up to and including the current chunk. On the ``is_last`` row they can be
    used to verify the payload against the declared ``payload_digest``, which is null unless it is a
    SHA-1. A revisit record's ``payload_bytes`` comes from its HTTP Content-Length header. A corrupt
    archive fails the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(READ_CHUNKS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(
                fs.open_input_stream(fs_path), CHUNK_BYTES
            ) as stream:
                for row in read_chunks(stream, chunk_bytes):
                    rows.append(row | {"path": path})
                    buffered_bytes += len(row["data"]) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    n_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = archives.select("path").dropna().distinct()
    return paths.repartitionByRange(n_partitions, "path").mapInArrow(
        read_partition, READ_CHUNKS_SCHEMA
    )


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of an uncompressed archive, reading at most one chunk ahead."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        record, size = _read_record_header(stream)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(size, start + chunk_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise EOFError(f"record {record['record_id']} is cut off")
            digest.update(data)
            yield record | {
                "chunk_no": chunk_no,
                "data": data,
                "running_bytes": end,
                "running_digest": digest.hexdigest(),
                "is_last": end == size,
            }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        sub_batch for batch in batches for sub_batch in pa.table(batch).to_batches(64)
    )
    rows = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        n_records = n_bytes = 0
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for chunks in chain([first_record], records):
                compressor = zlib.compressobj(level, wbits=GZIP_WINDOW_BITS)
                for data in _serialize_record(chunks):
                    n_bytes += archive.write(compressor.compress(data))
                n_bytes += archive.write(compressor.flush())
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _serialize_record(chunks: Iterable[dict]) -> Iterator[bytes]:
    unique_chunks = (
        next(duplicates) for _, duplicates in groupby(chunks, itemgetter("chunk_no"))
    )
    record = next(unique_chunks)
    yield _format_record_header(record)
    if record["record_type"] != "revisit":
        digest, size = hashlib.sha1(), 0
        for chunk in chain([record], unique_chunks):
            data = chunk["data"] or b""
            digest.update(data)
            size += len(data)
            yield data
        if (size, digest.hexdigest()) != (
            record["payload_bytes"],
            record["payload_digest"],
        ):
            raise ValueError(
                f"the chunks of {record['record_id']} aren't its declared payload"
            )
    yield b"\r\n\r\n"


def _format_record_header(record: dict) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": record["payload_type"],
            "Content-Length": record["payload_bytes"],
        },
    )
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["record_date"],
        "WARC-Target-URI": quote(
            record["target_uri"] or record["record_id"], URI_SAFE_CHARS
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    return _format_header("WARC/1.1", fields) + http_header


def _format_header(start_line: str, fields: dict) -> bytes:
    non_null_fields = {
        name: str(value) for name, value in fields.items() if value is not None
    }
    lines = (
        f"{name}: {' '.join(value.split())}" for name, value in non_null_fields.items()
    )
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_record_header(stream: BinaryIO) -> tuple[dict, int]:
    """Parse the headers after the WARC version line; return the fields and bytes left to read."""
    fields, _ = _read_header(stream, MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(
            f"record {fields.get('warc-record-id')} has no valid Content-Length"
        )
    size = int(fields["content-length"])
    payload_headers = {"content-type": fields.get("content-type")}
    if fields.get("content-type", "").startswith("application/http"):
        payload_headers, bytes_read = _read_header(stream, min(size, MAX_HEADER_BYTES))
        size -= bytes_read
    payload_bytes = size
    if fields.get("warc-type") == "revisit":
        declared_length = payload_headers.get("content-length", "")
        payload_bytes = int(declared_length) if declared_length.isdecimal() else None

    def get_uri(name: str) -> str | None:
        return fields.get(name, "").strip("<>") or None

    record = {
        "record_id": get_uri("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": get_uri("warc-target-uri"),
        "record_date": fields.get("warc-date"),
        "refers_to": get_uri("warc-refers-to"),
        "payload_type": payload_headers.get("content-type"),
        "payload_bytes": payload_bytes,
        "payload_digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
    }
    return record, size


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line; return the fields keyed by lowercase name and the bytes consumed."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if bytes_read >= MAX_HEADER_BYTES:
        raise ValueError(f"a header is longer than {MAX_HEADER_BYTES} bytes")
    return fields, bytes_read


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
