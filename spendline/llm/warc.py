"""Read web archives (WARC, ISO 28500) into one row per record, parsing any HTTP responses."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendline.llm.workspace import configure_workers

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, captured_at string, profile string, payload_digest string, "
    "status int, headers array<struct<name: string, value: string>>, payload binary, damage string"
)
# Maps WARC header fields to output columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "captured_at",
    "warc-profile": "profile",
    "warc-payload-digest": "payload_digest",
    "warc-truncated": "damage",
}
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")
_BATCH_BYTES = 8 << 20
_RECORD_OVERHEAD_BYTES = 2048
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PADDING_PATTERN = re.compile(rb"\x00*")


class _GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members. A corrupt member raises an error, and reading resumes at the next one."""

    def __init__(self, content: bytes):
        self._content = content
        self._open_member(0)

    def _open_member(self, start: int) -> None:
        self._start = self._position = _PADDING_PATTERN.match(
            self._content, start
        ).end()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def _inflate(self, max_bytes: int) -> bytes:
        compressed = self._content[self._position : self._position + _INFLATE_BYTES]
        inflated = self._inflater.decompress(compressed, max_bytes)
        if self._inflater.eof:
            self._open_member(
                self._position + len(compressed) - len(self._inflater.unused_data)
            )
        elif compressed or inflated:
            self._position += len(compressed) - len(self._inflater.unconsumed_tail)
        else:
            raise EOFError("a gzip member is cut short")
        return inflated

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        try:
            while not inflated and self._start < len(self._content):
                inflated = self._inflate(len(buffer))
        except (EOFError, zlib.error):
            next_start = self._content.find(_GZIP_MAGIC, self._start + 1)
            self._open_member(next_start if next_start >= 0 else len(self._content))
            raise
        buffer[: len(inflated)] = inflated
        return len(inflated)


def _read_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Read (name, value) pairs up to the next empty line. An indented line continues the previous value."""
    headers: list[tuple[str, str]] = []
    while line := stream.readline().decode(encoding, "replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _read_block(stream: BinaryIO, length: int) -> io.BytesIO:
    """Read a block in chunks, so a corrupt length cannot allocate more memory than the size of the archive."""
    block = io.BytesIO()
    while block.tell() < length:
        if not block.write(stream.read(min(length - block.tell(), _READ_BYTES))):
            raise EOFError("the archive ends inside a record")
    block.seek(0)
    return block


def _read_record(stream: BinaryIO) -> dict:
    fields = {name.lower(): value for name, value in _read_headers(stream, "utf-8")}
    record = {column: fields.get(name) for name, column in _HEADER_TO_COLUMN.items()}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    block = _read_block(stream, int(fields["content-length"]))
    if record["record_type"] in ("response", "revisit") and (
        status := _STATUS_LINE_PATTERN.match(block.readline())
    ):
        headers = _read_headers(block, "latin-1")
        return record | {
            "status": int(status[1]),
            "headers": headers,
            "payload": block.read(),
        }
    return record | {"payload": block.getvalue()}


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            yield _read_record(stream)
        elif line.strip():
            raise ValueError("a record does not start with a WARC version")


def _read_archive(content: bytes) -> Iterator[dict]:
    """Yield the readable records, plus one error row for each contiguous corrupt section."""
    stream = (
        io.BufferedReader(_GzipMemberReader(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    error_reported = False
    while True:
        try:
            for record in _read_records(stream):
                error_reported = False
                yield record
            return
        except (ValueError, EOFError, zlib.error) as error:
            if not error_reported:
                error_reported = True
                yield {"damage": str(error)}


def parse_archives(archives: DataFrame, content_column: str = "content") -> DataFrame:
    """Parse a binary column of plain or gzipped WARC archives into one row per record.

    A record has a ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile`` and ``payload_digest``, each
    null if absent, and a ``payload``. An HTTP response also has its ``status`` and ``headers``. ``damage`` holds the
    crawler's truncation reason. A corrupt section produces one row with only ``damage`` set, and parsing resumes at
    the next record or gzip member. A null or empty archive produces no rows, and other input columns are ignored.
    """
    configure_workers(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for content in (
            content for batch in batches for content in batch[0].drop_null()
        ):
            for record in _read_archive(content.as_py()):
                pending.append(record)
                pending_bytes += (
                    len(record.get("payload", b"")) + _RECORD_OVERHEAD_BYTES
                )
                if pending_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, schema)
                    pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, schema)

    records = archives.select(content_column).mapInArrow(parse_batches, _RECORD_SCHEMA)
    return records.withColumns(
        {
            "url": F.btrim("url", F.lit("<>")),
            "captured_at": F.try_to_timestamp("captured_at"),
        }
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the WARC files at ``path``. Each task holds one raw file in memory at a time."""
    return parse_archives(spark.read.format("binaryFile").load(path))
