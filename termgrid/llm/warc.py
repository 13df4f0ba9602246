"""Read WARC files (ISO 28500) into a DataFrame of records."""

import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

# Maps output column names to WARC header field names.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}

RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(WARC_FIELDS, pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

BATCH_BYTES = 4 * 2**20
MAX_LINE_BYTES = 2**20

HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+)[ \t]*:(.*(?:\n[ \t].*)*)", re.MULTILINE)
STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})\b")
EMPTY_LINE_PATTERN = re.compile(rb"\n\r?\n")
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\s*\Z")
GZIP_MAGIC = b"\x1f\x8b\x08"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path``. A task loads each file whole, as stored, which Spark limits to 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column, plain or gzipped, into one :data:`RECORD_SCHEMA` row per record.

    ``warc_date`` is a timestamp, or null if unparseable. ``payload`` is the raw body for an HTTP response
    and the whole content block for any other record. Each corrupt section of a file yields one row with only
    ``error`` set, and parsing resumes at the next intact record. Null or empty content yields no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _records(content.as_py() or b""):
                rows.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 1000
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    records = files.select("content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("warc_date", col("warc_date").try_cast("timestamp"))


class _GzipMember(io.RawIOBase):
    """Decompresses the single gzip member at offset ``start``. Once it is fully read, ``position`` is its end offset."""

    def __init__(self, content: bytes, start: int):
        self._content = content
        self.position = start
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            chunk = self._content[self.position : self.position + len(buffer)]
            data = self._inflater.decompress(chunk, len(buffer))
            if not (chunk or data or self._inflater.eof):
                raise EOFError("the file ends inside a gzip member")
            self.position += len(chunk) - len(
                self._inflater.unused_data or self._inflater.unconsumed_tail
            )
        buffer[: len(data)] = data
        return len(data)


def _records(content: bytes) -> Iterator[dict]:
    """Yield a file's records, keeping only the first of consecutive errors, as resyncing in corrupt data can fail repeatedly."""
    records = (
        _read_gzipped_records(content)
        if content.startswith(GZIP_MAGIC)
        else _read_plain_records(io.BytesIO(content))
    )
    for is_error, group in groupby(records, lambda record: "error" in record):
        yield from islice(group, 1 if is_error else None)


def _read_gzipped_records(content: bytes) -> Iterator[dict]:
    start = 0
    while start < len(content):
        member = _GzipMember(content, start)
        try:
            yield from _read_plain_records(io.BufferedReader(member))
            start = member.position
        except (EOFError, zlib.error) as error:
            yield {"error": str(error)}
            next_start = content.find(GZIP_MAGIC, start + 1)
            start = next_start if next_start > 0 else len(content)


def _read_plain_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline(MAX_LINE_BYTES):
        if line.strip() and not VERSION_LINE_PATTERN.match(line):
            yield {"error": "a record does not start with a WARC version"}
        if VERSION_LINE_PATTERN.search(line):
            # Reading a truncated record overruns into the following records, so rewind to this offset on error.
            resume_offset = stream.tell() if stream.seekable() else None
            try:
                yield _read_record(stream)
            except ValueError as error:
                yield {"error": str(error)}
                if resume_offset is not None:
                    stream.seek(resume_offset)


def _read_record(stream: BinaryIO) -> dict:
    """Read one record from a stream positioned just after its version line."""
    header_lines = []
    while (line := stream.readline(MAX_LINE_BYTES)).strip():
        header_lines.append(line)
    header = {name.lower(): value for name, value in _fields(b"".join(header_lines))}
    content_length = header.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) >= 2**31:
        raise ValueError("a record has no usable Content-Length")
    block = stream.read(int(content_length))
    if len(block) < int(content_length):
        raise ValueError("the file ends inside a record")
    if stream.readline(MAX_LINE_BYTES).strip():
        raise ValueError("a record does not end where its Content-Length says")

    record = {column: header.get(name) for column, name in WARC_FIELDS.items()}
    status_match = (
        STATUS_LINE_PATTERN.match(block)
        if record["warc_type"] in ("response", "revisit")
        else None
    )
    if not status_match:
        return record | {"payload": block}
    raw_headers, *body = EMPTY_LINE_PATTERN.split(block, maxsplit=1)
    return record | {
        "http_status": int(status_match[1]),
        "http_headers": _fields(raw_headers),
        "payload": b"".join(body),
    }


def _fields(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs. A line that starts with whitespace continues the previous one."""
    return [
        (name, " ".join(value.split()) if "\n" in value else value.strip())
        for name, value in HEADER_FIELD_PATTERN.findall(
            raw_headers.decode(errors="replace")
        )
    ]
