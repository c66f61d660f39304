"""Read web archives (WARC 1.0 and 1.1, uncompressed or gzipped) into a DataFrame of records."""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit

from starcast.llm.words import lengths_to_offsets
from starcast.operators.partitions import get_shuffle_partitions

BATCH_BYTES = 8 * 2**20
BATCH_RECORDS = 10_000
RANGE_BYTES = 64 * 2**20
READ_BYTES = 2**14
GZIP_MAGIC = b"\x1f\x8b\x08"
# Maps output columns to the WARC header fields they are copied from.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
}
# A raw record as read from the stream, with its WARC and HTTP headers still unparsed.
_RAW_RECORD_TYPE = pa.struct(
    {
        "fields": pa.string(),
        "is_cut": pa.bool_(),
        "status": pa.int32(),
        "head": pa.string(),
        "payload": pa.binary(),
    }
)
_CONTENT_LENGTH = re.compile(rb"\ncontent-length: *([0-9]{1,10})\s", re.IGNORECASE)
_HTTP_HEAD = re.compile(
    rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*((?:\n[^\r\n][^\n]*)*+)\n?\r?\n?"
)
_RECORD_SCHEMA = (
    f"{' string, '.join(WARC_FIELDS)} string, truncated boolean, status int, "
    "headers array<struct<name: string, value: string>>, payload binary"
)


def read_records(archives_df: DataFrame) -> DataFrame:
    """Parse the binary ``content`` of each row into WARC records. For large files, use ``read_archives``.

    Returns ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``truncated``,
    and the HTTP ``status``, ``headers`` (in order, with lowercase names) and ``payload``. If a content
    block is not an HTTP response, the whole block is the payload. Missing fields and unparseable dates
    are null. Incomplete records are flagged as ``truncated``. Consecutive corrupt gzip members produce
    one record of type ``unreadable``, whose id contains their start offset, and reading resumes at the
    next valid member. Null or empty content produces no records.
    """

    def iter_raw_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for content in (value.as_py() or b"" for value in batch["content"]):
            source = io.BytesIO(content)
            yield from (
                _iter_gzip_records(source, "", 0, len(content))
                if content.startswith(GZIP_MAGIC)
                else _records(source)
            )

    return _parse_records(archives_df.select("content"), iter_raw_records)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Parse the files under ``path`` like ``read_records``, keeping at most one batch of records in memory.

    Each ``*.gz`` file is split into ranges of ``range_bytes``, and a task reads the gzip members that start
    in its range. Executors open the files through Arrow, so Arrow must support their filesystem.
    """

    def iter_raw_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for uri, start in zip(
            batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True
        ):
            filesystem, file_path = FileSystem.from_uri(uri)
            with io.BufferedReader(
                filesystem.open_input_file(file_path), BATCH_BYTES
            ) as source:
                is_gzipped = uri.endswith(".gz")
                yield from (
                    _iter_gzip_records(source, uri, start, start + range_bytes)
                    if is_gzipped
                    else _records(source)
                )

    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path", "length")
    )
    start_expr = f"explode(sequence(0L, if(endswith(path, '.gz'), length, 0), {range_bytes:d})) AS start"
    ranges_df = files_df.selectExpr("path", start_expr).repartition(
        get_shuffle_partitions(spark), "path", "start"
    )
    return _parse_records(ranges_df, iter_raw_records)


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the file's current offset. Reading to EOF leaves the file just past the member."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            if not (compressed or data or self._inflater.eof):
                raise EOFError
        buffer[: len(data)] = data
        return len(data)


def _parse_records(
    input_df: DataFrame, iter_raw_records: Callable[[pa.RecordBatch], Iterator[tuple]]
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record for batch in batches for record in iter_raw_records(batch)
        ):
            buffer.append(record)
            buffered_bytes += len(record[-1])
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_RECORDS:
                yield _parse_headers(pa.array(buffer, _RAW_RECORD_TYPE))
                buffer, buffered_bytes = [], 0
        yield _parse_headers(pa.array(buffer, _RAW_RECORD_TYPE))

    return input_df.mapInArrow(parse_batches, _RECORD_SCHEMA).withColumns(
        {
            "url": btrim("url", lit("<>")),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


def _iter_gzip_records(
    source: BinaryIO, uri: str, start: int, end: int
) -> Iterator[tuple]:
    """Yield the records of the gzip members that start in the byte range [``start``, ``end``).

    Corruption can only be distinguished from a false match on the gzip magic bytes by a reader that has
    just read the previous member. Each reader therefore also checks the first member past its range,
    solely to report corruption.
    """
    file_size = source.seek(0, io.SEEK_END)
    offset = start
    expects_member = start == 0
    while offset < file_size and (offset < end or expects_member):
        source.seek(offset)
        # Buffer a member's last record until the member's checksum has been verified.
        in_range, pending = offset < end, ()
        try:
            for record in _records(io.BufferedReader(_GzipMemberReader(source))):
                yield from pending
                pending = (record,) if in_range else ()
            yield from pending
            offset, expects_member = source.tell(), in_range
        except (EOFError, zlib.error):
            if expects_member:
                yield f"WARC-Type: unreadable\nWARC-Record-ID: {uri}@{offset}", True, None, "", b""
            offset, expects_member = (
                _find_next_gzip_magic(source, offset + 1, min(end, file_size)),
                False,
            )


def _find_next_gzip_magic(source: BinaryIO, start: int, end: int) -> int:
    """Return the offset of the first gzip magic bytes at or after ``start``, or ``end`` if none are found."""
    for offset in range(start, end, READ_BYTES):
        source.seek(offset)
        if (index := source.read(READ_BYTES + len(GZIP_MAGIC)).find(GZIP_MAGIC)) >= 0:
            return offset + index
    return end


def _records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline(READ_BYTES):
        if line.startswith(b"WARC/"):
            yield _read_raw_record(stream)


def _read_raw_record(stream: BinaryIO) -> tuple:
    """Read the record that follows a WARC version line, as a tuple matching ``_RAW_RECORD_TYPE``."""
    warc_header = b"".join([b"\n", *takewhile(bytes.strip, stream)])
    content_length = (
        int(length_match[1])
        if (length_match := _CONTENT_LENGTH.search(warc_header))
        else None
    )
    block = stream.read(content_length or 0)
    http_match = _HTTP_HEAD.match(block)
    response = (
        (int(http_match[1]), http_match[2].decode("latin-1"), block[http_match.end() :])
        if http_match
        else (None, "", block)
    )
    return warc_header.decode(errors="replace"), len(block) != content_length, *response


def _parse_headers(raw_records: pa.StructArray) -> pa.RecordBatch:
    fields = _parse_header_fields(raw_records.field("fields"))
    fields_by_name = pa.MapArray.from_arrays(fields.offsets, *fields.values.flatten())
    has_truncated_header = pc.map_lookup(
        fields_by_name, "warc-truncated", "first"
    ).is_valid()
    return pa.record_batch(
        {
            **{
                column: pc.map_lookup(fields_by_name, name, "first")
                for column, name in WARC_FIELDS.items()
            },
            "truncated": pc.or_(raw_records.field("is_cut"), has_truncated_header),
            "status": raw_records.field("status"),
            "headers": _parse_header_fields(raw_records.field("head")),
            "payload": raw_records.field("payload"),
        }
    )


def _parse_header_fields(header_blocks: pa.Array) -> pa.ListArray:
    """Parse header blocks into (name, value) pairs, lowercasing names and unfolding continuation lines."""
    lines = pc.split_pattern(
        pc.replace_substring_regex(header_blocks, r"\r?\n[ \t]+", " "), "\n"
    )
    parts = pc.split_pattern(lines.flatten(), ":", max_splits=1)
    is_field = parts.value_lengths().to_numpy() == 2
    names, values = (
        pc.ascii_trim_whitespace(pc.list_element(parts.filter(is_field), index))
        for index in (0, 1)
    )
    entries = pa.StructArray.from_arrays(
        [pc.ascii_lower(names), values], ["name", "value"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_field)[lines.offsets.to_numpy()], entries
    )
