"""Write WARC files (ISO 28500) and split existing ones into records, tolerating corruption."""

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.columns import map_arrow_batches, text_bytes
from loanloom.llm.task_files import create_file, create_folder
from loanloom.sources.scratch import materialize

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_TERMINATOR = b"\r\n\r\n"
_FIELD = re.compile(r"^([\w-]+):[ \t]*(.*?)\r?$", re.MULTILINE)

_READ_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 1024 * 1024


class Segment(NamedTuple):
    """A byte range holding one record, or the bytes between records if `fields` is None."""

    offset: int
    length: int
    digest: bytes
    fields: dict[str, str] | None


def _build_record(captured_at: datetime) -> Column:
    """Build a page's resource record, with a deterministic id so that retries are idempotent."""
    body = text_bytes("html")
    digest = F.sha2(body, 256)
    uri = F.regexp_replace(
        F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    page_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), uri, digest))
    uuid = F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header_lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:uuid:%s>",
        f"WARC-Date: {captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI: %s",
        "WARC-Block-Digest: sha256:%s",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
    ]
    header = F.format_string(
        "\r\n".join(header_lines), uuid, uri, digest, F.length(body)
    )
    return F.concat(header.cast("binary"), F.lit(_TERMINATOR), body, F.lit(_TERMINATOR))


def write_warc(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write `page_id`, `url` and `html` to `.warc.gz` files in a new folder, one file per task.

    Returns each page's location: `page_id`, `file`, `offset` and `length`. Every row, including
    duplicates, becomes one record in its own gzip member, dated `captured_at` in UTC. Null `html`
    is written as an empty body and a null `url` as `about:blank`. Other columns are ignored. Empty
    input produces an empty folder.
    """

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with create_file(folder, filename) as stream:
            for batch in chain([first_batch], batches):
                offsets, lengths = [], []
                for record in batch["record"]:
                    offsets.append(stream.tell())
                    lengths.append(
                        stream.write(zlib.compress(record.as_py(), wbits=_GZIP_WBITS))
                    )
                locations = {
                    "file": [filename] * len(batch),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch({"page_id": batch["page_id"], **locations})

    records = pages.select(
        _build_record(captured_at).alias("record"), F.col("page_id").cast("long")
    )
    create_folder(folder)
    schema = "page_id long, file string, offset long, length long"
    return materialize(map_arrow_batches(records, write_file, schema))


def _parse_header(prefix: bytes) -> tuple[dict[str, str], int] | None:
    """Return the header fields (names lowercased) and total record size, or None if invalid."""
    header, terminator, _ = prefix.partition(_TERMINATOR)
    fields = {
        name.lower(): value
        for name, value in _FIELD.findall(header.decode(errors="replace"))
    }
    length = fields.get("content-length", "")
    if (
        header.startswith(_PLAIN_START)
        and terminator
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return fields, len(header) + int(length) + 2 * len(_TERMINATOR)
    return None


def _read_plain_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[dict[str, str], int] | None:
    """Return the fields and end offset of the uncompressed record at `offset`, if complete."""
    file.seek(offset)
    prefix = file.read(_READ_BYTES)
    parsed = _parse_header(
        prefix if _TERMINATOR in prefix else prefix + file.read(_MAX_HEADER_BYTES)
    )
    if not parsed or (end := offset + parsed[1]) > size:
        return None
    file.seek(end - len(_TERMINATOR))
    return (parsed[0], end) if file.read(len(_TERMINATOR)) == _TERMINATOR else None


def _read_gzip_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[dict[str, str], int] | None:
    """Return the fields and end offset of the gzip member at `offset`, if it is a valid record."""
    file.seek(offset)
    inflater = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    try:
        while not inflater.eof and file.tell() < size:
            prefix += inflater.decompress(file.read(_READ_BYTES))[
                : _MAX_HEADER_BYTES - len(prefix)
            ]
    except zlib.error:
        return None
    parsed = inflater.eof and _parse_header(prefix)
    return (parsed[0], file.tell() - len(inflater.unused_data)) if parsed else None


def _find_marker(file: BinaryIO, marker: bytes, offset: int, size: int) -> int:
    """Return the position of the first `marker` at or after `offset`, or `size` if not found."""
    for start in range(offset, size, _READ_BYTES):
        file.seek(start)
        if (index := file.read(_READ_BYTES + len(marker) - 1).find(marker)) >= 0:
            return start + index
    return size


def _hash_segment(
    file: BinaryIO, start: int, end: int, fields: dict[str, str] | None
) -> Segment:
    file.seek(start)
    hasher = hashlib.sha256()
    for position in range(start, end, _READ_BYTES):
        hasher.update(file.read(min(_READ_BYTES, end - position)))
    return Segment(start, end - start, hasher.digest(), fields)


def scan_segments(file: BinaryIO, compressed: bool) -> Iterator[Segment]:
    """Split a file into segments so that each stored byte is hashed exactly once.

    After corrupt data, scanning resumes at the next complete record. Memory use is independent of
    record size.
    """
    read_record = _read_gzip_record if compressed else _read_plain_record
    marker = _GZIP_START if compressed else _PLAIN_START
    size = file.seek(0, os.SEEK_END)
    last_end = offset = 0
    while offset < size:
        if not (record := read_record(file, offset, size)):
            offset = _find_marker(file, marker, offset + 1, size)
            continue
        if last_end < offset:
            yield _hash_segment(file, last_end, offset, None)
        fields, last_end = record
        yield _hash_segment(file, offset, last_end, fields)
        offset = last_end
    if last_end < size:
        yield _hash_segment(file, last_end, size, None)
