"""Tests for WARC writing and replica audits, using synthetic pages and injected corruption."""

import datetime as dt
import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pytest

from loanloom.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    hash_records,
    find_mismatching_branches,
)
from loanloom.llm.warc import scan_segments, write_warc
from loanloom.sources.literal import create_local_dataframe
from tests.llm.support import generate_text, with_extra_columns
from tests.support import row_multiset

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = dt.datetime(2025, 3, 4, 5, 6, 7)


def record(record_number: int, body_prefix: str = "page") -> bytes:
    body = f"{body_prefix} {record_number:04d}"
    fields = (
        f"WARC-Record-ID: <urn:test:{record_number:04d}>\r\nContent-Length: {len(body)}"
    )
    return f"WARC/1.0\r\n{fields}\r\n\r\n{body}\r\n\r\n".encode()


def write_replicas(
    base_dir: Path, **files_by_replica: dict[str, list[bytes]]
) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        (base_dir / replica).mkdir()
        for name, records in files.items():
            (base_dir / replica / name).write_bytes(b"".join(records))
    return {replica: str(base_dir / replica) for replica in files_by_replica}


@pytest.mark.parametrize("compressed", [False, True])
def test_flipped_byte_changes_only_its_segment_digest(compressed):
    records = [
        gzip.compress(record(n), mtime=0) if compressed else record(n) for n in range(3)
    ]
    warc_bytes = b"".join(records)
    original = list(scan_segments(io.BytesIO(warc_bytes), compressed))
    assert [seg.digest for seg in original] == [
        hashlib.sha256(rec).digest() for rec in records
    ]

    for position in range(len(warc_bytes)):
        corrupted = bytearray(warc_bytes)
        corrupted[position] ^= 0xFF
        scanned = list(scan_segments(io.BytesIO(corrupted), compressed))
        assert [seg[:2] for seg in scanned] == [seg[:2] for seg in original]
        (changed,) = [
            seg for seg, orig in zip(scanned, original) if seg.digest != orig.digest
        ]
        assert changed.offset <= position < changed.offset + changed.length


def test_edge_case_pages_round_trip_and_pass_audit(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "http://example.org/a b\r\nX: y", ""),
        (3, "u", generate_text(1, 300_000)),
    ]
    rows += [(None, "u", "ü\r\n\r\nWARC/1.1\r\n")] * 2
    pages = with_extra_columns(
        create_local_dataframe(spark, rows, SCHEMA).coalesce(2), "record", "offset"
    )
    index = write_warc(pages, str(tmp_path / "a"), CAPTURED_AT).collect()

    bodies = []
    for page_id, file, offset, length in index:
        member = gzip.decompress(
            (tmp_path / "a" / file).read_bytes()[offset : offset + length]
        )
        header, _, body = member.decode().removesuffix("\r\n\r\n").partition("\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        assert len(fields) == 7 and fields["WARC-Date"] == "2025-03-04T05:06:07Z"
        assert int(fields["Content-Length"]) == len(body.encode())
        bodies.append((page_id, body))
    assert row_multiset(bodies) == row_multiset(
        (page_id, body or "") for page_id, _, body in rows
    )

    shutil.copytree(tmp_path / "a", tmp_path / "b")
    report = audit_replicas(spark, {name: str(tmp_path / name) for name in "ab"})
    expected = [
        (path.name, path.stat().st_size, "identical")
        for path in (tmp_path / "a").iterdir()
    ]
    assert row_multiset(report.select("file", "length", "status")) == row_multiset(
        expected
    )


def test_audit_locates_each_fault_type(spark, tmp_path):
    size = len(record(0))
    intact = [record(n) for n in range(8)]
    corrupted = [intact[0], record(1, "PAGE"), intact[2], b"?" * size, *intact[4:7]]
    replicas = write_replicas(
        tmp_path,
        a={
            "1.warc": intact,
            "2.warc": intact[:1],
            "3.warc": intact,
            "4.warc": intact[:1],
        },
        b={
            "1.warc": corrupted,
            "2.warc": intact[:2],
            "3.warc": intact,
            "4.warc": [record(0, "PAGE")],
        },
        c={"1.warc": intact, "3.warc": intact, "4.warc": []},
    )
    report = audit_replicas(spark, replicas, range_bytes=2 * size, fanout=2)
    assert row_multiset(
        report.select("file", "offset", "replica", "status", "repair_from")
    ) == row_multiset(
        [
            ("1.warc", size, "b", "altered", "a"),
            ("1.warc", 3 * size, "b", "unreadable", "a"),
            ("1.warc", 7 * size, "b", "missing", "a"),
            ("2.warc", 0, "c", "missing", "a"),
            ("2.warc", size, "b", "unexpected", None),
            ("3.warc", 0, None, "identical", None),
            ("4.warc", 0, "a", "disputed", None),
            ("4.warc", 0, "b", "disputed", None),
            ("4.warc", 0, "c", "missing", None),
        ]
    )


def test_shifted_records_are_not_reported_as_corrupted(spark, tmp_path):
    size = len(record(0))
    intact = [record(n) for n in range(50)]
    intact_files = dict.fromkeys(["lost.warc", "padded.warc", "swapped.warc"], intact)
    intact_files["repeated.warc"] = [
        intact[0],
        intact[1],
        intact[0],
        intact[0],
        intact[2],
    ]
    corrupted_files = {
        "lost.warc": [*intact[:10], *intact[11:]],
        "padded.warc": [*intact[:20], b"???", *intact[20:]],
        "swapped.warc": [intact[1], intact[0], *intact[2:]],
        "repeated.warc": [intact[1], intact[0], intact[0], intact[2]],
    }
    replicas = write_replicas(
        tmp_path, a=corrupted_files, b=intact_files, c=intact_files
    )
    report = audit_replicas(spark, replicas, range_bytes=4 * size, fanout=4)
    assert row_multiset(
        report.select("file", "replica", "status", "offset", "length", "shift")
    ) == row_multiset(
        [
            ("lost.warc", "a", "missing", 10 * size, size, None),
            ("lost.warc", "a", "shifted", 10 * size, 39 * size, -size),
            ("padded.warc", "a", "unreadable", 20 * size, 3, None),
            ("padded.warc", "a", "shifted", 20 * size + 3, 30 * size, 3),
            ("swapped.warc", "a", "shifted", 0, size, -size),
            ("swapped.warc", "a", "shifted", size, size, size),
            ("repeated.warc", "a", "missing", 3 * size, size, None),
            ("repeated.warc", "a", "shifted", 0, 2 * size, -size),
            ("repeated.warc", "a", "shifted", size, size, size),
        ]
    )


def test_two_replica_audit_flags_only_replica_with_missing_record(spark, tmp_path):
    intact = [gzip.compress(record(n, "page" * n), mtime=0) for n in range(20)]
    replicas = write_replicas(
        tmp_path, a={"1.warc.gz": intact}, b={"1.warc.gz": intact[:5] + intact[6:]}
    )
    report = audit_replicas(spark, replicas).select(
        "replica", "status", "repair_from", "record_id"
    )
    assert row_multiset(report) == row_multiset(
        [("b", "missing", "a", "<urn:test:0005>"), ("b", "shifted", None, None)]
    )


def test_traverses_only_mismatching_merkle_branches(spark, tmp_path):
    size = len(record(0))
    intact = [record(n) for n in range(256)]
    corrupted = [*intact[:100], record(100, "PAGE"), *intact[101:]]
    replicas = write_replicas(
        tmp_path,
        a={"1.warc": intact, "2.warc": intact},
        b={"1.warc": corrupted, "2.warc": intact},
    )
    levels = build_merkle_trees(
        hash_records(spark, replicas), range_bytes=4 * size, fanout=4
    )
    assert [nodes.count() for nodes in find_mismatching_branches(levels, 2)] == [
        4,
        8,
        8,
        8,
        8,
    ]


def test_empty_input_produces_empty_index_and_report(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in "ab"}
    for replica_dir in replicas.values():
        assert (
            write_warc(
                create_local_dataframe(spark, [], SCHEMA), replica_dir, CAPTURED_AT
            ).collect()
            == []
        )
    assert audit_replicas(spark, replicas).collect() == []
