"""Tests for WARC round trips and payload deduplication."""

from __future__ import annotations

import gzip
import zlib
from pathlib import Path

import pytest

from blotter.errors import StoreError
from blotter.llm import warc, warc_records
from blotter.llm.warc_records import compute_digest, read_archive
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

# Synthetic pages, including one that mimics a record boundary and one that attempts header injection.
PAGES = [
    (5, "http://example.org/5", "<p>same é</p>"),
    (2, "http://example.org/2", "<p>same é</p>"),
    (2, "http://example.org/2", "<p>same é</p>"),
    (None, "http://example.org/", "<p>same é</p>"),
    (3, None, None),
    (4, "http://example.org/a b\r\nWARC-Type: request", ""),
    (6, "http://example.org/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
    (7, "http://example.org/7", "long " * 1_000_000),
]


def pages(spark, rows=PAGES):
    return make_df(spark, "page_id long, url string, html string", rows).repartition(2)


def record(record_type: str, day: int) -> bytes:
    """Build a synthetic WARC/1.0 record as a legacy crawler would write it."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2020-01-0{day}T00:00:00Z\r\n"
    return (
        f"{header}content-length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n".encode()
    )


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    root = tmp_path_factory.mktemp("archives")
    crawl_dir = str(root / "a crawl")
    deduplicated_dir = str(root / "deduplicated")
    warc.write_pages(
        with_conflicting_columns(pages(spark)), crawl_dir, archive_bytes=100
    )
    warc.deduplicate_archives(spark, crawl_dir, deduplicated_dir)
    return crawl_dir, deduplicated_dir


def test_payloads_round_trip_unchanged(spark, folders):
    records_df = warc.read_records(spark, folders[0], with_payloads=True).select(
        "page_id", "payload"
    )
    assert_rows_equal(
        records_df, [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )


def test_lowest_page_id_keeps_payload_and_duplicates_become_revisits(spark, folders):
    resolved_df = warc.resolve_revisits(spark, folders[1])
    original_ids = [2, None, 2, 2, None, 3, None, None]
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert_rows_equal(
        resolved_df.select(
            "page_id", "original.page_id", "payload_bytes", "payload_digest"
        ),
        [
            (page[0], original_id, len(payload), compute_digest(payload))
            for page, original_id, payload in zip(PAGES, original_ids, payloads)
        ],
    )


def test_output_files_conform_to_warc_format(folders):
    records = []
    for path in Path(folders[1]).iterdir():
        file_records, remaining, members = (
            list(read_archive(path.as_uri())),
            path.read_bytes(),
            [],
        )
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert members == [record.encode() for record in file_records]
        assert (
            file_records[0].field("warc-type"),
            file_records[0].field("WARC-Filename"),
        ) == ("warcinfo", path.name)
        records += file_records

    records_by_id = {record.field("WARC-Record-ID"): record for record in records}
    assert len(records_by_id) == len(records)
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for record in records:
        assert record.field("WARC-Block-Digest") == compute_digest(record.block)
        if record.field("WARC-Type") == "revisit":
            original = records_by_id[record.field("WARC-Refers-To")]
            assert record.http_parts()[1] == b""
            assert record.field("WARC-Payload-Digest") == compute_digest(
                original.http_parts()[1]
            )
            assert record.field("WARC-Refers-To-Target-URI") == original.field(
                "WARC-Target-URI"
            )


def test_deduplication_is_idempotent_and_respects_min_payload_bytes(
    spark, folders, tmp_path
):
    def get_revisits(archive_dir):
        resolved_df = warc.resolve_revisits(spark, str(archive_dir))
        return resolved_df.filter("record_type = 'revisit'").select(
            "page_id", "original.page_id"
        )

    warc.deduplicate_archives(spark, folders[1], str(tmp_path / "again"))
    assert_rows_equal(get_revisits(tmp_path / "again"), get_revisits(folders[1]))
    warc.deduplicate_archives(
        spark, folders[0], str(tmp_path / "large"), min_payload_bytes=1
    )
    assert_rows_equal(get_revisits(tmp_path / "large"), [(5, 2), (2, 2), (None, 2)])


def test_deduplicating_external_archives_preserves_earliest_capture_and_other_records(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(record("request", 2) + record("response", 2))
    (tmp_path / "in/b.warc.gz").write_bytes(gzip.compress(record("response", 1)))
    warc.deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    record_types = {
        path.name: [
            warc_record.field("WARC-Type")
            for warc_record in read_archive(path.as_uri())
        ]
        for path in (tmp_path / "out").iterdir()
    }
    assert record_types == {
        "a.warc.gz": ["warcinfo", "request", "revisit"],
        "b.warc.gz": ["warcinfo", "response"],
    }
    assert record("request", 2) in gzip.decompress(
        (tmp_path / "out/a.warc.gz").read_bytes()
    )


def test_read_archive_handles_any_gzip_member_layout_and_rejects_corrupt_files(
    tmp_path, monkeypatch
):
    def write_and_read(filename: str, content: bytes) -> list[tuple[bytes, bool]]:
        (tmp_path / filename).write_bytes(content)
        records = read_archive((tmp_path / filename).as_uri())
        return [
            (warc_record.encode(), bool(warc_record.member)) for warc_record in records
        ]

    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", 7)
    monkeypatch.setattr(warc_records, "_LARGEST_MEMBER", 250)
    response = record("response", 1)
    members = b"".join(
        map(
            gzip.compress,
            (
                response,
                response * 2,
                response[:50],
                response[50:],
                response * 9,
                response,
            ),
        )
    )
    assert write_and_read("a.warc.gz", members) == [
        (response, True),
        *[(response, False)] * 12,
        (response, True),
    ]
    for filename, corrupt_content, expected_error in [
        ("a.warc.gz", members[:-3], "cut off"),
        ("a.warc", response[:-6], "cut off"),
        ("a.warc", response.replace(b"hi", b"high"), "longer than it says"),
        ("a.warc", response + b"<html>", "where a record should start"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            write_and_read(filename, corrupt_content)


def test_handles_empty_input_and_refuses_to_overwrite_archives(
    spark, folders, tmp_path
):
    warc.write_pages(pages(spark, []), str(tmp_path / "in"))
    warc.deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert warc.resolve_revisits(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(StoreError, match="not empty"):
        warc.write_pages(pages(spark), folders[0])
