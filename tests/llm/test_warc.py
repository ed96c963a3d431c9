"""Test that WARC archives round-trip exactly and only corrupt records are lost. All corruption is synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnloom.llm import plain_sql, queries
from churnloom.llm.warc import read_warc, write_warc
from churnloom.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    scan_archive,
    sha1_digest,
)
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import generate_prose

# Some blocks contain bytes that look like the start of a record or a gzip member.
BLOCKS = [
    b"first",
    b"",
    b"WARC/1.1\r\nWARC-Type: fake\r\n\r\n\x1f\x8b\x08",
    generate_prose(9000, 1).encode(),
    b"last",
]
RECORDS = [serialize_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
GZIP_MEMBERS = [gzip.compress(record) for record in RECORDS]


def read(content, max_record_bytes=1 << 20):
    entries = list(scan_archive(pa.BufferReader(content), max_record_bytes))
    return [entry.block for entry in entries if isinstance(entry, WarcRecord)], [
        entry for entry in entries if isinstance(entry, CorruptRange)
    ]


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


@pytest.mark.parametrize(
    "parts",
    [
        RECORDS,
        GZIP_MEMBERS,
        [gzip.compress(b"".join(RECORDS))],
        RECORDS[:2] + GZIP_MEMBERS[2:],
    ],
)
def test_valid_archive_has_no_corrupt_ranges(parts):
    assert read(b"".join(parts)) == (BLOCKS, [])


@pytest.mark.parametrize("parts", [RECORDS, GZIP_MEMBERS], ids=["plain", "gzip"])
@settings(deadline=None, max_examples=300)
@given(data=st.data())
def test_skips_only_corrupt_record_and_reports_exact_byte_range(parts, data):
    corrupt_index = data.draw(st.integers(0, len(parts) - 1))
    record = parts[corrupt_index]
    offset = data.draw(st.integers(1, len(record) - 1))
    corrupted = data.draw(
        st.sampled_from(
            [
                record[:offset],
                record[offset:],
                record[:offset] + bytes([record[offset] ^ 0xFF]) + record[offset + 1 :],
            ]
        )
    )
    prefix = b"".join(parts[:corrupt_index])
    blocks, corrupt_ranges = read(
        prefix + corrupted + b"".join(parts[corrupt_index + 1 :])
    )
    # Some header bytes, such as the gzip timestamp, are not validated, and changing them leaves all blocks intact.
    if (blocks, corrupt_ranges) != (BLOCKS, []):
        assert blocks == BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
        assert [corrupt_range[:2] for corrupt_range in corrupt_ranges] == [
            (len(prefix), len(corrupted))
        ]


def test_non_warc_bytes_and_oversized_records_are_quarantined():
    blocks, corrupt_ranges = read(
        b"?" * 40_000 + b"".join(RECORDS) + b"\x1f\x8b\x08", max_record_bytes=100
    )
    assert blocks == BLOCKS[:3] + BLOCKS[4:] and read(b"") == ([], [])
    assert [corrupt_range[1:] for corrupt_range in corrupt_ranges] == [
        (40_000, "no version line"),
        (len(RECORDS[3]), "record too large"),
        (3, "gzip member cut short"),
    ]


def test_recovers_complete_records_from_truncated_gzip_member():
    blocks, corrupt_ranges = read(
        gzip.compress(b"".join(RECORDS))[:-2000] + GZIP_MEMBERS[0]
    )
    assert blocks == [*BLOCKS[:3], BLOCKS[0]] and len(corrupt_ranges) == 1


@settings(deadline=None, max_examples=300)
@given(data=st.data())
def test_recovers_records_after_corrupt_record_in_same_gzip_member(data):
    corrupt_index = data.draw(st.integers(0, len(RECORDS) - 2))
    record = RECORDS[corrupt_index]
    offset = data.draw(st.integers(1, len(record) - 1))
    bad_length_record = record.replace(b"Content-Length: ", b"Content-Length: 9")
    corrupted = data.draw(
        st.sampled_from([record[:offset], record[offset:], bad_length_record])
    )
    member = gzip.compress(
        b"".join([*RECORDS[:corrupt_index], corrupted, *RECORDS[corrupt_index + 1 :]]),
        compresslevel=1,
    )
    blocks, (corrupt_range,) = read(GZIP_MEMBERS[0] + member + GZIP_MEMBERS[4])
    assert blocks == [
        BLOCKS[0],
        *BLOCKS[:corrupt_index],
        *BLOCKS[corrupt_index + 1 :],
        BLOCKS[4],
    ]
    assert corrupt_range[:2] == (
        len(GZIP_MEMBERS[0]),
        len(corrupted),
    ) and corrupt_range.problem.endswith("inside a gzip member")


@pytest.mark.parametrize("options", [{}, {"gzip_level": None, "archive_bytes": 1}])
def test_pages_round_trip_with_deduplicated_payloads(spark, folder, options):
    long_html = generate_prose(40_000, 2)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "a", warc_like_html),
        (9, "b", warc_like_html),
        (9, "b", warc_like_html),
        (None, "c", warc_like_html),
        (2, None, None),
        (3, "", ""),
    ]
    pages_df = make_pages_df(
        spark, [*rows, (-4, "x y\r\nPage-ID: 8", long_html)]
    ).selectExpr("*", "1 AS payload", "2 AS row")
    assert (
        sum(row.records for row in write_warc(pages_df, folder, **options).collect())
        == 7
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    Path(folder.path, "archives", "part-unfinished.warc.gz").write_bytes(
        GZIP_MEMBERS[0][:20]
    )

    def make_expected_row(page_id, url, html, refers_to=None):
        payload = html.encode()
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            url,
            record_type,
            refers_to,
            None if refers_to else payload,
            len(payload),
            sha1_digest(payload),
        )

    expected = [
        make_expected_row(9, "b", warc_like_html),
        *(make_expected_row(*row, refers_to=9) for row in (rows[0], rows[2], rows[3])),
        make_expected_row(3, "", ""),
        make_expected_row(2, None, "", refers_to=3),
        make_expected_row(-4, "x%20y%0D%0APage-ID:%208", long_html),
    ]
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert_same_rows(read_warc(folder).select(*columns).collect(), expected)


def test_discovers_archives_without_manifest_and_returns_corrupt_ranges_as_rows(
    spark, tmp_path
):
    crawl_dir = tmp_path / "crawl 1+2"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[3][:500] + GZIP_MEMBERS[4]
    )
    rows = (
        read_warc(Folder(spark, str(tmp_path)))
        .select("offset", "record_type", "payload", "gap_bytes")
        .collect()
    )
    start = len(GZIP_MEMBERS[0])
    assert rows == [
        (0, "resource", b"first", None),
        (start, "quarantined", None, 500),
        (start + 500, "resource", b"last", None),
    ]


def test_empty_input_produces_no_archives(spark, folder):
    assert (
        write_warc(make_pages_df(spark, []), folder).collect()
        == read_warc(folder).collect()
        == []
    )


def test_query_matches_reference_sql(spark, samples):
    location = str(samples / "sf0.01")
    assert_matches_sql(
        queries.warc_round_trip(spark, location), plain_sql.WARC_ROUND_TRIP, location
    )
