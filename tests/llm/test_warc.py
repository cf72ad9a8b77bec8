"""Tests for lossless WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from hearthscope.llm import warc
from hearthscope.llm.warc_records import Gap, Record, encode_record, scan_archive
from tests.llm.corpora import collect_sorted, generate_text, with_conflicting_columns


def record(record_id, compression_level, payload=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return encode_record(
        headers,
        generate_text(record_id, 300).encode() if payload is None else payload,
        compression_level,
    )


def scan(content, max_bytes=1 << 20):
    """Scan an archive, assert that its entries cover every byte, and return the record IDs and gaps."""
    entries = list(scan_archive(pa.BufferReader(bytes(content)), max_bytes))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    assert [0, *(stop for _, stop in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    record_ids = [
        int(entry.headers["warc-record-id"][10:-1])
        for entry in entries
        if isinstance(entry, Record)
    ]
    return record_ids, [entry for entry in entries if isinstance(entry, Gap)]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("level", [None, 0, 6])
@pytest.mark.parametrize("harm", ["flip", "cut", "zero", "behead"])
def test_scan_skips_only_the_corrupt_record(level, harm):
    rng = random.Random(0)
    for corrupt_id in [0, 5, *range(6)] * 3:
        records = [bytearray(record(record_id, level)) for record_id in range(6)]
        position = rng.randrange(
            len(records[corrupt_id]) // 2, len(records[corrupt_id]) - 20
        )
        if harm == "flip":
            records[corrupt_id][position] ^= 0x10
        elif harm == "cut":
            del records[corrupt_id][rng.randrange(1, len(records[corrupt_id]) - 20) :]
        elif harm == "zero":
            records[corrupt_id][position : position + 9] = bytes(20_000)
        else:
            del records[corrupt_id][:30]
        record_ids, gaps = scan(b"".join(records))
        assert record_ids == [
            record_id for record_id in range(6) if record_id != corrupt_id
        ]
        assert [gap[:2] for gap in gaps] == [
            (sum(map(len, records[:corrupt_id])), len(records[corrupt_id]))
        ]


def test_false_record_markers_form_one_gap_in_mixed_compression_archive():
    junk = b"junk \x1f\x8b\x08 not gzip WARC/1.0\r\nno header\r\n\r\n" * 3
    record_ids, gaps = scan(record(0, 6) + junk + record(1, None) + record(2, 6))
    assert record_ids == [0, 1, 2] and gaps == [
        Gap(len(record(0, 6)), len(junk), "no version line")
    ]


@pytest.mark.parametrize("n_junk", range(8180, 8200))
def test_record_marker_is_found_across_read_boundaries(n_junk):
    assert scan(bytes(n_junk) + record(1, None))[0] == [1]


def test_records_nested_in_valid_payload_are_not_parsed():
    assert scan(record(0, None, record(8, None) + record(9, 6)) + record(1, None)) == (
        [0, 1],
        [],
    )


def damaged_archive(seed):
    rng = random.Random(seed)
    records = [record(record_id, rng.choice([None, 6])) for record_id in range(30)]
    mutations = [
        bytes,
        bytes,
        bytes,
        lambda data: data[:-40],
        lambda data: data[9:],
        lambda data: data + bytes(9000),
    ]
    return b"".join(rng.choice(mutations)(data) for data in records)


def scan_in_ranges(content, split_bytes):
    starts = range(0, len(content), split_bytes)
    return [
        entry
        for start in starts
        for entry in scan_archive(
            pa.BufferReader(content), 1 << 20, start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("n_bytes", [97, len(record(0, None)), 20_000, 1 << 20])
def test_combined_range_scans_match_full_scan(n_bytes):
    for content in map(damaged_archive, range(12)):
        assert scan_in_ranges(content, n_bytes) == list(
            scan_archive(pa.BufferReader(content), 1 << 20)
        )


def test_range_starting_inside_nested_archive_is_rejected():
    with pytest.raises(ValueError, match="inside another"):
        scan_in_ranges(
            record(0, None, record(8, None) + record(9, 6)) + record(1, None), 1000
        )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.warc").write_bytes(damaged_archive(0))
    (tmp_path / "empty.warc").write_bytes(b"")
    split_df = warc.read_archives(spark, str(tmp_path), split_bytes=10_000)
    assert collect_sorted(split_df) == collect_sorted(
        warc.read_archives(spark, str(tmp_path))
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_gzip_member_can_contain_valid_and_corrupt_records():
    record_ids, gaps = scan(
        gzip.compress(
            record(0, None) + record(1, None).replace(b"ka", b"xx") + record(2, None)
        )
    )
    assert record_ids == [0, 2] and [gap.damage for gap in gaps] == ["wrong digest"]


def test_oversized_records_are_reported_as_gaps_and_empty_file_has_no_entries():
    record_ids, gaps = scan(
        record(0, 6, bytes(50_000)) + record(1, 6) + record(2, None, bytes(50_000)),
        10_000,
    )
    assert record_ids == [1] and [gap.damage for gap in gaps] == [
        "oversized gzip member",
        "oversized record",
    ]
    assert scan(b"") == ([], [])


def test_scan_supports_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    content = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:7>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        b"WARC-Payload-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    assert scan(content) == ([7], [])
    assert scan(content.replace(b"body", b"bodY"))[0] == []


@pytest.mark.parametrize("level", [3, None])
def test_pages_round_trip_through_archives(spark, tmp_path, level, without_broadcasts):
    shared_html = "é" * 50
    long_html = generate_text(0, 400_000)
    rows = [(n, f"http://example.com/{n}", shared_html) for n in (7, 3, 3, 9, None)]
    rows += [
        (10, None, "x" * 99),
        (11, "", "x" * 99),
        (12, "a b\r\nWARC-Type: é", None),
        (13, "u", ""),
    ]
    rows += [
        (14, "u", long_html),
        (-15, "u", long_html),
        (16, "u" * 2_000_000, "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    path = str(tmp_path / "50% of a crawl")
    assert warc.write_archives(
        pages(spark, rows), path, compression_level=level
    ) == len(rows)
    entries_df = warc.read_archives(spark, path)
    assert warc.get_quarantined_gaps(entries_df).isEmpty()
    original_ids = {7: 3, 9: 3, None: 3, 14: -15}
    resolved_rows = warc.resolve_revisits(entries_df).collect()
    assert collect_sorted(
        (row.page_id, row.record_type, row.original_id, row.payload)
        for row in resolved_rows
    ) == collect_sorted(
        (
            n,
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
            (html or "").encode(),
        )
        for n, _, html in rows
    )
    urls = {row.page_id: row.url for row in resolved_rows}
    assert [urls[n] for n in (7, 10, 12)] == [
        "http://example.com/7",
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20%C3%A9",
    ]


def test_revisit_of_corrupt_response_has_null_payload(spark, tmp_path):
    rows = [
        (1, "u", generate_text(1, 200)),
        (2, "u", generate_text(1, 200)),
        (3, "u", "other"),
    ]
    warc.write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    content = archive.read_bytes()
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 3
    archive.write_bytes(content[:200] + bytes(8) + content[208:])
    entries_df = warc.read_archives(spark, str(tmp_path))
    assert [gap.offset for gap in warc.get_quarantined_gaps(entries_df).collect()] == [
        0
    ]
    assert collect_sorted(
        warc.resolve_revisits(entries_df).select("page_id", "payload")
    ) == [(2, None), (3, b"other")]


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path)) == 0
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
