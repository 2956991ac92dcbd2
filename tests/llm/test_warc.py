"""Tests for WARC round trips and recovery of intact records from corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from datetime import datetime, timezone
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallymart.llm import warc
from tallymart.llm.warc_format import Scanner, encode_record
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

# All pages are synthetic, and any corruption is intentional.
DATE = datetime(2020, 1, 2, tzinfo=timezone.utc)
HEADERS = {
    "WARC-Type": "response",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2020-01-02",
}
PAYLOADS = [generate_text(n, 10 * n).encode() for n in range(6)]


def scan_archive_bytes(data, max_record_bytes=1 << 20):
    entries = list(Scanner(io.BytesIO(data), len(data), max_record_bytes))
    assert [*(e.offset for e in entries), len(data)] == [
        0,
        *accumulate(e.length for e in entries),
    ]
    return entries


@settings(deadline=None, database=None, max_examples=300)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=20))
def test_recovers_all_intact_records(compress, offset_fraction, bytes_removed, junk):
    records = [encode_record(HEADERS, payload, compress) for payload in PAYLOADS]
    data = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    start = int(offset_fraction * len(data))
    recovered = [
        e.payload
        for e in scan_archive_bytes(data[:start] + junk + data[start + bytes_removed :])
        if not e.fault
    ]
    spans = zip(PAYLOADS, offsets, offsets[1:])
    intact = [
        payload for payload, a, b in spans if b <= start or a >= start + bytes_removed
    ]
    assert [payload for payload in recovered if payload in intact] == intact
    assert set(recovered) <= set(PAYLOADS)


PLAIN, PACKED = (
    encode_record(HEADERS, b"hello", compress) for compress in (False, True)
)


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (PACKED[:-8] + bytes(4) + PACKED[-4:], "bad_gzip"),
        (b"junk" * 10_000, "no_version_line"),
        (PLAIN.replace(b"WARC-Date", b"Other"), "bad_header"),
        (PLAIN[:40], "bad_header"),
        (PLAIN.replace(b"Length: 5", b"Length: 4"), "bad_length"),
        (PLAIN.replace(b"hello", b"jello"), "bad_digest"),
        (PLAIN.replace(b"Length: 5", b"Length: 99999"), "cut_off"),
        (encode_record(HEADERS, bytes(2 << 20), True), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_exact_byte_range_and_fault(damaged, fault):
    before, gap, after = scan_archive_bytes(PACKED + damaged + PLAIN)
    assert (gap.offset, gap.length, gap.fault) == (len(PACKED), len(damaged), fault)
    assert before.payload == after.payload == b"hello"


def test_nested_record_is_treated_as_payload():
    assert [
        entry.payload
        for entry in scan_archive_bytes(encode_record(HEADERS, PLAIN, False))
    ] == [PLAIN]


def write_test_archives(spark, rows, directory, compress=True, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, rows, page_id="bigint", url="string", html="string")
    )
    return warc.write_archives(
        warc.page_records(pages_df, DATE, **options), str(directory), compress
    )


def read_inventory(spark, directory):
    return warc.archive_inventory(warc.read_archives(spark, str(directory))).drop("url")


def compute_length_and_digest(html):
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisits(spark, tmp_path, compress):
    long_page = generate_text(1, 1_000_000)
    directory = tmp_path / "my archives"
    rows = [(1, "http://a/\r\nWARC-Type: x", "é\0"), (3, None, "é\0"), (3, None, "é\0")]
    rows += [(None, "u", "é\0"), (4, "u", None), (5, "u", ""), (6, "u", long_page)]
    assert write_test_archives(spark, rows, directory, compress) == len(rows)
    expected = [
        *[
            (page_id, *compute_length_and_digest("é\0"), "revisit", 3)
            for page_id in (1, None)
        ],
        *[(3, *compute_length_and_digest("é\0"), "response", None)] * 2,
        (4, *compute_length_and_digest(""), "revisit", 5),
        (5, *compute_length_and_digest(""), "response", None),
        (6, *compute_length_and_digest(long_page), "response", None),
    ]
    assert_same_rows(read_inventory(spark, directory), expected)
    with pytest.raises(FileExistsError):
        write_test_archives(spark, rows, directory)


def test_small_payloads_are_not_deduplicated_and_output_is_standard_gzip(
    spark, tmp_path
):
    write_test_archives(
        spark, [(1, "u", "abc"), (2, "u", "abc")], tmp_path / "a", min_revisit_bytes=4
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("a/*.warc.gz")
    )
    assert content.count(b"WARC-Type: response\r\n") == 2


def test_quarantines_corrupt_response_and_keeps_its_revisit(spark, tmp_path):
    write_test_archives(
        spark,
        [(1, "u", "twice"), (2, "u", "twice"), (3, "u", "once")],
        tmp_path / "a",
        False,
    )
    for file in tmp_path.glob("a/*.warc"):
        file.write_bytes(file.read_bytes().replace(b"twice", b"twine"))
    gaps = warc.quarantined_gaps(
        warc.read_archives(spark, str(tmp_path / "a"))
    ).collect()
    assert [gap.fault for gap in gaps] == ["bad_digest"]
    expected = [
        (1, None, None, "revisit", None),
        (3, *compute_length_and_digest("once"), "response", None),
    ]
    assert_same_rows(read_inventory(spark, tmp_path / "a"), expected)


@pytest.mark.parametrize("split_bytes", [397, 3000])
def test_split_reads_match_sequential_scan(spark, tmp_path, split_bytes):
    def encode_records(compress):
        return b"".join(
            encode_record(HEADERS, payload, compress) for payload in PAYLOADS * 4
        )

    nested_archive = encode_record(HEADERS, encode_records(False), False)
    contents = {
        "intact.warc.gz": encode_records(True),
        "damaged.warc": b"junk" * 900
        + encode_records(False)[:-70]
        + bytes(7000)
        + encode_records(True)[:-9],
        "quoting.warc": encode_records(False) + nested_archive + encode_records(False),
        "junk.warc": b"junk" * 2000,
        "small.warc": b"junk",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    entries_df = warc.read_archives(spark, str(tmp_path), split_bytes=split_bytes)
    rows = entries_df.withColumn("task", spark_partition_id()).collect()
    for name, content in contents.items():
        file_rows = sorted(
            (row for row in rows if row.file.endswith(name)), key=lambda row: row.offset
        )
        assert [row[1:-1] for row in file_rows] == scan_archive_bytes(content)
        assert len({row.task for row in file_rows}) > 1 or len(file_rows) == 1


def test_empty_table(spark, tmp_path):
    assert write_test_archives(spark, [], tmp_path / "a") == 0
    assert read_inventory(spark, tmp_path / "a").count() == 0
