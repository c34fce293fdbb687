"""All pages and archive corruption in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import logging
import random
import tracemalloc
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from rollbook.llm.queries import ARCHIVED_PAGES_SQL, CAPTURED_AT, archived_pages
from rollbook.llm.warc import (
    parse_page_id,
    quarantine_gaps,
    read_archives,
    write_archives,
)
from rollbook.llm.warc_records import RecordLimits, encode_record, scan_warc_file
from rollbook.sources.tables import read_published
from tests.llm.corpus import with_extra_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    to_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number, block, level):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": CAPTURED_AT,
    }
    return encode_record(fields, block, level)


def recover_payloads_and_gaps(content, max_record_bytes=2**20):
    segments = list(
        scan_warc_file(
            io.BytesIO(content),
            len(content),
            RecordLimits(block_bytes=max_record_bytes),
        )
    )
    byte_ranges = sorted({(segment.start, segment.end) for segment in segments})
    assert [start for start, _ in byte_ranges] + [len(content)] == [0] + [
        end for _, end in byte_ranges
    ]
    gaps = [
        (segment.start, segment.end, segment.problem)
        for segment in segments
        if segment.problem
    ]
    return [segment.record.payload for segment in segments if segment.record], gaps


@pytest.mark.parametrize("level", [6, None], ids=["members", "plain"])
@pytest.mark.parametrize("seed", range(40))
def test_recovers_intact_records_and_reports_corrupt_record_as_gap(level, seed):
    rng = random.Random(seed)
    blocks = [
        rng.randbytes(rng.choice([50, 900, 40_000])) + b"WARC/1.1\r\n\x1f\x8b\x08"
        for _ in range(8)
    ]
    records = [record(number, block, level) for number, block in enumerate(blocks)]
    corrupt_index = rng.randrange(8)
    original = records[corrupt_index]
    offset = len(records[corrupt_index]) - rng.randint(12, 40)
    records[corrupt_index] = rng.choice(
        [
            original[: rng.randrange(1, len(original))],
            original[rng.randrange(1, len(original)) :],
            original[:offset]
            + bytes([original[offset] ^ 0xFF])
            + original[offset + 1 :],
            original[:offset] + rng.randbytes(20_000) + original[offset:],
        ]
    )
    payloads, gaps = recover_payloads_and_gaps(b"".join(records))
    assert payloads == blocks[:corrupt_index] + blocks[corrupt_index + 1 :]
    assert [gap[:2] for gap in gaps] == [
        list(pairwise(accumulate(map(len, records), initial=0)))[corrupt_index]
    ]


@pytest.mark.parametrize(
    ("before", "after", "problem"),
    [
        (b"Content-Length: 5", b"Content-Length: 500", "length wrong"),
        (b"Content-Length: 5", b"Content-Length: -5", "length unreadable"),
        (b"Content-Length: 5", b"Content-Length: 99999999999", "record too large"),
        (b"WARC-Date", b"WARC-Fate", "header incomplete"),
        (b"WARC-Type:", b"WARC-Type", "header malformed"),
        (b"first", b"fir5t", "block digest wrong"),
    ],
)
def test_gap_reports_failed_validation_check(before, after, problem):
    corrupt_record = record(0, b"first", None).replace(before, after)
    assert recover_payloads_and_gaps(corrupt_record + record(1, b"second", 6)) == (
        [b"second"],
        [(0, len(corrupt_record), problem)],
    )


def test_archive_nested_in_valid_record_is_treated_as_payload():
    nested_archive = record(1, b"inner", None) + record(2, b"inner", 6)
    assert recover_payloads_and_gaps(record(0, nested_archive, None)) == (
        [nested_archive],
        [],
    )


def test_reads_multi_record_gzip_member_and_rejects_decompression_bomb():
    assert recover_payloads_and_gaps(
        gzip.compress(record(0, b"a", None) + record(1, b"b", None))
    ) == ([b"a", b"b"], [])
    payloads, [(_, _, problem)] = recover_payloads_and_gaps(
        record(0, bytes(10**7), 9) + record(1, b"b", 9)
    )
    assert (payloads, problem) == ([b"b"], "record too large")


def test_single_member_archive_is_streamed_with_per_record_size_limit():
    content = gzip.compress(record(0, bytes(10**5), None) * 600, 1)
    tracemalloc.start()
    segments = scan_warc_file(
        io.BytesIO(content), len(content), RecordLimits(block_bytes=2**20)
    )
    sizes = [len(segment.record.payload) for segment in segments if segment.record]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [10**5] * 600 and peak_bytes < 30 * 2**20


@pytest.mark.parametrize("size", [50, 900_000])
@pytest.mark.parametrize(
    ("length", "problem"),
    [
        (b"500", "length wrong"),
        (b"99999999", "record too large"),
        (b"5", "block digest wrong"),
    ],
)
def test_corrupt_record_does_not_affect_others_in_same_gzip_member(
    size, length, problem
):
    blocks = [bytes([number]) * size for number in range(6)]
    records = [record(number, block, None) for number, block in enumerate(blocks)]
    corrupt_record = (
        record(9, b"first", None)
        .replace(b"first", b"fir5t")
        .replace(b"Length: 5", b"Length: " + length)
    )
    member = gzip.compress(
        b"".join([corrupt_record, *records[:3], corrupt_record, *records[3:]])
    )
    assert recover_payloads_and_gaps(member + record(7, b"next", 6)) == (
        [*blocks, b"next"],
        [(0, len(member), problem)],
    )


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_complete_records_from_truncated_gzip_member(level):
    blocks = [random.Random(number).randbytes(3000) for number in range(6)]
    member = gzip.compress(
        b"".join(record(number, block, None) for number, block in enumerate(blocks)),
        level,
    )[:-1500]
    payloads, [(_, end, _)] = recover_payloads_and_gaps(member + record(7, b"next", 6))
    assert (payloads, end) == ([*blocks[:5], b"next"], len(member))


def test_edge_case_pages_round_trip_with_file_rotation(spark, tmp_path):
    long_html = "é<p>" * 200_000
    archive_dir = f"{tmp_path}/a [1] %20"
    rows = [
        (1, "http://a/é b\r\nX: y", "x"),
        (3, None, "x"),
        (3, None, "x"),
        (None, "u", "x"),
    ]
    rows += [
        (-4, "", None),
        (5, "u", ""),
        (6, "u", long_html),
        (7, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "payload content copies response_id"
    ).coalesce(1)
    assert (
        write_archives(pages_df, archive_dir, CAPTURED_AT, max_file_bytes=500).count()
        >= 4
    )
    fields = F.col("fields")
    id_columns = [
        parse_page_id(fields[name]) for name in ("warc-record-id", "warc-refers-to")
    ]
    assert_same_rows(
        read_archives(spark, archive_dir).select(
            *id_columns, fields["warc-target-uri"], "payload"
        ),
        [
            *[
                (1, 3, "http://a/%C3%A9%20b%0D%0AX:%20y", b""),
                (None, 3, "u", b""),
                (-4, 5, "about:blank", b""),
            ],
            *[(3, None, "about:blank", b"x")] * 2,
            *[
                (5, None, "u", b""),
                (6, None, "u", long_html.encode()),
                (7, None, "u", b"\r\n\r\nWARC/1.1\r\n"),
            ],
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir, CAPTURED_AT)


def test_gaps_are_quarantined_and_logged(spark, tmp_path, caplog):
    pages_df = spark.createDataFrame(
        [(number, "u", f"page {number}") for number in range(5)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/archives", CAPTURED_AT)
    (path,) = (tmp_path / "archives").iterdir()
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 5
    path.write_bytes(bytes(30) + path.read_bytes()[30:])
    with caplog.at_level(logging.WARNING):
        records = quarantine_gaps(
            read_archives(spark, f"{tmp_path}/archives"), f"{tmp_path}/gaps"
        ).collect()
    gaps_df = read_published(spark, f"{tmp_path}/gaps").select(
        "start", "end", "problem"
    )
    assert len(records) == 4 and to_tuples(gaps_df) == [
        (0, records[0].start, "no version line")
    ]
    assert f"{records[0].start} bytes in 1 gaps" in caplog.text


def test_empty_input(spark, tmp_path):
    assert write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/none", CAPTURED_AT
    ).isEmpty()
    assert quarantine_gaps(
        read_archives(spark, f"{tmp_path}/none"), f"{tmp_path}/gaps"
    ).isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    archived_df = archived_pages(spark, sample_dir)
    assert_matches_sql(
        archived_df.drop("payload_digest"), ARCHIVED_PAGES_SQL, sample_dir
    )
    assert dict(to_tuples(archived_df.select("page_id", "payload_digest"))) == {
        page["page_id"]: base64.b32encode(
            hashlib.sha1((page["html"] or "").encode()).digest()
        ).decode()
        for page in read_table_rows(sample_dir, "pages")
    }


def test_page_with_very_long_url_round_trips(spark, tmp_path):
    pages = [
        (1, "a", "same"),
        (2, "b", "other"),
        (3, "http://c.example/" + "é" * 2**20, "same"),
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = archived_pages(spark, str(tmp_path), output=f"{tmp_path}/out").select(
        "page_id", "record_type", "refers_to"
    )
    assert_same_rows(
        result_df, [(1, "revisit", 3), (2, "response", None), (3, "response", None)]
    )
    gaps_df = (
        read_archives(spark, f"{tmp_path}/out/archives").select("problem").dropna()
    )
    assert to_tuples(gaps_df) == [("header too large",)]
