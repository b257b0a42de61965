"""Test that archives conform to the WARC standard and that records join to their captures."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from phrasemill.llm import warc
from phrasemill.llm.queries import SCHEMAS, archived_captures, read_table
from phrasemill.llm.warc_format import parse_archive
from tests.comparing import assert_same_rows
from tests.llm.documents import EDGE_CASE_TEXTS, with_conflicting_columns

RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
# A synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
)


def expected_captures(pages) -> list[tuple]:
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in pages
        if page_id is not None
    }
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def build_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_ids: str,
    block: str = "",
    more: str = "",
) -> bytes:
    """Build a synthetic WARC record formatted like the output of third-party crawlers."""
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}{more}"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, at_scale
):
    urls = [None, "", "https://example.org/a b\r\nWARC-Type: x#é", "no scheme"]
    htmls = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], WARC_LIKE_PAYLOAD, *["hot"] * 200]
    pages = [(i * 7 % 500 - 20, urls[i % 4], html) for i, html in enumerate(htmls)]
    pages += [pages[0], pages[-1], (None, None, "no id")]
    columns = dict(zip(("page_id", "url", "html"), zip(*pages)))
    pq.write_table(pa.table(columns), tmp_path / "pages.parquet")
    actual = archived_captures(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(actual.select(RESULT_COLUMNS), expected_captures(pages))
    assert {row.request_line[:5] for row in actual.collect()} == {"GET /"}


def test_writes_one_gzip_member_per_record_and_preserves_payload_bytes(
    spark, table, tmp_path
):
    htmls = [WARC_LIKE_PAYLOAD, "é\0", "long " * 4_000_000]
    pages = table(SCHEMAS["pages"], [(i, None, html) for i, html in enumerate(htmls)])
    warc.write_archives(with_conflicting_columns(pages).coalesce(1), f"{tmp_path}/out")
    [file] = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert decompressor.eof and members[-1].startswith(b"WARC/1.1\r\n")
    assert len(members) == 9
    responses = warc.read_records(spark, str(file)).filter("record_type = 'response'")
    assert_same_rows(responses.selectExpr("string(payload)"), zip(htmls))


def test_large_gzip_member_is_valid_with_zero_byte_separator():
    member = gzip.compress(bytes(2**24), 1)
    assert gzip.decompress(warc._strip_trailing_zero_byte(member) + b"\0") == bytes(
        2**24
    )


def test_records_join_in_either_direction_and_across_files(spark, tmp_path):
    http_header = "Content-Type: application/http; msgtype=response\r\n"
    (tmp_path / "first.warc").write_bytes(
        build_warc_record("warcinfo", "info")
        + build_warc_record("request", "q1")
        + build_warc_record(
            "response",
            "r1",
            "q1",
            block="HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody",
            more=http_header,
        )
        + build_warc_record("request", "q2", "r2")
        + build_warc_record("request", "orphan", "lost")
        + build_warc_record("revisit", "v1", more="WARC-Refers-To: <r1>\r\n")
    )
    second_file_records = [
        build_warc_record("metadata", "m2", "q1"),
        build_warc_record("metadata", "m1", "r1", "q1"),
        build_warc_record("response", "r2", "q2"),
        build_warc_record("response", "r2", "q2"),
        build_warc_record("revisit", "v2", more="WARC-Refers-To: <lost>\r\n"),
    ]
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    records = with_conflicting_columns(warc.read_records(spark, str(tmp_path)))
    actual = warc.assemble_captures(records).select(
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "original.payload_bytes",
    )
    expected = [
        ("<r1>", ["<q1>"], ["<m1>", "<m2>"], None),
        ("<r2>", ["<q2>"], [], None),
        ("<v1>", [], [], 4),
        ("<v2>", [], [], None),
    ]
    assert_same_rows(actual, expected)


def test_corrupt_archive_yields_valid_records_then_error():
    valid_record = build_warc_record("resource", "a", block="whole")
    # Deliberately corrupted for the test.
    for corrupt in (
        valid_record + valid_record[:-7],
        valid_record + b"junk\r\n",
        valid_record + b"WARC/1.0\r\n\r\n",
    ):
        for content in (
            corrupt,
            gzip.compress(corrupt),
            gzip.compress(valid_record) + b"\x1f\x8b\x08",
        ):
            first, last = parse_archive(content)
            assert first["payload"] == b"whole" and last["error"]


def test_empty_input_writes_archive_without_captures(spark, table, tmp_path):
    warc.write_archives(table(SCHEMAS["pages"], []), f"{tmp_path}/out")
    assert (
        warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/out")).collect()
        == []
    )


def test_sample_pages_match_expected_captures(spark, sample):
    pages = read_table(spark, sample, "pages").collect()
    assert_same_rows(
        archived_captures(spark, sample).select(RESULT_COLUMNS),
        expected_captures(pages),
    )
