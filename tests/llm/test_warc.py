"""Test writing and reading WARC archives. All pages, URLs and corrupt files are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from fitgrade.llm import warc
from tests.llm.brute_force import create_df, sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
PAGE_HTML = "<p>é\r\n\r\nWARC/1.1\r\n\0</p>".ljust(99)
NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)


def round_trip_warc(spark, output_dir, rows, **options):
    pages_df = create_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'mine' AS payload", "'mine' AS record_id"
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df, NOON), str(output_dir), **options
    )
    return warc.read_archives(spark, str(output_dir))


def make_external_warc_record(record_type, record_id, block):
    fields = f"warc-type: {record_type}\r\nWARC-Record-ID: <id:{record_id}>\r\nWARC-Target-URI:\r\n  http://{record_id}.invalid/\r\n"
    fields += f"WARC-Payload-Digest: sha1:SAME\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{fields}\r\n".encode() + block + b"\r\n\r\n"


def test_duplicate_payloads_are_stored_once_and_restored_on_read(spark, tmp_path):
    duplicate_rows = [
        (i, f"http://site.invalid/{i}", PAGE_HTML) for i in range(10, 300)
    ]
    edge_rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "x" * 99),
        (4, "u", "x" * 99),
        (5, "u", "long " * 3_500_000),
    ]
    rows = [(None, "u", PAGE_HTML), *duplicate_rows, *edge_rows]
    records_df = round_trip_warc(
        spark,
        tmp_path / "odd [name]",
        [*rows, *duplicate_rows[:2]],
        archive_bytes=3_000_000,
    )

    resolved_df = warc.resolve_revisits(records_df, with_payloads=True)
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = 10 if html == PAGE_HTML and page_id != 10 else None
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert collect_sorted_rows(resolved_df, *columns) == sort_rows(expected)
    assert len(records_df.inputFiles()) > 3


def test_each_gzip_member_holds_one_standard_warc_record(spark, tmp_path):
    rows = [
        (1, "http://a.invalid/\r\nWARC-Type: forged", PAGE_HTML),
        (2, "http://b.invalid/", PAGE_HTML),
    ]
    round_trip_warc(spark, tmp_path / "out", rows)
    content = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    records = {}
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, block[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block[:-4]).hexdigest()}"
        )
        records[fields["WARC-Type"]], content = fields, decompressor.unused_data
    response = records["response"]
    revisit = records["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == "http://a.invalid/%0D%0AWARC-Type:%20forged"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2026-03-01T12:00:00Z"
    )
    assert int(response["Content-Length"]) - int(revisit["Content-Length"]) == 100


def test_external_archives_are_deduplicated_with_new_warc_headers(spark, tmp_path):
    headers = b"HTTP/1.0 404 Not Found\r\n\r\n"
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    (source_dir / "a.warc").write_bytes(
        make_external_warc_record("request", 0, b"GET /")
        + make_external_warc_record("revisit", 1, headers)
    )
    with pytest.raises(ValueError, match="<id:1> revisits"):
        warc.deduplicate_archives(spark, str(source_dir), str(tmp_path / "out"))
    responses = b"".join(
        make_external_warc_record("response", i, headers + PAGE_HTML.encode())
        for i in (2, 3)
    )
    (source_dir / "b.warc.gz").write_bytes(gzip.compress(responses))
    warc.deduplicate_archives(spark, str(source_dir), str(tmp_path / "out"))

    rows = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out")), with_payloads=True
    ).collect()
    assert sorted(row.record_type for row in rows) == ["response", "revisit", "revisit"]
    assert sorted(row.url for row in rows) == [
        f"http://{i}.invalid/" for i in (1, 2, 3)
    ]
    assert {(row.http_headers, row.payload) for row in rows} == {
        (headers, PAGE_HTML.encode())
    }
    assert all(row.record_id.startswith("<urn:uuid:") for row in rows)


def test_corruption_is_reported_after_valid_records(spark, tmp_path):
    valid_record = make_external_warc_record("response", 1, b"whole")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-7])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"noise")
    records_df = warc.read_archives(spark, str(tmp_path))
    actual = collect_sorted_rows(
        records_df.selectExpr("payload", "problem IS NULL AS sound")
    )
    assert actual == [(None, False)] * 3 + [(b"whole", True)] * 3
    with pytest.raises(ValueError, match="is damaged"):
        warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.resolve_revisits(round_trip_warc(spark, tmp_path / "out", [])).collect()
        == []
    )
