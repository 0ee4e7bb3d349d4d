"""All pages here are made up for the test, and some records are damaged on purpose."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from retailstream.expected import load_expected_sql
from retailstream.llm.capture_index import CaptureIndex
from retailstream.llm.queries import archived_pages
from retailstream.llm.warc import (
    format_record,
    parse_record,
    payload_digest,
    read_records,
    write_archives,
)
from retailstream.llm.warc_listing import list_captures
from tests.compare import assert_matches_sql
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def test_edge_case_pages_round_trip_through_index(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    responses = [
        (3, "http://a.example/", "same"),
        (3, "http://a.example/", "same"),
        (5, "", ""),
        (None, None, "no id"),
    ]
    responses += [
        (6, "http://a.example/x y\r\nPage-ID: 9\u2028😀", warc_like_html),
        (-7, "no host", generate_text(1, 300_000)),
    ]
    revisits = [
        (1, "http://b.example/", "same", 3),
        (None, "http://a.example/", "same", 3),
        (4, None, None, 5),
    ]
    pages = table(spark, responses + [page[:3] for page in revisits], PAGE_SCHEMA)
    archive_dir = tmp_path / "with blank"
    captures = write_archives(pages, str(archive_dir), file_bytes=700)
    index = CaptureIndex.build(captures, str(tmp_path / "index"), block_lines=2)
    records = read_records(index.of_urls(pages), str(archive_dir))
    actual = records.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    ).collect()

    expected = [
        (page_id, "response", None, len(html.encode()), html.encode())
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, "revisit", original_id, len(html or ""), None)
        for page_id, _, html, original_id in revisits
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    files = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    assert len(files) > 2 and all(
        file.startswith(b"WARC/1.1\r\n") and file.endswith(b"\r\n\r\n")
        for file in files
    )
    assert sorted(
        list_captures(spark, str(archive_dir)).drop("url").collect(), key=str
    ) == sorted(captures.drop("url").collect(), key=str)


def test_index_lookups_match_full_scan_when_url_spans_multiple_blocks(spark, tmp_path):
    hosts = [
        "a.example",
        "www.a.example",
        "user@A.example:80",
        "a-b.example",
        "ba.example",
        "a.test",
    ]
    urls = [f"http://{hosts[n % 6]}/{n % 11}" for n in range(120)] + [
        "https://a.example/1#top"
    ] * 60
    pages = table(spark, [(n, url, "abc") for n, url in enumerate(urls)], PAGE_SCHEMA)
    captures = write_archives(pages, str(tmp_path / "warc"), min_revisit_bytes=4)
    CaptureIndex.build(captures, str(tmp_path / "index"), block_lines=7)
    index = CaptureIndex(spark, str(tmp_path / "index"))
    all_captures = sorted(captures.collect())
    assert {row.record_type for row in all_captures} == {"response"}

    def filter_by_hosts(*host_indices):
        return [
            row
            for row in all_captures
            if row.page_id >= 120 or row.page_id % 6 in host_indices
        ]

    lookup_urls = spark.createDataFrame(
        [("http://a.example/1",), ("http://a.example/absent",)], "url string"
    )
    assert sorted(index.of_urls(lookup_urls).collect()) == [
        r for r in filter_by_hosts(0, 2) if r.url.endswith(("/1", "#top"))
    ]
    domains = spark.createDataFrame(
        [("a.example",), ("www.a.example",), (None,)], "domain string"
    )
    assert sorted(index.of_domains(domains).collect()) == filter_by_hosts(0, 1, 2)


def make_external_warc_record(
    record_type, url, block, content_type="application/http; msgtype=response"
):
    """Build a WARC 1.0 record with no page ID or SHA-1 digest, as a third-party crawler might write it."""
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: <{url}>\r\nWARC-Date: 2025-03-18T01:02:03.456Z\r\n"
        f"WARC-Payload-Digest: md5:0\r\ncontent-type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_indexes_and_reads_external_archives(spark, tmp_path):
    body = generate_text(1, 100_000).encode()
    records = [
        make_external_warc_record(
            "warcinfo", "", b"software: none", "application/warc-fields"
        ),
        make_external_warc_record(
            "request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"
        ),
        make_external_warc_record(
            "response",
            "http://a.example/",
            b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + body,
        ),
        make_external_warc_record("revisit", "http://www.a.example/", b""),
        make_external_warc_record(
            "resource", "ftp://a.example/notes", b"one\r\n\r\ntwo", "text/plain"
        ),
        make_external_warc_record(
            "response", "http://b.example/", b"HTTP/1.1 200 OK\r\n\r\nother"
        ),
    ]
    archive_dir = tmp_path / "crawl"
    (archive_dir / "segment").mkdir(parents=True)
    assert list_captures(spark, str(archive_dir)).collect() == []
    (archive_dir / "segment" / "0.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )

    captures = list_captures(spark, str(archive_dir))
    assert [row.timestamp for row in captures.collect()] == ["20250318010203"] * 4
    index = CaptureIndex.build(captures, str(tmp_path / "index"))
    actual = read_records(
        index.of_domains(table(spark, [("a.example",)], "domain string")),
        str(archive_dir),
    ).collect()
    assert {row.url: (row.payload, row.payload_digest) for row in actual} == {
        "http://a.example/": (body, payload_digest(body)),
        "http://www.a.example/": (None, None),
        "ftp://a.example/notes": (b"one\r\n\r\ntwo", payload_digest(b"one\r\n\r\ntwo")),
    }


@pytest.mark.parametrize(
    ("records", "end", "message"), [(1, -9, "ends inside"), (2, None, "not one whole")]
)
def test_rejects_archive_incompatible_with_range_reads(
    spark, tmp_path, records, end, message
):
    (tmp_path / "0.warc.gz").write_bytes(
        gzip.compress(
            make_external_warc_record("response", "http://a.example/", b"") * records
        )[:end]
    )
    with pytest.raises(PythonException, match=message):
        list_captures(spark, str(tmp_path))


def test_parse_record_rejects_corrupt_records():
    page = {
        "page_id": 1,
        "url": "http://a.example/",
        "payload": b"hello",
        "original": None,
    }
    record = format_record(
        page, payload_digest(b"hello"), datetime(2025, 3, 18, tzinfo=UTC), "0"
    )
    assert parse_record(record)["payload_digest"] == "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"
    for corrupt_record in (record.replace(b"hello", b"jello"), record[:-6]):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), sample_dir, load_expected_sql(archived_pages)
    )


def test_archived_pages_handles_empty_input(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
