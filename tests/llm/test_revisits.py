"""Tests for WARC parsing and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from spendline.llm.revisits import resolve_revisits
from spendline.llm.warc import parse_archives, read_archives
from tests.support import to_multiset, make_df

URL = "http://a.test/p?x=1&y=2"
PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def make_record(
    kind: str, name: str, time: str, block: bytes, url: str = URL, fields: str = ""
) -> bytes:
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Target-URI: <{url}>\r\n"
        f"WARC-Date: 2024-01-{time}Z\r\n{fields}content-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def make_response(
    name: str, time: str, headers: str, body: bytes, status: int = 200, **kwargs
) -> bytes:
    return make_record(
        "response",
        name,
        time,
        f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + body,
        **kwargs,
    )


def make_revisit(
    name: str, time: str, headers: str, url: str = URL, fields: str = ""
) -> bytes:
    return make_record(
        "revisit",
        name,
        time,
        f"HTTP/1.1 304 X\r\n{headers}\r\n\r\n".encode(),
        url,
        PROFILE + fields,
    )


def resolve_archives(spark, *archives: bytes | None):
    records_df = parse_archives(
        make_df(spark, [(archive,) for archive in archives], "content binary")
    )
    materialized_df = spark.createDataFrame(records_df.toArrow())
    return resolve_revisits(
        materialized_df.withColumns(
            {"resource": F.lit(1), "at": F.lit(2), "outcome": F.lit(3)}
        )
    )


def test_resolves_revisits_to_latest_prior_complete_response(spark):
    large_body = bytes(range(256)) * 20_000
    result_df = resolve_archives(
        spark,
        None,
        b"",
        make_revisit("too early", "01T00:00:00", 'ETag: "1"'),
        make_response("v1", "02T00:00:00", 'ETag: "1"\r\nLast-Modified: old', b"one"),
        make_revisit("same instant", "02T00:00:00", 'ETag: "1"'),
        make_revisit(
            "same block",
            "02T00:00:00.5",
            'etag: W/"1"',
            url="HTTP://A.test:80/p?y=2&x=1#top",
        ),
        make_response("error", "03T00:00:00", 'ETag: "1"', b"oops", status=500),
        make_response(
            "cut", "03T01:00:00", 'ETag: "1"', b"o", fields="WARC-Truncated: length\r\n"
        ),
        make_revisit("by date", "04T00:00:00", "Last-Modified: old") * 2,
        make_revisit(
            "tag outranks date", "04T00:00:01", 'ETag: "9"\r\nLast-Modified: old'
        ),
        make_revisit("bare", "04T00:00:02", "Server: x"),
        make_record("revisit", "no block", "04T00:00:03", b"", fields=PROFILE),
        make_response("v2a", "05T00:00:00", 'ETag: "2"', b"tied"),
        make_response(
            "v2b",
            "05T00:00:00",
            'ETag: "2"',
            large_body,
            fields="WARC-Payload-Digest: sha1:B\r\n",
        )
        * 2,
        make_revisit("newer", "20T00:00:00", 'ETag: "2"'),
        make_revisit("superseded", "20T00:00:00", 'ETag: "1"'),
        make_revisit(
            "other digest",
            "21T00:00:00",
            'ETag: "2"',
            fields="WARC-Payload-Digest: sha1:C\r\n",
        ),
        make_revisit("other page", "20T00:00:00", 'ETag: "2"', url="http://a.test/q"),
        make_revisit("no url", "20T00:00:00", 'ETag: "2"', url=""),
        make_revisit("no time", "99T00:00:00", 'ETag: "2"'),
    )
    unmatched_ids = ("too early", "same instant", "other page", "no url", "no time")
    assert to_multiset(
        result_df, "record_id", "outcome", "original_id", "payload"
    ) == to_multiset(
        [
            ("same block", "resolved", "v1", b"one"),
            *[("by date", "resolved", "v1", b"one")] * 2,
            ("tag outranks date", "changed", "v1", None),
            ("bare", "unverified", "v1", None),
            ("no block", "unverified", "v1", None),
            ("newer", "resolved", "v2b", large_body),
            ("superseded", "changed", "v2b", None),
            ("other digest", "changed", "v2b", None),
            *[(record_id, "no_original", None, None) for record_id in unmatched_ids],
        ]
    )


def test_updates_only_permitted_headers(spark):
    original_headers = (
        'Content-Length: 3\r\nVary: a\r\nVary: b\r\nETag: "1"\r\nExpires: soon'
    )
    revisit_headers = (
        'content-length: 0\r\nConnection: close\r\nVARY: c,\r\n  d\r\nETag: "1"'
    )
    archive = make_response(
        "v", "01T00:00:00", original_headers, b"one"
    ) + make_revisit("r", "02T00:00:00", revisit_headers)
    headers = [
        tuple(header) for header in resolve_archives(spark, archive).first().headers
    ]
    assert headers == [
        ("Content-Length", "3"),
        ("Expires", "soon"),
        ("VARY", "c, d"),
        ("ETag", '"1"'),
    ]


def test_handles_empty_table(spark):
    assert resolve_archives(spark).collect() == []


def test_read_archives_preserves_payload_bytes_and_reports_corruption(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    response = make_response("v", "01T00:00:00", "A: b", body)
    warcinfo = make_record("warcinfo", "i", "01T00:00:00", b"about")
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(warcinfo) + gzip.compress(response)
    )
    (tmp_path / "cut.warc").write_bytes(response + response[:-10])
    (tmp_path / "junk.warc").write_bytes(b"<html>")
    assert to_multiset(
        read_archives(spark, str(tmp_path)), "record_id", "status", "payload", "damage"
    ) == to_multiset(
        [
            ("i", None, b"about", None),
            *[("v", 200, body, None)] * 2,
            (None, None, None, "the archive ends inside a record"),
            (None, None, None, "a record does not start with a WARC version"),
        ]
    )


def collect_parsed_records(spark, archive: bytes) -> list[tuple]:
    records = parse_archives(make_df(spark, [(archive,)], "content binary")).collect()
    return [(row.record_id, row.payload, row.damage is not None) for row in records]


@pytest.mark.parametrize(
    "store, spoil",
    [
        (bytes, lambda data: data.replace(b"content-length", b"content-lost")),
        (bytes, lambda data: data[3:]),
        (gzip.compress, lambda data: data[:40]),
        (gzip.compress, lambda data: b"??" + data[2:]),
        (gzip.compress, lambda data: data[:-8] + b"????" + data[-4:]),
    ],
    ids=["no length", "no version", "cut member", "bad member header", "bad checksum"],
)
def test_parsing_resumes_after_corrupt_record(spark, store, spoil):
    first, middle, last = (
        store(make_response(record_id, "01T00:00:00", "A: b", b"page"))
        for record_id in "abc"
    )
    expected = [("a", b"page", False), (None, None, True), ("c", b"page", False)]
    assert (
        collect_parsed_records(spark, (first + spoil(middle) + last) * 2)
        == expected * 2
    )


def test_parses_records_spanning_padded_gzip_members(spark):
    body = bytes(range(256)) * 9000
    archive = make_response("v", "01T00:00:00", "A: b", body) * 2
    members = [
        gzip.compress(archive[offset : offset + 700_000]) + bytes(5)
        for offset in range(0, len(archive), 700_000)
    ]
    assert collect_parsed_records(spark, b"".join(members)) == [("v", body, False)] * 2
