"""Tests for WARC parsing and revisit resolution. All archives are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, isnull

from termgrid.llm.revisits import canonical_url, resolve_revisits
from termgrid.llm.warc import parse_warc, read_warc
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_tuples

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
START = datetime(2024, 1, 1, tzinfo=UTC)


def record(kind, name, url, minute, block, **fields):
    date = (
        None
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": date,
        **fields,
    }
    header_lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n"
        for key, value in fields.items()
        if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, headers="", body=None, status=200, **fields):
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + (
        name.encode() if body is None else body
    )
    return record("response", name, url, minute, block, **fields)


def revisit(name, url, minute, headers=None, profile="server-not-modified", **fields):
    block = (
        b""
        if headers is None
        else f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    )
    return record(
        "revisit",
        name,
        url,
        minute,
        block,
        Profile=REVISIT_PROFILE_PREFIX + profile,
        **fields,
    )


def parse_and_resolve_revisits(spark, records):
    files_df = make_df(
        spark, [(content,) for content in records], "content binary"
    ).repartition(3)
    return resolve_revisits(with_clashing_columns(parse_warc(files_df)))


def test_reads_uncompressed_gzipped_and_corrupt_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 50_000
    first = response("a", "http://x/", 5, "X-Long: one\r\n two\r\n", body)
    second = record("warcinfo", "b", None, None, b"i")
    (tmp_path / "plain.warc").write_bytes(first + second)
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    # Intentionally corrupt files.
    (tmp_path / "cut.warc").write_bytes(second + first[:-100])
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    headers = [{"name": "X-Long", "value": "one two"}]
    expected = [
        *[("a", START + timedelta(minutes=5), 200, headers, body, None)] * 2,
        *[("b", None, None, None, b"i", None)] * 3,
        (*[None] * 5, "the file ends inside a record"),
        (*[None] * 5, "a record does not start with a WARC version"),
    ]
    records_df = read_warc(spark, str(tmp_path))
    result_df = records_df.select(
        "record_id", "warc_date", "http_status", "http_headers", "payload", "error"
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_parsing_resumes_at_next_record_after_corruption(spark):
    first, middle, last = (
        response(name, "http://x/", 1, body=name.encode() * 40)
        for name in ("one", "other", "last")
    )
    compressed = gzip.compress(middle)
    # Intentionally corrupt records: truncated, missing Content-Length, replaced with garbage, and invalid checksum.
    files = [
        first + corrupt + last
        for corrupt in (
            middle[:-60],
            middle.replace(b"Length", b"Size"),
            b"junk\n\nmore",
        )
    ]
    corrupt_members = (
        compressed[:-30],
        b"junk",
        compressed[:-8] + bytes(8),
        gzip.compress(middle[:-60]),
    )
    files += [
        gzip.compress(first) + corrupt + gzip.compress(last)
        for corrupt in corrupt_members
    ]
    result_df = parse_warc(
        make_df(spark, [(file,) for file in files], "content binary").coalesce(1)
    )
    expected = [("one", True), (None, False), ("last", True)] * len(files)
    assert collect_tuples(result_df.select("record_id", isnull("error"))) == expected


def test_canonical_urls(spark):
    expected = {
        "HTTP://User@Example.ORG:80": "http://example.org/",
        "<https://example.org:443/a/./b/../C?z=1&utm_source=x&&a=2#top>": "https://example.org/a/C?a=2&z=1",
        "https://example.org:80/../.hidden/x/..?fbclid=1": "https://example.org:80/.hidden/",
        "http://example.org?q=a@b/../c": "http://example.org/?q=a@b/../c",
        "http://%45xample.org/%7eann/%41%7a%2D%5f%39?%71=%c3%a9": "http://example.org/~ann/Az-_9?q=%C3%A9",
        "http://example.org/a%2fb%3f%40%5b%60%7b/c/%2e%2E/%2541": "http://example.org/a%2Fb%3F%40%5B%60%7B/%2541",
        "http://example.org/100%/%zz+%4": "http://example.org/100%/%zz+%4",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", canonical_url(col("url")))))
        == expected
    )


def test_resolves_outcomes_payloads_and_merged_headers(spark):
    url = "http://x.org/p"
    old_header = "Last-Modified: old\r\n"
    new_header = "Last-Modified: new\r\n"
    records = [
        response(
            "v1",
            url,
            10,
            f'ETag: "1"\r\n{old_header}Content-Type: a\r\nVary: x\r\nVary: y\r\n',
        ),
        response("v2", url, 20, f'ETag: "2"\r\n{new_header}', Payload_Digest="sha1:B"),
        response("gone", url, 22, status=404),
        response("partial", url, 23, Truncated="length"),
        response("undated", url, None),
        response("empty-a", "http://x.org/", 1),
        response("empty-b", "http://x.org/", 1, body=b""),
        revisit(
            "weak",
            "HTTP://X.org:80/p#top",
            15,
            'etag: W/"1"\r\nVARY: z\r\nContent-Type: b\r\n',
        ),
        revisit("same time", url, 20, old_header),
        revisit("tag wins", url, 30, f'ETag: "3"\r\n{new_header}'),
        revisit("digest", url, 30, Payload_Digest="sha1:B"),
        *[revisit("twice", url, 30)] * 2,
        revisit(None, "http://x.org", 2),
        revisit("too early", url, 10, old_header),
        revisit("no date", url, None),
        revisit("no url", None, 30),
        revisit("other profile", url, 30, profile="identical-payload-digest"),
        None,
    ]
    rows = parse_and_resolve_revisits(spark, records).collect()
    assert_same_rows(
        [
            (row.record_id, row.outcome, row.validator, row.original_id, row.payload)
            for row in rows
        ],
        [
            ("weak", "confirmed", "etag", "v1", b"v1"),
            ("same time", "confirmed", "last_modified", "v1", b"v1"),
            ("tag wins", "contradicted", "etag", "v2", None),
            ("digest", "confirmed", "payload_digest", "v2", b"v2"),
            *[("twice", "unverified", None, "v2", b"v2")] * 2,
            (None, "unverified", None, "empty-b", b""),
            *[
                (name, "no_original", None, None, None)
                for name in ("too early", "no date", "no url")
            ],
        ],
    )
    assert all((row.http_headers is None) == (row.payload is None) for row in rows)
    [merged_headers] = [row.http_headers for row in rows if row.record_id == "weak"]
    assert merged_headers == [
        ("Last-Modified", "old"),
        ("Content-Type", "a"),
        ("etag", 'W/"1"'),
        ("VARY", "z"),
    ]


def test_skewed_urls_match_reference_as_of_join(spark, tiny_tasks):
    rng = random.Random(1)
    events = [
        (
            rng.choice(["hot", f"page{rng.randrange(30)}"]),
            rng.randrange(500),
            f"{n:04d}",
        )
        for n in range(1500)
    ]
    responses, revisits = events[:40], events[40:]
    records = [
        response(name, f"http://{host}/", minute) for host, minute, name in responses
    ]
    records += [
        revisit(name, f"http://{host}/", minute) for host, minute, name in revisits
    ]
    expected = [
        (
            name,
            max(
                (r for r in responses if r[0] == host and r[1] < minute), default=[None]
            )[-1],
        )
        for host, minute, name in revisits
    ]
    assert_same_rows(
        collect_tuples(
            parse_and_resolve_revisits(spark, records).selectExpr(
                "record_id", "string(payload)"
            )
        ),
        expected,
    )


def test_empty_archive_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).count() == 0
