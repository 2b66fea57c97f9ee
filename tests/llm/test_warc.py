"""Test WARC archive I/O and derived records using synthetic HTTP responses."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import in_order
from tests.support import frame
from vitalstream.llm.warc import (
    RECORD_SCHEMA,
    format_header,
    parse_header,
    read_archives,
    write_archives,
)
from vitalstream.llm.warc_derivatives import derive_records

PAGE_HTML = "<title>Caf&eacute;</title><meta name=robots content=all><nav><a href='/a?x=1&amp;y'>A</a></nav><p>Déjà vu.</p>"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    **overrides,
) -> tuple[str, bytes]:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    fields = {
        "Type": "response",
        "Record-ID": f"<urn:test:{name}>",
        "Date": "2026-01-05T12:00:00Z",
        "Target-URI": f"https://example.com/{name}",
        "Payload-Digest": sha1(payload),
        "Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
    }
    warc_headers = {
        f"WARC-{field}": value for field, value in (fields | overrides).items()
    }
    return format_header(warc_headers | {"Content-Length": len(block)}), block


def serialized(record: tuple[str, bytes]) -> bytes:
    return record[0].encode() + b"\r\n\r\n" + record[1] + b"\r\n\r\n"


def test_derived_records_reference_source_and_preserve_headers(spark):
    source = response(
        "page",
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c",
    )
    conversion, metadata = (
        derive_records(frame(spark, RECORD_SCHEMA, [source]))
        .orderBy("record_type")
        .collect()
    )
    for record in (conversion, metadata):
        fields = dict(parse_header(record.header)[1])
        assert fields["WARC-Refers-To"] == record.refers_to == "<urn:test:page>"
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "https://example.com/page",
            "2026-01-05T12:00:00Z",
        )
        assert (
            fields["WARC-Source-Payload-Digest"] == sha1(PAGE_HTML.encode())
            and record.source_digests_match
        )
        assert (fields["WARC-Block-Digest"], fields["Content-Length"]) == (
            sha1(record.block),
            str(len(record.block)),
        )
    assert conversion.block.decode() == "Déjà vu."
    assert f"WARC-Concurrent-To: {conversion.record_id}" in metadata.header
    parsed_metadata = json.loads(metadata.block)
    assert (
        list(map(tuple, parsed_metadata["warc_headers"])) == parse_header(source[0])[1]
    )
    assert parsed_metadata["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "Café",
        [{"tag": "a", "url": "/a?x=1&y"}],
    )
    assert parsed_metadata["metas"] == [{"name": "robots", "content": "all"}]


def test_bodies_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunked = (
        b"a;x=y\r\n"
        + compressed[:10]
        + b"\r\n%x\r\n" % len(compressed[10:])
        + compressed[10:]
        + b"\r\n0\r\n\r\n"
    )
    records = [
        response(
            "chunked", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        response("joined", PAGE_HTML.encode(), "Transfer-Encoding: chunked"),
        response(
            "latin",
            PAGE_HTML.encode("latin-1"),
            "content-type: TEXT/HTML; charset=ISO-8859-1",
        ),
        response("meta", f"<meta charset='cp1252'>{PAGE_HTML}".encode("cp1252")),
        response(
            "unknown", PAGE_HTML.encode(), "Content-Type: text/html; charset=nonsense"
        ),
        response("plain", "Déjà vu.".encode(), "Content-Type: text/plain"),
    ]
    conversions_df = derive_records(frame(spark, RECORD_SCHEMA, records)).where(
        "record_type = 'conversion'"
    )
    assert [row.block.decode() for row in conversions_df.collect()] == [
        "Déjà vu."
    ] * len(records)


def test_handles_malformed_and_edge_case_records(spark):
    # The corrupt records are synthetic.
    cases = [
        (
            response("image", b"\x89PNG", "Content-Type: image/png"),
            [("metadata", True, True)],
        ),
        (
            response("broken", b"not gzip", "Content-Encoding: gzip"),
            [("metadata", True, True)],
        ),
        ((response("cut", b"x")[0], None), [("metadata", True, False)]),
        (("WARC/1.0\nwarc-type: response", b"no http"), [("metadata", True, None)]),
        (
            response("wrong", b"", **{"Payload-Digest": sha1(b"x")}),
            [("metadata", False, False), ("conversion", False, False)],
        ),
        (
            response("long", b"<p>word " * 50_000),
            [("metadata", False, True), ("conversion", False, True)],
        ),
        (response("request", b"", Type="request"), []),
        ((None, None), []),
    ]
    records_df = frame(
        spark, RECORD_SCHEMA, [record for record, _ in cases] * 2
    ).withColumn("problem", F.lit(1))
    derived_rows = derive_records(records_df.coalesce(1)).collect()
    expected = [outcome for _, outcomes in cases for outcome in outcomes]
    assert [
        (row.record_type, bool(row.problem), row.source_digests_match)
        for row in derived_rows
    ] == expected * 2
    assert len({row.record_id for row in derived_rows}) == len(expected)
    assert derive_records(records_df.limit(0)).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, out_dir, compression):
    nested = response("nested", b"\r\n\r\n" + serialized(response("inner", b"x")))
    binary = response("binary", bytes(range(256)))
    page = response("page", PAGE_HTML.encode())
    source_df = frame(spark, RECORD_SCHEMA, [binary, nested, page])
    records_df = source_df.union(derive_records(source_df).select("header", "block"))
    write_archives(records_df.repartition(2), out_dir, compression)
    assert in_order(read_archives(spark, out_dir)) == in_order(records_df)


def test_recovers_complete_records_from_truncated_archive(spark, tmp_path):
    first = response("first", b"one")
    second = response("second", bytes(range(256)))
    (tmp_path / "plain.warc").write_bytes(
        b"stray\r\n" + serialized(first) + serialized(second)[:-50]
    )
    gzip_members = gzip.compress(serialized(first)) + gzip.compress(serialized(second))
    (tmp_path / "members.warc.gz").write_bytes(gzip_members[:-50])
    blocks = [row.block for row in read_archives(spark, str(tmp_path)).collect()]
    assert blocks == [first[1], None, first[1], None]
