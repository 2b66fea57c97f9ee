"""Derive WAT (metadata) and WET (plain-text conversion) records from WARC response records."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vitalstream.llm.batches import slice_batches
from vitalstream.llm.html_extraction import get_main_text
from vitalstream.llm.html_tree import Element, parse, release_tree
from vitalstream.llm.warc import format_header, parse_header

DERIVED_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_payload_digest": pa.string(),
        "source_digests_match": pa.bool_(),
        "problem": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)

# A body that decompresses beyond this limit is treated as a decompression bomb and reported in ``problem``.
MAX_DECOMPRESSED_BYTES = 2**28

# Maps each HTML tag to the attribute that holds its link URL.
_LINK_ATTRIBUTES = dict(
    a="href",
    area="href",
    form="action",
    iframe="src",
    img="src",
    link="href",
    script="src",
)

_JSON_ENCODER = json.JSONEncoder(ensure_ascii=False, check_circular=False)
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class _Response(NamedTuple):
    status: str
    headers: list[tuple[str, str]]
    payload: bytes


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` record for each response in ``records``, plus a ``conversion`` record for text responses.

    Output rows have the same ``header`` and ``block`` columns as the input, so they can be passed to
    :func:`vitalstream.llm.warc.write_archives`, and also expose their main fields as columns. They reference the
    response by record ID and inherit its target URI, date and payload digest. The metadata block is JSON containing
    all WARC and HTTP headers of the source and the page's title, meta tags and links. Its header references the
    conversion record, which contains the page's main text. ``source_digests_match`` indicates whether the digests
    declared by the source are correct, and is null if none can be verified.

    Record IDs are derived deterministically from the source ID, or from the content if there is no ID, so reruns
    and duplicate rows produce identical records. A response that is truncated (null block), not HTTP, not text or
    cannot be decompressed produces only a metadata record, with the reason in ``problem``. Other record types and
    rows with null headers are skipped, and extra columns are ignored. No shuffle is required.
    """
    source_records = records.selectExpr(
        "make_valid_utf8(ifnull(string(header), '')) AS header",
        "binary(block) AS block",
    )
    return source_records.mapInArrow(_derive_batches, from_arrow_schema(DERIVED_SCHEMA))


def _derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "block"):
        records = zip(batch["header"].to_pylist(), batch["block"].to_pylist())
        yield pa.RecordBatch.from_pylist(
            [row for record in records for row in _derive_from_record(*record)],
            DERIVED_SCHEMA,
        )


def _derive_from_record(header: str, block: bytes | None) -> Iterator[dict]:
    _, fields = parse_header(header)
    warc_headers = _fields_to_dict(fields)
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    response = _split_response(block or b"")
    try:
        (text, elements), problem = _parse_page(response), None
    except (ValueError, zlib.error) as error:
        text, elements, problem = (
            None,
            [],
            "the record is cut off" if block is None else str(error),
        )

    digest_inputs = {
        "warc-block-digest": block or b"",
        "warc-payload-digest": response.payload,
    }
    digest_checks = {
        _digest_matches(warc_headers.get(name, ""), content)
        for name, content in digest_inputs.items()
    } - {None}
    common_fields = {
        "refers_to": warc_headers.get("warc-record-id")
        or _make_record_id(header + _compute_digest(block or b"")),
        "target_uri": warc_headers.get("warc-target-uri"),
        "warc_date": warc_headers.get("warc-date"),
        "source_payload_digest": warc_headers.get("warc-payload-digest")
        or _compute_digest(response.payload),
        "source_digests_match": all(digest_checks) if digest_checks else None,
        "problem": problem,
    }
    metadata = {
        "warc_headers": fields,
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(response.payload),
        "payload_digest": common_fields["source_payload_digest"],
        "problem": problem,
        **_extract_page_metadata(elements),
    }
    release_tree(elements)
    conversion = (
        {}
        if text is None
        else _build_record(
            common_fields, "conversion", "text/plain; charset=utf-8", text
        )
    )
    metadata_json = _JSON_ENCODER.encode(metadata)
    yield _build_record(
        common_fields,
        "metadata",
        "application/json",
        metadata_json,
        concurrent_to=conversion.get("record_id"),
    )
    if conversion:
        yield conversion


def _build_record(
    common_fields: dict,
    record_type: str,
    content_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    record_id = _make_record_id(f"{common_fields['refers_to']} {record_type}")
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": common_fields["warc_date"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Payload-Digest": common_fields["source_payload_digest"],
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    return dict(
        common_fields,
        record_id=record_id,
        record_type=record_type,
        header=format_header(header),
        block=block,
    )


def _fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _digest_matches(declared_digest: str, content: bytes) -> bool | None:
    """Return whether a Base32 or hex digest matches ``content``, or None if the algorithm is unsupported."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return (
        expected == actual.hex()
        or expected.rstrip("=") == base64.b32encode(actual).decode().rstrip("=").lower()
    )


def _split_response(block: bytes) -> _Response:
    if not block.startswith(b"HTTP/"):
        return _Response("", [], block)
    separator = _HEADER_END.search(block)
    return _Response(
        *parse_header(block[: separator.start()].decode("latin-1")),
        block[separator.end() :],
    )


def _parse_page(response: _Response) -> tuple[str, list[Element]]:
    """Return the response's text and its parsed HTML elements (empty for plain text)."""
    if not response.status:
        raise ValueError("the record holds no HTTP response")
    headers = {
        name: value.lower() for name, value in _fields_to_dict(response.headers).items()
    }
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        raise ValueError(f"{media_type} is not text")
    body = (
        _decode_chunked_body(response.payload)
        if "chunked" in headers.get("transfer-encoding", "")
        else response.payload
    )
    content = _decode_text(
        _decompress_body(body, headers.get("content-encoding", "")), content_type
    )
    if media_type == "text/plain":
        return content, []
    elements = parse(content)
    return get_main_text(elements), elements


def _decode_chunked_body(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers keep the header but store the body already decoded."""
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(payload, position)) and (
        size := int(size_match[1], 16)
    ):
        position = size_match.end() + size
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("deflate", "gzip", "x-gzip"):
        raise ValueError(f"the content encoding {encoding} is not supported")
    autodetect_wbits = 32 + zlib.MAX_WBITS
    decompressed = zlib.decompressobj(autodetect_wbits).decompress(
        body, MAX_DECOMPRESSED_BYTES + 1
    )
    if len(decompressed) > MAX_DECOMPRESSED_BYTES:
        raise ValueError("the body unpacks to an implausible size")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset in Content-Type or the first 1024 bytes (per the HTML spec), falling back to UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def _extract_page_metadata(elements: list[Element]) -> dict:
    titles = (
        "".join(element.children) for element in elements if element.tag == "title"
    )
    link_elements = (element for element in elements if element.tag in _LINK_ATTRIBUTES)
    links = (
        (element.tag, element.attributes().get(_LINK_ATTRIBUTES[element.tag]))
        for element in link_elements
    )
    return {
        "title": " ".join(next(titles, "").split()),
        "metas": [
            element.attributes() for element in elements if element.tag == "meta"
        ],
        "links": [{"tag": tag, "url": url} for tag, url in links if url],
    }
