"""Read and write web archives (WARC, ISO 28500) as DataFrames with one ``header`` and ``block`` row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "header string, block binary"

_BATCH_BYTES = 2**23
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all uncompressed or gzipped archives under ``path``.

    A task holds one raw file in memory and decompresses it record by record, so files should stay within the usual
    size of about a gigabyte. Unexpected lines between records are skipped. A truncated file yields its complete
    records followed by one with a null block, so the corruption is visible without failing the job.
    """
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select("content").mapInArrow(_parse_archives, RECORD_SCHEMA)


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as one archive per partition to the new directory ``path``."""
    serialized = records.selectExpr(
        "concat(header, '\r\n\r\n', CAST(block AS string)) AS record"
    )
    serialized.where("record IS NOT NULL").write.text(
        path, compression=compression, lineSep="\r\n\r\n"
    )


def parse_header(header: str) -> tuple[str, list[tuple[str, str]]]:
    """Parse a WARC or HTTP header into its start line and its fields, preserving order and duplicates."""
    start_line, *lines = _LINE_CONTINUATION.sub(" ", header).split("\n")
    fields = (line.partition(":") for line in lines)
    return start_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ]


def format_header(fields: dict[str, object]) -> str:
    """Format the header of a new record, omitting fields whose value is None."""
    return "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.string(), "block": pa.binary()})
    rows, buffered_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        for header, block in _records(
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        ):
            rows.append(
                {
                    "header": header.decode(errors="replace").rstrip("\r\n"),
                    "block": block,
                }
            )
            buffered_bytes += len(header) + len(block or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None]]:
    header_lines = []
    try:
        for line in stream:
            if line.strip() and (header_lines or line.startswith(b"WARC/")):
                header_lines.append(line)
            elif header_lines:
                header = b"".join(header_lines)
                length_match = _CONTENT_LENGTH.search(header)
                block = stream.read(int(length_match[1])) if length_match else None
                yield header, (
                    block
                    if length_match and len(block) == int(length_match[1])
                    else None
                )
                header_lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        header_lines.append(b"")
    if header_lines:
        yield b"".join(header_lines), None
