"""Build, read and write WARC records as DataFrame rows.

Each record has a `position` (its sort key), a `head` and a `payload`. The head holds the raw bytes
of the WARC header and, if the block is an HTTP message, the HTTP header; the payload is the rest of
the block. A serialized record is the head, followed by the payload and two CRLFs.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadwatch.session import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 4 << 20
_POSITION_TYPE = pa.struct([("path", pa.string()), ("offset", pa.int64())])
_RECORD_SCHEMA = pa.schema(
    [("position", _POSITION_TYPE), ("head", pa.binary()), ("payload", pa.binary())]
)
# The base-32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 digest used in WARC, without the "sha1:" prefix."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_chunks, ""), _CONV_DIGITS, _BASE32_DIGITS)


def get_warc_field(name: str) -> Column:
    """Extract a WARC header field from `head`, decoded as ISO-8859-1, or null if absent."""
    value = F.regexp_extract(
        _extract_warc_header(), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def build_response_records(pages_df: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build one HTTP response record per row of `pages_df` (`page_id`, `url`, `html`).

    The payload is the UTF-8 encoded HTML, or empty if null. The page ID is stored in `position` and
    in a Page-ID field. A missing URL defaults to about:blank; whitespace in URLs is percent-encoded.
    Record IDs are derived from the content, so reruns and duplicate rows produce identical records.
    Pages are never truncated, and extra columns are ignored.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    prepared_df = pages_df.select(
        F.col("page_id").alias("position"),
        url.alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    record_hash = F.md5(F.concat_ws(" ", F.lit(date), "position", "url", "digest"))
    uuid_substitution = (
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    payload_size = F.octet_length("payload")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": F.regexp_replace(record_hash, *uuid_substitution),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Page-ID": F.col("position"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + payload_size,
    }
    head = F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return prepared_df.select("position", head.alias("head"), "payload")


def build_revisit_head(record_id: Column, uri: Column, date: Column) -> Column:
    """Rewrite a response's `head` as a revisit referring to the record that stores its payload."""
    http_header = F.substr(
        "head", F.length(_extract_warc_header()) + len(_BLANK_LINE) + 1
    )
    stale_fields_pattern = (
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*"
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": uri,
        "WARC-Refers-To-Date": date,
        "Content-Length": F.octet_length(http_header),
    }
    warc_header = _format_header(
        F.regexp_replace(_extract_warc_header(), stale_fields_pattern, ""), fields
    )
    return F.concat(F.encode(warc_header, "ISO-8859-1"), http_header)


def write_warc(
    records_df: DataFrame, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write one gzip member per record and return a file manifest (`path`, `records`).

    Each task writes its own files, rolling over at about `file_bytes`. `folder` must be accessible
    to PyArrow. Files get their final, content-hashed name only once complete. The manifest lists
    only files from successful task attempts, so use it for reading if a task may have run twice.
    """
    partitioned_df = records_df.select(
        "head", "payload", F.spark_partition_id().alias("part")
    )
    write_partition = partial(_write_files, folder.rstrip("/"), file_bytes)
    return materialize(
        partitioned_df.mapInArrow(write_partition, "path string, records long")
    )


def list_warc(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of every .warc and .warc.gz file in a folder."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_warc(files_df: DataFrame) -> DataFrame:
    """Stream records from the files in the `path` column, failing on truncated or malformed files.

    A record's `position` is its file path and its offset in the uncompressed file.
    """
    return files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _extract_warc_header() -> Column:
    return F.substring_index(F.decode("head", "ISO-8859-1"), _BLANK_LINE, 1)


def _format_header(prefix: str | Column, fields: dict[str, str | Column]) -> Column:
    """Format a header from `prefix`, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(v).cast("string"))
        for name, v in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(prefix), *lines), F.lit(_BLANK_LINE))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a filesystem and path. Spark's URIs are unescaped, but PyArrow needs them escaped."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    row, file_index = next(rows, None), 0
    while row:
        temp_path = f"{fs_path}/.{uuid.uuid4()}.open"
        hasher = hashlib.blake2s()
        record_count = 0
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            while row and file.tell() < file_bytes:
                head, payload, partition_id = row
                member = zlib.compress(
                    head + payload + _BLANK_LINE.encode(), level=4, wbits=31
                )
                file.write(member)
                hasher.update(member)
                row, record_count = next(rows, None), record_count + 1
        name = (
            f"part-{partition_id:05}-{file_index:03}-{hasher.hexdigest()[:32]}.warc.gz"
        )
        file_index = file_index + 1
        fs.move(temp_path, f"{fs_path}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [record_count]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        # PyArrow infers compression from the file extension and handles multi-member gzip.
        with io.BufferedReader(fs.open_input_stream(fs_path), 1 << 20) as stream:
            for offset, head, payload in _parse_records(stream, path):
                position = {"path": path, "offset": offset}
                rows.append({"position": position, "head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the offset, head and payload of each record."""
    offset, terminator = 0, _BLANK_LINE.encode()
    while header := stream.readline(16):
        while header.startswith(b"WARC/") and not header.endswith(terminator):
            if not (line := stream.readline()):
                break
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(terminator)) != terminator:
            raise ValueError(f"no whole WARC record at offset {offset} of {path}")
        payload_start = 0
        if re.search(rb"(?i)\nContent-Type:[ \t]*application/http", header):
            blank_line = re.search(rb"\r?\n\r?\n", block)
            payload_start = blank_line.end() if blank_line else len(block)
        yield offset, header + block[:payload_start], block[payload_start:]
        offset += len(header) + len(block) + len(terminator)
