"""Column expressions and file I/O for WARC 1.1 records.

A record consists of a `head`, a payload and two CRLFs. The head is everything before the payload:
the WARC header and, for HTTP records, the HTTP header.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    substring_index,
    transform,
    translate,
    when,
)

from cratebook.llm.tasks import resolve_file_system, map_batches

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT = re.compile(rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE)
_BATCH_BYTES = 4 << 20


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest of `payload` in uppercase Base32, as used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def build_record_head(
    page: Column,
    original: Column,
    payload_sha1: Column,
    payload_bytes: Column,
    fetched_at: str,
) -> Column:
    """Build the head of a response record, or of a revisit record if `original` is not null.

    `page` and `original` are structs of `page_id` and `url`. A null URL is written as
    `about:blank`, and whitespace in URLs is percent-encoded.
    """
    is_revisit = original.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, fetched_at),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original, fetched_at)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Date": when(is_revisit, fetched_at),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_sha1),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a binary record or head, or null if it is missing."""
    header = substring_index(record.cast("string"), RECORD_END.decode(), 1)
    value = regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `build_record_head`."""
    return regexp_extract(record_id, r"/(-?\d+)>$", 1).try_cast("long")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `head` and `payload` of each record from uncompressed or gzipped WARC files.

    Each file is streamed by one task, so it need not fit in memory. A corrupt file fails the job.
    """

    def read_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for uri in batch["file_path"].to_pylist():
            file_system, file_path = resolve_file_system(uri)
            with io.BufferedReader(
                file_system.open_input_stream(file_path, compression=None)
            ) as stream:
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                yield from _read_batches(gzip.open(stream) if is_gzip else stream, uri)

    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return map_batches(files_df, read_files, "head binary, payload binary")


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the binary `record` column, unordered, to gzipped files in a new `output_dir`."""
    record = col("record")
    unterminated = record.substr(lit(1), octet_length(record) - len(RECORD_END))
    lines_df = records.select(unterminated.cast("string").alias("value"))
    lines_df.write.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page: Column, fetched_at: str) -> Column:
    return format_string("<urn:page:%s/%s>", lit(fetched_at), page["page_id"])


def _target_uri(page: Column) -> Column:
    uri = coalesce(page["url"], lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _read_batches(stream: BinaryIO, file_uri: str) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    while stream.peek(1):
        records.append(_read_record(stream, file_uri))
        buffered_bytes += sum(map(len, records[-1].values()))
        if buffered_bytes >= _BATCH_BYTES or not stream.peek(1):
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_bytes = [], 0


def _read_record(stream: BinaryIO, file_uri: str) -> dict[str, bytes]:
    lines = [stream.readline()]
    while lines[0].startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(header)
    block = stream.read(int(length_match[1])) if length_match else b""
    if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError(f"Damaged WARC record in {file_uri}")
    has_http_header = _HTTP_CONTENT.search(header) and RECORD_END in block
    payload_start = block.index(RECORD_END) + len(RECORD_END) if has_http_header else 0
    return {"head": header + block[:payload_start], "payload": block[payload_start:]}
