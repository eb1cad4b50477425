"""Round-trip tests for archiving and restoring pages and WARC files."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratebook.llm import queries
from cratebook.llm.archive import archive_pages, archive_records, read_archive
from cratebook.llm.warc import read_warc_files, write_warc_files
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sql_rows, with_conflicting_columns
from tests.records import make_arrow_table, frame
from tests.settings import CLUSTER_LIKE_CONF, configured

SCHEMA = "page_id bigint, url string, html string"
# Fake WARC headers for testing header injection through a payload and a URL.
INJECTED_WARC_HEADERS = (
    "\r\nWARC-Refers-To: <urn:page:x/1>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    *[
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ],
    *[(page_id, None, "<p>copied</p>") for page_id in range(-20, 0)],
    (30, f"http://example.com/é {INJECTED_WARC_HEADERS}", INJECTED_WARC_HEADERS),
    (31, "", "long " * 500_000),
    *[(32, "http://example.com/twice", "twice")] * 2,
]


def parse_warc_record(record):
    header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and int(fields["Content-Length"]) == len(block)
    return fields, block.split(b"\r\n\r\n", 1)[1]


def test_sample_pages_match_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, "pages", queries.ARCHIVE_AND_RESTORE_PAGES_SQL)
    assert_same_rows(queries.archive_and_restore_pages(spark, sample_dir), expected)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql(spark, tmp_path, pages):
    pq.write_table(make_arrow_table(pages, SCHEMA), tmp_path / "pages.parquet")
    expected = sql_rows(tmp_path, "pages", queries.ARCHIVE_AND_RESTORE_PAGES_SQL)
    with configured(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(
            queries.archive_and_restore_pages(spark, str(tmp_path)), expected
        )


def test_records_are_valid_and_round_trip_through_warc_files(spark, tmp_path):
    first_archive, warc_dir, second_archive = (
        str(tmp_path / name) for name in ("first", "some files", "second")
    )
    pages_df = frame(spark, [*PAGES, (None, None, "<p>copied</p>")], SCHEMA)
    archive_pages(
        with_conflicting_columns(pages_df), first_archive, min_revisit_bytes=1
    )
    assert len(pq.read_table(f"{first_archive}/payloads")) == len(
        {page[2] or "" for page in PAGES}
    )
    restored_df = read_archive(spark, first_archive)
    revisit_count = 0
    for record, payload in rows(restored_df, "record", "payload"):
        fields, embedded_payload = parse_warc_record(record)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert embedded_payload == (b"" if "WARC-Refers-To" in fields else payload)
        revisit_count += fields["WARC-Type"] == "revisit"
    assert revisit_count == 20

    write_warc_files(restored_df, warc_dir)
    archive_records(read_warc_files(spark, warc_dir), second_archive)
    assert_same_rows(
        read_archive(spark, second_archive).select("record"),
        restored_df.select("record"),
    )


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(fields, block):
        header = b"WARC/1.0\r\n%s\r\ncontent-length:%d" % (fields, len(block))
        return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)

    http_fields = b"Content-Type:  application/http\r\nX-Note: \xff"
    bodies = [
        b"HTTP/1.0 %d X\r\n\r\n" % status + bytes(range(256)) for status in (200, 203)
    ]
    records = [
        make_record(b"WARC-Type: warcinfo", b"a: b"),
        *(make_record(http_fields, body) for body in bodies),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_dir = str(tmp_path / "archive")
    archive_records(read_warc_files(spark, f"{tmp_path}/*.warc*"), archive_dir)
    assert sorted(
        row.record for row in read_archive(spark, archive_dir).collect()
    ) == sorted(records * 2)
    assert len(pq.read_table(f"{archive_dir}/payloads")) == 2

    # Intentionally truncate the record.
    (tmp_path / "short.warc").write_bytes(records[1][:-10])
    with pytest.raises(Exception, match="Damaged WARC record"):
        read_warc_files(spark, f"{tmp_path}/short.warc").collect()


@pytest.mark.parametrize(
    ("payloads", "message"), [([b"y"], "Damaged payload"), ([], "No payload")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, payloads, message):
    digest = hashlib.sha256(b"x").digest()
    headers = {"head": [b"WARC/1.1"], "address": [digest], "embedded": [True]}
    # Simulate corruption: the content hash of "x" maps to a different payload, or to none.
    payload_columns = [
        pa.array(values, pa.binary()) for values in ([digest] * len(payloads), payloads)
    ]
    pq.write_table(pa.table(headers), tmp_path / "heads")
    pq.write_table(
        pa.table(payload_columns, ["address", "payload"]), tmp_path / "payloads"
    )
    with pytest.raises(Exception, match=message):
        read_archive(spark, str(tmp_path)).collect()
