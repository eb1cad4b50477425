"""Tests for source file readers, using synthetic edge-case lines and file names."""

import pytest

from cratebook.operators.documents import audit_order_files
from cratebook.schemas import ORDER_FILE_HEADER
from cratebook.sources.deliveries import read_deliveries
from cratebook.sources.order_files import read_order_files, stream_order_files
from cratebook.streaming.orders import load_order_files
from tests.comparison import assert_same_rows, rows
from tests.records import make_delivery, make_raw_df
from tests.settings import configured

FILES = {
    "blank first line": "\no7\no8",
    "spaces first": "  \r\no1\r\n \r\n\t\r\n",
    "bare return": "header\no2;;;Na\rme;;;Ada, Bo\r\n",
    "wide": "header\no3;;;;;;Cy" + ";x" * 21_000,
    "header twice": f"{ORDER_FILE_HEADER}\n{ORDER_FILE_HEADER}",
    "quoted": 'header\n"o;4";;;"say ""hi"" \\";;;""\n o5 ;;;'
    + '"'
    + '""' * 50_000
    + '"',
}
EXPECTED_RECORDS = [
    ("blank first line", "o7", None, None),
    ("blank first line", "o8", None, None),
    ("spaces first", "o1", None, None),
    ("spaces first", "\t", None, None),
    ("bare return", "o2", "Na\rme", "Ada, Bo"),
    ("wide", "o3", None, "Cy"),
    ("header twice", "order_id", "company_name", "salesowners"),
    ("quoted", "o;4", 'say "hi" \\', None),
    ("quoted", " o5 ", '"' * 50_000, None),
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@pytest.mark.parametrize(
    "settings", [{}, SMALL_SPLITS_CONF], ids=["whole", "in small pieces"]
)
def test_reads_one_record_per_line_after_header(spark, tmp_path, settings):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in FILES.items():
        (landing_dir / name).write_bytes(content.encode())
    with configured(spark, settings):
        streamed_df = load_order_files(
            stream_order_files(spark, str(landing_dir)), str(tmp_path)
        ).finish()
        for df in (read_order_files(spark, str(landing_dir)), streamed_df):
            actual = rows(df, "file_name", "order_id", "company_name", "salesowners")
            assert_same_rows(actual, EXPECTED_RECORDS)


def test_audit_record_counts_match_reader(spark):
    audit_df = audit_order_files(
        make_raw_df(
            spark, "order_exports", [make_delivery(*item) for item in FILES.items()]
        )
    )
    expected = [
        (name, sum(record[0] == name for record in EXPECTED_RECORDS)) for name in FILES
    ]
    assert_same_rows(rows(audit_df, "file_name", "record_count"), expected)


@pytest.mark.parametrize(
    ("path", "names"),
    [
        ("", "full.json top.json top.txt deep.json other.json"),
        ("top.json", "top.json"),
        ("*.json", "full.json top.json"),
        ("{a b,none}/?", "deep.json"),
        ("[x-z]/*", "other.json"),
    ],
)
def test_empty_file_discovery_follows_spark_listing_rules(spark, tmp_path, path, names):
    hidden_files = ["_SUCCESS", ".upload.json", "_temporary/part.json"]
    for name in [
        "top.json",
        "top.txt",
        "a b/c/d/deep.json",
        "z/other.json",
        *hidden_files,
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "full.json").write_text("{}")
    deliveries_df = read_deliveries(spark, f"{tmp_path}/{path}")
    assert sorted(row.file_name for row in deliveries_df.collect()) == sorted(
        names.split()
    )
