"""End-to-end tests from input files to published reports, via the library API and the CLI."""

import csv
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from cratebook import cli
from cratebook.jobs.reporting import pay_commissions, publish_reports
from cratebook.schemas import ORDER_FILE_HEADER
from cratebook.sinks.stored_table import StoredTable
from cratebook.sources.deliveries import read_deliveries
from cratebook.sources.order_files import read_order_files
from tests.comparison import assert_same_rows, get_physical_plan, rows
from tests.records import (
    append_parquet_files,
    make_contact_json,
    make_invoice_document,
    order,
)
from tests.settings import configured

# Test data: five orders with one invoice each, and the expected reports.
CONTACTS = [
    make_contact_json(("Anbv", "Loe", "City_1", "123")),
    make_contact_json(("Mala", "Utha", "City_2")),
    make_contact_json(("Con", "Than", "City_3", 393)),
    make_contact_json(("Li", "Ichen", "City_4")).removesuffix("]"),
    None,
]
ORDERS = [
    (
        "order_1",
        "21.02.22",
        "company_1",
        "Fresh Fruits Co",
        "Metal",
        CONTACTS[0],
        "C1, c2, c3",
    ),
    (
        "order_2",
        "21.02.22",
        "company_2",
        "Veggies Inc",
        "Wood",
        CONTACTS[1],
        "d1, d2, c2",
    ),
    (
        "order_3",
        "03.04.22",
        "company_1",
        "Fresh Fruits c.o",
        "Metal",
        CONTACTS[2],
        "d2",
    ),
    (
        "order_4",
        "11.05.25",
        "company_3",
        "Tropical Fruits Ltd",
        "Metal",
        CONTACTS[3],
        "c3, e1",
    ),
    (
        "order_5",
        "20.05.25",
        "company_4",
        "Organic Farms",
        "Plastic",
        CONTACTS[4],
        "d1, f1",
    ),
]
GROSS_AND_VAT = [
    ("324222", "0"),
    ("193498", "19"),
    ("345498", "21"),
    ("245412", "34"),
    ("145467", "0"),
]
EXPECTED_PAYOUTS = [
    ("d2", 202.95),
    ("C1", 194.53),
    ("d1", 181.32),
    ("c3", 127.98),
    ("c2", 95.95),
    ("e1", 40.49),
    ("f1", 36.37),
]
EXPECTED_REPORTS = {
    "crate_distribution": [(order[3], order[4], 1) for order in ORDERS],
    "contact_full_name": [
        ("order_1", "Anbv Loe"),
        ("order_2", "Mala Utha"),
        ("order_3", "Con Than"),
        ("order_4", "Li Ichen"),
        ("order_5", "John Doe"),
    ],
    "contact_address": [
        ("order_1", "City_1, 123"),
        ("order_2", "City_2, UNK00"),
        ("order_3", "City_3, 393"),
        ("order_4", "City_4, UNK00"),
        ("order_5", "Unknown, UNK00"),
    ],
    "sales_commissions": EXPECTED_PAYOUTS,
    "company_sales_owners": [
        ("company_1", "Fresh Fruits Co", "C1, c2, c3"),
        ("company_2", "Veggies Inc", "c2, d1, d2"),
        ("company_1", "Fresh Fruits c.o", "d2"),
        ("company_3", "Tropical Fruits Ltd", "c3, e1"),
        ("company_4", "Organic Farms", "d1, f1"),
    ],
    "crate_type_share": [("Metal", 3, 60.0), ("Wood", 1, 20.0), ("Plastic", 1, 20.0)],
    "owner_training_needs": [(" f1", 1), ("d1", 1)],
    "top_rolling_performers": [(" f1", "2025-05", 1, 1), ("d1", "2025-05", 1, 1)],
}


def write_order_file(path, records):
    with path.open("w", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [ORDER_FILE_HEADER.split(";"), *records]
        )


@pytest.fixture
def paths(tmp_path):
    orders_dir = tmp_path / "orders"
    invoices_dir = tmp_path / "invoices"
    for directory in (orders_dir, invoices_dir):
        (directory / "date=2025-06-01").mkdir(parents=True)
    write_order_file(orders_dir / "first.csv", ORDERS[:3])
    write_order_file(orders_dir / "date=2025-06-01" / "second.csv", ORDERS[3:])
    entries = [
        (row[0], row[0], row[2], *amounts)
        for row, amounts in zip(ORDERS, GROSS_AND_VAT)
    ]
    (invoices_dir / "date=2025-06-01" / "whole.json").write_text(
        make_invoice_document(*entries)
    )
    # Two intentionally corrupt files: one truncated, one empty.
    (invoices_dir / "cut off.json").write_text(make_invoice_document(*entries)[:-40])
    (invoices_dir / "zero bytes+.json").touch()
    return str(orders_dir), str(invoices_dir), str(tmp_path / "output")


def test_publishes_all_reports_and_overwrites_on_rerun(spark, paths):
    publish_reports(spark, *paths, date(2099, 1, 1))
    counts = publish_reports(spark, *paths, date(2025, 6, 15))
    assert dict(rows(counts)) == {
        name: len(expected) for name, expected in EXPECTED_REPORTS.items()
    }
    for name, expected in EXPECTED_REPORTS.items():
        assert_same_rows(spark.read.parquet(f"{paths[2]}/{name}"), expected)


def test_payout_writes_sorted_output_and_reports_unreadable_documents(
    spark, paths, tmp_path, caplog
):
    assert rows(pay_commissions(spark, *paths, "csv")) == EXPECTED_PAYOUTS
    files = sorted(tmp_path.glob("output/payout/*.csv"))
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert lines == [f"{name};{total}" for name, total in EXPECTED_PAYOUTS]
    assert_same_rows(
        spark.read.parquet(f"{paths[2]}/tables/unreadable_documents"),
        [("cut off.json", "unreadable"), ("zero bytes+.json", "unreadable")],
    )
    assert "cut off.json" in caplog.text


@pytest.mark.parametrize("missing", [0, 1], ids=["orders", "invoices"])
def test_missing_input_fails_before_writing_output(spark, paths, tmp_path, missing):
    job_paths = [
        f"{path}-missing" if index == missing else path
        for index, path in enumerate(paths)
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish_reports(spark, *job_paths)
    assert not (tmp_path / "output").exists()


def test_modification_time_filter_is_pushed_down_and_keeps_empty_files(spark, paths):
    documents = read_deliveries(spark, paths[1])
    recent = documents.where("received_at >= TIMESTAMP_NTZ '2020-01-01'")
    assert "GreaterThanOrEqual(modificationTime" in get_physical_plan(
        recent, "formatted"
    )
    assert ("zero bytes+.json", "") in rows(recent, "file_name", "file_text")
    assert recent.count() == 3


def test_large_order_file_is_split_across_partitions(spark, tmp_path):
    write_order_file(tmp_path / "a b+c%20.csv", ORDERS * 100)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        records = read_order_files(spark, str(tmp_path))
        assert records.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_same_rows(records, [("a b+c%20.csv", *order) for order in ORDERS * 100])


@pytest.mark.parametrize(
    ("command", "table", "size"),
    [
        (
            "reports --orders {} --invoices {} --as-of 2025-06-15",
            "owner_training_needs",
            2,
        ),
        ("payout --orders {} --invoices {}", "payout", 7),
        ("load-orders --orders {0}", "orders", 5),
        ("load-invoices --invoices {1}", "invoices", 5),
        ("stream-orders --orders {0}", "streamed_orders", 5),
    ],
)
def test_file_commands(spark, paths, command, table, size):
    cli.main([*command.format(*paths).split(), "--output", paths[2]])
    assert spark.read.parquet(f"{paths[2]}/{table}").count() == size


def test_merge_command_is_idempotent(spark, paths):
    for _ in range(2):
        cli.main(["merge-invoices", "--invoices", paths[1], "--output", paths[2]])
    assert StoredTable(spark, f"{paths[2]}/invoices").read().count() == 5
    ingestion_log = StoredTable(spark, f"{paths[2]}/documents").read()
    assert sorted(rows(ingestion_log, "status")) == [
        ("ok",),
        ("unreadable",),
        ("unreadable",),
    ]


def test_query_command_forwards_options(spark, sample_dir, tmp_path):
    options = ["--data", sample_dir, "--output", str(tmp_path), "--format", "json"]
    cli.main(["query", "order_lookup", "--crate-type", "Wood", *options])
    result = spark.read.json(str(tmp_path / "order_lookup"))
    assert rows(result.select("crate_type").distinct()) == [("Wood",)]
    assert result.select("company_name").distinct().count() > 1


def test_query_command_defaults_to_today_and_no_filter(spark, tmp_path):
    recent, old = (f"{date.today() - timedelta(days):%d.%m.%y}" for days in (360, 370))
    orders = [
        order("o1", order_date=recent),
        order("o2", order_date=old, salesowners="Bo"),
    ]
    options = [
        "--data",
        append_parquet_files(tmp_path, {"crate_orders": orders}),
        "--output",
        str(tmp_path),
    ]
    cli.main(["query", "order_lookup", "--order-id", "o2", *options])
    cli.main(["query", "owner_training_needs", *options])
    assert rows(spark.read.parquet(f"{tmp_path}/order_lookup"), "order_id") == [("o2",)]
    assert rows(spark.read.parquet(f"{tmp_path}/owner_training_needs")) == [("Ada", 1)]


def test_help_lists_named_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "approx_frequent_companies" in capsys.readouterr().out
