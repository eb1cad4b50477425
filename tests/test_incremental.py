"""Test incremental jobs with split, out-of-order, replayed and interrupted loads."""

import pytest
from pyspark.sql.functions import col

from cratebook.jobs import quarantine
from cratebook.jobs.incremental import InvoiceStore, MonthlyCounts, OrderStore
from cratebook.plans import changes, inputs
from cratebook.plans.catalog import get_reference_sql
from cratebook.sinks.stored_table import StoredTable
from cratebook.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.faults import stop_at_commit
from tests.records import (
    append_parquet_files,
    timestamp_at,
    make_delivery,
    make_invoice_document,
    order,
    make_orders_df,
    make_raw_df,
)


@pytest.mark.parametrize(
    ("query", "commit", "after"),
    [
        (changes.upsert_orders, 2, False),
        (changes.upsert_orders, 2, True),
        (changes.refresh_monthly_counts, 2, False),
        (changes.refresh_monthly_counts, 2, True),
        (changes.incremental_invoice_load, 1, True),
        (changes.incremental_invoice_load, 4, False),
    ],
)
def test_rerun_after_interruption_matches_reference_sql(
    spark, awkward_dir, tmp_path, query, commit, after
):
    with stop_at_commit(commit, after=after):
        query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_reference_sql(query)
    )


def test_merge_is_idempotent_and_independent_of_batch_order(
    spark, awkward_dir, tmp_path
):
    store = OrderStore(spark, str(tmp_path))
    store.initialize(inputs.read_raw_orders(spark, awkward_dir))
    for batch_id in (2, 0, 1, 2):
        store.merge(
            inputs.read_order_updates(spark, awkward_dir).where(
                col("update_id") % 3 == batch_id
            )
        )
    assert_matches_sql(store.read(), awkward_dir, changes.UPSERT_ORDERS_SQL)


def test_late_order_rewrites_only_its_month_partition(spark, tmp_path):
    counts = MonthlyCounts(spark, str(tmp_path))
    counts.add_load(make_orders_df(spark, order(), order(order_date="01.02.24")), 1)
    february_files = StoredTable(spark, str(tmp_path)).read(["2024-02"]).inputFiles()
    for _ in range(2):
        counts.add_load(make_orders_df(spark, order(), order(order_date=None)), 2)
    assert (
        StoredTable(spark, str(tmp_path)).read(["2024-02"]).inputFiles()
        == february_files
    )
    assert_same_rows(
        rows(counts.read(), "year_month", "order_count", "last_load"),
        [("2024-01", 2, 2), ("2024-02", 1, 1), (None, 1, 2)],
    )


def test_rerun_includes_new_orders_for_already_loaded_year(spark, tmp_path):
    def append_and_refresh(*orders):
        data_dir = append_parquet_files(tmp_path, {"crate_orders": list(orders)})
        return sorted(
            rows(changes.refresh_monthly_counts(spark, data_dir, f"{tmp_path}/output"))
        )

    assert append_and_refresh(order()) == [("2024-01", "Ada", "Plastic", 1, 2024)]
    expected = [
        ("2024-01", "Ada", "Plastic", 2, 2024),
        ("2024-01", "Bo", "Plastic", 1, 2024),
    ]
    assert (
        append_and_refresh(
            order("o2", salesowners="Ada, Bo", received_at=timestamp_at(9))
        )
        == expected
    )
    assert append_and_refresh() == expected


def test_replayed_load_replaces_its_previous_counts(spark, tmp_path):
    counts = MonthlyCounts(spark, str(tmp_path))
    for load_id, owners in [(1, "Ada"), (2, "Ada, Bo"), (2, "Cy")]:
        counts.add_load(make_orders_df(spark, order(salesowners=owners)), load_id)
    result = rows(counts.read(), "salesowner", "order_count", "last_load")
    assert_same_rows(result, [("Ada", 1, 1), ("Cy", 1, 2)])


def test_late_document_loads_without_overwriting_newer_invoices(spark, tmp_path):
    new_doc = make_delivery(
        "new", make_invoice_document(("i1", "o1", "c1", "2", "0")), timestamp_at(2)
    )
    old_doc = make_delivery(
        "old",
        make_invoice_document(
            *[(invoice_id, "o1", "c1", "1", "0") for invoice_id in ("i1", "i2")]
        ),
        timestamp_at(1),
    )
    store = InvoiceStore(spark, str(tmp_path))
    store.load(make_raw_df(spark, "invoice_documents", [new_doc]))
    store.load(
        make_raw_df(
            spark, "invoice_documents", [new_doc, old_doc, make_delivery("bad", "{")]
        )
    )
    assert_same_rows(
        rows(store.read(), "invoice_id", "file_name"), [("i1", "new"), ("i2", "old")]
    )
    assert_same_rows(
        rows(store.documents(), "file_name", "status"),
        [("new", "ok"), ("old", "ok"), ("bad", "unreadable")],
    )


def test_malformed_document_can_be_redelivered_with_same_file_name(spark, tmp_path):
    valid_json = make_invoice_document(("i1", "o1", "c1", "1", "0"))
    store = InvoiceStore(spark, str(tmp_path))
    for text, day in [(valid_json[:-5], 1), (valid_json, 2), (valid_json, 2)]:
        store.load(
            make_raw_df(
                spark,
                "invoice_documents",
                [make_delivery("daily.json", text, timestamp_at(day))],
            )
        )
    assert rows(store.read(), "invoice_id") == [("i1",)]
    assert_same_rows(rows(store.documents(), "status"), [("unreadable",), ("ok",)])


def test_union_of_accepted_and_quarantined_records_equals_input(
    spark, awkward_dir, tmp_path
):
    orders_df = inputs.read_raw_orders(spark, awkward_dir)
    invoices_df = inputs.read_raw_invoices(spark, awkward_dir)
    for input_df, (accepted_df, rejected_df) in [
        (orders_df, quarantine.quarantine_orders(orders_df, str(tmp_path))),
        (
            invoices_df,
            quarantine.quarantine_invoices(invoices_df, orders_df, str(tmp_path)),
        ),
    ]:
        assert not accepted_df.isEmpty() and not rejected_df.isEmpty()
        assert_same_rows(accepted_df.union(rejected_df.drop("reasons")), input_df)


def test_quarantined_documents_preserve_raw_text(spark, awkward_dir, tmp_path):
    documents_df = read_table(spark, awkward_dir, "invoice_documents")
    _, rejected_df = quarantine.quarantine_documents(documents_df, str(tmp_path))
    assert set(rows(rejected_df, "status")) == {("unreadable",), ("no_list",)}
    assert set(rows(rejected_df, *documents_df.columns)) < set(rows(documents_df))
