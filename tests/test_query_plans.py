"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from cratebook.operators import (
    billing,
    commissions,
    documents,
    estimates,
    filters,
    revenue,
)
from cratebook.plans import inputs
from cratebook.plans.catalog import get_named_queries
from cratebook.sinks.reports import publish
from cratebook.sources.tables import read_table
from tests.comparison import get_physical_plan
from tests.records import invoice, make_invoices_df, order, make_orders_df
from tests.settings import configured

QUERIES = get_named_queries()


def get_scanned_columns(df):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted")
    )
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("crate_distribution", {"company_name", "crate_type"}),
        ("contact_full_name", {"order_id", "contact_data"}),
        (
            "sales_commissions",
            {"order_id", "salesowners", "orderid", "grossvalue", "vat"},
        ),
        (
            "top_rolling_performers",
            {"order_id", "order_date", "crate_type", "salesowners"},
        ),
        ("approx_frequent_companies", {"company_id"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert get_scanned_columns(QUERIES[name](spark, sample_dir)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("order_lookup", "EqualTo(company_name,Baldanfur Wholesale Co)"),
        ("owner_training_needs", "EqualTo(crate_type,Plastic)"),
        ("uninvoiced_order_aging", "LessThan(received_at,2025-07-01T00:00)"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, sample_dir), "formatted")


def test_date_filter_is_pushed_down_to_cleaned_orders_scan(spark, sample_dir, tmp_path):
    stored = publish(inputs.orders(spark, sample_dir), str(tmp_path), "orders")
    plan = get_physical_plan(
        filters.filter_recent_orders(stored, inputs.DEFAULT_AS_OF_DATE), "formatted"
    )
    assert "GreaterThanOrEqual(order_date,2024-06-30)" in plan


@pytest.mark.parametrize(
    "name", ["contact_address", "order_lookup", "parse_contacts", "contact_directory"]
)
def test_contacts_are_parsed_once_without_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_invoice_documents_are_parsed_once(spark, sample_dir):
    parsed = documents.parse_invoice_documents(
        read_table(spark, sample_dir, "invoice_documents")
    )
    assert get_physical_plan(documents.unnest_invoices(parsed)).count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("contact_full_name", 0),
        ("crate_distribution", 1),
        ("reconcile_orders_invoices", 1),
        ("plastic_conversion", 1),
        ("top_rolling_performers", 2),
        ("invoice_owners_as_of", 1),
        ("sales_commissions", 4),
    ],
)
def test_shuffle_count_without_broadcast_joins(spark, sample_dir, name, shuffles):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange ")
            == shuffles
        )


@pytest.mark.parametrize("name", ["monthly_top_performers", "top_companies_per_owner"])
def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(QUERIES[name](spark, sample_dir))
    )


def test_aggregations_avoid_join_explosion_on_duplicate_keys(spark):
    copies = 200_000
    copy_ids = spark.range(copies)
    orders = copy_ids.join(make_orders_df(spark, order())).drop("id")
    invoices = copy_ids.join(make_invoices_df(spark, invoice())).drop("id")
    assert commissions.sales_commissions(orders, invoices).first()[1] == 6 * copies**2
    assert (
        commissions.monthly_statements(orders, invoices).first().line_count == copies**2
    )
    assert revenue.revenue_rollup(orders, invoices).first().invoice_count == copies**2
    assert (
        estimates.estimate_invoice_quantiles(orders, invoices).first().invoice_count
        == copies**2
    )
    assert billing.reconcile(orders, invoices).first().net_value == 100 * copies
