"""Invoiced revenue by order, period and company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    grouping,
    lit,
    month,
    when,
    year,
)

from cratebook.functions.names import lead_owner
from cratebook.operators.billing import invoice_totals
from cratebook.operators.cleaning import clean_orders
from cratebook.operators.contacts import with_contact_labels
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import OrderedGroups, group_sum, row_index, sum_before

# Raw columns, in priority order, that are sorted descending to select an order's latest record.
_RECENCY_SORT_COLUMNS = (
    "received_at",
    "order_date",
    "company_id",
    "crate_type",
    "contact_data",
    "salesowners",
)


def get_latest_records(raw_orders: DataFrame) -> DataFrame:
    """Return the latest record for each order id."""
    sort_order = [desc_nulls_last(column) for column in _RECENCY_SORT_COLUMNS]
    orders_with_id = filter_not_null(raw_orders, "order_id")
    return top_n_per_group(orders_with_id, ["order_id"], sort_order, 1).drop("place")


def build_order_facts(raw_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each order's latest record, cleaned and enriched with contact, lead and invoice totals.

    Both sides are reduced to one row per order id first, so the join adds no shuffle.
    """
    orders_with_totals = get_latest_records(raw_orders).join(
        invoice_totals(invoices), "order_id", "left"
    )
    return with_contact_labels(clean_orders(orders_with_totals)).select(
        "order_id",
        "order_date",
        "company_id",
        "crate_type",
        lead_owner("salesowners").alias("lead_owner"),
        "contact_full_name",
        "contact_address",
        coalesce("invoice_count", lit(0)).alias("invoice_count"),
        "net_value",
    )


def revenue_rollup(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Roll up gross, VAT and net revenue at four grains.

    The grains are `crate` (crate type per month), `month`, `year` and `total`. Invoices with a null
    net value are excluded. Subtotals are computed from the finest grain to avoid aggregating every
    invoice once per grain.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("invoice_count", "gross_value", "net_value")
    ]
    monthly_crate_revenue = (
        salted_join(
            orders, invoice_totals(filter_not_null(invoices, "net_value")), "order_id"
        )
        .groupBy(
            year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
            "crate_type",
        )
        .agg(*sum_exprs)
    )
    grain = (
        when(grouping("order_year") == 1, "total")
        .when(grouping("order_month") == 1, "year")
        .when(grouping("crate_type") == 1, "month")
        .otherwise("crate")
    )
    dimensions = ["order_year", "order_month", "crate_type"]
    vat = (col("gross_value") - col("net_value")).alias("vat_value")
    return (
        monthly_crate_revenue.rollup(*dimensions)
        .agg(grain.alias("grain"), *sum_exprs)
        .select("grain", *dimensions, "invoice_count", "gross_value", vat, "net_value")
    )


def compute_revenue_concentration(invoices: DataFrame) -> DataFrame:
    """Rank companies with positive net revenue and compute their individual and cumulative shares.

    Ranking runs over sorted ranges in parallel to avoid a single-partition global window.
    """
    net_value = col("net_value")
    company_revenue = (
        filter_not_null(invoices, "company_id")
        .groupBy("company_id")
        .agg(F.sum(net_value).alias("net_value"))
        .where(net_value > 0)
    )
    ranked = OrderedGroups.whole(company_revenue, [-net_value, "company_id"]).add(
        ahead=row_index(),
        net_ahead=sum_before(net_value),
        net_total=group_sum(net_value),
    )
    total_revenue = col("net_total").cast("double")
    return ranked.rows().select(
        "company_id",
        "net_value",
        (col("ahead") + 1).alias("place"),
        (net_value.cast("double") / total_revenue).alias("revenue_share"),
        ((col("net_ahead") + net_value).cast("double") / total_revenue).alias(
            "cumulative_share"
        ),
    )
