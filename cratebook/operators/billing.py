"""Order-to-invoice reconciliation and billing reports.

The join key is not unique on either side: an order may have multiple records and multiple
invoices. When computing totals, invoices are pre-aggregated per order to avoid many-to-many
join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    datediff,
    lit,
    percentile,
    when,
)

from cratebook.functions.dates import (
    day_or_today,
    start_of_day,
    month_label,
    month_index,
)
from cratebook.functions.money import cents_to_euros, net_value
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_join, salted_many_to_many_join
from cratebook.scaling.ordered import OrderedGroups, group_size, row_index

# Invoices that match on these columns represent the same charge, regardless of invoice id.
CHARGE_KEY = ("order_id", "company_id", "gross_cents", "vat_pct")

# Inclusive upper bound, in days, of each aging bucket for open orders.
_AGE_BANDS = {"future": -1, "0-30": 30, "31-90": 90, "91-365": 365}


def invoice_totals(invoices: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Aggregate `invoice_count`, `gross_value` and `net_value` per order id. Sums ignore nulls."""
    return (
        filter_not_null(invoices, "order_id")
        .groupBy("order_id", *extra_group_cols)
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum(cents_to_euros(col("gross_cents"))).alias("gross_value"),
            F.sum("net_value").alias("net_value"),
        )
    )


def invoiced_orders(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each invoice to every record of its order.

    Conflicting invoice columns get an `invoice_` prefix. The order's `company_id` is renamed to
    `order_company_id`.
    """
    renamed_invoices = invoices.withColumnsRenamed(
        {name: f"invoice_{name}" for name in orders.columns if name != "order_id"}
    )
    renamed_orders = orders.withColumnRenamed("company_id", "order_company_id")
    return salted_many_to_many_join(renamed_invoices, renamed_orders, "order_id")


def reconcile(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return row counts per side, `status` and invoiced value for each order id in either input.

    The status is `matched`, `uninvoiced` or `orphan`. Only matched orders earn commission.
    """
    combined = orders.select("order_id", lit(True).alias("is_order")).unionByName(
        invoices.select("order_id", lit(False).alias("is_order"), "net_value"),
        allowMissingColumns=True,
    )
    order_rows = count_if("is_order")
    invoice_rows = count_if(~col("is_order"))
    status = when(order_rows == 0, "orphan").when(invoice_rows == 0, "uninvoiced")
    return (
        filter_not_null(combined, "order_id")
        .groupBy("order_id")
        .agg(
            order_rows.alias("order_rows"),
            invoice_rows.alias("invoice_rows"),
            status.otherwise("matched").alias("status"),
            F.sum("net_value").alias("net_value"),
        )
    )


def uninvoiced_order_aging(
    orders: DataFrame, invoices: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count uninvoiced orders per company and `age_band` at the end of `as_of`.

    Records received later are ignored. Orders with multiple records use the earliest order date
    and the lowest company id.
    """
    cutoff_date = day_or_today(as_of)
    received_by_cutoff = col("received_at") < start_of_day(date_add(cutoff_date, 1))
    unique_orders = (
        filter_not_null(orders.where(received_by_cutoff), "order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("company_id").alias("company_id"),
        )
    )
    invoiced_order_ids = (
        invoices.where(received_by_cutoff).select("order_id").distinct()
    )

    age_days = datediff(cutoff_date, "order_date")
    age_band = when(age_days.isNull(), "undated")
    for label, max_age_days in _AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_age_days, label)
    return (
        unique_orders.join(invoiced_order_ids, "order_id", "anti")
        .groupBy("company_id", age_band.otherwise("over_365").alias("age_band"))
        .agg(F.count("*").alias("open_orders"))
    )


def invoicing_delay(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Report invoiced order counts and days to invoice by the month orders were first received.

    The median and 90th percentile are exact. They are computed from a histogram of delays in whole
    days, which stays small regardless of a month's order volume.
    """
    order_times, invoice_times = (
        filter_not_null(df, "order_id")
        .groupBy("order_id")
        .agg(F.min("received_at").alias(name))
        for name, df in [("placed_at", orders), ("billed_at", invoices)]
    )
    delay, count = col("delay"), col("count")
    return (
        order_times.join(invoice_times, "order_id", "left")
        .withColumn("delay", datediff("billed_at", "placed_at"))
        .groupBy(month_index("placed_at").alias("month"), delay)
        .count()
        .groupBy(month_label(col("month")).alias("year_month"))
        .agg(
            F.sum(count).alias("order_count"),
            F.sum(when(delay.isNull(), 0).otherwise(count)).alias("invoiced_orders"),
            percentile(delay, 0.5, count).alias("median_days"),
            F.round(percentile(delay, 0.9, count), 1).alias("p90_days"),
        )
    )


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find charges billed under multiple invoice ids, with the id to keep and the `excess_net`."""
    count = col("invoice_count")
    net = net_value(col("gross_cents"), col("vat_pct"))
    return (
        filter_not_null(invoices, "invoice_id", "order_id", "gross_cents", "vat_pct")
        .select(*CHARGE_KEY, "invoice_id")
        .distinct()
        .groupBy(*CHARGE_KEY)
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("invoice_id").alias("kept_invoice_id"),
        )
        .where(count > 1)
        .withColumn("excess_net", net * (count - 1))
    )


def invoice_outliers(
    invoices: DataFrame, *, factor: int = 10, min_invoices: int = 5
) -> DataFrame:
    """Find invoices more than `factor` times above or below their company's exact median amount.

    Only positive amounts are considered, and a company needs at least `min_invoices` of them.
    The median is selected by row index across sorted slices, so no single task holds all amounts
    for a large company.
    """
    positive_invoices = filter_not_null(invoices, "company_id").where(
        col("gross_cents") > 0
    )
    ranked_amounts = OrderedGroups.by(
        positive_invoices.select("company_id", "gross_cents"),
        ["company_id"],
        ["gross_cents"],
    ).add(below=row_index(), size=group_size())
    gross = col("gross_cents").cast("decimal(19,0)")
    median = col("median_cents")
    rows_above = col("size") - col("below") - 1
    medians = (
        ranked_amounts.rows()
        .where((col("size") >= min_invoices) & (F.abs(rows_above - col("below")) <= 1))
        .groupBy("company_id")
        .agg(avg(gross).alias("median_cents"))
    )
    return (
        salted_join(positive_invoices, medians, "company_id")
        .where((gross > median * factor) | (gross * factor < median))
        .select("invoice_id", "company_id", "gross_cents", median)
    )
