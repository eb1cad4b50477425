"""Queries for invoices, revenue and order-to-invoice reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from cratebook.jobs import closing
from cratebook.operators import billing, revenue
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.plans import inputs
from cratebook.plans.sql_views import payout_lines_sql, clean_invoices_sql, with_views
from cratebook.sinks.reports import publish_partitioned


def invoiced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoices to their orders, keeping the company ID from both sides."""
    joined_df = billing.invoiced_orders(
        *inputs.read_orders_and_invoices(spark, data_dir)
    )
    return cast_money_to_double(joined_df).select(
        "order_id",
        "invoice_id",
        "invoice_company_id",
        "order_company_id",
        "company_name",
        "crate_type",
        "order_date",
        "net_value",
    )


INVOICED_ORDERS_SQL = with_views("""
    SELECT order_id, invoice_id, i.company_id AS invoice_company_id,
           o.company_id AS order_company_id, company_name, crate_type, order_date,
           CAST(net AS DOUBLE) AS net_value
    FROM typed_invoices i JOIN typed_orders o USING (order_id)
""")


def reconcile_orders_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order ID as matched, uninvoiced or orphan, with row counts for both tables."""
    return cast_money_to_double(
        billing.reconcile(*inputs.read_orders_and_invoices(spark, data_dir))
    )


RECONCILE_ORDERS_INVOICES_SQL = with_views("""
    SELECT order_id, coalesce(placed, 0) AS order_rows, coalesce(billed, 0) AS invoice_rows,
           CASE WHEN placed IS NULL THEN 'orphan' WHEN billed IS NULL THEN 'uninvoiced'
                ELSE 'matched' END AS status,
           CAST(total AS DOUBLE) AS net_value
    FROM (SELECT order_id, count(*) AS placed FROM crate_orders GROUP BY ALL)
    FULL JOIN (SELECT order_id, count(*) AS billed, sum(net) AS total
               FROM typed_invoices GROUP BY ALL) USING (order_id)
    WHERE order_id IS NOT NULL
""")


def uninvoiced_order_aging(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Count the orders still uninvoiced on `as_of`, by company and age band."""
    return billing.uninvoiced_order_aging(
        *inputs.read_orders_and_invoices(spark, data_dir), as_of
    )


UNINVOICED_ORDER_AGING_SQL = with_views("""
    SELECT company_id,
           CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future'
                WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                WHEN age <= 365 THEN '91-365' ELSE 'over_365' END AS age_band,
           count(*) AS open_orders
    FROM (SELECT order_id, min(company_id) AS company_id, DATE '2025-06-30' - min(order_date) AS age
          FROM typed_orders WHERE order_id IS NOT NULL AND received_at < '2025-07-01'
          GROUP BY order_id)
    ANTI JOIN (SELECT orderid FROM crate_invoices WHERE received_at < '2025-07-01')
      ON order_id = orderid
    GROUP BY ALL
""")


def invoicing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from order to first invoice, and therefore to commission, by month."""
    return billing.invoicing_delay(*inputs.read_orders_and_invoices(spark, data_dir))


INVOICING_DELAY_SQL = """
    SELECT strftime(placed, '%Y-%m') AS year_month, count(*) AS order_count,
           count(billed) AS invoiced_orders, quantile_cont(billed - placed, 0.5) AS median_days,
           round(quantile_cont(billed - placed, 0.9), 1) AS p90_days
    FROM (SELECT order_id, CAST(min(received_at) AS DATE) AS placed
          FROM crate_orders WHERE order_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT orderid, CAST(min(received_at) AS DATE) AS billed
               FROM crate_invoices GROUP BY ALL) ON orderid = order_id
    GROUP BY ALL
"""


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders billed the same amount under multiple invoice IDs, with the overbilled value."""
    return cast_money_to_double(
        billing.duplicate_invoices(inputs.invoices(spark, data_dir))
    )


DUPLICATE_INVOICES_SQL = with_views("""
    SELECT order_id, company_id, gross_cents, vat_pct, count(DISTINCT invoice_id) AS invoice_count,
           min(invoice_id) AS kept_invoice_id,
           CAST(min(net) * (count(DISTINCT invoice_id) - 1) AS DOUBLE) AS excess_net
    FROM typed_invoices WHERE invoice_id IS NOT NULL AND order_id IS NOT NULL AND net IS NOT NULL
    GROUP BY ALL HAVING invoice_count > 1
""")


def invoice_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices above ten times or below one tenth of their company's median amount."""
    return cast_money_to_double(
        billing.invoice_outliers(inputs.invoices(spark, data_dir))
    )


INVOICE_OUTLIERS_SQL = with_views("""
    SELECT invoice_id, company_id, gross_cents, CAST(middles AS DOUBLE) / 2 AS median_cents
    FROM typed_invoices
    JOIN (SELECT company_id, sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS middles
          FROM (SELECT company_id, list_sort(list(CAST(gross_cents AS HUGEINT))) AS sorted,
                       count(*) AS n
                FROM typed_invoices WHERE gross_cents > 0 GROUP BY ALL HAVING n >= 5))
    USING (company_id)
    WHERE gross_cents > 0
      AND (gross_cents > 5 * middles OR 20 * CAST(gross_cents AS HUGEINT) < middles)
""")


def order_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest cleaned row per order with its invoiced value, partitioned by month."""
    raw_orders = inputs.read_raw_orders(spark, data_dir)
    invoices = inputs.invoices(spark, data_dir)
    order_month = coalesce(date_format("order_date", "yyyy-MM"), lit("undated"))
    facts = revenue.build_order_facts(raw_orders, invoices).withColumn(
        "order_month", order_month
    )
    target_dir = inputs.resolve_output_dir(spark, output_dir)
    published_df = publish_partitioned(facts, "order_month", target_dir, "order_facts")
    return cast_money_to_double(published_df.drop("order_month"))


ORDER_FACT_TABLE_SQL = with_views("""
    SELECT order_id, order_date, company_id, crate_type, lead_owner, contact_full_name,
           contact_address, coalesce(billed, 0) AS invoice_count, CAST(total AS DOUBLE) AS net_value
    FROM contact_orders
    LEFT JOIN (SELECT order_id, count(*) AS billed, sum(net) AS total
               FROM typed_invoices GROUP BY ALL) USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY received_at DESC, date_text DESC NULLS LAST, company_id DESC NULLS LAST,
                 crate_type DESC NULLS LAST, contact_data DESC NULLS LAST,
                 salesowners DESC NULLS LAST) = 1
""")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gross, VAT and net revenue by month and crate type, with month, year and grand totals."""
    return cast_money_to_double(
        revenue.revenue_rollup(*inputs.read_orders_and_invoices(spark, data_dir))
    )


REVENUE_ROLLUP_SQL = with_views("""
    SELECT CASE grouping(order_year, order_month, crate_type)
               WHEN 0 THEN 'crate' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
           order_year, order_month, crate_type, count(*) AS invoice_count,
           CAST(sum(gross) AS DOUBLE) AS gross_value, CAST(sum(gross - net) AS DOUBLE) AS vat_value,
           CAST(sum(net) AS DOUBLE) AS net_value
    FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year,
                 CAST(month(order_date) AS INTEGER) AS order_month, crate_type, net,
                 CAST(gross_cents AS DECIMAL(19, 0)) * 0.01 AS gross
          FROM typed_invoices JOIN typed_orders USING (order_id) WHERE net IS NOT NULL)
    GROUP BY ROLLUP (order_year, order_month, crate_type) HAVING count(*) > 0
""")


def company_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by net revenue, with their individual and cumulative revenue shares."""
    return cast_money_to_double(
        revenue.compute_revenue_concentration(inputs.invoices(spark, data_dir))
    )


COMPANY_REVENUE_CONCENTRATION_SQL = with_views("""
    SELECT company_id, CAST(total AS DOUBLE) AS net_value, row_number() OVER ranking AS place,
           CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) AS revenue_share,
           CAST(sum(total) OVER ranking AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE)
               AS cumulative_share
    FROM (SELECT company_id, sum(net) AS total FROM typed_invoices
          WHERE company_id IS NOT NULL GROUP BY ALL HAVING total > 0)
    WINDOW ranking AS (ORDER BY total DESC, company_id)
""")


def close_billing_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = inputs.DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Run the period close: publish the invoice ledger, payouts and monthly control totals."""
    control_totals = closing.close_books(
        inputs.read_raw_orders(spark, data_dir),
        inputs.read_raw_invoices(spark, data_dir),
        inputs.read_order_updates(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
        as_of,
    )
    return cast_money_to_double(control_totals)


_INVOICE_VERSIONS = """(
    SELECT *, id <> '' AND 1 < row_number() OVER (
                  PARTITION BY id ORDER BY received_at DESC, orderid DESC NULLS LAST,
                  companyid DESC NULLS LAST, grossvalue DESC NULLS LAST, vat DESC NULLS LAST
              ) AS superseded
    FROM crate_invoices WHERE received_at < '2025-07-01')"""

CLOSE_BILLING_PERIOD_SQL = f"""
    WITH states AS (
        SELECT * FROM (SELECT * FROM order_updates WHERE changed_at < '2025-07-01'
                       UNION ALL BY NAME
                       SELECT *, false AS cancelled FROM crate_orders
                       WHERE received_at < '2025-07-01')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id
            ORDER BY changed_at DESC NULLS LAST, update_id DESC, received_at DESC,
                     order_date DESC NULLS LAST, company_id DESC NULLS LAST,
                     crate_type DESC NULLS LAST, contact_data DESC NULLS LAST,
                     salesowners DESC NULLS LAST)),
    ledger AS (
        SELECT i.*, strftime(i.received_at, '%Y-%m') AS year_month,
               CASE WHEN superseded THEN 'superseded' WHEN cancelled THEN 'cancelled'
                    WHEN gross_cents IS NULL OR coalesce(vat_pct, -1) NOT BETWEEN 0 AND 100
                         OR i.company_id <> s.company_id OR coalesce(invoice_id, '') = ''
                         OR s.order_id IS NULL THEN 'rejected'
                    ELSE 'booked' END AS outcome
        FROM ({clean_invoices_sql(_INVOICE_VERSIONS)}) i LEFT JOIN states s ON i.order_id = s.order_id)
    SELECT year_month, outcome, count(*) AS invoice_rows,
           CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_value,
           CAST(coalesce(any_value(paid), 0) AS DOUBLE) AS commission
    FROM ledger
    LEFT JOIN (SELECT year_month, outcome, sum(earned) AS paid
               FROM ({payout_lines_sql("states", "ledger")}) WHERE outcome = 'booked' GROUP BY ALL)
    USING (year_month, outcome)
    GROUP BY year_month, outcome
"""
