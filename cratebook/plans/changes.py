"""Queries for upserts, version history and incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cratebook.functions.dates import start_of_day
from cratebook.jobs.incremental import InvoiceStore, MonthlyCounts, OrderStore
from cratebook.operators import changes
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views
from cratebook.sinks.reports import publish
from cratebook.sources.tables import read_table


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the orders table and merge corrections, new orders and cancellations into it."""
    store = OrderStore(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/current_orders"
    )
    store.initialize(inputs.read_raw_orders(spark, data_dir))
    store.merge(inputs.read_order_updates(spark, data_dir))
    return store.read()


UPSERT_ORDERS_SQL = with_views("SELECT * FROM corrected_orders")


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each updated order's versions with their validity intervals (SCD Type 2)."""
    history = changes.build_version_history(inputs.read_order_updates(spark, data_dir))
    return publish(
        history, inputs.resolve_output_dir(spark, output_dir), "order_versions"
    )


ORDER_VERSION_HISTORY_SQL = """
    SELECT order_id, order_date, company_id, company_name, crate_type, contact_data, salesowners,
           CAST(row_number() OVER versions AS INTEGER) AS version_no, update_id, cancelled,
           changed_at AS valid_from, lead(changed_at) OVER versions AS valid_to
    FROM (SELECT *
          FROM (SELECT DISTINCT *, json_array(cancelled, order_date, company_id, company_name,
                                              crate_type, contact_data, salesowners) AS state
                FROM order_updates WHERE order_id IS NOT NULL)
          QUALIFY state IS DISTINCT FROM
                  lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, update_id))
    WINDOW versions AS (PARTITION BY order_id ORDER BY changed_at, update_id)
"""


def invoice_owners_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales owners of each invoice's order as of the time the invoice was received."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return changes.invoice_owners_as_of(
        orders, invoices, inputs.read_order_updates(spark, data_dir)
    )


INVOICE_OWNERS_AS_OF_SQL = """
    SELECT id AS invoice_id, orderid AS order_id, i.received_at,
           CASE WHEN cancelled THEN 'cancelled' WHEN NOT cancelled THEN 'updated'
                WHEN o.order_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS order_state,
           CASE WHEN cancelled THEN NULL WHEN NOT cancelled THEN u.salesowners
                ELSE o.salesowners END AS salesowners
    FROM crate_invoices i
    ASOF LEFT JOIN (
        SELECT * FROM order_updates
        QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
    ) u ON orderid = u.order_id AND i.received_at >= changed_at
    ASOF LEFT JOIN (
        SELECT order_id, received_at, max(salesowners) AS salesowners FROM crate_orders GROUP BY ALL
    ) o ON orderid = o.order_id AND i.received_at >= o.received_at
"""


def refresh_monthly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored monthly counts by owner and crate type, loading one batch per year received."""
    store = MonthlyCounts(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/monthly_counts"
    )
    orders = inputs.orders(spark, data_dir)
    received_at = col("received_at")
    for (year,) in sorted(orders.select(F.year(received_at)).distinct().collect()):
        start, end = (start_of_day(lit(date(y, 1, 1))) for y in (year, year + 1))
        store.add_load(orders.where((received_at >= start) & (received_at < end)), year)
    return store.read().withColumnRenamed("last_load", "last_load_year")


REFRESH_MONTHLY_COUNTS_SQL = with_views("""
    SELECT year_month, salesowner, crate_type, count(*) AS order_count,
           CAST(max(year(received_at)) AS INTEGER) AS last_load_year
    FROM listings WHERE order_id IS NOT NULL GROUP BY ALL
""")


def incremental_invoice_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Backfill older invoice documents, then load the rest, keeping each invoice's latest entry."""
    store = InvoiceStore(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/invoice_store"
    )
    documents = read_table(spark, data_dir, "invoice_documents")
    store.load(documents.where(col("received_at") < start_of_day(lit(backlog_before))))
    store.load(documents)
    return store.read()


INCREMENTAL_INVOICE_LOAD_SQL = with_views("""
    SELECT invoice_id, order_id, company_id, gross_cents, vat_pct, file_name
    FROM document_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id
                               ORDER BY received_at DESC, file_name DESC, entry_no DESC) = 1
""")
