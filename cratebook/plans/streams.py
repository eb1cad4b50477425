"""Streaming queries over the raw tables. Each processes the available files and returns its table.

Rerunning a query with the same `output_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators.cleaning import (
    clean_invoices,
    clean_orders,
    cast_money_to_double,
)
from cratebook.plans import inputs
from cratebook.plans.commissions import SALES_COMMISSIONS_SQL
from cratebook.plans.sql_views import with_views
from cratebook.sources.tables import stream_table, get_table_version
from cratebook.streaming import billing, invoices, orders


def _read_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(stream_table(spark, data_dir, "crate_orders"))


def _read_invoice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_invoices(stream_table(spark, data_dir, "crate_invoices"))


def stream_crate_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the crate type distribution per company name."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return orders.track_crate_distribution(
        _read_order_stream(spark, data_dir), output_path
    ).finish()


STREAM_CRATE_DISTRIBUTION_SQL = """
    SELECT company_name, crate_type, count(*) AS order_count, max(received_at) AS last_received_at
    FROM crate_orders GROUP BY ALL
"""


def stream_rolling_plastic_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count each owner's plastic orders over three-month sliding windows."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return orders.track_rolling_sales(
        _read_order_stream(spark, data_dir), output_path
    ).finish()


STREAM_ROLLING_PLASTIC_SALES_SQL = with_views("""
    SELECT salesowner, CAST(opens AS DATE) AS window_start,
           CAST(opens + INTERVAL 3 MONTH AS DATE) AS window_end, count(*) AS order_count
    FROM (SELECT salesowner, date_trunc('month', order_date) - to_months(unnest([0, 1, 2])) AS opens
          FROM plastic_sales)
    GROUP BY salesowner, opens
""")


def stream_order_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's orders, starting a new session after a gap of more than a week."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return orders.track_buying_sessions(
        _read_order_stream(spark, data_dir), output_path
    ).finish()


STREAM_ORDER_BURSTS_SQL = """
    SELECT company_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           count(*) AS order_count, count(*) FILTER (crate_type = 'Plastic') AS plastic_orders
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_id ORDER BY received_at)
                    AS spell
          FROM (SELECT *, received_at - INTERVAL 168 HOUR
                          > lag(received_at) OVER (PARTITION BY company_id ORDER BY received_at)
                          AS opens
                FROM crate_orders WHERE company_id IS NOT NULL))
    GROUP BY company_id, spell
"""


def stream_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each updated order."""
    updates = stream_table(spark, data_dir, "order_updates")
    return orders.track_latest_orders(
        updates, inputs.resolve_output_dir(spark, output_dir)
    ).finish()


STREAM_ORDER_UPDATES_SQL = with_views("""
    SELECT order_id, order_date, company_id, company_name, crate_type, contact_data, salesowners,
           update_id, changed_at
    FROM winning_updates WHERE NOT cancelled
""")


def stream_dedupe_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the invoice stream so that redelivered invoices are emitted only once."""
    raw_df = stream_table(spark, data_dir, "crate_invoices")
    return invoices.deduplicate_invoice_stream(
        raw_df, inputs.resolve_output_dir(spark, output_dir)
    ).finish()


STREAM_DEDUPE_INVOICES_SQL = """
    SELECT DISTINCT id, orderid, companyid, grossvalue, vat FROM crate_invoices
"""


def stream_sales_commissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each owner's commission as invoices arrive for the stored orders."""
    stream = invoices.track_commissions(
        _read_invoice_stream(spark, data_dir),
        inputs.orders(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
        orders_version=get_table_version(spark, data_dir, "crate_orders"),
    )
    return cast_money_to_double(stream.finish())


STREAM_SALES_COMMISSIONS_SQL = SALES_COMMISSIONS_SQL


def stream_order_invoice_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join invoices to orders received within a bounded interval, regardless of arrival order."""
    return cast_money_to_double(
        billing.match_invoices_to_orders(
            _read_order_stream(spark, data_dir),
            _read_invoice_stream(spark, data_dir),
            inputs.resolve_output_dir(spark, output_dir),
        ).finish()
    )


STREAM_ORDER_INVOICE_MATCH_SQL = with_views("""
    SELECT order_id, invoice_id, o.company_id, o.received_at AS order_received_at,
           i.received_at AS invoice_received_at, CAST(net AS DOUBLE) AS net_value
    FROM crate_orders o JOIN typed_invoices i USING (order_id)
    WHERE i.received_at BETWEEN o.received_at - INTERVAL 7 DAY AND o.received_at + INTERVAL 60 DAY
""")


def stream_unbilled_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each order that has no invoice 30 days after it first arrived."""
    return billing.alert_on_unbilled_orders(
        _read_order_stream(spark, data_dir),
        _read_invoice_stream(spark, data_dir),
        inputs.resolve_output_dir(spark, output_dir),
    ).finish()


STREAM_UNBILLED_ALERTS_SQL = """
    SELECT *
    FROM (SELECT order_id, min(received_at) AS first_received_at,
                 min(received_at) + INTERVAL 30 DAY AS due_at
          FROM crate_orders WHERE order_id IS NOT NULL GROUP BY order_id)
    ANTI JOIN crate_invoices ON orderid = order_id AND received_at <= due_at
    WHERE due_at < greatest((SELECT max(received_at) FROM crate_orders),
                            (SELECT max(received_at) FROM crate_invoices))
"""
