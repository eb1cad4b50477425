"""Queries for sales owner commissions."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators import commissions, owners
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.plans import inputs
from cratebook.plans.sql_views import earned, payout_lines_sql, with_views
from cratebook.sinks.reports import publish_partitioned


def sales_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's total commission, highest first."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(commissions.sales_commissions(orders, invoices))


SALES_COMMISSIONS_SQL = with_views("""
    SELECT salesowner, CAST(round(sum(earned), 2) AS DOUBLE) AS total_commission
    FROM payout_lines GROUP BY salesowner
""")


def commission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission for each listed owner on each invoice."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(commissions.commission_lines(orders, invoices))


COMMISSION_LINES_SQL = with_views("""
    SELECT invoice_id, order_id, salesowner, CAST(owner_rank AS INTEGER) AS owner_rank,
           CAST(net AS DOUBLE) AS net_value, CAST(earned AS DOUBLE) AS commission
    FROM payout_lines
""")


def sales_commissions_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum commissions over deduplicated orders and invoices, ranking owners by list position."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(commissions.deduplicated_commissions(orders, invoices))


SALES_COMMISSIONS_DEDUPED_SQL = with_views(f"""
    SELECT salesowner, CAST(round(sum({earned("place")}), 2) AS DOUBLE) AS total_commission
    FROM (SELECT DISTINCT order_id, company_id, gross_cents, vat_pct, net
          FROM typed_invoices WHERE net IS NOT NULL)
    JOIN (SELECT order_id, unnest(slots) AS salesowner, generate_subscripts(slots, 1) AS place
          FROM (SELECT DISTINCT order_id, salesowners, slots FROM typed_orders)) USING (order_id)
    WHERE salesowner <> '' GROUP BY salesowner
""")


def owner_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify owner name variants that differ only in case, accents or whitespace."""
    return owners.owner_spellings(inputs.orders(spark, data_dir))


OWNER_SPELLINGS_SQL = with_views("SELECT * FROM usual_names")


def commissions_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each owner's commissions across all variants of their name."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(commissions.commissions_per_person(orders, invoices))


COMMISSIONS_PER_PERSON_SQL = with_views(f"""
    SELECT usual_name AS salesowner,
           CAST(round(sum({earned("place")}), 2) AS DOUBLE) AS total_commission
    FROM (SELECT order_id, unnest(slots) AS salesowner, generate_subscripts(slots, 1) AS place
          FROM typed_orders)
    JOIN typed_invoices USING (order_id) JOIN usual_names USING (salesowner) GROUP BY usual_name
""")


def monthly_commission_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each owner's monthly statement with a year-to-date total, partitioned by month."""
    statements = commissions.monthly_statements(
        *inputs.read_orders_and_invoices(spark, data_dir)
    )
    target_dir = inputs.resolve_output_dir(spark, output_dir)
    return cast_money_to_double(
        publish_partitioned(
            statements, "year_month", target_dir, "commission_statements"
        )
    )


MONTHLY_COMMISSION_STATEMENTS_SQL = with_views("""
    SELECT salesowner, year_month, line_count, CAST(round(total, 2) AS DOUBLE) AS commission,
           CAST(round(sum(total) OVER year_so_far, 2) AS DOUBLE) AS year_to_date
    FROM (SELECT salesowner, strftime(received_at, '%Y-%m') AS year_month, count(*) AS line_count,
                 coalesce(sum(earned), 0) AS total
          FROM payout_lines GROUP BY ALL)
    WINDOW year_so_far AS (PARTITION BY salesowner, year_month[1:4] ORDER BY year_month)
""")


def commission_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's commission adjustment after applying corrections and cancellations."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    updates = inputs.read_order_updates(spark, data_dir)
    return cast_money_to_double(
        commissions.commission_adjustments(orders, invoices, updates)
    )


COMMISSION_ADJUSTMENTS_SQL = with_views(f"""
    SELECT salesowner, CAST(coalesce(old, 0) AS DOUBLE) AS commission_before,
           CAST(coalesce(new, 0) AS DOUBLE) AS commission_after,
           CAST(coalesce(new, 0) - coalesce(old, 0) AS DOUBLE) AS adjustment
    FROM (SELECT salesowner, round(sum(earned), 2) AS old FROM payout_lines GROUP BY ALL)
    FULL JOIN (SELECT salesowner, round(sum(earned), 2) AS new
               FROM ({payout_lines_sql("corrected_orders", "typed_invoices")}) GROUP BY ALL)
    USING (salesowner)
""")
