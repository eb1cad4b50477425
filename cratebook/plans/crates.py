"""Queries for demand by crate type."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.jobs import reporting
from cratebook.operators import crates
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views


def crate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by company name and crate type."""
    return crates.crate_distribution(inputs.orders(spark, data_dir))


CRATE_DISTRIBUTION_SQL = """
    SELECT company_name, crate_type, count(*) AS order_count FROM crate_orders GROUP BY ALL
"""


def export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the crate distribution as CSV, JSON Lines and Parquet, and read all three back."""
    report = crate_distribution(spark, data_dir)
    return reporting.export_report(report, inputs.resolve_output_dir(spark, output_dir))


EXPORT_REPORT_SQL = f"""
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM ({CRATE_DISTRIBUTION_SQL})
"""


def crate_distribution_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot order counts by crate type into one row per company ID."""
    return crates.crate_mix(inputs.orders(spark, data_dir))


CRATE_DISTRIBUTION_BY_ID_SQL = with_views("""
    SELECT company_id, count(*) FILTER (crate_type = 'Plastic') AS plastic_orders,
           count(*) FILTER (crate_type = 'Wood') AS wood_orders,
           count(*) FILTER (crate_type = 'Metal') AS metal_orders,
           count(*) FILTER (NOT known_type) AS other_orders, count(*) AS order_count
    FROM typed_orders GROUP BY company_id
""")


def crate_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crate type's order count and percentage of all orders."""
    return crates.crate_type_share(inputs.orders(spark, data_dir))


CRATE_TYPE_SHARE_SQL = """
    SELECT crate_type, order_count,
           CAST((2000 * order_count + total) // (2 * total) AS DOUBLE) / 10 AS order_pct
    FROM (SELECT crate_type, count(order_id) AS order_count,
                 nullif(sum(count(order_id)) OVER (), 0) AS total
          FROM crate_orders GROUP BY crate_type)
"""


def crate_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each crate type's monthly share of orders year over year."""
    return crates.crate_share_trend(inputs.orders(spark, data_dir))


CRATE_SHARE_TREND_SQL = with_views("""
    WITH shares AS (
        SELECT date_trunc('month', order_date) AS month, wanted AS crate_type,
               count(*) FILTER (o.crate_type = wanted) AS n,
               count(*) FILTER (o.crate_type = wanted) / count(*) AS share
        FROM (SELECT *, unnest(['Plastic', 'Wood', 'Metal']) AS wanted FROM typed_orders) o
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND known_type
        GROUP BY 1, 2)
    SELECT strftime(now.month, '%Y-%m') AS year_month, now.crate_type, now.n AS order_count,
           now.share AS order_share, old.n AS prior_year_count, old.share AS prior_year_share
    FROM shares now LEFT JOIN shares old
      ON old.crate_type = now.crate_type AND old.month + INTERVAL 1 YEAR = now.month
""")


def crate_demand_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and distinct companies by contact city and crate type."""
    return crates.crate_demand_by_city(inputs.orders(spark, data_dir))


CRATE_DEMAND_BY_CITY_SQL = with_views("""
    SELECT coalesce(contacts[1] ->> 'city', 'Unknown') AS city, crate_type,
           count(*) AS order_count, count(DISTINCT company_id) AS company_count
    FROM contact_orders GROUP BY ALL
""")
