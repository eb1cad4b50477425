"""Queries for individual and team sales performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratebook.functions.dates import month_label
from cratebook.operators import filters, network, performance
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.operators.owners import NORMALIZED_RULE
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views


def owner_training_needs(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Count plastic orders in the last 365 days by raw owner name, lowest count first."""
    return performance.compute_training_needs(inputs.orders(spark, data_dir), as_of)


def _training_sql(listings: str) -> str:
    return with_views(f"""
    SELECT salesowner, count(order_id) AS order_count FROM {listings}
    WHERE crate_type = 'Plastic' AND order_date >= DATE '2025-06-30' - 365 GROUP BY ALL
    """)


OWNER_TRAINING_NEEDS_SQL = _training_sql("verbatim_listings")


def owner_training_needs_tidy(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute training needs with trimmed names, so lead and supporting roles count together."""
    return performance.compute_training_needs(
        inputs.orders(spark, data_dir), as_of, rule=NORMALIZED_RULE
    )


OWNER_TRAINING_NEEDS_TIDY_SQL = _training_sql("listings")


def owner_training_needs_with_zero(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Compute the plastic share of each owner's recent orders, including owners with no sales."""
    return performance.compute_training_needs_with_zero(
        inputs.orders(spark, data_dir), as_of
    )


OWNER_TRAINING_NEEDS_WITH_ZERO_SQL = with_views("""
    SELECT *, order_count / nullif(recent_orders, 0) AS plastic_share
    FROM (SELECT salesowner,
                 count(order_id) FILTER (is_recent AND crate_type = 'Plastic') AS order_count,
                 count(order_id) FILTER (is_recent) AS recent_orders
          FROM (SELECT *, order_date >= DATE '2025-06-30' - 365 AS is_recent FROM listings)
          GROUP BY salesowner)
""")


def monthly_owner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plastic orders by owner and month."""
    monthly_counts = performance.count_monthly_listings(
        filters.filter_by_crate_type(inputs.orders(spark, data_dir))
    )
    year_month = month_label(col("month")).alias("year_month")
    return monthly_counts.select("salesowner", year_month, "monthly_order_count")


def _monthly_sql(listings: str) -> str:
    return f"""
    SELECT salesowner, year_month, count(order_id) AS monthly_order_count
    FROM {listings} WHERE crate_type = 'Plastic' GROUP BY ALL
    """


MONTHLY_OWNER_SALES_SQL = with_views(_monthly_sql("listings"))


def rolling_owner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's rolling plastic order count over their last three months with sales."""
    return performance.compute_rolling_sales(inputs.orders(spark, data_dir))


def _rolling_sql(listings: str) -> str:
    return f"""
    SELECT *, CAST(sum(monthly_order_count) OVER (
                  PARTITION BY salesowner ORDER BY year_month NULLS FIRST ROWS 2 PRECEDING)
              AS BIGINT) AS rolling_3_months_sales
    FROM ({_monthly_sql(listings)})
    """


ROLLING_OWNER_SALES_SQL = with_views(_rolling_sql("listings"))


def top_rolling_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five owner-months by rolling plastic order count, using raw names."""
    return performance.top_rolling_performers(inputs.orders(spark, data_dir))


def _top_performers_sql(listings: str) -> str:
    order_by = "rolling_3_months_sales DESC, salesowner, year_month NULLS FIRST"
    return with_views(f"{_rolling_sql(listings)} ORDER BY {order_by} LIMIT 5")


TOP_ROLLING_PERFORMERS_SQL = _top_performers_sql("verbatim_listings")


def top_rolling_performers_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five owner-months by rolling plastic order count, using trimmed names."""
    return performance.top_rolling_performers(
        inputs.orders(spark, data_dir), rule=NORMALIZED_RULE
    )


TOP_ROLLING_PERFORMERS_TIDY_SQL = _top_performers_sql("listings")


def rolling_owner_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's rolling plastic order count over three calendar months."""
    return performance.compute_rolling_calendar_sales(inputs.orders(spark, data_dir))


ROLLING_OWNER_SALES_CALENDAR_SQL = with_views("""
    SELECT salesowner, year_month, n AS monthly_order_count,
           CAST(sum(n) OVER (PARTITION BY salesowner ORDER BY month
                             RANGE INTERVAL 2 MONTH PRECEDING) AS BIGINT) AS rolling_3_months_sales
    FROM (SELECT salesowner, year_month, date_trunc('month', order_date) AS month, count(*) AS n
          FROM plastic_sales GROUP BY ALL)
""")


def monthly_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five owners by plastic orders over three trailing calendar months."""
    return performance.monthly_top_performers(inputs.orders(spark, data_dir))


MONTHLY_TOP_PERFORMERS_SQL = with_views("""
    SELECT month AS year_month,
           CAST(row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, salesowner)
                AS INTEGER) AS place,
           salesowner, count(*) AS rolling_3_months_sales
    FROM (SELECT salesowner, strftime(order_date + to_months(unnest([0, 1, 2])), '%Y-%m') AS month
          FROM plastic_sales)
    GROUP BY month, salesowner QUALIFY place <= 5
""")


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's orders, orders led, plastic orders, companies and invoiced revenue."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(performance.owner_scorecard(orders, invoices))


OWNER_SCORECARD_SQL = with_views("""
    SELECT counts.*, CAST(coalesce(total, 0) AS DOUBLE) AS net_value
    FROM (SELECT salesowner, count(DISTINCT order_id) AS order_count,
                 count(DISTINCT order_id) FILTER (salesowner = lead_owner) AS led_orders,
                 count(DISTINCT order_id) FILTER (crate_type = 'Plastic') AS plastic_orders,
                 count(DISTINCT company_id) AS company_count
          FROM listings WHERE order_id IS NOT NULL GROUP BY salesowner) counts
    LEFT JOIN (SELECT salesowner, sum(net) AS total
               FROM (SELECT DISTINCT salesowner, order_id FROM listings)
               JOIN typed_invoices USING (order_id) GROUP BY ALL) USING (salesowner)
""")


def top_companies_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top three companies by net revenue."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(performance.top_companies_per_owner(orders, invoices))


TOP_COMPANIES_PER_OWNER_SQL = with_views("""
    SELECT salesowner,
           CAST(row_number() OVER (PARTITION BY salesowner ORDER BY sum(net) DESC, o.company_id)
                AS INTEGER) AS place,
           o.company_id, CAST(sum(net) AS DOUBLE) AS net_value
    FROM (SELECT DISTINCT salesowner, company_id, order_id FROM listings) o
    JOIN typed_invoices USING (order_id)
    WHERE o.company_id IS NOT NULL AND net IS NOT NULL
    GROUP BY salesowner, o.company_id QUALIFY place <= 3
""")


def co_selling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owner pairs that share orders, with the Jaccard similarity of their order sets."""
    return network.find_co_selling_pairs(inputs.orders(spark, data_dir))


CO_SELLING_PAIRS_SQL = with_views("""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY salesowner) AS n
        FROM (SELECT DISTINCT order_id, salesowner FROM listings WHERE order_id IS NOT NULL))
    SELECT a.salesowner AS owner_a, b.salesowner AS owner_b, count(*) AS shared_orders,
           count(*) / (a.n + b.n - count(*)) AS overlap
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.salesowner < b.salesowner
    GROUP BY a.salesowner, b.salesowner, a.n, b.n
""")


def owner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's centrality as a lead owner in the co-selling graph."""
    return network.compute_owner_influence(inputs.orders(spark, data_dir))


def sales_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into informal sales teams based on their shared orders."""
    return network.detect_sales_teams(inputs.orders(spark, data_dir))
