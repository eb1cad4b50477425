"""Queries for company entity resolution, sales ownership and purchasing behavior."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators import companies, identity, owners, typos
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views
from cratebook.sinks.reports import publish


def company_sales_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct sales owners of each company's orders."""
    return owners.company_sales_owners(inputs.orders(spark, data_dir)).drop(
        "owner_count"
    )


COMPANY_SALES_OWNERS_SQL = """
    SELECT company_id, company_name,
           string_agg(DISTINCT piece, ', ' ORDER BY piece) AS list_salesowners
    FROM (SELECT *, unnest(string_split(salesowners, ', ')) AS piece FROM crate_orders)
    WHERE piece <> '' GROUP BY ALL
"""


def company_sales_owners_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's normalized owner names, sorted case-insensitively."""
    orders = inputs.orders(spark, data_dir)
    return owners.company_sales_owners(
        orders, rule=owners.NORMALIZED_RULE, ignore_case=True
    )


COMPANY_SALES_OWNERS_IGNORE_CASE_SQL = with_views("""
    SELECT company_id, company_name,
           string_agg(salesowner, ', ' ORDER BY lower(salesowner), salesowner) AS list_salesowners,
           count(*) AS owner_count
    FROM (SELECT DISTINCT company_id, company_name, salesowner FROM listings) GROUP BY ALL
""")


def company_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a company dimension table derived from orders, with one canonical name per ID."""
    dimension = companies.company_dimension(inputs.orders(spark, data_dir))
    return publish(dimension, inputs.resolve_output_dir(spark, output_dir), "companies")


COMPANY_DIMENSION_SQL = with_views("""
    SELECT company_id,
           first(name ORDER BY votes DESC, name) FILTER (name IS NOT NULL) AS company_name,
           count(DISTINCT name) AS spelling_count, count(DISTINCT order_id) AS order_count,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM (SELECT *, nullif(company_name, '') AS name,
                 count(*) OVER (PARTITION BY company_id, company_name) AS votes
          FROM typed_orders WHERE company_id IS NOT NULL)
    GROUP BY company_id
""")


def company_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly company retention, with cohorts defined by first order month."""
    return companies.cohort_retention(inputs.orders(spark, data_dir))


COMPANY_COHORT_RETENTION_SQL = with_views("""
    SELECT strftime(began, '%Y-%m') AS cohort_month,
           CAST(datediff('month', began, order_date) AS INTEGER) AS months_since,
           count(DISTINCT company_id) AS active_companies, cohort_size,
           count(DISTINCT company_id) / cohort_size AS retention
    FROM typed_orders
    JOIN (SELECT *, count(*) OVER (PARTITION BY began) AS cohort_size
          FROM (SELECT company_id, date_trunc('month', min(order_date)) AS began
                FROM typed_orders WHERE company_id IS NOT NULL GROUP BY ALL)) USING (company_id)
    WHERE order_date IS NOT NULL GROUP BY cohort_month, months_since, cohort_size
""")


def reorder_intervals(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Summarize each company's reorder intervals and flag unusually long inactivity."""
    return companies.reorder_intervals(inputs.orders(spark, data_dir), as_of)


REORDER_INTERVALS_SQL = with_views("""
    SELECT company_id, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
           CAST(max(gap) AS INTEGER) AS max_gap_days,
           CAST(DATE '2025-06-30' - max(order_date) AS INTEGER) AS days_silent,
           days_silent > 2 * median_gap_days AS overdue
    FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY company_id ORDER BY order_date)
                    AS gap
          FROM (SELECT DISTINCT company_id, order_date FROM typed_orders
                WHERE company_id IS NOT NULL AND order_date <= DATE '2025-06-30'))
    GROUP BY company_id HAVING count(*) > 1
""")


def lead_owner_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a company's lead owner changed."""
    return companies.lead_owner_handovers(inputs.orders(spark, data_dir))


LEAD_OWNER_HANDOVERS_SQL = with_views("""
    SELECT company_id, year_month, lag(year_month) OVER history AS previous_month,
           lag(lead_owner) OVER history AS previous_owner, lead_owner AS new_owner
    FROM (SELECT company_id, year_month, lead_owner FROM typed_orders
          WHERE company_id IS NOT NULL AND year_month IS NOT NULL AND lead_owner IS NOT NULL
          GROUP BY company_id, year_month, lead_owner
          QUALIFY row_number() OVER (PARTITION BY company_id, year_month
                                     ORDER BY count(*) DESC, lead_owner) = 1)
    WINDOW history AS (PARTITION BY company_id ORDER BY year_month)
    QUALIFY previous_owner <> new_owner
""")


def plastic_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first plastic order date and owner for companies that began with wood or metal."""
    return companies.plastic_conversion(inputs.orders(spark, data_dir))


PLASTIC_CONVERSION_SQL = with_views("""
    SELECT company_id, began AS first_order_date, converted AS first_plastic_date,
           CAST(converted - began AS INTEGER) AS days_to_convert,
           min(lead_owner) FILTER (crate_type = 'Plastic' AND order_date = converted)
               AS converting_owner
    FROM (SELECT *, min(order_date) OVER company AS began,
                 min(order_date) FILTER (crate_type = 'Plastic') OVER company AS converted
          FROM typed_orders WHERE company_id IS NOT NULL AND order_date IS NOT NULL AND known_type
          WINDOW company AS (PARTITION BY company_id))
    WHERE converted IS DISTINCT FROM began GROUP BY company_id, began, converted
""")


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company name pairs with an edit distance of one, as candidates for merging."""
    return typos.find_similar_company_names(inputs.orders(spark, data_dir))


SIMILAR_COMPANY_NAMES_SQL = with_views("""
    WITH names AS (
        SELECT name_key AS name, count(*) AS n,
               coalesce(list(DISTINCT company_id) FILTER (company_id IS NOT NULL), []) AS ids
        FROM typed_orders WHERE name_key IS NOT NULL GROUP BY ALL),
    cuts AS (
        SELECT name, left(name, cut - 1) AS head, substr(name, cut + 1) AS tail
        FROM (SELECT name, unnest(range(1, length(name) + 1)) AS cut FROM names)),
    typos AS (
        SELECT a.name AS one, b.name AS other FROM cuts a JOIN cuts b USING (head, tail)
        UNION
        SELECT a.name, b.name FROM cuts a JOIN names b ON b.name = head || tail)
    SELECT DISTINCT a.name AS key_a, b.name AS key_b, a.n AS rows_a, b.n AS rows_b,
           list_has_any(a.ids, b.ids) AS share_company
    FROM typos JOIN names a ON a.name = least(one, other)
    JOIN names b ON b.name = greatest(one, other)
    WHERE one <> other
""")


def resolve_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mapping from company IDs to resolved IDs, based on transitive name matches."""
    mapping = identity.resolve_companies(inputs.orders(spark, data_dir))
    return publish(
        mapping, inputs.resolve_output_dir(spark, output_dir), "resolved_companies"
    )


RESOLVE_COMPANIES_SQL = with_views(
    "SELECT company_id, resolved_id, id_count FROM resolved_ids"
)


def resolved_company_sales_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners of each resolved company, merging its IDs and name variants."""
    return identity.aggregate_owners_by_resolved_company(inputs.orders(spark, data_dir))


RESOLVED_COMPANY_SALES_OWNERS_SQL = with_views("""
    SELECT resolved_id,
           first(name ORDER BY votes DESC, name) FILTER (name_key IS NOT NULL) AS company_name,
           coalesce(array_to_string(list_sort(list_distinct(flatten(list(owners)))), ', '), '')
               AS list_salesowners
    FROM (SELECT resolved_id, company_name AS name, name_key, owners,
                 count(*) OVER (PARTITION BY resolved_id, company_name) AS votes
          FROM typed_orders JOIN resolved_ids USING (company_id))
    GROUP BY resolved_id
""")
