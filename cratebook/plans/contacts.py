"""Queries for order and company contacts."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators import contacts
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views


def contact_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name of each order's first contact, or a placeholder if missing."""
    return contacts.contact_full_names(inputs.orders(spark, data_dir))


CONTACT_FULL_NAME_SQL = with_views(
    "SELECT order_id, contact_full_name FROM contact_orders"
)


def contact_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and postal code of each order's first contact, or placeholders if missing."""
    return contacts.contact_addresses(inputs.orders(spark, data_dir))


CONTACT_ADDRESS_SQL = with_views("SELECT order_id, contact_address FROM contact_orders")


def order_lookup(
    spark: SparkSession,
    data_dir: str,
    order_id: str | None = None,
    company_name: str | None = "Baldanfur Wholesale Co",
    crate_type: str | None = "Metal",
) -> DataFrame:
    """Look up orders and their contact details by order ID, company name and crate type.

    Filters that are None or empty are ignored.
    """
    return contacts.look_up_orders(
        inputs.orders(spark, data_dir),
        order_id=order_id or None,
        company_name=company_name or None,
        crate_type=crate_type or None,
    )


ORDER_LOOKUP_SQL = with_views("""
    SELECT order_id, company_name, crate_type, contact_full_name, contact_address
    FROM contact_orders WHERE company_name = 'Baldanfur Wholesale Co' AND crate_type = 'Metal'
""")


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's contacts with their latest known address."""
    return contacts.contact_directory(inputs.orders(spark, data_dir))


CONTACT_DIRECTORY_SQL = with_views("""
    SELECT company_id, contact_name, contact_surname, count(DISTINCT order_id) AS order_count,
           first(town ORDER BY received_at DESC, town DESC, code DESC NULLS LAST)
               FILTER (town IS NOT NULL) AS city,
           first(code ORDER BY received_at DESC, town DESC, code DESC NULLS LAST)
               FILTER (town IS NOT NULL) AS cp
    FROM (SELECT *, contact ->> 'contact_name' AS contact_name,
                 contact ->> 'contact_surname' AS contact_surname,
                 contact ->> 'city' AS town, contact ->> 'cp' AS code
          FROM (SELECT company_id, order_id, received_at, unnest(contacts) AS contact
                FROM contact_orders))
    WHERE company_id IS NOT NULL AND contact_name IS NOT NULL AND contact_surname IS NOT NULL
    GROUP BY company_id, contact_name, contact_surname
""")
