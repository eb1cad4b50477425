"""Queries that clean, flatten and filter raw records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratebook.functions.contacts import repair_contact_text
from cratebook.functions.dates import parse_order_date
from cratebook.functions.money import cents_to_euros
from cratebook.operators import contacts, documents, filters, owners
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views
from cratebook.schemas import CONTACT_FIELDS, INVOICE_FIELDS, PLASTIC
from cratebook.sinks.reports import publish
from cratebook.sources.tables import read_table

_ORDER_SUMMARY = ("order_id", "order_date", "company_id", "company_name", "salesowners")


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned orders with all their contacts and return each with its first contact."""
    cleaned_df = inputs.orders(spark, data_dir)
    published_df = publish(
        cleaned_df, inputs.resolve_output_dir(spark, output_dir), "orders"
    )
    return contacts.flatten_contacts(published_df.drop("received_at"))


CLEAN_ORDERS_SQL = with_views("""
    SELECT order_id, order_date, company_id, company_name, crate_type, salesowners,
           CAST(len(contacts) AS INTEGER) AS contact_count,
           contacts[1] ->> 'contact_name' AS contact_name,
           contacts[1] ->> 'contact_surname' AS contact_surname,
           contacts[1] ->> 'city' AS city, contacts[1] ->> 'cp' AS cp
    FROM contact_orders
""")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw date string and parsed date."""
    return inputs.read_raw_orders(spark, data_dir).select(
        "order_id",
        col("order_date").alias("date_text"),
        parse_order_date("order_date").alias("order_date"),
    )


PARSE_ORDER_DATES_SQL = with_views(
    "SELECT order_id, date_text, order_date FROM typed_orders"
)


def repair_contact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the quoting and brackets in each order's contact JSON."""
    contact_json = repair_contact_text(col("contact_data")).alias("contact_json")
    return inputs.read_raw_orders(spark, data_dir).select("order_id", contact_json)


REPAIR_CONTACT_JSON_SQL = with_views(
    "SELECT order_id, contact_json FROM contact_orders"
)


def parse_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's contacts into one row per contact."""
    exploded_df = contacts.explode_contacts(inputs.orders(spark, data_dir))
    return exploded_df.select("order_id", "contact_position", *CONTACT_FIELDS)


PARSE_CONTACTS_SQL = with_views("""
    SELECT order_id, CAST(place AS INTEGER) AS contact_position,
           contact ->> 'contact_name' AS contact_name,
           contact ->> 'contact_surname' AS contact_surname,
           contact ->> 'city' AS city, contact ->> 'cp' AS cp
    FROM (SELECT order_id, unnest(contacts) AS contact, generate_subscripts(contacts, 1) AS place
          FROM contact_orders)
""")


def unnest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived invoice documents into raw records with source file and entry number."""
    parsed_df = documents.parse_invoice_documents(
        read_table(spark, data_dir, "invoice_documents")
    )
    return documents.unnest_invoices(parsed_df).select(
        "file_name", "entry_no", *INVOICE_FIELDS
    )


UNNEST_INVOICES_SQL = with_views("""
    SELECT file_name, CAST(entry_no AS INTEGER) AS entry_no, id, orderid, companyid, grossvalue, vat
    FROM document_entries
""")


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoices with their net value in euros."""
    return cast_money_to_double(inputs.invoices(spark, data_dir).drop("received_at"))


CLEAN_INVOICES_SQL = with_views("""
    SELECT invoice_id, order_id, company_id, gross_cents, vat_pct, CAST(net AS DOUBLE) AS net_value
    FROM typed_invoices
""")


def invoice_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's gross, VAT and net amounts in euros."""
    gross = cents_to_euros(col("gross_cents"))
    amounts = [
        gross.alias("gross_value"),
        (gross - col("net_value")).alias("vat_value"),
    ]
    invoices = inputs.invoices(spark, data_dir)
    return cast_money_to_double(
        invoices.select("invoice_id", "order_id", *amounts, "net_value")
    )


INVOICE_NET_VALUE_SQL = with_views("""
    SELECT invoice_id, order_id, CAST(gross AS DOUBLE) AS gross_value,
           CAST(gross - net AS DOUBLE) AS vat_value, CAST(net AS DOUBLE) AS net_value
    FROM (SELECT *, CAST(gross_cents AS DECIMAL(19, 0)) * 0.01 AS gross FROM typed_invoices)
""")


def rank_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's cleaned owner names, ranked by list position."""
    return owners.rank_owners(inputs.orders(spark, data_dir))


RANK_OWNERS_SQL = with_views("""
    SELECT order_id, salesowner, CAST(place AS INTEGER) AS owner_rank,
           CAST(list_position(slots, salesowner) AS INTEGER) AS first_rank
    FROM (SELECT order_id, slots, unnest(slots) AS salesowner,
                 generate_subscripts(slots, 1) AS place
          FROM typed_orders)
    WHERE salesowner <> ''
""")


def rank_owners_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's owners with their payout rank; rank 0 earns no commission."""
    owners_df = owners.explode_owners(
        inputs.orders(spark, data_dir), owners.PAYOUT_RULE
    )
    return owners_df.select("order_id", "salesowner", "owner_rank")


RANK_OWNERS_FIRST_MATCH_SQL = """
    SELECT order_id, salesowner,
           CAST(coalesce(list_position(pieces, salesowner), 0) AS INTEGER) AS owner_rank
    FROM (SELECT order_id, pieces, trim(unnest(pieces), ' ') AS salesowner
          FROM (SELECT order_id, string_split(salesowners, ', ') AS pieces FROM crate_orders))
"""


def explode_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's owners using the company roster's parsing rule."""
    owners_df = owners.explode_owners(
        inputs.orders(spark, data_dir), owners.ROSTER_RULE
    )
    return owners_df.select("order_id", "company_id", "salesowner")


EXPLODE_OWNERS_SQL = """
    SELECT *
    FROM (SELECT order_id, company_id, unnest(string_split(salesowners, ', ')) AS salesowner
          FROM crate_orders)
    WHERE salesowner <> ''
"""


def explode_owners_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's owners untrimmed, as in the training and top performer reports."""
    owners_df = owners.explode_owners(
        inputs.orders(spark, data_dir), owners.VERBATIM_RULE
    )
    return owners_df.select("order_id", "salesowner")


EXPLODE_OWNERS_UNTRIMMED_SQL = with_views(
    "SELECT order_id, salesowner FROM verbatim_listings"
)


def recent_orders(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return orders from the last 365 days."""
    recent_df = filters.filter_recent_orders(inputs.orders(spark, data_dir), as_of)
    return recent_df.select(*_ORDER_SUMMARY, "crate_type")


RECENT_ORDERS_SQL = with_views("""
    SELECT order_id, order_date, company_id, company_name, salesowners, crate_type
    FROM typed_orders WHERE order_date >= DATE '2025-06-30' - 365
""")


def orders_of_crate_type(
    spark: SparkSession, data_dir: str, crate_type: str = PLASTIC
) -> DataFrame:
    """Return orders for the given crate type."""
    return filters.filter_by_crate_type(
        inputs.orders(spark, data_dir), crate_type
    ).select(*_ORDER_SUMMARY)


ORDERS_OF_CRATE_TYPE_SQL = with_views("""
    SELECT order_id, order_date, company_id, company_name, salesowners
    FROM typed_orders WHERE crate_type = 'Plastic'
""")


def recent_plastic_orders(
    spark: SparkSession, data_dir: str, as_of: date = inputs.DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return plastic crate orders from the last 365 days."""
    return filters.filter_recent_orders(orders_of_crate_type(spark, data_dir), as_of)


RECENT_PLASTIC_ORDERS_SQL = with_views("""
    SELECT order_id, order_date, company_id, company_name, salesowners
    FROM typed_orders WHERE crate_type = 'Plastic' AND order_date >= DATE '2025-06-30' - 365
""")
