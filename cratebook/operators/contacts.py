"""Transformations and reports for order contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    posexplode_outer,
    struct,
    when,
)

from cratebook.functions.contacts import address, first_contact, full_name
from cratebook.operators.filters import filter_by_values
from cratebook.scaling.groups import filter_not_null
from cratebook.schemas import CONTACT_FIELDS


def with_contact_labels(orders: DataFrame) -> DataFrame:
    """Add `contact_full_name` and `contact_address` of the first contact, or placeholders."""
    contact = first_contact(col("contacts"))
    return orders.withColumns(
        {"contact_full_name": full_name(contact), "contact_address": address(contact)}
    )


def contact_full_names(orders: DataFrame) -> DataFrame:
    """Return the full name of each order's first contact."""
    return with_contact_labels(orders).select("order_id", "contact_full_name")


def contact_addresses(orders: DataFrame) -> DataFrame:
    """Return the city and postal code of each order's first contact."""
    return with_contact_labels(orders).select("order_id", "contact_address")


def look_up_orders(
    orders: DataFrame,
    *,
    order_id: str | None = None,
    company_name: str | None = None,
    crate_type: str | None = None,
) -> DataFrame:
    """Return orders matching all given filters, with their first contact's name and address."""
    matching_orders = filter_by_values(
        orders, order_id=order_id, company_name=company_name, crate_type=crate_type
    )
    return with_contact_labels(matching_orders).select(
        "order_id", "company_name", "crate_type", "contact_full_name", "contact_address"
    )


def flatten_contacts(orders: DataFrame) -> DataFrame:
    """Replace `contacts` with `contact_count` and the first contact's fields, for flat tables."""
    contacts = col("contacts")
    first_contact_cols = {
        field: first_contact(contacts)[field] for field in CONTACT_FIELDS
    }
    return orders.withColumns(
        {"contact_count": array_size(contacts), **first_contact_cols}
    ).drop("contacts")


def explode_contacts(orders: DataFrame) -> DataFrame:
    """Explode `contacts` into one row per contact, with its fields and 1-based `contact_position`."""
    # With a non-outer explode, Spark infers a non-empty filter that parses the contacts again.
    exploded = orders.select("*", posexplode_outer("contacts").alias("slot", "contact"))
    return (
        filter_not_null(exploded, "slot")
        .select("*", (col("slot") + 1).alias("contact_position"), "contact.*")
        .drop("contacts", "slot", "contact")
    )


def contact_directory(orders: DataFrame) -> DataFrame:
    """List each company's contacts that have a full name, with order count and latest address.

    City and postal code both come from the most recently received record with a non-null city.
    """
    contact_key = ["company_id", "contact_name", "contact_surname"]
    timestamped_address = when(
        col("city").isNotNull(), struct("received_at", "city", "cp")
    )
    return (
        filter_not_null(explode_contacts(orders), *contact_key)
        .groupBy(*contact_key)
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.max(timestamped_address).alias("latest"),
        )
        .select(*contact_key, "order_count", "latest.city", "latest.cp")
    )
