"""Column expressions for an order's contact list, which is stored as JSON-like text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    replace,
    when,
)

from cratebook import schemas
from cratebook.functions.strict_json import nullify_if_contains_null, parse_json

# Placeholders shown in reports for missing contact fields.
UNKNOWN_NAME = "John Doe"
UNKNOWN_CITY = "Unknown"
UNKNOWN_POSTAL_CODE = "UNK00"


def repair_contact_text(text: Column, *, unquote: bool = True) -> Column:
    """Add missing square brackets to contact text; null becomes an empty list.

    With `unquote`, also remove leftover CSV quoting by stripping outer quotes and unescaping
    doubled ones. Disable it for text that a CSV reader has already unquoted, where unescaping
    would corrupt an empty JSON string.
    """
    body = coalesce(text, lit(""))
    if unquote:
        body = btrim(body, lit('"'))
    prefix = when(~body.startswith("["), "[")
    suffix = when(~body.endswith("]"), "]")
    bracketed = concat_ws("", prefix, body, suffix)
    return replace(bracketed, lit('""'), lit('"')) if unquote else bracketed


def parse_contact_list(text: Column, *, unquote: bool = True) -> Column:
    """Repair and parse contact text; return null if it is still not a JSON array of objects."""
    repaired = repair_contact_text(text, unquote=unquote)
    return nullify_if_contains_null(parse_json(repaired, schemas.CONTACT_LIST_SCHEMA))


def first_contact(contacts: Column) -> Column:
    """Return an order's first contact, which is used in reports, or null if there is none."""
    return get(contacts, 0)


def full_name(contact: Column, placeholder: str = UNKNOWN_NAME) -> Column:
    """Return a contact's name and surname, or the placeholder if either is null."""
    name = concat(contact["contact_name"], lit(" "), contact["contact_surname"])
    return coalesce(name, lit(placeholder))


def city(contact: Column, placeholder: str = UNKNOWN_CITY) -> Column:
    """Return a contact's city, or the placeholder if it is null."""
    return coalesce(contact["city"], lit(placeholder))


def address(
    contact: Column,
    default_city: str = UNKNOWN_CITY,
    default_postal_code: str = UNKNOWN_POSTAL_CODE,
) -> Column:
    """Format a contact's address as "city, postal code", with a separate default for each part."""
    postal_code = coalesce(contact["cp"], lit(default_postal_code))
    return concat_ws(", ", city(contact, default_city), postal_code)
