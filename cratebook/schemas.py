"""Explicit schemas for all inputs. Schemas are never inferred from data."""

from collections.abc import Sequence

PLASTIC = "Plastic"
CRATE_TYPES = (PLASTIC, "Wood", "Metal")

ORDER_FIELDS = (
    "order_id",
    "order_date",
    "company_id",
    "company_name",
    "crate_type",
    "contact_data",
    "salesowners",
)
INVOICE_FIELDS = ("id", "orderid", "companyid", "grossvalue", "vat")
CONTACT_FIELDS = ("contact_name", "contact_surname", "city", "cp")

# The fields above as they are named in the source files.
ORDER_FILE_HEADER = (
    "order_id;date;company_id;company_name;crate_type;contact_data;salesowners"
)
INVOICE_DOCUMENT_KEYS = ("id", "orderId", "companyId", "grossValue", "vat")


def _string_fields_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"{field} string" for field in fields)


CONTACT_LIST_SCHEMA = f"array<struct<{_string_fields_ddl(CONTACT_FIELDS)}>>"
INVOICE_DOCUMENT_SCHEMA = f"struct<data struct<invoices array<struct<{_string_fields_ddl(INVOICE_DOCUMENT_KEYS)}>>>>"

RAW_ORDERS_SCHEMA = f"{_string_fields_ddl(ORDER_FIELDS)}, received_at timestamp_ntz"
RAW_INVOICES_SCHEMA = f"{_string_fields_ddl(INVOICE_FIELDS)}, received_at timestamp_ntz"
ORDER_UPDATES_SCHEMA = f"update_id bigint, {_string_fields_ddl(ORDER_FIELDS)}, cancelled boolean, changed_at timestamp_ntz"
DELIVERIES_SCHEMA = "file_name string, file_text string, received_at timestamp_ntz"
