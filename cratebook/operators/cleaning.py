"""Parse raw string records into typed columns. Invalid values become null; no rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_to_date
from pyspark.sql.types import DecimalType

from cratebook.functions.contacts import parse_contact_list
from cratebook.functions.dates import parse_order_date
from cratebook.functions.money import net_value, parse_integer

_INVOICE_COLUMN_NAMES = {
    "id": "invoice_id",
    "orderid": "order_id",
    "companyid": "company_id",
    "grossvalue": "gross_cents",
    "vat": "vat_pct",
}


def clean_orders(
    raw_orders: DataFrame, *, unquote: bool = True, date_pattern: str | None = None
) -> DataFrame:
    """Parse `order_date` as a date and replace `contact_data` with the parsed `contacts` array.

    `contacts` is empty if the order has no contacts and null if the text is unparseable. Pass
    `unquote=False` for records that come from a CSV reader, and a Spark `date_pattern` for dates
    not formatted as dd.MM.yy. Other columns pass through.
    """
    raw_date = col("order_date")
    parsed_cols = {
        "order_date": (
            try_to_date(raw_date, date_pattern)
            if date_pattern
            else parse_order_date(raw_date)
        ),
        "contact_data": parse_contact_list(col("contact_data"), unquote=unquote),
    }
    return raw_orders.withColumns(parsed_cols).withColumnRenamed(
        "contact_data", "contacts"
    )


def clean_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Rename the invoice columns, parse `gross_cents` and `vat_pct`, and add `net_value` in euros.

    Negative amounts and unusual VAT rates are preserved. Other columns pass through.
    """
    numeric_cols = {
        "gross_cents": parse_integer(col("gross_cents"), "bigint"),
        "vat_pct": parse_integer(col("vat_pct"), "int"),
    }
    typed_invoices = raw_invoices.withColumnsRenamed(_INVOICE_COLUMN_NAMES).withColumns(
        numeric_cols
    )
    return typed_invoices.withColumn(
        "net_value", net_value(col("gross_cents"), col("vat_pct"))
    )


def cast_money_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double for compatibility with downstream tools."""
    decimal_cols = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns({name: col(name).cast("double") for name in decimal_cols})
