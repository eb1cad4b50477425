"""Load delivered files into typed Parquet tables, so that their text is parsed only once."""

import logging

from pyspark.sql import DataFrame

from cratebook.operators.cleaning import clean_invoices, clean_orders
from cratebook.operators.documents import (
    is_broken,
    parse_invoice_documents,
    unnest_invoices,
)
from cratebook.scaling.workspace import materialize
from cratebook.session import tune_for_small_files
from cratebook.sinks.reports import publish

_LOG = logging.getLogger(__name__)
_MAX_NAMES_IN_WARNING = 10


def load_orders(records: DataFrame, output_dir: str) -> DataFrame:
    """Clean the records from `read_order_files` and write them to the `orders` table."""
    with tune_for_small_files(records.sparkSession):
        return publish(clean_orders(records, unquote=False), output_dir, "orders")


def load_invoices(documents: DataFrame, output_dir: str) -> DataFrame:
    """Parse the documents from `read_deliveries` and write their entries to the `invoices` table.

    Documents with invalid JSON or no invoice list are skipped. All of them are listed in the
    `unreadable_documents` table, and the first few are logged in a warning.
    """
    with tune_for_small_files(documents.sparkSession):
        parsed = materialize(parse_invoice_documents(documents).drop("file_text"))
    malformed = (
        parsed.where(is_broken()).select("file_name", "status").hint("rebalance")
    )
    error_report = publish(malformed, output_dir, "unreadable_documents")
    examples = error_report.orderBy("file_name").take(_MAX_NAMES_IN_WARNING)
    if examples:
        _LOG.warning(
            "Skipped unreadable invoice documents such as %s; see %s/unreadable_documents",
            ", ".join(row.file_name for row in examples),
            output_dir,
        )
    return publish(clean_invoices(unnest_invoices(parsed)), output_dir, "invoices")
