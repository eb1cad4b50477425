"""Quarantine invalid records, with the reasons, before they reach a report or a payout.

Each job writes one table with two partitions, `verdict=accepted` and `verdict=quarantined`. This
takes a single pass and ensures that both partitions are published together.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cratebook.operators.documents import audit_invoice_documents, is_broken
from cratebook.operators.quality import validate_invoices, validate_orders
from cratebook.session import unsorted_writes
from cratebook.sinks.reports import publish


class QuarantineResult(NamedTuple):
    """Both partitions as read back from storage. Every input row appears in exactly one."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_orders(raw_orders: DataFrame, output_dir: str) -> QuarantineResult:
    """Validate orders and write `screened_orders`; quarantined rows include their `reasons`."""
    return _split_and_quarantine(
        validate_orders(raw_orders), "reasons", output_dir, "screened_orders"
    )


def quarantine_invoices(
    raw_invoices: DataFrame, orders: DataFrame, output_dir: str
) -> QuarantineResult:
    """Validate invoices and write `screened_invoices`; quarantined rows include their `reasons`."""
    return _split_and_quarantine(
        validate_invoices(raw_invoices, orders),
        "reasons",
        output_dir,
        "screened_invoices",
    )


def quarantine_documents(documents: DataFrame, output_dir: str) -> QuarantineResult:
    """Audit invoice documents and write `screened_documents`; malformed ones keep `file_text`."""
    audited = audit_invoice_documents(documents)
    trimmed = audited.withColumn("file_text", when(is_broken(), col("file_text")))
    return _split_and_quarantine(trimmed, "file_text", output_dir, "screened_documents")


def _split_and_quarantine(
    df: DataFrame, error_col: str, output_dir: str, name: str
) -> QuarantineResult:
    """Write `df` partitioned by verdict, quarantining rows where `error_col` is not null."""
    verdict = when(col(error_col).isNull(), "accepted").otherwise("quarantined")
    with_verdict = df.withColumn("verdict", verdict)
    with unsorted_writes(df.sparkSession):
        published = publish(with_verdict, output_dir, name, partition_by="verdict")
    return QuarantineResult(
        published.where(col("verdict") == "accepted").drop("verdict", error_col),
        published.where(col("verdict") == "quarantined").drop("verdict"),
    )
