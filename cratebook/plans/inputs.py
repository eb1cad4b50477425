"""Table readers, date defaults and output directory resolution shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators.cleaning import clean_invoices, clean_orders
from cratebook.scaling.workspace import new_temp_path
from cratebook.sources.tables import read_table

# The last closed business day, used as the default reporting date.
DEFAULT_AS_OF_DATE = date(2025, 6, 30)


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order records."""
    return read_table(spark, data_dir, "crate_orders")


def read_raw_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice records."""
    return read_table(spark, data_dir, "crate_invoices")


def read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order updates without applying them."""
    return read_table(spark, data_dir, "order_updates")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the orders. Column pruning limits parsing to the fields a query uses."""
    return clean_orders(read_raw_orders(spark, data_dir))


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoices."""
    return clean_invoices(read_raw_invoices(spark, data_dir))


def read_orders_and_invoices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read and clean the orders and invoices."""
    return orders(spark, data_dir), invoices(spark, data_dir)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary path on shared storage."""
    return output_dir or new_temp_path(spark, "output")
