"""Readers for raw tables, each stored as a `<name>.parquet` file or directory in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from cratebook import schemas
from cratebook.files import HadoopDirectory
from cratebook.sources.streams import create_file_stream_reader

TABLE_SCHEMAS = {
    "crate_orders": schemas.RAW_ORDERS_SCHEMA,
    "crate_invoices": schemas.RAW_INVOICES_SCHEMA,
    "order_updates": schemas.ORDER_UPDATES_SCHEMA,
    "order_exports": schemas.DELIVERIES_SCHEMA,
    "invoice_documents": schemas.DELIVERIES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_table_version(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a version string that changes when a table's files are added, removed or replaced."""
    directory = HadoopDirectory(spark, data_dir)
    entry = f"{table_name}.parquet"
    return f"{directory.uri()}/{entry}, {directory.size(entry)} bytes, modified {directory.modified(entry)}"


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Stream a raw table's existing and new files with `create_file_stream_reader`."""
    # The file source requires a directory unless the path is a glob, so add braces to make it one.
    path = f"{data_dir}/{{{table_name}.parquet}}"
    return create_file_stream_reader(
        spark, TABLE_SCHEMAS[table_name], **options
    ).parquet(path)
