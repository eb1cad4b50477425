"""Builders for raw records. All names, contacts and malformed texts in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cratebook.operators.cleaning import clean_invoices, clean_orders
from cratebook.schemas import CONTACT_FIELDS, INVOICE_DOCUMENT_KEYS
from cratebook.sources.tables import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(days: float = 0, **kwargs: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=days, **kwargs)


def order(order_id: str | None = "o1", **fields) -> dict:
    return {
        "order_id": order_id,
        "order_date": "01.01.24",
        "company_id": "c1",
        "company_name": "Quince Traders",
        "crate_type": "Plastic",
        "contact_data": None,
        "salesowners": "Ada",
        "received_at": BASE_TIMESTAMP,
    } | fields


def invoice(
    orderid: str | None = "o1", grossvalue: str | None = "10000", **fields
) -> dict:
    defaults = {
        "id": "i1",
        "companyid": "c1",
        "vat": "0",
        "received_at": BASE_TIMESTAMP,
    }
    return defaults | {"orderid": orderid, "grossvalue": grossvalue} | fields


def update(update_id: int, order_id: str | None = "o1", **fields) -> dict:
    return (
        order(order_id, update_id=update_id, cancelled=False, changed_at=BASE_TIMESTAMP)
        | fields
    )


def make_delivery(
    file_name: str, file_text: str, received_at: datetime = BASE_TIMESTAMP
) -> dict:
    return {"file_name": file_name, "file_text": file_text, "received_at": received_at}


def make_contact_json(*contacts: tuple) -> str:
    """Build JSON from (name, surname, city, postal code) tuples. Trailing fields are optional."""
    return json.dumps([dict(zip(CONTACT_FIELDS, contact)) for contact in contacts])


def make_invoice_document(*entries: tuple) -> str:
    """Build a JSON invoice document from (id, order, company, gross amount, VAT) tuples."""
    invoices = [dict(zip(INVOICE_DOCUMENT_KEYS, entry)) for entry in entries]
    return json.dumps({"data": {"invoices": invoices}}, indent=2)


def make_arrow_table(records: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using a flat Spark DDL `schema`."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [name for name, _ in fields]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def frame(spark: SparkSession, records: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_df(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    return frame(spark, records, TABLE_SCHEMAS[table_name])


def make_orders_df(spark: SparkSession, *records: dict) -> DataFrame:
    return clean_orders(make_raw_df(spark, "crate_orders", list(records)))


def make_invoices_df(spark: SparkSession, *records: dict) -> DataFrame:
    return clean_invoices(make_raw_df(spark, "crate_invoices", list(records)))


def append_parquet_files(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each raw table in `data_dir`, empty if no records are given."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(tables.get(name, []), schema), file_path)
    return str(data_dir)


def read_records(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
