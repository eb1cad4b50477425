"""Stored tables that are updated incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from cratebook import schemas
from cratebook.functions.dates import month_label
from cratebook.operators.changes import apply_updates
from cratebook.operators.cleaning import clean_invoices
from cratebook.operators.documents import parse_invoice_documents, unnest_invoices
from cratebook.operators.performance import count_monthly_listings
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.workspace import materialize
from cratebook.sinks.stored_table import LoadId, StoredTable


class OrderStore:
    """Raw orders with their corrections applied."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark,
            path,
            schemas.ORDER_UPDATES_SCHEMA,
            bucket_by=["order_id"],
            combine=apply_updates,
        )

    def initialize(self, raw_orders: DataFrame) -> None:
        """Load the initial snapshot, before any updates. Subsequent calls are no-ops."""
        snapshot = raw_orders.withColumnRenamed("received_at", "changed_at")
        self._table.merge(
            snapshot.withColumn("cancelled", lit(False)), LoadId("original")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert corrections, new orders and cancellations. Idempotent and order-independent."""
        self._table.merge(filter_not_null(updates, "order_id"))

    def read(self) -> DataFrame:
        """Return the active orders, each with its source `update_id`, or null if never updated."""
        active_orders = self._table.read().where(~col("cancelled"))
        return active_orders.select(*schemas.ORDER_FIELDS, "update_id")


class MonthlyCounts:
    """Listing counts by order month, owner and crate type, stored per load in month partitions."""

    _SCHEMA = "year_month string, salesowner string, crate_type string, load int, order_count bigint"
    _KEYS = ("year_month", "salesowner", "crate_type")

    def __init__(self, spark: SparkSession, path: str):
        month = coalesce("year_month", lit("undated"))
        self._table = StoredTable(
            spark, path, self._SCHEMA, partition_by=month, combine=self._add_up
        )

    def add_load(self, orders: DataFrame, load_id: int) -> None:
        """Count a load's orders by order month and merge the counts into the table.

        Reloading a `load_id` replaces its previous counts; only the delta is written.
        """
        counts = count_monthly_listings(
            filter_not_null(orders, "order_id"), "crate_type"
        ).select(
            month_label(col("month")).alias("year_month"),
            "salesowner",
            "crate_type",
            lit(load_id).alias("load"),
            col("monthly_order_count").alias("order_count"),
        )
        idempotency_key = LoadId(f"load-{load_id}")
        if not self._table.has(idempotency_key):
            self._table.merge(counts, idempotency_key)
            return
        previous_counts = self._table.read().where(col("load") == load_id)
        retractions = previous_counts.withColumn("order_count", -col("order_count"))
        self._table.merge(counts.unionByName(retractions))

    def read(self) -> DataFrame:
        """Return the total counts, each with the `last_load` that contributed to it."""
        aggregates = [
            F.sum("order_count").alias("order_count"),
            F.max("load").alias("last_load"),
        ]
        return self._table.read().groupBy(*self._KEYS).agg(*aggregates)

    @classmethod
    def _add_up(cls, counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(*cls._KEYS, "load").agg(
            F.sum("order_count").alias("order_count")
        )
        return totals.where(col("order_count") != 0)


class InvoiceStore:
    """The latest record for each invoice id, with a ledger of processed documents."""

    _INVOICES = (
        "invoice_id string, order_id string, company_id string, gross_cents bigint, vat_pct int,"
        " file_name string, received_at timestamp_ntz, entry_no int"
    )
    _LEDGER = "file_name string, received_at timestamp_ntz, status string"

    def __init__(self, spark: SparkSession, path: str):
        self._invoices = StoredTable(
            spark,
            f"{path}/invoices",
            self._INVOICES,
            bucket_by=["invoice_id"],
            combine=self._newest,
        )
        self._ledger = StoredTable(spark, f"{path}/documents", self._LEDGER)

    def load(self, documents: DataFrame) -> None:
        """Upsert invoices from documents whose (`file_name`, `received_at`) is not in the ledger.

        This allows a malformed document to be redelivered under the same name. The ledger is
        written last, so a failure between the two commits only causes an idempotent replay.
        """
        delivery_key = struct("file_name", "received_at")
        processed = self._ledger.read().select(delivery_key.alias("known"))
        pending = documents.join(processed, delivery_key == col("known"), "anti")
        min_received_at = pending.agg(F.min("received_at").cast("string")).first()[0]
        if min_received_at is None:
            return
        # The scan above read no file contents. Its lower bound lets the next scan skip older files.
        may_be_new = col("received_at") >= lit(min_received_at).cast("timestamp_ntz")
        parsed = materialize(
            parse_invoice_documents(pending.where(may_be_new)).drop("file_text")
        )
        invoices = filter_not_null(
            clean_invoices(unnest_invoices(parsed)), "invoice_id"
        )
        self._invoices.merge(invoices.drop("net_value"))
        self._ledger.merge(parsed.select("file_name", "received_at", "status"))

    def read(self) -> DataFrame:
        """Return the invoices, each with its source `file_name`."""
        return self._invoices.read().drop("received_at", "entry_no")

    def documents(self) -> DataFrame:
        """Return every processed document with its `status`."""
        return self._ledger.read()

    @staticmethod
    def _newest(invoices: DataFrame) -> DataFrame:
        latest_first = [desc("received_at"), desc("file_name"), desc("entry_no")]
        return top_n_per_group(invoices, ["invoice_id"], latest_first, 1).drop("place")
