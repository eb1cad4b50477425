"""Streaming queries for invoice deduplication and commission totals."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from cratebook.operators.commissions import (
    STANDARD_SCHEME,
    CommissionScheme,
    exact_commissions,
    build_payout_list,
)
from cratebook.scaling.groups import filter_not_null
from cratebook.schemas import INVOICE_FIELDS
from cratebook.sinks.stored_table import LoadId, StoredTable
from cratebook.streaming.runner import (
    RunningStream,
    start_aggregation_stream,
    start_table_stream,
)


def deduplicate_invoice_stream(
    raw_invoices: DataFrame, output_dir: str, *, every: str | None = None
) -> RunningStream:
    """Deduplicate invoices, appending each to `distinct_invoices` in the first batch it appears in.

    Uses a stateful aggregation instead of `dropDuplicates`, because partial aggregation merges
    duplicates before the shuffle instead of sending them all to one task. An invoice is new if all
    its occurrences share one batch timestamp, which Spark preserves when it replays a batch.
    """
    flagged_invoices = (
        raw_invoices.withColumn("batch_time", current_timestamp())
        .groupBy(*INVOICE_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_invoices = flagged_invoices.where("is_new").drop("is_new")
    table = StoredTable(
        new_invoices.sparkSession,
        f"{output_dir}/distinct_invoices",
        new_invoices.schema,
    )
    return start_aggregation_stream(new_invoices, table, every)


def track_commissions(
    invoices: DataFrame,
    static_orders: DataFrame,
    output_dir: str,
    *,
    orders_version: str | None = None,
    scheme: CommissionScheme = STANDARD_SCHEME,
    every: str | None = None,
) -> RunningStream:
    """Maintain `commission_totals` per sales owner by joining streaming invoices to static orders.

    Order owners are copied once into a lookup table bucketed by order id, and each batch reads only
    the buckets for its invoices. A restart with the same `orders_version` reuses that table. Totals
    are stored unrounded, so batch boundaries cannot introduce rounding differences.
    """
    spark = invoices.sparkSession
    version = orders_version or uuid.uuid4().hex
    order_owners = filter_not_null(static_orders, "order_id").select(
        "order_id", "salesowners"
    )
    owners_table = StoredTable(
        spark, f"{output_dir}/order_owners", order_owners.schema, bucket_by=["order_id"]
    )
    totals_table = StoredTable(
        spark,
        f"{output_dir}/commission_totals",
        "salesowner string, earned decimal(38,8)",
        combine=lambda df: df.groupBy("salesowner").agg(
            F.sum("earned").alias("earned")
        ),
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if totals_table.has(load_id):
            return
        if owners_table.note != version:
            owners_table.replace(order_owners, note=version)
        totals_table.merge(
            exact_commissions(owners_table.read_around(batch_df), batch_df, scheme),
            load_id,
        )

    stream = start_table_stream(invoices, totals_table, process_batch, every)
    return RunningStream(stream.query, lambda: build_payout_list(totals_table.read()))
