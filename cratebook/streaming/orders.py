"""Streaming queries over order files, order records and order updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from cratebook.functions.dates import (
    month_index,
    month_start,
    period_index,
    days_interval,
)
from cratebook.operators.changes import latest_updates
from cratebook.operators.cleaning import clean_orders
from cratebook.operators.owners import explode_owners
from cratebook.operators.performance import ROLLING_MONTHS, filter_dated_sales
from cratebook.scaling.groups import filter_not_null
from cratebook.schemas import ORDER_FIELDS, PLASTIC
from cratebook.sinks.stored_table import LoadId, StoredTable
from cratebook.streaming.runner import (
    RunningStream,
    start,
    start_aggregation_stream,
    start_table_stream,
)


def load_order_files(
    raw_orders: DataFrame, output_dir: str, *, every: str | None = None
) -> RunningStream:
    """Clean records from `stream_order_files` and append them to `streamed_orders` as Parquet."""
    spark = raw_orders.sparkSession
    path = f"{output_dir}/streamed_orders"
    orders = clean_orders(raw_orders, unquote=False)
    query = start(
        spark, orders.writeStream.format("parquet").option("path", path), path, every
    )
    return RunningStream(query, lambda: spark.read.schema(orders.schema).parquet(path))


def track_crate_distribution(
    orders: DataFrame, output_dir: str, *, every: str | None = None
) -> RunningStream:
    """Maintain `crate_counts`: order count and latest arrival per company name and crate type."""
    keys = ["company_name", "crate_type"]
    counts = orders.groupBy(*keys).agg(
        count("*").alias("order_count"), F.max("received_at").alias("last_received_at")
    )
    return _upsert_monotonic_aggregate(
        counts, keys, f"{output_dir}/crate_counts", every
    )


def track_rolling_sales(
    orders: DataFrame,
    output_dir: str,
    *,
    crate_type: str = PLASTIC,
    months: int = ROLLING_MONTHS,
    every: str | None = None,
) -> RunningStream:
    """Maintain `rolling_sales`: order counts per sales owner over sliding windows.

    Windows span `months` calendar months and slide by one month. Spark's built-in time windows have
    a fixed duration, so each order is explicitly exploded into the windows that contain it.
    """
    month = col("month")
    first_month = col("first_month")
    sales = filter_dated_sales(orders, crate_type).withColumn(
        "month", month_index("order_date")
    )
    counts = (
        explode_owners(sales)
        .withColumn("first_month", explode(sequence(month - (months - 1), month)))
        .groupBy("salesowner", first_month)
        .agg(count("*").alias("order_count"))
        .select(
            "salesowner",
            month_start(first_month).alias("window_start"),
            month_start(first_month + months).alias("window_end"),
            "order_count",
        )
    )
    return _upsert_monotonic_aggregate(
        counts, ["salesowner", "window_start"], f"{output_dir}/rolling_sales", every
    )


def track_buying_sessions(
    orders: DataFrame, output_dir: str, *, gap_days: int = 7, every: str | None = None
) -> RunningStream:
    """Maintain `spells`: each company's sessions of orders received at most `gap_days` days apart.

    The stored sessions serve as state, so a late order can still merge two existing sessions. New
    orders are pre-aggregated to one interval per company and `gap_days` period, since a session
    cannot split within a period. This keeps window partitions small even for a skewed company.
    """
    spark = orders.sparkSession
    first_received_at = col("first_received_at")
    intervals = filter_not_null(orders, "company_id").select(
        "company_id",
        col("received_at").alias("first_received_at"),
        col("received_at").alias("last_received_at"),
        lit(1).cast("bigint").alias("order_count"),
        col("crate_type").eqNullSafe(PLASTIC).cast("bigint").alias("plastic_orders"),
    )

    def sessionize(df: DataFrame) -> DataFrame:
        company_window = Window.partitionBy("company_id").orderBy(first_received_at)
        preceding_window = company_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_session = first_received_at > F.max("last_received_at").over(
            preceding_window
        ) + days_interval(gap_days)
        flagged_df = df.withColumn("opens", is_new_session)
        return _merge_intervals(
            flagged_df.withColumn("span", count_if("opens").over(company_window))
        )

    path = f"{output_dir}/spells"
    table = StoredTable(
        spark, path, intervals.schema, bucket_by=["company_id"], combine=sessionize
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(
            _merge_intervals(
                batch_df.withColumn("span", period_index(first_received_at, gap_days))
            ),
            load_id,
        )

    return start_table_stream(intervals, table, process_batch, every)


def track_latest_orders(
    updates: DataFrame, output_dir: str, *, every: str | None = None
) -> RunningStream:
    """Upsert each order's latest state into `latest_orders` from a change feed.

    Updates may be duplicated or out of order. Cancellations are kept as tombstones and filtered
    from the result, so an older update that arrives late cannot restore a cancelled order.
    """
    spark = updates.sparkSession
    path = f"{output_dir}/latest_orders"
    table = StoredTable(
        spark, path, updates.schema, bucket_by=["order_id"], combine=latest_updates
    )

    def read_active_orders() -> DataFrame:
        active_orders = table.read().where(~col("cancelled"))
        return active_orders.select(*ORDER_FIELDS, "update_id", "changed_at")

    stream = start_table_stream(
        filter_not_null(updates, "order_id"), table, table.merge, every
    )
    return RunningStream(stream.query, read_active_orders)


def _upsert_monotonic_aggregate(
    agg_df: DataFrame, keys: Sequence[str], path: str, every: str | None
) -> RunningStream:
    """Upsert a streaming aggregate into a stored table. Its values must never decrease."""
    max_exprs = [F.max(name).alias(name) for name in agg_df.columns if name not in keys]
    table = StoredTable(
        agg_df.sparkSession,
        path,
        agg_df.schema,
        bucket_by=keys,
        combine=lambda df: df.groupBy(*keys).agg(*max_exprs),
    )
    return start_aggregation_stream(agg_df, table, every)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy("company_id", "span")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("order_count").alias("order_count"),
            F.sum("plastic_orders").alias("plastic_orders"),
        )
        .drop("span")
    )
