"""Streaming reconciliation of invoices against orders.

The inputs are joined within each micro-batch instead of in a stream-stream join. This allows skewed
order ids to be salted and keeps unmatched rows in Parquet rather than in executor state.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from cratebook.functions.dates import period_index, days_interval
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_many_to_many_join
from cratebook.scaling.workspace import materialize
from cratebook.sinks.stored_table import LoadId, StoredTable
from cratebook.streaming.runner import RunningStream, start_table_stream

# Rows awaiting a match are partitioned by arrival time into periods of this many days.
_ARRIVAL_PERIOD_DAYS = 90
# Orders that are not yet due are partitioned by due time into periods of this many days.
_DUE_PERIOD_DAYS = 7


def match_invoices_to_orders(
    orders: DataFrame,
    invoices: DataFrame,
    output_dir: str,
    *,
    days_before: int = 7,
    days_after: int = 60,
    every: str | None = None,
) -> RunningStream:
    """Join order records to their invoices within a time range and append the pairs to `matches`.

    An invoice matches if received from `days_before` days before the order to `days_after` days
    after it. Either may reach the stream first. Each batch reads only the partitions in that range.
    """
    spark = orders.sparkSession
    events = filter_not_null(_union_streams(orders, invoices), "order_id")
    arrival_period = period_index(col("received_at"), _ARRIVAL_PERIOD_DAYS)
    arrivals_table = StoredTable(
        spark, f"{output_dir}/arrivals", events.schema, partition_by=arrival_period
    )
    schema = (
        "order_id string, invoice_id string, company_id string, order_received_at timestamp_ntz,"
        " invoice_received_at timestamp_ntz, net_value decimal(35,4)"
    )
    matches_table = StoredTable(spark, f"{output_dir}/matches", schema)
    max_offset = math.ceil(max(days_before, days_after) / _ARRIVAL_PERIOD_DAYS)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_df.persist()
        try:
            periods = [
                row[0] for row in batch_df.select(arrival_period).distinct().collect()
            ]
            partitions = {
                str(period + offset)
                for period in periods
                for offset in range(-max_offset, max_offset + 1)
            }
            history_df = arrivals_table.read(partitions)
            new_invoice_matches = _join_within_interval(
                history_df.unionByName(batch_df), batch_df, days_before, days_after
            )
            new_order_matches = _join_within_interval(
                batch_df, history_df, days_before, days_after
            )
            # Commit matches before arrivals so a replayed batch is never joined to its stored copy.
            matches_table.merge(
                new_invoice_matches.unionByName(new_order_matches), load_id
            )
            arrivals_table.merge(batch_df, load_id)
        finally:
            batch_df.unpersist()

    return start_table_stream(events, matches_table, process_batch, every)


def alert_on_unbilled_orders(
    orders: DataFrame,
    invoices: DataFrame,
    output_dir: str,
    *,
    days: int = 30,
    every: str | None = None,
) -> RunningStream:
    """Maintain the `alerts` table of orders not invoiced within `days` of first being received.

    The current event time is the latest `received_at` on either stream. An invoice received after
    the due time leaves the alert active; one received in time but delivered late retracts it. Each
    batch checks only the orders it references and those that become due as it advances event time.
    """
    spark = orders.sparkSession
    received_at = col("received_at")
    first_received_at = col("first_received_at")
    first_billed_at = col("first_billed_at")
    due_at = first_received_at + days_interval(days)
    is_unbilled = first_billed_at.isNull() | (first_billed_at > due_at)
    events = _union_streams(orders, invoices).select(
        "order_id",
        when(col("is_order"), received_at).alias("first_received_at"),
        when(~col("is_order"), received_at).alias("first_billed_at"),
        received_at,
    )
    schema = events.drop("received_at").schema
    # Retracted alerts stay in the table with their invoice time but are filtered from the result.
    state_table, alerts_table = (
        StoredTable(
            spark, path, schema, bucket_by=["order_id"], combine=_aggregate_first_events
        )
        for path in (f"{output_dir}/watched_orders", f"{output_dir}/alerts")
    )
    due_period = period_index(due_at, _DUE_PERIOD_DAYS)
    pending_table = StoredTable(
        spark, f"{output_dir}/falling_due", schema, partition_by=due_period
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if alerts_table.has(load_id):
            return
        updates = materialize(
            _aggregate_first_events(batch_df, F.max(received_at).alias("received_at"))
        )
        max_received_at = greatest(
            F.max(received_at), _timestamp_literal(alerts_table.note)
        )
        event_time = updates.agg(max_received_at.cast("string")).first()[0]
        updates = filter_not_null(updates, "order_id").drop("received_at")
        state_table.merge(updates, load_id)
        pending_table.merge(
            updates.where(is_unbilled & (due_at >= _timestamp_literal(event_time))),
            load_id,
        )

        newly_due = pending_table.read(
            _get_due_periods(alerts_table.note, event_time, days)
        )
        newly_due = newly_due.where(
            due_at.between(
                _timestamp_literal(alerts_table.note), _timestamp_literal(event_time)
            )
        )
        ids = updates.unionByName(newly_due).select("order_id")
        overdue = (
            state_table.read_around(ids)
            .join(ids, "order_id", "semi")
            .where(due_at < _timestamp_literal(event_time))
        )
        retracted = overdue.where(~is_unbilled).join(
            alerts_table.read_around(ids), "order_id", "semi"
        )
        # Commit the event time with the alerts so a replayed batch starts from the same value.
        alerts_table.merge(
            overdue.where(is_unbilled).unionByName(retracted), load_id, note=event_time
        )

    def read_active_alerts() -> DataFrame:
        return (
            alerts_table.read()
            .where(is_unbilled)
            .select("order_id", first_received_at, due_at.alias("due_at"))
        )

    return RunningStream(
        start_table_stream(events, alerts_table, process_batch, every).query,
        read_active_alerts,
    )


def _aggregate_first_events(events: DataFrame, *more: Column) -> DataFrame:
    min_exprs = [
        F.min(name).alias(name) for name in ("first_received_at", "first_billed_at")
    ]
    return events.groupBy("order_id").agg(*min_exprs, *more)


def _timestamp_literal(value: str | None) -> Column:
    return lit(value).cast("timestamp_ntz")


def _get_due_periods(
    previous_time: str | None, current_time: str, days: int
) -> set[str]:
    """Return the due periods of orders pending at `previous_time` and due by `current_time`."""
    if previous_time is None:
        return set()
    start_date, end_date = (
        date.fromisoformat(ts.split()[0]) for ts in (previous_time, current_time)
    )
    first_period, last_period = (
        (day - date(1970, 1, 1)).days // _DUE_PERIOD_DAYS
        for day in (start_date, min(end_date, start_date + timedelta(days)))
    )
    return set(map(str, range(first_period, last_period + 1)))


def _union_streams(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Union orders and invoices so that a single checkpoint tracks the progress of both."""
    order_events = orders.select(
        "order_id", "received_at", "company_id", lit(True).alias("is_order")
    )
    invoice_events = invoices.select(
        "order_id",
        "received_at",
        "invoice_id",
        "net_value",
        lit(False).alias("is_order"),
    )
    return order_events.unionByName(invoice_events, allowMissingColumns=True)


def _join_within_interval(
    left_events: DataFrame, right_events: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Range join the orders in `left_events` to the invoices in `right_events`.

    The join key includes a coarse time bin, so a frequently repeated order id is compared only
    with invoices that are close in time.
    """
    bin_days = 2 * (days_before + days_after) + 1
    order_time = col("order_received_at")
    invoice_time = col("invoice_received_at")
    range_start = order_time - days_interval(days_before)
    range_end = order_time + days_interval(days_after)
    time_bins = sequence(
        period_index(range_start, bin_days), period_index(range_end, bin_days)
    )
    orders = (
        left_events.where(col("is_order"))
        .select("order_id", "company_id", "received_at")
        .withColumnRenamed("received_at", "order_received_at")
        .withColumn("slot", explode(time_bins))
    )
    invoices = (
        right_events.where(~col("is_order"))
        .select("order_id", "invoice_id", "net_value", "received_at")
        .withColumnRenamed("received_at", "invoice_received_at")
        .withColumn("slot", period_index(invoice_time, bin_days))
    )
    candidate_pairs = salted_many_to_many_join(orders, invoices, "order_id", "slot")
    return candidate_pairs.where(invoice_time.between(range_start, range_end)).drop(
        "slot"
    )
