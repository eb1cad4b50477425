"""Change data capture (CDC) for order corrections and cancellations.

Each update contains the full after-image of the order. Updates may arrive late or be duplicated,
so they are sequenced by `changed_at`, then `update_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import (
    OrderedGroups,
    lead_value,
    max_before,
    lag_value,
    row_index,
)
from cratebook.schemas import ORDER_FIELDS


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order id, which may be a cancellation."""
    newest_first = [desc("changed_at"), desc("update_id")]
    keyed_updates = filter_not_null(updates, "order_id")
    return top_n_per_group(keyed_updates, ["order_id"], newest_first, 1).drop("place")


def apply_updates(rows: DataFrame) -> DataFrame:
    """Upsert the latest update for each order, replacing all of its existing records.

    `rows` contains both updates and original records, which have a null `update_id`. Cancellations
    are kept as tombstones, so the operation is idempotent and independent of update order and
    batching.
    """
    is_original = col("update_id").isNull()
    changed_ids = rows.where(~is_original).select("order_id").distinct()
    unchanged_orders = salted_join(
        rows.where(is_original), changed_ids, "order_id", how="anti"
    )
    return unchanged_orders.unionByName(latest_updates(rows.where(~is_original)))


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per order version, from `valid_from` until `valid_to`.

    No-op updates, including duplicate deliveries, do not create a new version.
    """
    state = struct("cancelled", *ORDER_FIELDS)
    keyed_updates = filter_not_null(updates, "order_id")
    versions = (
        OrderedGroups.by(keyed_updates, ["order_id"], ["changed_at", "update_id"])
        .add(state_before=lag_value(state))
        .where(~state.eqNullSafe(col("state_before")))
        .add(older_versions=row_index(), valid_to=lead_value(col("changed_at")))
    )
    return versions.rows().select(
        *ORDER_FIELDS,
        (col("older_versions") + 1).cast("int").alias("version_no"),
        "update_id",
        "cancelled",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def invoice_owners_as_of(
    orders: DataFrame, invoices: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each invoice with the `order_state` and `salesowners` as of the time it was received.

    The state is `updated` or `cancelled` after an update, `original` if only an order record has
    arrived, and `unknown` otherwise. The as-of join unions all three inputs into one timeline per
    order to avoid comparing each invoice with every version of its order.
    """
    # The max struct is the effective state: updates sort above originals, then by timestamp.
    original_state = struct(
        lit(False).alias("is_update"),
        col("received_at").alias("since"),
        lit(None).cast("bigint").alias("update_id"),
        col("salesowners"),
        lit("original").alias("label"),
    )
    updated_state = struct(
        lit(True).alias("is_update"),
        col("changed_at").alias("since"),
        col("update_id"),
        when(~col("cancelled"), col("salesowners")).alias("salesowners"),
        when(col("cancelled"), "cancelled").otherwise("updated").alias("label"),
    )
    states = orders.select("order_id", original_state.alias("state")).unionByName(
        updates.select("order_id", updated_state.alias("state"))
    )
    timeline = invoices.select("order_id", "invoice_id", "received_at").unionByName(
        filter_not_null(states, "order_id").withColumn(
            "received_at", col("state.since")
        ),
        allowMissingColumns=True,
    )
    is_invoice = col("state").isNull()
    return (
        OrderedGroups.by(timeline, ["order_id"], ["received_at", is_invoice])
        .add(in_force=max_before(col("state")))
        .rows()
        .where(is_invoice)
        .select(
            "invoice_id",
            "order_id",
            "received_at",
            coalesce("in_force.label", lit("unknown")).alias("order_state"),
            "in_force.salesowners",
        )
    )
