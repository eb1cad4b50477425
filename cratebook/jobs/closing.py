"""Close the books as of a date: book or exclude every invoice and reconcile the control totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, when

from cratebook.functions.dates import (
    day_or_today,
    start_of_day,
    month_label,
    month_index,
)
from cratebook.operators.billing import invoice_totals
from cratebook.operators.changes import latest_updates
from cratebook.operators.cleaning import clean_invoices
from cratebook.operators.commissions import (
    STANDARD_SCHEME,
    CommissionScheme,
    build_payout_list,
)
from cratebook.operators.owners import explode_owners
from cratebook.operators.quality import validate_invoices
from cratebook.operators.revenue import get_latest_records
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import OrderedGroups, lead_value
from cratebook.scaling.workspace import materialize
from cratebook.sinks.reports import publish


def close_books(
    raw_orders: DataFrame,
    raw_invoices: DataFrame,
    updates: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    scheme: CommissionScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Publish `ledger`, `booked_payout` and `control_totals`, and return the control totals.

    Records received or changed after `as_of` (default: today) are ignored. The ledger assigns each
    invoice record the first matching `outcome`: `superseded` by a later record with the same id,
    `cancelled` with its order, `rejected` with `reasons`, or `booked`. The totals contain
    `invoice_rows` and the unrounded `net_value` and `commission` per arrival month and outcome.
    Raises before publishing the payout if their row count does not match the invoice records.
    """
    cutoff = start_of_day(date_add(day_or_today(as_of), 1))
    invoices = raw_invoices.where(col("received_at") < cutoff)
    orders = _get_latest_order_states(
        raw_orders.where(col("received_at") < cutoff),
        updates.where(col("changed_at") < cutoff),
    )
    ledger = clean_invoices(publish(_ledger(invoices, orders), output_dir, "ledger"))

    booked = invoice_totals(
        ledger.where(col("outcome") == "booked"), _received_month(), "outcome"
    )
    earnings = materialize(
        explode_owners(orders.join(booked, "order_id"), scheme.rule)
        .groupBy("salesowner", "month", "outcome")
        .agg(F.sum(scheme.earned()).alias("earned"))
    )
    totals = publish(
        _compute_control_totals(ledger, earnings), output_dir, "control_totals"
    )
    actual_count = totals.agg(F.sum("invoice_rows")).first()[0] or 0
    expected_count = invoices.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"The control totals count {actual_count} of {expected_count} invoice records"
        )
    owner_totals = earnings.groupBy("salesowner").agg(F.sum("earned").alias("earned"))
    publish(build_payout_list(owner_totals), output_dir, "booked_payout")
    return totals


def _get_latest_order_states(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update for each order id, falling back to its latest raw record."""
    columns = ["order_id", "company_id", "salesowners", "cancelled"]
    updated_orders = latest_updates(updates).select(columns)
    base_orders = (
        get_latest_records(raw_orders)
        .withColumn("cancelled", lit(False))
        .select(columns)
    )
    return materialize(
        base_orders.join(updated_orders, "order_id", "anti").unionByName(updated_orders)
    )


def _ledger(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    has_id = coalesce("id", lit("")) != ""
    sort_cols = ["received_at", "orderid", "companyid", "grossvalue", "vat"]
    versions = OrderedGroups.by(invoices.where(has_id), ["id"], sort_cols)
    flagged = materialize(
        versions.add(superseded=lead_value(lit(True)))
        .rows()
        .unionByName(invoices.where(~has_id), allowMissingColumns=True)
    )
    validated = validate_invoices(flagged, orders.where(~col("cancelled")))
    cancelled_orders = orders.where("cancelled").select(
        col("order_id").alias("orderid"), "cancelled"
    )
    outcome = (
        when(col("superseded"), "superseded")
        .when(col("cancelled"), "cancelled")
        .when(col("reasons").isNotNull(), "rejected")
        .otherwise("booked")
    )
    return salted_join(
        validated, cancelled_orders, "orderid", how="left", sample_from=flagged
    ).select(
        *invoices.columns,
        outcome.alias("outcome"),
        when(outcome == "rejected", col("reasons")).alias("reasons"),
    )


def _compute_control_totals(ledger: DataFrame, earnings: DataFrame) -> DataFrame:
    commissions = earnings.groupBy("month", "outcome").agg(
        F.sum("earned").alias("commission")
    )
    return (
        ledger.groupBy(_received_month(), "outcome")
        .agg(count("*").alias("invoice_rows"), F.sum("net_value").alias("net_value"))
        .join(commissions, ["month", "outcome"], "left")
        .select(
            month_label(col("month")).alias("year_month"),
            "outcome",
            "invoice_rows",
            *[
                coalesce(name, lit(0)).alias(name)
                for name in ("net_value", "commission")
            ],
        )
    )


def _received_month() -> Column:
    return month_index("received_at").alias("month")
