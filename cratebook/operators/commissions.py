"""Sales commissions: a share of each invoice's net value based on the owner's rank on the order."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, floor, lit, when

from cratebook.functions.dates import month_label, month_index
from cratebook.functions.money import COMMISSION_RATES, commission, round_to_cents
from cratebook.operators.billing import CHARGE_KEY, invoice_totals, invoiced_orders
from cratebook.operators.changes import latest_updates
from cratebook.operators.owners import (
    PAYOUT_RULE,
    NORMALIZED_RULE,
    OwnerParsingRule,
    explode_owners,
    owner_spellings,
)
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_join


@dataclass(frozen=True)
class CommissionScheme:
    """Commission rates by rank and the rule for parsing ranks from an owner list."""

    rates: Sequence[Decimal] = COMMISSION_RATES
    rule: OwnerParsingRule = PAYOUT_RULE

    def earned(self, net_col: str = "net_value") -> Column:
        """Return the unrounded commission on `net_col` for the row's `owner_rank`."""
        return commission(col(net_col), col("owner_rank"), self.rates)


STANDARD_SCHEME = CommissionScheme()
POSITIONAL_SCHEME = CommissionScheme(rule=NORMALIZED_RULE)


def commission_lines(
    orders: DataFrame, invoices: DataFrame, scheme: CommissionScheme = STANDARD_SCHEME
) -> DataFrame:
    """Compute the unrounded commission for each invoice and listed owner."""
    return explode_owners(invoiced_orders(orders, invoices), scheme.rule).select(
        "invoice_id",
        "order_id",
        "salesowner",
        "owner_rank",
        "net_value",
        scheme.earned().alias("commission"),
    )


def exact_commissions(
    orders: DataFrame, invoices: DataFrame, scheme: CommissionScheme = STANDARD_SCHEME
) -> DataFrame:
    """Sum each owner's unrounded commissions as `earned`, which is null if all of them are null."""
    return _aggregate_earnings(
        salted_join(orders, invoice_totals(invoices), "order_id"), scheme
    )


def sort_by_commission_desc(payouts: DataFrame) -> DataFrame:
    """Sort payouts by `total_commission` descending, with nulls last."""
    return payouts.orderBy(desc_nulls_last("total_commission"), "salesowner")


def build_payout_list(earnings: DataFrame) -> DataFrame:
    """Round each owner's `earned` once to cents as `total_commission` and sort descending."""
    total = round_to_cents(col("earned")).alias("total_commission")
    return sort_by_commission_desc(earnings.select("salesowner", total))


def sales_commissions(
    orders: DataFrame, invoices: DataFrame, scheme: CommissionScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return each owner's `total_commission`, rounded once to cents and sorted descending.

    Neither input is deduplicated: every matching pair of invoice and order records earns commission.
    """
    return build_payout_list(exact_commissions(orders, invoices, scheme))


def deduplicated_commissions(
    orders: DataFrame, invoices: DataFrame, scheme: CommissionScheme = POSITIONAL_SCHEME
) -> DataFrame:
    """Compute payouts after deduplicating charges and each order's owner lists.

    Invoices with a null `net_value` are ignored.
    """
    charges = (
        filter_not_null(invoices, "net_value")
        .select(*CHARGE_KEY, "net_value")
        .distinct()
    )
    billed_orders = salted_join(orders, invoice_totals(charges), "order_id")
    deduplicated_orders = billed_orders.select(
        "order_id", "salesowners", "net_value"
    ).distinct()
    return build_payout_list(_aggregate_earnings(deduplicated_orders, scheme))


def commissions_per_person(
    orders: DataFrame, invoices: DataFrame, rates: Sequence[Decimal] = COMMISSION_RATES
) -> DataFrame:
    """Compute payouts with each owner's name variants merged under the most common spelling.

    Owners are ranked by their position in the owner list.
    """
    earnings = exact_commissions(
        orders, invoices, CommissionScheme(rates, NORMALIZED_RULE)
    )
    return build_payout_list(
        earnings.join(owner_spellings(orders), "salesowner")
        .groupBy(col("usual_name").alias("salesowner"))
        .agg(F.sum("earned").alias("earned"))
    )


def monthly_statements(
    orders: DataFrame, invoices: DataFrame, scheme: CommissionScheme = STANDARD_SCHEME
) -> DataFrame:
    """Compute `line_count`, `commission` and `year_to_date` per owner and invoice receipt month.

    The running total sums unrounded monthly amounts to avoid accumulating rounding errors.
    """
    monthly_totals = invoice_totals(invoices, month_index("received_at").alias("month"))
    earnings = (
        explode_owners(salted_join(orders, monthly_totals, "order_id"), scheme.rule)
        .groupBy("salesowner", "month")
        .agg(
            F.sum("invoice_count").alias("line_count"),
            coalesce(F.sum(scheme.earned()), lit(0)).alias("earned"),
        )
    )
    ytd_window = Window.partitionBy("salesowner", floor(col("month") / 12)).orderBy(
        "month"
    )
    return earnings.select(
        "salesowner",
        month_label(col("month")).alias("year_month"),
        "line_count",
        round_to_cents(col("earned")).alias("commission"),
        round_to_cents(F.sum("earned").over(ytd_window)).alias("year_to_date"),
    )


def commission_adjustments(
    orders: DataFrame,
    invoices: DataFrame,
    updates: DataFrame,
    scheme: CommissionScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Compute each owner's commission before and after `updates`, and the resulting `adjustment`.

    Both totals are computed in a single pass over the orders. An original record contributes to
    the "after" total only if no update replaces it; a replacement contributes only to that total.
    """
    totals_with_updates = invoice_totals(invoices).join(
        latest_updates(updates), "order_id", "left"
    )
    net = col("net_value")
    is_unchanged = col("update_id").isNull()
    amounts = totals_with_updates.select(
        "order_id", net.alias("net_before"), when(is_unchanged, net).alias("net_after")
    )
    original_orders = salted_join(orders, amounts, "order_id")
    updated_orders = totals_with_updates.where(~col("cancelled")).select(
        "salesowners", net.alias("net_after")
    )

    commission_before, commission_after = (
        round_to_cents(coalesce(F.sum(scheme.earned(net_col)), lit(0)))
        for net_col in ("net_before", "net_after")
    )
    return (
        explode_owners(
            original_orders.unionByName(updated_orders, allowMissingColumns=True),
            scheme.rule,
        )
        .groupBy("salesowner")
        .agg(
            commission_before.alias("commission_before"),
            commission_after.alias("commission_after"),
            (commission_after - commission_before).alias("adjustment"),
        )
    )


def _aggregate_earnings(
    billed_orders: DataFrame, scheme: CommissionScheme
) -> DataFrame:
    order_owners = explode_owners(billed_orders, scheme.rule)
    return order_owners.groupBy("salesowner").agg(
        F.sum(scheme.earned()).alias("earned")
    )
