"""Exact monetary arithmetic.

Amounts remain decimals until they are published, so totals do not depend on the order in which
tasks aggregate them.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Fraction of an invoice's net value paid to the order's first, second and third owner.
COMMISSION_RATES = (Decimal("0.06"), Decimal("0.025"), Decimal("0.0095"))

_INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
_BASIS_POINT = Decimal("0.0001")


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces.

    Return null on invalid input or overflow.
    """
    return when(text.rlike(_INTEGER_TEXT), text.try_cast(integer_type))


def cents_to_euros(cents: Column) -> Column:
    """Convert a 64-bit amount in cents to euros."""
    return cents.cast("decimal(19,0)") * lit(Decimal("0.01"))


def net_value(gross_cents: Column, vat_pct: Column) -> Column:
    """Compute an invoice's net value in euros. VAT is a percentage of the gross, not the net."""
    net_pct = (100 - vat_pct.cast("bigint")).cast("decimal(10,0)")
    return gross_cents.cast("decimal(19,0)") * net_pct * lit(_BASIS_POINT)


def commission(
    net: Column, rank: Column, rates: Sequence[Decimal] = COMMISSION_RATES
) -> Column:
    """Compute the unrounded commission on `net` euros for the owner at a 1-based `rank`.

    Return 0 for a rank without a rate, even if the net value is null.
    """
    if not rates or any(not 0 <= rate < 1 or rate % _BASIS_POINT for rate in rates):
        raise ValueError(
            f"Rates must be whole basis points from 0 to below 1, got {rates}"
        )
    rate = coalesce(
        *[when(rank == pos, rate) for pos, rate in enumerate(rates, start=1)]
    )
    # Spark reduces the scale when a product's precision exceeds 38; these two types just fit.
    amount = net.cast("decimal(33,4)") * rate.cast("decimal(4,4)")
    return when(rank.between(1, len(rates)), amount).otherwise(0)


def round_to_cents(amount: Column) -> Column:
    """Round a euro amount to whole cents, with ties rounded away from zero."""
    return F.round(amount, 2)
