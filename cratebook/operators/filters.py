"""Order filters. All use simple predicates that Spark can push down to the Parquet scan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub

from cratebook.functions.dates import day_or_today
from cratebook.schemas import CRATE_TYPES, PLASTIC

RECENT_DAYS = 365


def is_recent(as_of: date | None = None, days: int = RECENT_DAYS) -> Column:
    """Check whether the order date is on or after `as_of` (default: today) minus `days`."""
    return col("order_date") >= date_sub(day_or_today(as_of), days)


def has_known_crate_type() -> Column:
    """Check whether the order's crate type exactly matches one of `CRATE_TYPES`."""
    return col("crate_type").isNotNull() & col("crate_type").isin(*CRATE_TYPES)


def filter_recent_orders(
    orders: DataFrame, as_of: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Return orders in the lookback period, keeping future-dated orders and dropping null dates."""
    return orders.where(is_recent(as_of, days))


def filter_by_crate_type(orders: DataFrame, crate_type: str = PLASTIC) -> DataFrame:
    """Return orders that exactly match `crate_type`."""
    return orders.where(col("crate_type") == crate_type)


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Return rows that match every `column=value` filter, ignoring filters set to None."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(col(column) == value)
    return df
