"""Sales owner performance metrics. Every owner listed on an order gets full credit for it.

Rows are pre-aggregated by owner and month before any window function runs, so a window partition
holds at most one row per month regardless of the owner's order volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
)

from cratebook.functions.dates import month_label, month_index
from cratebook.functions.names import lead_owner
from cratebook.operators.billing import invoice_totals
from cratebook.operators.filters import (
    RECENT_DAYS,
    is_recent,
    filter_by_crate_type,
    filter_recent_orders,
)
from cratebook.operators.owners import (
    NORMALIZED_RULE,
    VERBATIM_RULE,
    OwnerParsingRule,
    explode_owners,
)
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.schemas import PLASTIC

ROLLING_MONTHS = 3
TOP_PERFORMERS = 5


def compute_training_needs(
    orders: DataFrame,
    as_of: date | None = None,
    *,
    days: int = RECENT_DAYS,
    crate_type: str = PLASTIC,
    rule: OwnerParsingRule = VERBATIM_RULE,
) -> DataFrame:
    """Count each owner's recent orders of `crate_type`, sorted by ascending count.

    Owners with no matching orders are omitted; `compute_training_needs_with_zero` includes them.
    """
    recent_orders = filter_recent_orders(
        filter_by_crate_type(orders, crate_type), as_of, days
    )
    return (
        explode_owners(recent_orders, rule)
        .groupBy("salesowner")
        .agg(F.count("order_id").alias("order_count"))
        .orderBy("order_count", "salesowner")
    )


def compute_training_needs_with_zero(
    orders: DataFrame, as_of: date | None = None, *, days: int = RECENT_DAYS
) -> DataFrame:
    """Count recent plastic orders and all recent orders per owner, including owners with none."""
    is_recent_with_id = is_recent(as_of, days) & col("order_id").isNotNull()
    return (
        explode_owners(orders.withColumn("counts", is_recent_with_id))
        .groupBy("salesowner")
        .agg(
            count_if(col("counts") & (col("crate_type") == PLASTIC)).alias(
                "order_count"
            ),
            count_if("counts").alias("recent_orders"),
        )
        .withColumn("plastic_share", try_divide("order_count", "recent_orders"))
    )


def filter_dated_sales(orders: DataFrame, crate_type: str = PLASTIC) -> DataFrame:
    """Return orders of `crate_type` with a non-null id and date."""
    return filter_not_null(
        filter_by_crate_type(orders, crate_type), "order_id", "order_date"
    )


def count_monthly_listings(
    orders: DataFrame, *extra_keys: str, rule: OwnerParsingRule = NORMALIZED_RULE
) -> DataFrame:
    """Count owner entries with an order id per owner and `month` index, as `monthly_order_count`.

    Orders without a date are grouped under a null month.
    """
    return (
        explode_owners(orders.withColumn("month", month_index("order_date")), rule)
        .groupBy("salesowner", "month", *extra_keys)
        .agg(F.count("order_id").alias("monthly_order_count"))
    )


def compute_rolling_sales(
    orders: DataFrame,
    *,
    crate_type: str = PLASTIC,
    months: int = ROLLING_MONTHS,
    rule: OwnerParsingRule = NORMALIZED_RULE,
) -> DataFrame:
    """Compute each owner's rolling order count over their last `months` months with a sale.

    The months need not be consecutive. The null month, which holds undated orders, sorts first.
    """
    monthly_counts = count_monthly_listings(
        filter_by_crate_type(orders, crate_type), rule=rule
    )
    return _with_rolling_sum(
        monthly_counts, _owner_month_window().rowsBetween(1 - months, 0), months
    )


def compute_rolling_calendar_sales(
    orders: DataFrame, *, crate_type: str = PLASTIC, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Compute each owner's rolling order count over `months` consecutive calendar months."""
    monthly_counts = count_monthly_listings(filter_dated_sales(orders, crate_type))
    return _with_rolling_sum(
        monthly_counts, _owner_month_window().rangeBetween(1 - months, 0), months
    )


def top_rolling_performers(
    orders: DataFrame,
    *,
    count: int = TOP_PERFORMERS,
    crate_type: str = PLASTIC,
    months: int = ROLLING_MONTHS,
    rule: OwnerParsingRule = VERBATIM_RULE,
) -> DataFrame:
    """Return the top `count` rows of `compute_rolling_sales`, highest first. Owners may repeat."""
    rolling_sales = compute_rolling_sales(
        orders, crate_type=crate_type, months=months, rule=rule
    )
    return rolling_sales.orderBy(
        desc(_rolling_column_name(months)), "salesowner", "year_month"
    ).limit(count)


def monthly_top_performers(
    orders: DataFrame,
    *,
    count: int = TOP_PERFORMERS,
    crate_type: str = PLASTIC,
    months: int = ROLLING_MONTHS,
) -> DataFrame:
    """Return each month's top `count` owners by order count over the trailing calendar months.

    An owner can be ranked in a month even if they made no sale in that month.
    """
    total_column = _rolling_column_name(months)
    rolling_sales = (
        count_monthly_listings(filter_dated_sales(orders, crate_type))
        .withColumn("month", explode(sequence("month", col("month") + (months - 1))))
        .groupBy("month", "salesowner")
        .agg(F.sum("monthly_order_count").alias(total_column))
    )
    top_owners = top_n_per_group(
        rolling_sales, ["month"], [desc(total_column), "salesowner"], count
    )
    year_month = month_label(col("month")).alias("year_month")
    return top_owners.select(year_month, "place", "salesowner", total_column)


def owner_scorecard(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Summarize each owner's distinct orders (all, led, plastic), companies and invoiced net value.

    Duplicate order records do not affect the result. Each co-owner gets the order's full value.
    """
    orders_with_lead = filter_not_null(orders, "order_id").withColumn(
        "lead", lead_owner("salesowners")
    )
    orders_with_totals = salted_join(
        orders_with_lead, invoice_totals(invoices), "order_id", how="left"
    )
    sales_metrics = (
        explode_owners(orders_with_totals)
        .groupBy("salesowner", "order_id")
        .agg(
            bool_or(col("salesowner") == col("lead")).alias("leads"),
            bool_or(col("crate_type") == PLASTIC).alias("is_plastic"),
            F.max("net_value").alias("net_value"),
        )
        .groupBy("salesowner")
        .agg(
            F.count("*").alias("order_count"),
            count_if("leads").alias("led_orders"),
            count_if("is_plastic").alias("plastic_orders"),
            coalesce(F.sum("net_value"), lit(0)).alias("net_value"),
        )
    )
    company_counts = (
        explode_owners(orders_with_lead)
        .groupBy("salesowner")
        .agg(count_distinct("company_id").alias("company_count"))
    )
    return sales_metrics.join(company_counts, "salesowner").select(
        "salesowner",
        "order_count",
        "led_orders",
        "plastic_orders",
        "company_count",
        "net_value",
    )


def top_companies_per_owner(
    orders: DataFrame, invoices: DataFrame, count: int = 3
) -> DataFrame:
    """Return each owner's top `count` companies by invoiced net value on that owner's orders."""
    totals = filter_not_null(invoice_totals(invoices), "net_value")
    company_revenue = (
        explode_owners(
            salted_join(filter_not_null(orders, "company_id"), totals, "order_id")
        )
        .select("salesowner", "company_id", "order_id", "net_value")
        .distinct()
        .groupBy("salesowner", "company_id")
        .agg(F.sum("net_value").alias("net_value"))
    )
    top_companies = top_n_per_group(
        company_revenue, ["salesowner"], [desc("net_value"), "company_id"], count
    )
    return top_companies.select("salesowner", "place", "company_id", "net_value")


def _owner_month_window() -> WindowSpec:
    return Window.partitionBy("salesowner").orderBy("month")


def _rolling_column_name(months: int) -> str:
    return f"rolling_{months}_months_sales"


def _with_rolling_sum(
    monthly_counts: DataFrame, window: WindowSpec, months: int
) -> DataFrame:
    return monthly_counts.select(
        "salesowner",
        month_label(col("month")).alias("year_month"),
        "monthly_order_count",
        F.sum("monthly_order_count").over(window).alias(_rolling_column_name(months)),
    )
