"""Crate type demand reports: by company, by city, overall and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from cratebook.functions.contacts import city, first_contact
from cratebook.functions.dates import month_label, month_index
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.groups import filter_not_null
from cratebook.schemas import CRATE_TYPES


def crate_distribution(
    orders: DataFrame, by: Sequence[str] = ("company_name",)
) -> DataFrame:
    """Count order records per company and crate type. Spelling variants are counted separately."""
    return orders.groupBy(*by, "crate_type").agg(count("*").alias("order_count"))


def crate_mix(orders: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Pivot each company's order counts by crate type, with columns for other types and the total."""
    known_type_counts = [
        count_if(col("crate_type") == crate_type).alias(f"{crate_type.lower()}_orders")
        for crate_type in CRATE_TYPES
    ]
    return orders.groupBy(*by).agg(
        *known_type_counts,
        count_if(~has_known_crate_type()).alias("other_orders"),
        count("*").alias("order_count"),
    )


def crate_type_share(orders: DataFrame) -> DataFrame:
    """Count records with an order id per crate type, with percentages rounded to one decimal."""
    counts = orders.groupBy("crate_type").agg(count("order_id").alias("order_count"))
    total = counts.agg(F.sum("order_count")).scalar()
    percent = try_divide(col("order_count").cast("decimal(19,0)") * 100, total)
    return counts.withColumn("order_pct", F.round(percent, 1).cast("double"))


def crate_share_trend(orders: DataFrame) -> DataFrame:
    """Compare each known crate type's monthly order count and share year over year.

    Every month with orders has a row for each type. Prior-year values are null if the same month
    of the previous year had no orders.
    """
    valid_orders = filter_not_null(orders, "order_id", "order_date").where(
        has_known_crate_type()
    )
    monthly_counts = valid_orders.groupBy(month_index("order_date").alias("month")).agg(
        count("*").alias("month_total"),
        *[
            count_if(col("crate_type") == crate_type).alias(crate_type)
            for crate_type in CRATE_TYPES
        ],
    )
    shares = monthly_counts.unpivot(
        ["month", "month_total"], list(CRATE_TYPES), "crate_type", "order_count"
    ).withColumn("order_share", col("order_count") / col("month_total"))
    prior_year_window = (
        Window.partitionBy("crate_type").orderBy("month").rangeBetween(-12, -12)
    )
    return shares.select(
        month_label(col("month")).alias("year_month"),
        "crate_type",
        "order_count",
        "order_share",
        F.max("order_count").over(prior_year_window).alias("prior_year_count"),
        F.max("order_share").over(prior_year_window).alias("prior_year_share"),
    )


def crate_demand_by_city(orders: DataFrame) -> DataFrame:
    """Count order records and distinct companies by crate type and the first contact's city."""
    return orders.groupBy(
        city(first_contact(col("contacts"))).alias("city"), "crate_type"
    ).agg(
        count("*").alias("order_count"),
        count_distinct("company_id").alias("company_count"),
    )
