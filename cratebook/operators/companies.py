"""Company-level analytics derived from orders.

Orders are aggregated to one row per company and day or month before applying window functions,
so a company's window partition is bounded by the date range rather than its order volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    median,
    nullif,
    struct,
    when,
)

from cratebook.functions.dates import day_or_today, month_label, month_index
from cratebook.functions.names import lead_owner
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.groups import most_frequent_value, filter_not_null
from cratebook.schemas import PLASTIC


def company_dimension(orders: DataFrame) -> DataFrame:
    """Return the most frequent name, spelling count, order count and date range per company id."""
    company_orders = filter_not_null(orders, "company_id")
    company_attributes = (
        company_orders.groupBy(
            "company_id", nullif("company_name", lit("")).alias("name")
        )
        .agg(
            count("*").alias("votes"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
        .groupBy("company_id")
        .agg(
            most_frequent_value(col("name"), col("votes")).alias("company_name"),
            count("name").alias("spelling_count"),
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )
    order_counts = company_orders.groupBy("company_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    return company_attributes.join(order_counts, "company_id").select(
        "company_id",
        "company_name",
        "spelling_count",
        "order_count",
        "first_order_date",
        "last_order_date",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of companies grouped by first order month."""
    cohort_activity = (
        filter_not_null(orders, "company_id", "order_date")
        .select("company_id", month_index("order_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("company_id")))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_companies"))
    )
    # Every company is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_companies").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        "months_since",
        "active_companies",
        cohort_size.alias("cohort_size"),
        (col("active_companies") / cohort_size).alias("retention"),
    )


def distinct_order_days(orders: DataFrame) -> DataFrame:
    """Return the distinct order dates for each company."""
    key_cols = ["company_id", "order_date"]
    return filter_not_null(orders, *key_cols).select(*key_cols).distinct()


def reorder_intervals(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Summarize the intervals between each returning company's order dates up to `as_of`.

    A company is `overdue` when the time since its last order exceeds twice its median interval.
    """
    cutoff_date = day_or_today(as_of)
    previous_order_date = lag("order_date").over(
        Window.partitionBy("company_id").orderBy("order_date")
    )
    return (
        distinct_order_days(orders.where(col("order_date") <= cutoff_date))
        .withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("company_id")
        .agg(
            count("*").alias("order_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(cutoff_date, F.max("order_date")).alias("days_silent"),
        )
        .where(col("order_days") > 1)
        .withColumn("overdue", col("days_silent") > 2 * col("median_gap_days"))
    )


def lead_owner_handovers(orders: DataFrame) -> DataFrame:
    """Find the months in which a company's most frequent lead owner changed."""
    lead_owners = orders.select(
        "company_id",
        month_index("order_date").alias("month"),
        lead_owner("salesowners").alias("lead"),
    )
    monthly_top_owners = (
        filter_not_null(lead_owners, *lead_owners.columns)
        .groupBy(*lead_owners.columns)
        .count()
        .groupBy("company_id", "month")
        .agg(most_frequent_value(col("lead"), col("count")).alias("new_owner"))
    )
    company_window = Window.partitionBy("company_id").orderBy("month")
    return monthly_top_owners.select(
        "company_id",
        month_label(col("month")).alias("year_month"),
        month_label(lag("month").over(company_window)).alias("previous_month"),
        lag("new_owner").over(company_window).alias("previous_owner"),
        "new_owner",
    ).where(col("previous_owner") != col("new_owner"))


def plastic_conversion(orders: DataFrame) -> DataFrame:
    """Return the first plastic order's date and owner for companies that began with wood or metal.

    The last three columns are null for a company that has not converted.
    """
    valid_orders = (
        filter_not_null(orders, "company_id", "order_date")
        .where(has_known_crate_type())
        .withColumn("lead", lead_owner("salesowners"))
    )
    sort_key = struct("order_date", col("lead").isNull().alias("lacks_lead"), "lead")
    first_orders = valid_orders.groupBy("company_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.min(when(col("crate_type") == PLASTIC, sort_key)).alias("plastic"),
    )
    first_plastic_date = col("plastic.order_date")
    return first_orders.where(
        ~first_plastic_date.eqNullSafe(col("first_order_date"))
    ).select(
        "company_id",
        "first_order_date",
        first_plastic_date.alias("first_plastic_date"),
        datediff(first_plastic_date, "first_order_date").alias("days_to_convert"),
        col("plastic.lead").alias("converting_owner"),
    )
