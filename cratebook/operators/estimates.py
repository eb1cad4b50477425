"""Approximate aggregations and sampling, with known accuracy and far less shuffle than exact queries."""

import math
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from cratebook.functions.dates import month_label, month_index
from cratebook.operators.filters import has_known_crate_type
from cratebook.operators.owners import explode_owners
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_join

AUDIT_RATES = MappingProxyType({"unreadable": 1.0, "large": 0.2, "regular": 0.02})
LARGE_INVOICE_CENTS = 1_000_000

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
# Number of evenly spaced quantiles read from each sketch, each with a rank error of at most 1/2000.
_QUANTILE_STEPS = 500
_QUANTILE_ACCURACY = 2000
# Number of tasks that partially merge a group's sketches before the final single-task merge.
_MERGE_PARTITIONS = 128


def estimate_companies_per_owner(orders: DataFrame) -> DataFrame:
    """Return each owner's exact `listing_count` and approximate distinct company and order counts."""
    return (
        explode_owners(orders)
        .groupBy("salesowner")
        .agg(
            count("*").alias("listing_count"),
            hll_sketch_estimate(_distinct_sketch("company_id")).alias(
                "approx_companies"
            ),
            hll_sketch_estimate(_distinct_sketch("order_id")).alias("approx_orders"),
        )
    )


def estimate_rolling_active_companies(orders: DataFrame, months: int = 12) -> DataFrame:
    """Return rolling exact order counts and approximate company counts per crate type and month.

    The window covers the trailing `months` months. Each order is added only to its own month's
    sketch, and the monthly sketches are merged over the window.
    """
    monthly_sketches = (
        filter_not_null(orders, "company_id", "order_date")
        .where(has_known_crate_type())
        .groupBy("crate_type", month_index("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            _distinct_sketch("company_id").alias("companies"),
        )
    )
    window = (
        Window.partitionBy("crate_type").orderBy("month").rangeBetween(1 - months, 0)
    )
    approx_companies = hll_sketch_estimate(hll_union_agg("companies").over(window))
    return monthly_sketches.select(
        "crate_type",
        month_label(col("month")).alias("year_month"),
        F.sum("orders").over(window).alias("order_count"),
        approx_companies.alias("approx_companies"),
    )


def estimate_invoice_quantiles(
    orders: DataFrame,
    invoices: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate net invoice value percentiles per crate type, with a rank error of at most 0.3%.

    Each invoice is weighted by its order's record count. Spark's percentile sketch does not
    support weights, so the count is decomposed into powers of two, with one sketch per power. An
    order with a million records therefore produces at most twenty rows per invoice.
    """
    record_count = col("copies")
    exponent = col("power")
    net_value = col("net_value").cast("double")
    records_per_order = orders.groupBy("order_id", "crate_type").agg(
        count("*").alias("copies")
    )
    probabilities = [(step + 0.5) / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS)]
    sketches = (
        salted_join(
            filter_not_null(invoices, "net_value"), records_per_order, "order_id"
        )
        .withColumn("power", explode(sequence(lit(0), length(F.bin(record_count)) - 1)))
        .where(bit_get(record_count, exponent) == 1)
        .groupBy("crate_type", "power", spark_partition_id() % _MERGE_PARTITIONS)
        .agg(
            (count("*") * F.pow(2, exponent).cast("bigint")).alias("weight"),
            percentile_approx(net_value, probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    window = Window.partitionBy("crate_type")
    cumulative_weights = sketches.select(
        "crate_type", "weight", explode("values").alias("net")
    ).select(
        "crate_type",
        "net",
        F.sum("weight").over(window.orderBy("net")).alias("reached"),
        F.sum("weight").over(window).alias("total"),
    )
    return (
        cumulative_weights.withColumn("percent_point", explode(lit(list(percentiles))))
        .where(col("reached") / col("total") >= col("percent_point") / 100)
        .groupBy("crate_type", "percent_point")
        .agg(
            expr(f"max(total) div {_QUANTILE_STEPS}").alias("invoice_count"),
            F.min("net").alias("approx_net"),
        )
    )


def find_frequent_companies(orders: DataFrame, *, share: float = 0.002) -> DataFrame:
    """Find all companies that account for at least `share` of the order records.

    False positives are possible, but never below half of `share`. Frequent-item sketches are built
    in a single pass, and their count error is less than `share / 4` of all records regardless of
    row order. Only the sketches are shuffled.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    partial_sketches = (
        filter_not_null(orders, "company_id")
        .groupBy(spark_partition_id() % _MERGE_PARTITIONS)
        .agg(
            call_function(
                "approx_top_k_accumulate", "company_id", max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_orders"),
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return merged_sketch.select(
        estimates.alias("company_id", "approx_orders"), "total_orders"
    ).where(col("approx_orders") >= 0.75 * share * col("total_orders"))


def sample_invoices_for_audit(
    invoices: DataFrame, *, rates: Mapping[str, float] = AUDIT_RATES, seed: int = 0
) -> DataFrame:
    """Return a sample of invoice ids, stratified by each id's maximum gross amount.

    Sampling is based on a hash of the id, so it is deterministic for a given `seed`.
    """
    gross_cents = col("gross_cents")
    stratum = when(gross_cents.isNull(), "unreadable").when(
        gross_cents >= LARGE_INVOICE_CENTS, "large"
    )
    sample_rate = coalesce(
        *[when(col("stratum") == name, rate) for name, rate in rates.items()]
    )
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), "invoice_id"), 11) / float(
        2**53
    )
    return (
        filter_not_null(invoices, "invoice_id")
        .groupBy("invoice_id")
        .agg(F.max(gross_cents).alias("gross_cents"))
        .withColumn("stratum", stratum.otherwise("regular"))
        .withColumn("sample_rate", sample_rate)
        .where(hash_fraction < col("sample_rate"))
    )


def _distinct_sketch(column: str) -> Column:
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed_value, _REGISTER_BITS)
