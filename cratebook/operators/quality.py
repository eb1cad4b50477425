"""Data quality rules for raw order and invoice records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    nullif,
    when,
)

from cratebook.functions.contacts import parse_contact_list
from cratebook.functions.dates import parse_order_date
from cratebook.functions.money import parse_integer
from cratebook.functions.names import lead_owner
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.joins import salted_join

LATE_AFTER_DAYS = 30

# An order record that violates any of these rules is rejected.
REJECTING_RULES = (
    "bad_date",
    "missing_company",
    "missing_order_id",
    "no_owner",
    "unknown_crate_type",
)
# Rules included in the quality report, in addition to the duplicate order id check.
REPORTED_RULES = (
    "missing_order_id",
    "bad_date",
    "future_date",
    "late_arrival",
    "unknown_crate_type",
    "unreadable_contacts",
    "no_owner",
)


def build_order_quality_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true for raw order records that violate it."""
    order_date = parse_order_date("order_date")
    arrival_delay_days = datediff(col("received_at").cast("date"), order_date)
    return {
        "bad_date": order_date.isNull(),
        "future_date": arrival_delay_days < 0,
        "late_arrival": arrival_delay_days > LATE_AFTER_DAYS,
        "missing_company": _is_missing("company_id"),
        "missing_order_id": _is_missing("order_id"),
        "no_owner": lead_owner("salesowners").isNull(),
        "unknown_crate_type": ~has_known_crate_type(),
        "unreadable_contacts": parse_contact_list(col("contact_data")).isNull(),
    }


def order_quality_report(raw_orders: DataFrame) -> DataFrame:
    """Return one row per rule with its failed and total record counts."""
    rules = build_order_quality_rules()
    duplicate_count = (
        raw_orders.where(~rules["missing_order_id"])
        .groupBy("order_id")
        .count()
        .where(col("count") > 1)
        .agg(coalesce(F.sum("count"), lit(0)))
    )
    failure_counts = raw_orders.agg(
        count("*").alias("total_rows"),
        *[count_if(rules[name]).alias(name) for name in REPORTED_RULES],
    )
    return (
        failure_counts.withColumn("repeated_order_id", duplicate_count.scalar())
        .unpivot("total_rows", None, "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "total_rows")
    )


def validate_orders(raw_orders: DataFrame) -> DataFrame:
    """Add a `reasons` column of comma-separated rejection reasons, or null for valid records."""
    rules = build_order_quality_rules()
    return raw_orders.withColumn(
        "reasons",
        _format_rejection_reasons({name: rules[name] for name in REJECTING_RULES}),
    )


def validate_invoices(raw_invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a `reasons` column listing why an invoice is ineligible for commission, or null if valid.

    In addition to passing field-level checks, an invoice must reference a known order. If both
    sides have a company id, the invoice's must match one of that order's companies.
    """
    order_keys = orders.select(
        col("order_id").alias("orderid"), col("company_id").alias("companyid")
    ).distinct()
    company_counts = order_keys.groupBy("orderid").agg(
        count("companyid").alias("order_companies")
    )
    company_lookup = order_keys.withColumn("same_company", lit(True))
    joined = salted_join(
        raw_invoices, company_lookup, "orderid", "companyid", how="left"
    )
    joined = salted_join(
        joined, company_counts, "orderid", how="left", sample_from=raw_invoices
    )
    vat = parse_integer(col("vat"), "int")
    both_have_company = col("companyid").isNotNull() & (col("order_companies") > 0)
    rules = {
        "bad_gross": parse_integer(col("grossvalue"), "bigint").isNull(),
        "bad_vat": ~coalesce(vat.between(0, 100), lit(False)),
        "company_mismatch": both_have_company & col("same_company").isNull(),
        "missing_id": _is_missing("id"),
        "unknown_order": col("order_companies").isNull(),
    }
    return joined.select(
        *raw_invoices.columns, _format_rejection_reasons(rules).alias("reasons")
    )


def _is_missing(column: str) -> Column:
    return col(column).isNull() | (col(column) == "")


def _format_rejection_reasons(rules: Mapping[str, Column]) -> Column:
    reasons = [when(is_violated, name) for name, is_violated in rules.items()]
    return nullif(concat_ws(",", *reasons), lit(""))
