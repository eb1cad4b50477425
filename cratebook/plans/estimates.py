"""Queries for approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators import estimates
from cratebook.plans import inputs


def approx_companies_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies and orders per owner."""
    return estimates.estimate_companies_per_owner(inputs.orders(spark, data_dir))


def approx_rolling_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active companies per crate type over a rolling 12-month window."""
    return estimates.estimate_rolling_active_companies(inputs.orders(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of net invoice value for each crate type."""
    return estimates.estimate_invoice_quantiles(
        *inputs.read_orders_and_invoices(spark, data_dir)
    )


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that each account for at least 0.2% of all orders."""
    return estimates.find_frequent_companies(inputs.orders(spark, data_dir))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible invoice sample weighted toward large and unparseable amounts."""
    return estimates.sample_invoices_for_audit(inputs.invoices(spark, data_dir))
