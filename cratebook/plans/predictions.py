"""Machine learning queries over the orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratebook.learning import (
    churn,
    company_matching,
    crate_type,
    forecast,
    order_value,
    recommendations,
    segments,
)
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.plans import inputs

# By default, models are trained on orders dated before this cutoff.
TRAINING_CUTOFF = date(2025, 1, 1)


def predict_crate_type(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the crate type for new orders and orders with a missing or invalid type."""
    return crate_type.predict_crate_types(inputs.orders(spark, data_dir), cutoff)


def estimate_order_value(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the net value of new orders and orders not yet invoiced."""
    orders, invoices = inputs.read_orders_and_invoices(spark, data_dir)
    return cast_money_to_double(
        order_value.estimate_order_values(orders, invoices, cutoff)
    )


def predict_company_churn(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each active company's risk of placing no orders in the next six months."""
    return churn.churn_risk(inputs.orders(spark, data_dir), cutoff)


def forecast_plastic_sales(
    spark: SparkSession, data_dir: str, first_month: date = date(2025, 4, 1)
) -> DataFrame:
    """Forecast each sales owner's plastic crate orders for the next three months."""
    return forecast.forecast_sales(inputs.orders(spark, data_dir), first_month)


def segment_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five segments by the mix of crate types they order."""
    return segments.segment_companies(inputs.orders(spark, data_dir))


def recommend_owners(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three additional sales owners for each company."""
    return recommendations.recommend_owners(inputs.orders(spark, data_dir), cutoff)


def learned_company_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match IDs that refer to the same company, using names, contacts, cities and owners."""
    return company_matching.match_companies(inputs.orders(spark, data_dir))
