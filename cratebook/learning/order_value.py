"""Estimate an order's invoice value for revenue accrual."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, when

from cratebook.learning.features import feature_vector
from cratebook.operators.billing import invoice_totals
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.workspace import materialize
from cratebook.schemas import CRATE_TYPES

# Smoothing pseudo-count: the number of average orders added to each company's history.
_PRIOR_ORDERS = 0.5
_MIN_NET_VALUE = 0.0001


def estimate_order_values(
    orders: DataFrame, invoices: DataFrame, cutoff: date
) -> DataFrame:
    """Return a `predicted_net` for each order id, except invoiced orders dated before `cutoff`.

    Those orders train a regression of log value on the order's crate type and on the values and
    crate types of the company's other orders. `actual_net` is the invoiced total if positive,
    otherwise null. Without training data, every estimate defaults to one euro.
    """
    order_values = materialize(_join_order_values(orders, invoices, cutoff))
    training = order_values.where("is_training")
    output_cols = ["order_id", "company_id", "actual_net"]
    if training.isEmpty():
        return order_values.select(*output_cols, lit(1.0).alias("predicted_net"))

    history = training.groupBy("company_id").agg(
        *[F.sum(value).alias(name) for name, value in _history_contributions().items()]
    )
    with_history = salted_join(order_values, history, "company_id", how="left")
    featurized = materialize(
        with_history.select(*output_cols, "is_training", _build_features())
    )
    examples = featurized.where("is_training").withColumn("label", log("actual_net"))
    model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
    predictions = model.transform(featurized.where(~col("is_training")))
    estimate = greatest(F.round(exp("prediction"), 4), lit(_MIN_NET_VALUE))
    return predictions.select(*output_cols, estimate.alias("predicted_net"))


def _join_order_values(
    orders: DataFrame, invoices: DataFrame, cutoff: date
) -> DataFrame:
    known_type = when(has_known_crate_type(), col("crate_type"))
    actual_net = when(col("net_value") > 0, col("net_value"))
    is_training = (actual_net.isNotNull() & (col("order_date") < cutoff)).eqNullSafe(
        True
    )
    return (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("company_id").alias("company_id"),
            F.min(known_type).alias("crate_type"),
        )
        .join(invoice_totals(invoices), "order_id", "left")
        .withColumns({"actual_net": actual_net, "is_training": is_training})
        .select("order_id", "company_id", "crate_type", "actual_net", "is_training")
    )


def _history_contributions() -> dict[str, Column]:
    """Return one training order's contribution to each of its company's history aggregates."""
    type_flags = {
        name: col("crate_type").eqNullSafe(name).cast("int") for name in CRATE_TYPES
    }
    return {"orders": lit(1), "log_value": log("actual_net"), **type_flags}


def _build_features() -> Column:
    # Leave-one-out: exclude each training order from its own history to avoid target leakage.
    totals = {
        name: coalesce(name, lit(0)) - when(_is_in_history(), contribution).otherwise(0)
        for name, contribution in _history_contributions().items()
    }
    smoothed_count = totals.pop("orders") + _PRIOR_ORDERS
    type_flags = [col("crate_type") == name for name in CRATE_TYPES]
    return feature_vector(
        [
            1 / smoothed_count,
            *[total / smoothed_count for total in totals.values()],
            *type_flags,
        ]
    )


def _is_in_history() -> Column:
    return col("is_training") & col("company_id").isNotNull()
