"""Forecast each owner's monthly sales."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    sin,
    sort_array,
    try_divide,
    when,
)

from cratebook.functions.dates import month_label, month_index
from cratebook.learning.features import SCORE_DECIMALS
from cratebook.operators.performance import filter_dated_sales, count_monthly_listings
from cratebook.scaling.workspace import materialize
from cratebook.schemas import PLASTIC

_YEAR, _QUARTER = 12, 3
# Prior weight of each feature, and the strength of the regularization towards those weights.
_PRIOR = {"level": 1.0, "peak": 1.0, "recent_level": 0.0, "sine": 0.0, "cosine": 0.0}
_PRIOR_STRENGTH = 10.0
# A residual of this many standard deviations of the count halves an example's sample weight.
_OUTLIER_SCALE = 4.0
_TOLERANCE = 2e-3


def forecast_sales(
    orders: DataFrame, first_month: date, *, months: int = 3, crate_type: str = PLASTIC
) -> DataFrame:
    """Forecast `months` months from `first_month` for owners active in the preceding year.

    `forecast_orders` is the predicted median, a whole number. Per-owner data is too sparse to show
    seasonality, so one pooled regression is fitted. It trains on forecast origins every `months`
    months back to the first sale, and with little training data stays near the owner's monthly
    level. A new owner's level covers only the months since their first sale.
    """
    examples = materialize(
        _build_examples(
            _build_sales_history(
                filter_dated_sales(orders, crate_type), first_month, months
            )
        )
    )
    is_current = col("origin") == month_index(lit(first_month))
    expected = _predict(_fit_robust_regression(examples.where(~is_current)))
    # The median of a Poisson distribution is approximately floor(mean + 1/3).
    median = floor(greatest(expected, lit(0.0)) + 1 / 3).cast("double")
    year_month = month_label(col("month")).alias("year_month")
    return examples.where(is_current).select(
        "salesowner", year_month, "actual_orders", median.alias("forecast_orders")
    )


def _build_sales_history(sales: DataFrame, first_month: date, months: int) -> DataFrame:
    """Compute each owner's sales in the year before each `origin`, and the `outcomes` from then on.

    The peak month may be an outlier, e.g. from duplicate file deliveries, so it is a separate
    log-scaled `peak`. `level` is the mean of the other months; `quarter` the last quarter's median.
    """
    current_origin = month_index(lit(first_month))
    month = col("month")
    first_origin = month - pmod(month - current_origin, months)
    offset = month - col("origin")
    origins = sequence(first_origin, least(month + _YEAR, current_origin), lit(months))

    def sum_by_month(offsets: range) -> Column:
        counts = [
            when(offset == i, col("monthly_order_count")).otherwise(0) for i in offsets
        ]
        return array(*map(F.sum, counts))

    peak = array_max("history")
    total = sum(col("history")[i] for i in range(_YEAR))
    tenure = least(col("origin") - col("started"), lit(_YEAR))
    return (
        count_monthly_listings(sales)
        .where(month < current_origin + months)
        .withColumn("started", F.min(month).over(Window.partitionBy("salesowner")))
        .withColumn("origin", explode(origins))
        .groupBy("salesowner", "started", "origin")
        .agg(
            sum_by_month(range(-_YEAR, 0)).alias("history"),
            sum_by_month(range(months)).alias("outcomes"),
        )
        .where(peak > 0)
        .withColumn("level", (total - peak) / greatest(tenure - 1, lit(1)))
        .withColumn("peak", log1p(peak) / _YEAR)
        .withColumn("quarter", sort_array(F.slice("history", -_QUARTER, _QUARTER))[1])
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Explode each history row into one row per forecast `month`, with the features in `_PRIOR`.

    `recent_level` rescales the owner's last-quarter share to the yearly level to deseasonalize it.
    """
    scale = coalesce(try_divide(F.sum("level"), F.sum("quarter")), lit(0.0))
    scales = history.groupBy("origin").agg(scale.alias("scale"))
    month = col("origin") + col("ahead")
    level = col("level")
    angle = month * (2 * math.pi / _YEAR)
    return (
        history.join(
            broadcast(scales), "origin"
        )  # Small: one row per month, a century at most.
        .select("*", posexplode("outcomes").alias("ahead", "actual_orders"))
        .withColumn("recent_level", col("quarter") * col("scale"))
        .withColumns(
            {"month": month, "sine": level * sin(angle), "cosine": level * cos(angle)}
        )
        .select("salesowner", "origin", "month", "actual_orders", *_PRIOR)
    )


def _fit_robust_regression(examples: DataFrame) -> np.ndarray:
    """Fit weights that minimize the Cauchy loss with L2 regularization towards `_PRIOR`.

    Uses iteratively reweighted least squares, summing the normal equations on each pass. The loss
    falls by at least the regularization strength times the squared step, so the loop converges.
    """
    prior = weights = np.array(list(_PRIOR.values()))
    sum_exprs = [
        f"sum(say * {a} * {b})" for a in _PRIOR for b in [*_PRIOR, "actual_orders"]
    ]
    while True:
        residual = col("actual_orders") - _predict(weights)
        # Count variance grows with the level, so downweight high-volume owners or they dominate.
        sample_weight = 1 / (1 + col("level") + (residual / _OUTLIER_SCALE) ** 2)
        totals = examples.withColumn("say", sample_weight).selectExpr(sum_exprs).first()
        sums = np.reshape([total or 0.0 for total in totals], (len(prior), -1))
        gram = sums[:, :-1] + _PRIOR_STRENGTH * np.eye(len(prior))
        prev_weights = weights
        weights = np.linalg.solve(gram, sums[:, -1] + _PRIOR_STRENGTH * prior)
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            return weights.round(SCORE_DECIMALS)


def _predict(weights: np.ndarray) -> Column:
    return sum(
        col(feature) * weight for feature, weight in zip(_PRIOR, weights.tolist())
    )
