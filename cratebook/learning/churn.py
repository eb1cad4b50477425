"""Churn prediction for active companies."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    months_between,
    sequence,
    when,
)

from cratebook.learning.features import feature_vector, positive_probability
from cratebook.operators.companies import distinct_order_days
from cratebook.scaling.workspace import materialize

_ACTIVE_MONTHS = 12


def churn_risk(
    orders: DataFrame, cutoff: date, *, horizon_months: int = 6
) -> DataFrame:
    """Return a `churn_score` from 0 to 1 for each company that ordered in the year before `cutoff`.

    The score is the probability of `lapsed`: no order within `horizon_months` of the cutoff.
    A logistic regression is trained on snapshots at all earlier cutoffs, one horizon apart. Unless
    both classes are present, the score falls back to the fraction of a year since the last order.
    """
    snapshots = materialize(_build_snapshots(orders, cutoff, horizon_months))
    historical = snapshots.where(col("step") > 0)
    current = snapshots.where(col("step") == 0)
    output_cols = ["company_id", "days_silent", "lapsed"]
    if historical.select("lapsed").distinct().count() < 2:
        return current.select(
            *output_cols, (col("days_silent") / 366).alias("churn_score")
        )

    examples = historical.select(
        _build_features(), col("lapsed").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    scored = model.transform(current.select(*output_cols, _build_features()))
    return scored.select(*output_cols, positive_probability().alias("churn_score"))


def _build_snapshots(orders: DataFrame, cutoff: date, horizon_months: int) -> DataFrame:
    """Compute each active company's order statistics and label `step` horizons before `cutoff`."""
    as_of = add_months(lit(cutoff), -horizon_months * col("step"))
    order_date = col("order_date")
    age = col("age")
    in_last_year = (order_date >= add_months(as_of, -_ACTIVE_MONTHS)) & (
        order_date < as_of
    )
    max_step = (
        ceil(months_between(lit(cutoff), order_date) / horizon_months).cast("int") + 1
    )
    return (
        distinct_order_days(orders)
        .withColumn("step", explode(sequence(lit(0), greatest(max_step, lit(0)))))
        .where(order_date < add_months(lit(cutoff), horizon_months * (1 - col("step"))))
        .withColumn("age", when(order_date < as_of, datediff(as_of, order_date) - 1))
        .groupBy("company_id", "step")
        .agg(
            F.min(age).alias("days_silent"),
            F.max(age).alias("days_known"),
            count(age).alias("order_days"),
            count_if(in_last_year).alias("recent"),
            bool_and(order_date < as_of).alias("lapsed"),
        )
        .where(col("recent") > 0)
    )


def _build_features() -> Column:
    recency = col("days_silent")
    avg_gap = (col("days_known") - recency + 30) / col("order_days")
    skewed = [
        recency,
        recency / avg_gap,
        col("recent"),
        col("order_days"),
        col("days_known"),
    ]
    return feature_vector([recency, *map(log1p, skewed)])
