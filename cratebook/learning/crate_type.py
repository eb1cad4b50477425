"""Predict an order's crate type from its company's order history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    when,
)

from cratebook.learning.features import feature_vector
from cratebook.operators.filters import has_known_crate_type
from cratebook.scaling.joins import salted_join
from cratebook.scaling.workspace import materialize
from cratebook.schemas import CRATE_TYPES, PLASTIC

_PERIOD_DAYS = 91
# Lower bound on shares, so that even a long, skewed history never rules out a crate type.
_MIN_SHARE = 0.05


def predict_crate_types(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return a `predicted_type` for each order record that is untyped, undated or from `cutoff` on.

    A multinomial regression models a company's orders in a quarter from its crate mix in all
    earlier quarters, plus a market trend. It trains on counts per company and quarter rather than
    individual orders. `actual_type` is the record's crate type if recognized, otherwise null.
    """
    actual_type = when(has_known_crate_type(), col("crate_type")).alias("actual_type")
    is_training = (has_known_crate_type() & (col("order_date") < cutoff)).eqNullSafe(
        True
    )
    to_predict = orders.where(~is_training).select(
        "order_id", "company_id", actual_type
    )
    periods_ago = ceil(datediff(lit(cutoff), "order_date") / _PERIOD_DAYS)
    counts = materialize(
        orders.where(is_training)
        .groupBy("company_id", periods_ago.alias("periods_ago"))
        .agg(*[count_if(col("crate_type") == name).alias(name) for name in CRATE_TYPES])
    )
    totals = counts.agg(*map(F.sum, CRATE_TYPES)).first()
    seen_types = [name for name, total in zip(CRATE_TYPES, totals) if total]
    if len(seen_types) < 2:
        return to_predict.withColumn(
            "predicted_type", lit(seen_types[0] if seen_types else PLASTIC)
        )

    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, tol=1e-5
    )
    model = estimator.fit(materialize(_build_training_examples(counts)))
    history = counts.groupBy("company_id").agg(
        *[F.sum(name).alias(name) for name in CRATE_TYPES]
    )
    featurized = salted_join(to_predict, history, "company_id", how="left").select(
        *to_predict.columns,
        _build_features([col(name) for name in CRATE_TYPES], lit(0))
    )
    predicted = get(lit(list(CRATE_TYPES)), col("prediction").cast("int"))
    return model.transform(featurized).select(
        *to_predict.columns, predicted.alias("predicted_type")
    )


def _build_training_examples(counts: DataFrame) -> DataFrame:
    history_window = (
        Window.partitionBy("company_id")
        .orderBy(desc("periods_ago"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_company = col("company_id").isNotNull()
    history = [
        when(has_company, F.sum(name).over(history_window)) for name in CRATE_TYPES
    ]
    # Weight each quarter by sqrt(order count) so that no single company or spike dominates the fit.
    weights = [col(name) / sqrt(sum(map(col, CRATE_TYPES))) for name in CRATE_TYPES]
    return (
        counts.select(_build_features(history, col("periods_ago")), *CRATE_TYPES)
        .select("features", posexplode(array(*weights)).alias("label", "weight"))
        .where(col("weight") > 0)
    )


def _build_features(history: list[Column], periods_ago: Column) -> Column:
    smoothed = [coalesce(count, lit(0)) + 0.5 for count in history]
    shares = [greatest(count / sum(smoothed), lit(_MIN_SHARE)) for count in smoothed]
    return feature_vector([*map(log, shares), periods_ago])
