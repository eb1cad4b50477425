"""Helpers for converting between columns and MLlib vectors."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

# Fitting sums floats in task completion order; scores are rounded to remove that nondeterminism.
SCORE_DECIMALS = 6


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean columns into an MLlib `features` vector, filling nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(*values)).alias("features")


def positive_probability() -> Column:
    """Return a binary classifier's predicted probability of label 1."""
    return F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
