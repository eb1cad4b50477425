"""Filters and per-group selections that let Spark reduce data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so no task sees a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def most_frequent_value(value: Column, frequency: Column) -> Column:
    """Aggregate to the non-null `value` with the highest `frequency`; ties go to the smallest."""
    sort_key = struct((-frequency).alias("votes"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
