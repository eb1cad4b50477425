"""Salted joins for skewed keys. Each returns the same result as a plain equi-join."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.hot_keys import (
    HotKeys,
    find_skewed_join_keys,
    find_hot_keys,
    get_shuffle_partitions,
)
from cratebook.scaling.workspace import estimate_size_bytes, materialize

# Salt buckets hash to arbitrary tasks, so keep each to a fraction of the average task load.
_SALT_BUCKETS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, as an inner, left, semi or anti join.

    Hot-key rows are salted across several tasks, and the matching lookup rows are replicated to
    each. Hot keys are detected by sampling `df`; if it is expensive to compute, pass a DataFrame
    with the same keys as `sample_from`. The columns of `df` come first and keep their order.

    Sampling is skipped if `lookup_df` is within the broadcast threshold, as no rows are shuffled.
    """
    if how in ("inner", "semi"):
        df = filter_not_null(df, *keys)
    sample_source = df if sample_from is None else sample_from
    hot_keys = None if can_broadcast(lookup_df) else find_hot_keys(sample_source, keys)
    return join_with_hot_keys(df, lookup_df, keys, hot_keys, how)


def join_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join with precomputed `hot_keys`, to avoid resampling `df` for every join."""
    salted_df, replicated_df, salt_columns = _salt_join_sides(
        df, lookup_df, hot_keys, "_salt"
    )
    joined_df = salted_df.join(replicated_df, [*keys, *salt_columns], how).drop(
        *salt_columns
    )
    return joined_df.select(*df.columns, *joined_df.columns[len(df.columns) :])


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, *keys: str
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each skewed key is joined on a grid of salt buckets, sized by the product of its row counts.
    """
    left = filter_not_null(left, *keys)
    right = filter_not_null(right, *keys)
    skewed_keys = find_skewed_join_keys(left, right, keys)
    if not skewed_keys:
        return left.join(right, list(keys))
    grid_sizes = [key.tasks * _SALT_BUCKETS_PER_TASK for key in skewed_keys]
    # These grid dimensions minimize row replication.
    heights = [
        min(size, math.ceil(math.sqrt(size * key.left_rows / key.right_rows)))
        for key, size in zip(skewed_keys, grid_sizes)
    ]
    widths = [math.ceil(size / height) for size, height in zip(grid_sizes, heights)]
    key_hash = xxhash64(*keys)
    hashes = [key.key_hash for key in skewed_keys]
    height = map_from_arrays(lit(hashes), lit(heights))[key_hash]
    width = map_from_arrays(lit(hashes), lit(widths))[key_hash]

    is_skewed = key_hash.isin(hashes)
    join_keys = [*keys, "_left_salt", "_right_salt"]
    salted_left = _add_grid_salts(
        left.where(is_skewed), keys, _left_salt=height, _right_salt=width
    )
    salted_right = _add_grid_salts(
        right.where(is_skewed), keys, _right_salt=width, _left_salt=height
    )
    unskewed_df = left.where(~is_skewed).join(right.where(~is_skewed), list(keys))
    return unskewed_df.union(
        salted_left.join(salted_right, join_keys).drop("_left_salt", "_right_salt")
    )


def _add_grid_salts(
    df: DataFrame, keys: Sequence[str], **bucket_counts: Column
) -> DataFrame:
    """Assign each row one bucket of the first salt and replicate it across all of the second."""
    (split_salt, split_buckets), (replica_salt, replica_buckets) = bucket_counts.items()
    # Row IDs distinguish even exact duplicates. Materializing keeps them stable on task retries.
    hashed_df = materialize(
        df.withColumn(split_salt, xxhash64(monotonically_increasing_id()))
    )
    salted_df = hashed_df.withColumn(
        split_salt, pmod(split_salt, split_buckets).cast("int")
    ).withColumn(replica_salt, explode(sequence(lit(0), replica_buckets - 1)))
    # Fix the partition count, or AQE would coalesce the partitions because their input is small.
    return salted_df.repartition(
        get_shuffle_partitions(df), *keys, *sorted(bucket_counts)
    )


def _salt_join_sides(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys | None, salt_column: str
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    if hot_keys is None:
        return df, lookup_df, []
    num_buckets = when(
        hot_keys.is_hot, hot_keys.tasks * _SALT_BUCKETS_PER_TASK
    ).otherwise(1)
    # Derive the salt from the input partition ID and timestamps, which are cheap to read and,
    # unlike a random salt, stable on task retries.
    timestamp_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("timestamp")
    ]
    raw_salt = spark_partition_id() + sum(
        pmod(F.hash(name), num_buckets) for name in timestamp_columns
    )
    return (
        df.withColumn(salt_column, raw_salt % num_buckets),
        lookup_df.withColumn(salt_column, explode(sequence(lit(0), num_buckets - 1))),
        [salt_column],
    )
