"""Detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

# Session config: the minimum row count for a key to be hot, regardless of its share of rows.
MIN_ROWS_CONF_KEY = "spark.cratebook.hotKey.minRows"
_DEFAULT_MIN_ROWS = 10_000
# The sampling fraction is chosen to draw this many rows from a key at the minimum row count.
_TARGET_SAMPLES_PER_KEY = 50
# A key's join output size cannot be estimated reliably from fewer sampled rows than this.
_MIN_SAMPLES_PER_KEY = 5


class HotKeys(NamedTuple):
    """A predicate matching hot-key rows, and the number of tasks the hottest key needs."""

    is_hot: Column
    tasks: int


class SkewedJoinKey(NamedTuple):
    """A join key's hash, its estimated row count per side, and the number of tasks it needs."""

    key_hash: int
    left_rows: float
    right_rows: float
    tasks: int


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    Runs a job that samples the key columns and collects at most one hash per partition. The result
    only affects partitioning, so sampling error cannot change query results.
    """
    (min_rows, fraction), num_partitions = _get_sampling_params(
        df
    ), get_shuffle_partitions(df)
    key_counts = (
        _sample_key_hashes(df, keys, fraction, seed=0)
        .rollup("key_hash")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_rows * fraction)
        .orderBy(desc("size"), asc_nulls_first("key_hash"))
        .take(num_partitions + 1)
    )
    # The first row is the rollup's grand total.
    hot_counts = [
        row for row in key_counts[1:] if row.size * num_partitions > key_counts[0].size
    ]
    if not hot_counts:
        return None
    is_hot = xxhash64(*keys).isin([row.key_hash for row in hot_counts])
    return HotKeys(
        is_hot, math.ceil(hot_counts[0].size * num_partitions / key_counts[0].size)
    )


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[SkewedJoinKey]:
    """Return the keys whose join cost (input plus output rows) exceeds that of an average task.

    Like `find_hot_keys`, this samples the key columns and returns at most one key per partition.
    """
    (min_rows, fraction), num_partitions = _get_sampling_params(
        left
    ), get_shuffle_partitions(left)
    samples = [
        _sample_key_hashes(df, keys, fraction, seed=side).withColumn("side", lit(side))
        for side, df in [(0, left), (1 << 30, right)]
    ]
    left_count = col("on_left")
    right_count = col("on_right")
    join_cost = F.sum(left_count * right_count + left_count + right_count).alias("work")
    key_stats = (
        samples[0]
        .union(samples[1])
        .groupBy("key_hash")
        .agg(
            (count_if(col("side") == 0) / fraction).alias("on_left"),
            (count_if(col("side") != 0) / fraction).alias("on_right"),
        )
        .withColumn(
            "is_telling", (left_count + right_count) * fraction >= _MIN_SAMPLES_PER_KEY
        )
        .rollup(
            struct("is_telling", when(col("is_telling"), col("key_hash"))).alias("key")
        )
        .agg(
            join_cost,
            F.sum(left_count).alias("on_left"),
            F.sum(right_count).alias("on_right"),
        )
        .orderBy(desc("work"), asc_nulls_first("key"))
        .take(num_partitions + 2)
    )
    # The first row is the rollup's grand total.
    return [
        SkewedJoinKey(
            key[1],
            max(left_rows, 1),
            max(right_rows, 1),
            math.ceil(cost * num_partitions / key_stats[0].work),
        )
        for key, cost, left_rows, right_rows in key_stats[1:]
        if key.is_telling
        and cost >= min_rows
        and cost * num_partitions > key_stats[0].work
    ]


def _get_sampling_params(df: DataFrame) -> tuple[int, float]:
    min_rows = int(df.sparkSession.conf.get(MIN_ROWS_CONF_KEY, str(_DEFAULT_MIN_ROWS)))
    return min_rows, min(1.0, _TARGET_SAMPLES_PER_KEY / min_rows)


def _sample_key_hashes(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    return df.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=seed)
