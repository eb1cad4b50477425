"""Window functions that scale to groups of any size.

A Spark window sorts each group in a single task. This module range-partitions oversized groups
into contiguous slices, evaluates the window per slice, and combines the results using one summary
row per slice. Results are exact regardless of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from cratebook.scaling.hot_keys import find_hot_keys, get_shuffle_partitions
from cratebook.scaling.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    `window` is applied both to `value` within a slice and to the slices' summaries within a
    group. `summarize` aggregates a slice's values, given their sort keys, into that summary, and
    `combine` merges the two results.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(spec: WindowSpec) -> WindowSpec:
    return spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> WindowMeasure:
    """Sum `value` over the preceding rows in the group, returning 0 if there are none."""
    return WindowMeasure(
        value,
        window=lambda col, spec: coalesce(
            F.sum(col).over(_preceding_frame(spec)), lit(0)
        ),
        summarize=lambda col, _: F.sum(col),
        combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def max_before(value: Column) -> WindowMeasure:
    """Compute the maximum of `value` over the preceding rows in the group."""
    return WindowMeasure(
        value,
        window=lambda col, spec: F.max(col).over(_preceding_frame(spec)),
        summarize=lambda col, _: F.max(col),
        combine=greatest,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum `value` over the whole group."""
    return WindowMeasure(
        value,
        window=lambda col, spec: F.sum(col).over(_unbounded_frame(spec)),
        summarize=lambda col, _: F.sum(col),
        combine=lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


def row_index() -> WindowMeasure:
    """Compute each row's zero-based index within its group."""
    return sum_before(lit(1))


def group_size() -> WindowMeasure:
    """Count the rows in the group."""
    return group_sum(lit(1))


def lag_value(value: Column) -> WindowMeasure:
    """Get the previous row's `value`, or null on a group's first row. `value` must be non-null."""
    return WindowMeasure(value, lambda col, spec: lag(col).over(spec), max_by, coalesce)


def lead_value(value: Column) -> WindowMeasure:
    """Get the next row's `value`, or null on a group's last row. `value` must be non-null."""
    return WindowMeasure(
        value, lambda col, spec: lead(col).over(spec), min_by, coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`; ties are ordered arbitrarily."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group `df` by `keys`, eagerly sampling to find the hot keys that need slicing."""
        hot_keys = find_hot_keys(df, keys)
        if hot_keys:
            sliced_df = _range_partition(df.where(hot_keys.is_hot), [*keys, *order_by])
            df = sliced_df.unionByName(
                df.where(~hot_keys.is_hot), allowMissingColumns=True
            )
        return cls(df, keys, order_by)

    @classmethod
    def whole(cls, df: DataFrame, order_by: Sequence[Column | str]) -> OrderedGroups:
        """Treat `df` as a single group, e.g. for a global ranking."""
        return cls(_range_partition(df, order_by), (), order_by)

    def add(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        is_sliced = _SLICE_COLUMN in self.frame.columns
        partition_keys = [*self.keys, _SLICE_COLUMN] if is_sliced else self.keys
        spec = Window.partitionBy(*partition_keys).orderBy(*self.order)
        df = self.frame.withColumns(
            {
                name: measure.window(measure.value, spec)
                for name, measure in measures.items()
            }
        )
        if is_sliced:
            # Safe to broadcast: bounded by the number of slices plus the number of hot keys.
            cross_slice_df = broadcast(self._from_other_slices(measures))
            df = df.join(
                cross_slice_df, struct(*partition_keys) == F.col("_for_slice"), "left"
            )
            df = df.withColumns(
                {
                    name: measure.combine(F.col(name), F.col("_carried")[name])
                    for name, measure in measures.items()
                }
            ).drop("_for_slice", "_carried")
        return replace(self, frame=df)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`; measures added later use only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added measure columns."""
        return self.frame.drop(_SLICE_COLUMN)

    def _from_other_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            self.frame.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    measure.summarize(measure.value, sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        spec = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        window_columns = [
            measure.window(F.col(name), spec).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(
            struct(*self.keys, _SLICE_COLUMN).alias("_for_slice"),
            struct(*window_columns).alias("_carried"),
        )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by input partition ID, which unlike a random salt is stable on task retries.
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        get_shuffle_partitions(df), *order_by, "_origin"
    )
    # Range bounds are resampled on every evaluation, so the slices must be materialized.
    return materialize(
        partitioned_df.drop("_origin").withColumn(_SLICE_COLUMN, spark_partition_id())
    )
