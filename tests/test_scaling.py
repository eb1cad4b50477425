"""Tests that skew-handling utilities match native Spark results and distribute work across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    length,
    lit,
    raise_error,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from cratebook.operators.billing import invoiced_orders
from cratebook.operators.commissions import commission_lines
from cratebook.scaling import ordered
from cratebook.scaling.hot_keys import MIN_ROWS_CONF_KEY, find_hot_keys
from cratebook.scaling.joins import salted_join, salted_many_to_many_join
from cratebook.scaling.workspace import estimate_size_bytes, materialize, new_temp_path
from cratebook.streaming.billing import _union_streams, _join_within_interval
from tests.comparison import assert_same_rows, get_physical_plan
from tests.records import invoice, make_invoices_df, order, make_orders_df
from tests.settings import CLUSTER_LIKE_CONF, configured


@pytest.fixture
def cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        yield spark


def make_skewed_df(spark, num_rows=1200):
    """Build a DataFrame where half the rows have the key "hot" and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 4 == 1, (row_id % 97).cast("string")
    )
    value = row_id * 7 % 31
    return spark.range(0, num_rows, 1, 16).select(
        key.alias("key"), "id", value.alias("value")
    )


def largest_partition_share(df):
    hot_df = df.withColumn("task", spark_partition_id()).where(col("key") == "hot")
    partition_sizes = [row["count"] for row in hot_df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_hot_keys_by_share_and_row_count(cluster):
    skewed_df = make_skewed_df(cluster)
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert {row.key for row in skewed_df.where(hot_keys.is_hot).collect()} == {
        "hot",
        None,
    }
    assert hot_keys.tasks == 4
    assert find_hot_keys(skewed_df, ["value"]) is None
    with configured(cluster, {MIN_ROWS_CONF_KEY: "100000"}):
        assert find_hot_keys(skewed_df, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(cluster, how):
    skewed_df = make_skewed_df(cluster)
    summary_df = (
        skewed_df.where("id < 50")
        .groupBy("key", (col("id") % 3).alias("third"))
        .count()
    )
    assert_same_rows(
        salted_join(skewed_df, summary_df, "key", how=how),
        skewed_df.join(summary_df, "key", how),
    )


def test_salting_distributes_hot_key_across_partitions(cluster):
    skewed_df = make_skewed_df(cluster)
    summary_df = skewed_df.groupBy("key").count()
    assert largest_partition_share(skewed_df.join(summary_df, "key")) == 1
    assert largest_partition_share(salted_join(skewed_df, summary_df, "key")) < 0.35


def test_salted_join_samples_only_above_broadcast_threshold(cluster):
    summary_df = materialize(make_skewed_df(cluster).groupBy("key").count())
    failing_df = make_skewed_df(cluster).withColumn(
        "key", raise_error(lit("sampled")).cast("string")
    )
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    size_bytes = estimate_size_bytes(summary_df)
    with configured(cluster, {threshold_key: str(size_bytes)}):
        joined_df = salted_join(
            make_skewed_df(cluster),
            summary_df,
            "key",
            how="left",
            sample_from=failing_df,
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df)
            and largest_partition_share(joined_df) < 0.1
        )
    with configured(cluster, {threshold_key: str(size_bytes - 1)}), pytest.raises(
        Exception, match="sampled"
    ):
        salted_join(
            make_skewed_df(cluster),
            summary_df,
            "key",
            how="left",
            sample_from=failing_df,
        )


def test_hot_key_in_single_partition_is_salted_by_timestamp(cluster):
    skewed_df = (
        make_skewed_df(cluster)
        .withColumn("received_at", timestamp_seconds("id"))
        .coalesce(1)
    )
    assert (
        largest_partition_share(
            salted_join(skewed_df, make_skewed_df(cluster, 1).select("key"), "key")
        )
        < 0.35
    )


def test_salted_many_to_many_join_matches_native_join_and_reduces_skew(cluster):
    left = make_skewed_df(cluster, 200)
    right = make_skewed_df(cluster, 100).toDF("key", "other_id", "other_value")
    assert_same_rows(
        salted_many_to_many_join(left, right, "key"), left.join(right, "key")
    )
    assert largest_partition_share(salted_many_to_many_join(left, right, "key")) < 0.25


def streamed_pairs(orders, invoices):
    events_df = _union_streams(orders, invoices)
    return _join_within_interval(events_df, events_df, days_before=7, days_after=60)


@pytest.mark.parametrize("pair_up", [invoiced_orders, commission_lines, streamed_pairs])
def test_high_fanout_join_key_is_distributed_across_partitions(spark, pair_up):
    order_ids = ["repeated"] * 5000 + [f"o{i}" for i in range(20_000)]
    orders = materialize(make_orders_df(spark, *map(order, order_ids)).coalesce(1))
    invoices = materialize(
        make_invoices_df(spark, *map(invoice, order_ids)).coalesce(1)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_counts = (
            pair_up(orders, invoices).groupBy(spark_partition_id()).count().collect()
        )
    partition_sizes = [row["count"] for row in partition_counts]
    assert (
        sum(partition_sizes) == 5000**2 + 20_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole"])
def test_ordered_groups_match_native_window_functions(cluster, keys):
    skewed_df = make_skewed_df(cluster)
    value = col("value")
    order_by = [-col("value"), "id"]
    groups = (
        ordered.OrderedGroups.by(skewed_df, keys, order_by)
        if keys
        else ordered.OrderedGroups.whole(skewed_df, order_by)
    )
    # The filter leaves some slices empty, so the window calculations must skip them.
    predicate = ~value.between(8, 22)
    sparse_id = when(col("id") % 300 < 2, col("id"))
    result = groups.where(predicate).add(
        sum_before=ordered.sum_before(value),
        max_before=ordered.max_before(sparse_id),
        group_sum=ordered.group_sum(value),
        rows_before=ordered.row_index(),
        previous=ordered.lag_value(col("id")),
        following=ordered.lead_value(col("id")),
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed_df.where(predicate).select(
        "*",
        F.sum(value).over(window) - value,
        F.max(sparse_id).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum(value).over(Window.partitionBy(*keys)),
        row_number().over(window) - 1,
        lag("id").over(window),
        lead("id").over(window),
    )
    assert_same_rows(result.rows(), expected_df)


def test_group_of_identical_rows_is_split_across_partitions(cluster):
    duplicates_df = make_skewed_df(cluster).select("key", length("key").alias("value"))
    groups = ordered.OrderedGroups.by(duplicates_df, ["key"], ["value"]).add(
        seat=ordered.row_index()
    )
    hot_rows = (
        groups.rows()
        .withColumn("task", spark_partition_id())
        .where("key = 'hot'")
        .collect()
    )
    assert sorted(row.seat for row in hot_rows) == list(range(600))
    assert len({row.task for row in hot_rows}) > 2


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = new_temp_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(session, "step")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_temp_path(session, "step").startswith(
        "hdfs:///shared/cratebook-app/step-"
    )
