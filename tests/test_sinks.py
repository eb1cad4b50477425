"""Tests for report publishing and stored tables."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cratebook.sinks.reports import FORMATS, publish, publish_partitioned
from cratebook.sinks.stored_table import LoadId, StoredTable
from tests.comparison import assert_same_rows
from tests.faults import stop_at_commit
from tests.records import frame
from tests.settings import configured

SCHEMA = "key string, amount int"
# Synthetic values that collide with the quoting, escaping and null markers of text formats.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    ";",
    "\\",
    '\\"',
    "\\N",
    "\n",
    "\r",
    "a\r\nb",
    "#",
]


@pytest.mark.parametrize("file_format", FORMATS)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | st.text('";\\\r\n\t\0 a'), min_size=40))
def test_text_round_trips_in_every_format(spark, tmp_path_factory, file_format, texts):
    records = [(text, text) for text in EDGE_CASE_TEXTS + texts]
    report_df = frame(spark, records, "first string, last string")
    output_dir = str(tmp_path_factory.mktemp("report"))
    assert_same_rows(
        publish(report_df, output_dir, "report", file_format=file_format), records
    )


def test_csv_output_is_compatible_with_stdlib_reader(spark, tmp_path):
    texts = EDGE_CASE_TEXTS[1:]
    report_df = frame(spark, [(text, 1) for text in texts], SCHEMA).coalesce(1)
    publish(report_df, str(tmp_path), "report", file_format="csv")
    with next(tmp_path.glob("report/*.csv")).open(newline="") as file:
        csv_rows = list(csv.reader(file, delimiter=";"))
    assert csv_rows == [["key", "amount"], *[[text, "1"] for text in texts]]


def test_republish_removes_stale_partitions_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_partitioned(
            frame(spark, [("a", 1), ("b", 2)], SCHEMA), "key", str(tmp_path), "report"
        )
        republished_df = publish_partitioned(
            frame(spark, [("b", 3)], SCHEMA), "key", str(tmp_path), "report"
        )
    assert_same_rows(republished_df, [("b", 3)])
    assert (tmp_path / "notes.txt").exists()


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "delivered.csv").touch()
    with pytest.raises(FileExistsError):
        publish(frame(spark, [], SCHEMA), str(tmp_path), "orders")
    assert (tmp_path / "orders" / "delivered.csv").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/.."])
def test_publish_rejects_path_traversal_in_report_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name"):
        publish(frame(spark, [], SCHEMA), str(tmp_path / "output"), name)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_totals_table(spark, path):
    partition_key = coalesce("key", lit("none"))
    return StoredTable(
        spark, str(path), SCHEMA, partition_by=partition_key, combine=add_up
    )


def parquet_size_bytes(directory):
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    totals_table = make_totals_table(spark, tmp_path)
    totals_table.merge(
        frame(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA), LoadId("feed", 0)
    )
    return totals_table


def test_merge_is_idempotent_per_load_id_after_reopening(spark, tmp_path, table):
    for batch_id in (0, 1, 1, 2, 3, 4, 0):
        batch_df = frame(spark, [("c", 10**batch_id)], SCHEMA)
        make_totals_table(spark, tmp_path).merge(batch_df, LoadId("feed", batch_id))
    assert_same_rows(make_totals_table(spark, tmp_path).read(["c"]), [("c", 11110)])


def test_merge_preserves_existing_files_and_snapshots(spark, table):
    snapshot_df = table.read()
    table.merge(frame(spark, [("a", 10), (None, 30)], SCHEMA))
    assert_same_rows(table.read(), [("a", 11), ("b", 2), (None, 33)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2), (None, 3)])
    assert table.unused_folders() == []


def test_compaction_preserves_rows_and_load_metadata(spark, tmp_path, table):
    table.merge(frame(spark, [("a", 4)], SCHEMA), LoadId("feed", 1), note="kept")
    with pytest.raises(ValueError, match="combines its rows"):
        StoredTable(spark, str(tmp_path)).read()
    table.compact()
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(["a"]), [("a", 5)])
    assert len(table.read(["a"]).inputFiles()) == 1 and len(table.unused_folders()) == 4
    assert table.has(LoadId("feed", 1)) and table.note == "kept"


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, table):
    with stop_at_commit(1, after=False):
        table.merge(frame(spark, [("a", 10)], SCHEMA), LoadId("feed", 1))
    reopened_table = make_totals_table(spark, tmp_path)
    assert not reopened_table.has(LoadId("feed", 1))
    assert_same_rows(reopened_table.read(["a"]), [("a", 1)])


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path, table):
    stale_table = make_totals_table(spark, tmp_path)
    table.replace(frame(spark, [], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_table.merge(frame(spark, [("z", 0)], SCHEMA))
    assert StoredTable(spark, str(tmp_path)).read().isEmpty()


def test_single_row_merges_limit_io_and_are_compacted(spark, tmp_path):
    path = str(tmp_path / "with space%20")
    table = StoredTable(spark, path, SCHEMA, bucket_by=["key"], combine=add_up)
    table.merge(
        spark.range(100_000).select(col("id").alias("key"), lit(1).alias("amount"))
    )
    base_size = parquet_size_bytes(path)
    base_files = set(table.read().inputFiles())
    batch_df = frame(spark, [("7", 1)], SCHEMA)
    for _ in range(10):
        table.merge(batch_df)
    assert parquet_size_bytes(path) < 1.05 * base_size and base_files < set(
        table.read().inputFiles()
    )
    pruned_df = table.read_around(batch_df)
    assert (
        len(base_files & set(pruned_df.inputFiles())) == 1
        and len(pruned_df.inputFiles()) < 8
    )
    assert (
        table.read().count() == 100_000
        and pruned_df.where("key = '7'").first().amount == 11
    )


def test_append_only_table_is_compacted_automatically(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for i in range(10):
        table.merge(frame(spark, [("a", i // 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", i // 2) for i in range(10)])
    assert len(table.read().inputFiles()) == 2


def test_opening_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))
