"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from cratebook.plans import streams
from cratebook.plans.catalog import get_reference_sql
from cratebook.schemas import ORDER_FILE_HEADER, RAW_INVOICES_SCHEMA
from cratebook.sources.order_files import stream_order_files
from cratebook.sources.tables import stream_table
from cratebook.streaming.orders import load_order_files, track_buying_sessions
from tests.awkward_data import make_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.faults import stop_at_commit
from tests.records import (
    append_parquet_files,
    make_arrow_table,
    timestamp_at,
    invoice,
    order,
    read_records,
)
from tests.settings import CLUSTER_LIKE_CONF, configured


@pytest.mark.parametrize(
    ("query", "commits_per_batch"),
    [
        (streams.stream_crate_distribution, 1),
        (streams.stream_rolling_plastic_sales, 1),
        (streams.stream_order_bursts, 1),
        (streams.stream_order_updates, 1),
        (streams.stream_dedupe_invoices, 1),
        (streams.stream_sales_commissions, 2),
        (streams.stream_order_invoice_match, 2),
        (streams.stream_unbilled_alerts, 3),
    ],
)
def test_out_of_order_stream_recovers_from_failure_in_every_batch(
    spark, tmp_path, query, commits_per_batch
):
    tables = make_edge_case_tables(seed=1)
    output_dir = str(tmp_path / "output")
    for records in tables.values():
        random.Random(0).shuffle(records)
    if query is streams.stream_sales_commissions:
        append_parquet_files(tmp_path, {"crate_orders": tables.pop("crate_orders")})

    failure_points = [(1, True), (commits_per_batch, False), (commits_per_batch, True)]
    for i, (commit_number, fail_after_commit) in enumerate(failure_points):
        batch = {
            name: records[i :: len(failure_points)] for name, records in tables.items()
        }
        data_dir = append_parquet_files(tmp_path, batch)
        with stop_at_commit(commit_number, after=fail_after_commit):
            query(spark, data_dir, output_dir)
        result_df = query(spark, data_dir, output_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(query))


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_order_bursts,
        streams.stream_order_invoice_match,
        streams.stream_unbilled_alerts,
    ],
)
def test_in_order_sample_data_matches_reference_sql(spark, sample_dir, tmp_path, query):
    tables, num_batches = read_records(sample_dir), 3
    with configured(spark, CLUSTER_LIKE_CONF):
        for i in range(num_batches):
            batch = {
                name: records[
                    len(records)
                    * i
                    // num_batches : len(records)
                    * (i + 1)
                    // num_batches
                ]
                for name, records in tables.items()
            }
            result_df = query(
                spark, append_parquet_files(tmp_path, batch), str(tmp_path / "output")
            )
    assert_matches_sql(result_df, sample_dir, get_reference_sql(query))


def test_order_files_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("a.csv", "b.csv", "b.csv"):
        (landing_dir / name).write_text(f"{ORDER_FILE_HEADER}\no1;01.01.24")
        loaded_df = load_order_files(
            stream_order_files(spark, str(landing_dir)), str(tmp_path)
        ).finish()
    assert_same_rows(
        rows(loaded_df, "file_name", "order_id"), [("a.csv", "o1"), ("b.csv", "o1")]
    )


def test_order_file_load_recovers_from_mid_batch_failure(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    order_ids = [f"o{i}" for i in range(9)]
    landing_dir.mkdir()
    for order_id in order_ids:
        (landing_dir / f"{order_id}.csv").write_text(f"{ORDER_FILE_HEADER}\n{order_id}")
    stream_df = stream_order_files(spark, str(landing_dir))
    injected_failure = assert_true(col("order_id") != "o8", "stopped on purpose")
    with pytest.raises(Exception, match="stopped on purpose"):
        load_order_files(
            stream_df.where(injected_failure.isNull()), str(tmp_path)
        ).finish()
    loaded_df = load_order_files(stream_df, str(tmp_path)).finish()
    assert sorted(row.order_id for row in loaded_df.collect()) == order_ids


def test_stream_fails_when_checkpoint_is_lost(spark, tmp_path):
    data_dir = append_parquet_files(tmp_path, {"crate_orders": [order()]})
    streams.stream_order_bursts(spark, data_dir, f"{tmp_path}/first")
    shutil.copytree(tmp_path / "first" / "spells", tmp_path / "second" / "spells")
    with pytest.raises(Exception, match="checkpoint was lost"):
        streams.stream_order_bursts(spark, data_dir, f"{tmp_path}/second")


@pytest.mark.parametrize(
    ("query", "table", "expected"),
    [
        (streams.stream_sales_commissions, "order_owners", [("Ada", 6 * 501.0)]),
        (streams.stream_unbilled_alerts, "watched_orders", []),
    ],
)
def test_single_row_batch_reads_only_one_order_bucket(
    spark, tmp_path, query, table, expected
):
    order_ids = [f"o{i}" for i in range(500)]
    output_dir = tmp_path / "output"
    records = {
        "crate_orders": list(map(order, order_ids)),
        "crate_invoices": list(map(invoice, order_ids)),
    }
    query(spark, append_parquet_files(tmp_path, records), str(output_dir))
    # Corrupt all other buckets so that the query fails if it reads any of them.
    other_bucket_files = [
        path
        for path in (output_dir / table).rglob("*.parquet")
        if "o7" not in read_order_ids(path)
    ]
    assert len(other_bucket_files) == 15
    for file in other_bucket_files:
        file.write_bytes(b"corrupted")
    late_batch = make_arrow_table(
        [invoice("o7", received_at=timestamp_at(1))], RAW_INVOICES_SCHEMA
    )
    pq.write_table(late_batch, tmp_path / "crate_invoices.parquet" / "late.parquet")
    assert rows(query(spark, str(tmp_path), str(output_dir))) == expected


def read_order_ids(path):
    return pq.ParquetFile(path).read()["order_id"].to_pylist()


def test_late_order_merges_two_sessions_in_running_stream(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, {"crate_orders": [order(), order(received_at=timestamp_at(14))]}
    )
    orders = stream_table(spark, data_dir, "crate_orders")
    stream = track_buying_sessions(orders, str(tmp_path / "output"), every="1 second")
    try:
        stream.query.processAllAvailable()
        assert stream.result().count() == 2
        append_parquet_files(
            tmp_path,
            {"crate_orders": [order(received_at=timestamp_at(7), crate_type=None)]},
        )
        stream.query.processAllAvailable()
        assert rows(stream.result()) == [
            ("c1", timestamp_at(0), timestamp_at(14), 3, 2)
        ]
    finally:
        stream.query.stop()


def test_unbilled_alerts_update_with_event_time_and_late_data(spark, tmp_path):
    def ingest_and_get_alerts(**tables):
        data_dir = append_parquet_files(tmp_path, tables)
        alerts_df = streams.stream_unbilled_alerts(
            spark, data_dir, str(tmp_path / "output")
        )
        return sorted(row.order_id for row in alerts_df.collect())

    order_at_deadline = order(None, received_at=timestamp_at(30))
    assert (
        ingest_and_get_alerts(
            crate_orders=[order("o1"), order("o2"), order_at_deadline]
        )
        == []
    )
    invoice_after_deadline = invoice("o1", received_at=timestamp_at(30, microseconds=1))
    assert ingest_and_get_alerts(crate_invoices=[invoice_after_deadline]) == [
        "o1",
        "o2",
    ]
    assert ingest_and_get_alerts(
        crate_invoices=[invoice("o2", received_at=timestamp_at(30))]
    ) == ["o1"]
    assert ingest_and_get_alerts(
        crate_orders=[order("o3", received_at=timestamp_at(20))]
    ) == ["o1"]
    assert ingest_and_get_alerts(
        crate_invoices=[invoice(None, received_at=timestamp_at(400))]
    ) == ["o1", "o3"]
