"""Jobs that load input files and publish reports."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cratebook.jobs.loading import load_invoices, load_orders
from cratebook.operators import commissions, contacts, crates, owners, performance
from cratebook.operators.cleaning import cast_money_to_double
from cratebook.session import tune_for_small_files
from cratebook.sinks.reports import FORMATS, publish
from cratebook.sources.deliveries import read_deliveries
from cratebook.sources.order_files import read_order_files


def build_standard_reports(
    orders: DataFrame, invoices: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the eight standard reports, keyed by name."""
    return {
        "crate_distribution": crates.crate_distribution(orders),
        "contact_full_name": contacts.contact_full_names(orders),
        "contact_address": contacts.contact_addresses(orders),
        "sales_commissions": cast_money_to_double(
            commissions.sales_commissions(orders, invoices)
        ),
        "company_sales_owners": owners.company_sales_owners(orders).drop("owner_count"),
        "crate_type_share": crates.crate_type_share(orders),
        "owner_training_needs": performance.compute_training_needs(orders, as_of),
        "top_rolling_performers": performance.top_rolling_performers(orders),
    }


def publish_reports(
    spark: SparkSession,
    orders_path: str,
    invoices_path: str,
    output_dir: str,
    as_of: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load order files and invoice documents and publish each standard report in its own folder.

    The cleaned inputs are stored in `tables`. Returns each `report` with its published `row_count`.
    """
    orders, invoices = _load_inputs(spark, orders_path, invoices_path, output_dir)
    reports = build_standard_reports(orders, invoices, as_of)
    published = _run_concurrently(
        spark,
        [
            partial(publish, report, output_dir, name, file_format=file_format)
            for name, report in reports.items()
        ],
    )
    return _union_all(
        df.agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in zip(reports, published)
    )


def pay_commissions(
    spark: SparkSession,
    orders_path: str,
    invoices_path: str,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the inputs, publish the `payout` report and return it by descending commission."""
    orders, invoices = _load_inputs(spark, orders_path, invoices_path, output_dir)
    payout = cast_money_to_double(commissions.sales_commissions(orders, invoices))
    return commissions.sort_by_commission_desc(
        publish(payout, output_dir, "payout", file_format=file_format)
    )


def export_report(
    report: DataFrame, output_dir: str, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Publish `report` in one folder per format and return the union of the copies as read back.

    Parquet is always written and is the source for the other formats, so `report` is computed once.
    """
    parquet_df = publish(report, output_dir, "parquet")
    other_formats = [fmt for fmt in formats if fmt != "parquet"]
    copies = _run_concurrently(
        report.sparkSession,
        [
            partial(publish, parquet_df, output_dir, fmt, file_format=fmt)
            for fmt in other_formats
        ],
    )
    return _union_all(
        df.select(lit(fmt).alias("file_format"), "*")
        for fmt, df in zip(["parquet", *other_formats], [parquet_df, *copies])
    )


def _load_inputs(
    spark: SparkSession, orders_path: str, invoices_path: str, output_dir: str
) -> list[DataFrame]:
    # Open both inputs first so that a missing one fails the run before anything is overwritten.
    records = read_order_files(spark, orders_path)
    documents = read_deliveries(spark, invoices_path)
    tables_dir = f"{output_dir}/tables"
    load_steps = [
        partial(load_orders, records, tables_dir),
        partial(load_invoices, documents, tables_dir),
    ]
    with tune_for_small_files(spark):
        return _run_concurrently(spark, load_steps)


def _run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
