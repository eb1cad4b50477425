"""Command-line interface. See `python -m cratebook --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from cratebook.jobs import loading, reporting
from cratebook.jobs.incremental import InvoiceStore
from cratebook.plans.catalog import get_named_queries
from cratebook.session import (
    create_local_session,
    tune_for_small_files,
    create_submit_session,
)
from cratebook.sinks.reports import FORMATS, publish
from cratebook.sources.deliveries import read_deliveries
from cratebook.sources.order_files import read_order_files, stream_order_files
from cratebook.streaming.orders import load_order_files

_OPTIONS = {
    "orders": {"required": True, "help": "order files: a file, folder or pattern"},
    "invoices": {
        "required": True,
        "help": "invoice documents: a file, folder or pattern",
    },
    "output": {"required": True, "help": "the folder to write below"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the reporting day; by default today",
    },
    "format": {"choices": FORMATS, "default": "parquet"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    args.run(
        create_local_session(args.local) if args.local else create_submit_session(),
        args,
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered files and publish the eight standard reports."""
    reporting.publish_reports(
        spark, args.orders, args.invoices, args.output, args.as_of, args.format
    ).show(truncate=False)


def _payout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered files and publish each owner's commission."""
    payout = reporting.pay_commissions(
        spark, args.orders, args.invoices, args.output, args.format
    )
    payout.show(truncate=False)


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load order files into a cleaned table."""
    loading.load_orders(read_order_files(spark, args.orders), args.output)


def _load_invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load invoice documents into a typed table."""
    loading.load_invoices(read_deliveries(spark, args.invoices), args.output)


def _merge_invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the invoice documents not seen before into a stored table."""
    InvoiceStore(spark, args.output).load(read_deliveries(spark, args.invoices))


def _stream_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append order files to a cleaned table as they land, each file once."""
    records = stream_order_files(spark, args.orders)
    with tune_for_small_files(spark):
        load_order_files(records, args.output, every=args.every).finish()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of raw tables."""
    result = args.query(
        spark, args.data, **{name: getattr(args, name) for name in args.passed}
    )
    if args.output_dir:
        result = publish(
            result, args.output_dir, args.query.__name__, file_format=args.format
        )
    result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cratebook", description="Order and sales analytics."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, options in [
        ("reports", _reports, ["orders", "invoices", "output", "as-of", "format"]),
        ("payout", _payout, ["orders", "invoices", "output", "format"]),
        ("load-orders", _load_orders, ["orders", "output"]),
        ("load-invoices", _load_invoices, ["invoices", "output"]),
        ("merge-invoices", _merge_invoices, ["invoices", "output"]),
        ("stream-orders", _stream_orders, ["orders", "output", "every"]),
    ]:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
    _add_query_subcommands(
        subparsers.add_parser("query", help=_query.__doc__, description=_query.__doc__)
    )
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per named query, with an option for each query parameter."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_named_queries().items():
        doc = inspect.getdoc(query)
        command = subparsers.add_parser(
            name, help=doc.replace("%", "%%"), description=doc
        )
        command.add_argument(
            "--data", required=True, help="the folder of the raw tables"
        )
        command.add_argument(
            "--output", dest="output_dir", help="also write below this folder"
        )
        command.add_argument("--format", **_OPTIONS["format"])
        parameters = list(inspect.signature(query).parameters.values())[2:]
        for parameter in parameters:
            if parameter.name != "output_dir":
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_option_kwargs(parameter),
                )
        command.set_defaults(
            run=_query, query=query, passed=[p.name for p in parameters]
        )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Return `add_argument` kwargs. Dates default to today, and omitted filters match all rows."""
    if parameter.annotation is date:
        return {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "by default today",
        }
    if parameter.annotation == str | None:
        return {"help": "by default any"}
    return {"default": parameter.default, "help": "by default '%(default)s'"}
