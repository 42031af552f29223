"""Load, validate and analyse an online shop's orders.

Exit status: 0 on success, 2 for invalid arguments, 3 for missing input, 4 for a rejected delivery.
"""

from __future__ import annotations

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import utc_today
from tillbook.jobs import loading, reporting, retention
from tillbook.operators.changes import delivery_diff
from tillbook.operators.summaries import money_totals, table_totals
from tillbook.plans.index import QUERIES
from tillbook.session import build_session
from tillbook.sources.csv_files import MissingColumns, export_tables, read_csv_delivery
from tillbook.sources.folders import read_delivery, read_shop
from tillbook.sources.jdbc import Database
from tillbook.sources.store import Store
from tillbook.streaming.customers import BuyingSpells, CustomerRfm
from tillbook.streaming.feeds import read_feed
from tillbook.streaming.orders import OrderIngest, OrderUpsert
from tillbook.streaming.payments import HourlyPayments, PaymentMatching
from tillbook.streaming.sales import MonthlyKpis, ReturnAlerts

EXIT_MISSING_INPUT = 3
EXIT_REFUSED = 4
MAX_DISPLAY_ROWS = 100
STREAM_JOBS = {
    "order-ingest": OrderIngest,
    "order-upsert": OrderUpsert,
    "monthly-kpis": MonthlyKpis,
    "hourly-payments": HourlyPayments,
    "payment-matching": PaymentMatching,
    "customer-rfm": CustomerRfm,
    "buying-spells": BuyingSpells,
    "return-alerts": ReturnAlerts,
}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a store, load six CSV inputs into it and write the eight reports."""
    return reporting.csv_to_reports(
        spark, args.csv, args.output, args.as_of, args.multiline
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate six CSV inputs against all rules, without loading them."""
    loading.require_faultless(read_csv_delivery(spark, args.csv, args.multiline))
    print("The delivery breaks no rule.")


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a store with six CSV inputs, if they pass validation."""
    store = Store(spark, args.store)
    return table_totals(loading.load_csv(store, args.csv, args.multiline))


def salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a store with a delivery's valid rows, and quarantine the rest."""
    delivery = read_delivery(spark, args.delivery, args.multiline)
    loaded = loading.quarantine_load(Store(spark, args.store), delivery)
    return loaded[loading.QUARANTINE].groupBy("table_name", "outcome").count()


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a delivery's new and updated rows into a store."""
    delivery = read_delivery(spark, args.delivery, args.multiline)
    return loading.merge_delivery(Store(spark, args.store), delivery)


def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows that a delivery would insert or update."""
    delivery = read_delivery(spark, args.delivery, args.multiline)
    return delivery_diff(read_shop(spark, args.data), delivery)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eight reports."""
    shop = read_shop(spark, args.data)
    return reporting.control_totals(
        reporting.write_reports(spark, shop, args.output, args.as_of)
    )


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the six tables as CSV."""
    export_tables(read_shop(spark, args.data), args.output)


def export_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the six tables in a SQL database."""
    database = _make_database(spark, args.url)
    database.replace_tables(read_shop(spark, args.data))
    return database.summary()


def load_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load six CSV inputs into a SQL database whose table constraints enforce the rules."""
    database = _make_database(spark, args.url)
    loading.csv_to_database(database, args.csv, args.multiline)
    return database.summary()


def report_jdbc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eight reports from the shop tables in a SQL database."""
    return reporting.database_reports(
        _make_database(spark, args.url), args.output, args.as_of
    )


def purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Purge customers inactive since a cutoff date, and their related rows, from a store."""
    store = Store(spark, args.store)
    purged = retention.purge_dormant_customers(store, args.cutoff).erased
    print(
        "Delete these to erase the rows for good:", *store.obsolete_paths(), sep="\n  "
    )
    return money_totals(purged)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    query_fn = QUERIES[args.name]
    as_of = args.as_of or utc_today()
    options = {
        "as_of": as_of,
        "cutoff": as_of,
        "month": args.month,
        "output": args.output,
    }
    params = inspect.signature(query_fn).parameters
    return query_fn(
        spark, args.data, **{key: options[key] for key in options if key in params}
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a streaming job on the Parquet files that arrive in an inbox directory."""
    job_class = STREAM_JOBS[args.job]
    if job_class in (CustomerRfm, ReturnAlerts):
        if not args.data:
            raise FileNotFoundError(f"{args.job} needs --data for the order lines.")
        job = job_class(spark, args.output, read_shop(spark, args.data).order_items)
    else:
        job = job_class(spark, args.output)
    if job_class is OrderUpsert and args.data:
        job.begin_with(read_shop(spark, args.data).orders)
    input_streams = (
        read_feed(spark, f"{args.inbox}/{name}", schema)
        for name, schema in job.inputs.items()
    )
    job.start(*input_streams, every=args.every).awaitTermination()
    return job.result()


def _make_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ.get(f"JDBC_{key.upper()}") for key in ("user", "password")
    }
    return Database(
        spark, url, {key: value for key, value in credentials.items() if value}
    )


def jdbc_address(text: str) -> str:
    if not text.startswith("jdbc:"):
        raise ValueError(text)
    return text


ARGUMENTS = {
    "csv": {
        "help": "folder with <table>.csv, or a folder <table>, for each of the six tables"
    },
    "delivery": {"help": "folder with six CSV inputs, or with raw_<table>.parquet"},
    "data": {"help": "a store, or a folder with shop_<table>.parquet"},
    "store": {"help": "the store's folder"},
    "output": {"help": "folder to write to"},
    "url": {
        "type": jdbc_address,
        "help": "such as jdbc:postgresql://host/shop; JDBC_USER and JDBC_PASSWORD log in",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD, the first day that counts",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": list(STREAM_JOBS),
        "metavar": "job",
        "help": "one of: %(choices)s",
    },
    "inbox": {
        "help": "folder with a subfolder raw_<table> or shop_<table> for each input"
    },
    "--data": {
        "help": "a store, or a folder with shop_<table>.parquet, for the fixed tables"
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'"
    },
    "--output": {"help": "folder for the tables or files that the query itself writes"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; today's UTC date by default",
    },
    "--month": {
        "type": date.fromisoformat,
        "help": "any day of the one month to rebuild",
    },
    "--save": {
        "help": "a new folder for all rows as Parquet, instead of printing the first"
    },
    "--single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "no field holds a line break, which saves a pass over large files",
    },
}
COMMANDS: dict[
    Callable[[SparkSession, Namespace], DataFrame | None], tuple[str, ...]
] = {
    run: ("csv", "output", "--as-of", "--single-line"),
    check: ("csv", "--single-line"),
    load: ("csv", "store", "--single-line"),
    salvage: ("delivery", "store", "--single-line"),
    merge: ("delivery", "store", "--single-line"),
    diff: ("delivery", "data", "--single-line", "--save"),
    report: ("data", "output", "--as-of"),
    export_csv: ("data", "output"),
    export_jdbc: ("data", "url"),
    load_jdbc: ("csv", "url", "--single-line"),
    report_jdbc: ("url", "output", "--as-of"),
    purge: ("store", "cutoff"),
    query: ("name", "data", "--as-of", "--save", "--output", "--month"),
    stream: ("job", "inbox", "output", "--data", "--every"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, save=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    try:
        result = args.command(spark or build_session(), args)
    except (FileNotFoundError, MissingColumns, loading.DeliveryRefused) as error:
        print(error, file=sys.stderr)
        return (
            EXIT_REFUSED
            if isinstance(error, loading.DeliveryRefused)
            else EXIT_MISSING_INPUT
        )
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
