"""Order analytics and A/B experiment evaluation on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlift import schemas
from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.jobs import (
    analysis,
    end_to_end,
    extract,
    ingest,
    load_check,
    refresh,
    upsert,
)
from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import build_joined_orders, build_memberships
from orderlift.queries.catalog import QUERIES, Query
from orderlift.session import build_session
from orderlift.sources.csv_files import read_any_csv
from orderlift.sources.delivery import CSV_FORMATS, list_delivery, read_delivery
from orderlift.sources.json_lines import read_numbered_lines
from orderlift.sources.tables import read_inputs, read_table
from orderlift.streaming.job import StreamJob
from orderlift.streaming.monitor import LiftMonitor
from orderlift.streaming.orders import FeedIngest, FirstCopies
from orderlift.streaming.recency import CustomerRecency
from orderlift.streaming.totals import CustomerMonths, HourlyArmTotals
from orderlift.workspace import materialize

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

STREAMS = ("ingest", "dedup", "recency", "hourly-totals", "customer-months", "lift")
DATASETS = ("consumers", "assignments", "orders")
# Parsers for query parameter values, keyed by type annotation.
_PARAMETER_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Sequence[str]": lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlift").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    args.run(build_session(f"orderlift {args.command}"), args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Read delivered files, validate their keys, and write the audience, orders and joined orders."""
    files = read_delivery(spark, **_get_dataset_paths(args))
    ingest.ingest_delivery(files, JobFolder(spark, args.out), args.load_date)


def _audit_keys(spark: SparkSession, args: Arguments) -> None:
    """Write the delivered records that fail key validation, with their source file and row."""
    ingest.audit_keys(
        read_delivery(spark, **_get_dataset_paths(args)), JobFolder(spark, args.out)
    )


def _ingest_tables(spark: SparkSession, args: Arguments) -> None:
    """Ingest the Parquet tables in a data directory."""
    ingest.ingest(
        read_inputs(spark, args.data_dir), JobFolder(spark, args.out), args.load_date
    )


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Evaluate the experiment on the joined orders that ingest wrote to the output directory."""
    reports = analysis.REPORTS if args.reports is None else args.reports
    analysis.analyse(
        JobFolder(spark, args.out), _build_experiment(args), reports, args.sorted
    ).show()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run ingestion and analysis end to end, reusing completed stages on restart."""
    reports = analysis.REPORTS if args.reports is None else args.reports
    files, listing = (
        read(spark, **_get_dataset_paths(args))
        for read in (read_delivery, list_delivery)
    )
    settings = (args.load_date, _build_experiment(args), reports)
    end_to_end.run_pipeline(files, args.out, *settings, listing=listing).show()


def _cohort_orders(spark: SparkSession, args: Arguments) -> None:
    """Write the cohort's enriched orders for outlier inspection. Requires a completed analysis."""
    store = JobFolder(spark, args.out)
    store.table("cohort_orders", lambda: analysis.cohort_orders(store))


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the first N orders of allowlisted customers from JSON Lines, skipping invalid lines."""
    lines = read_numbered_lines(spark, args.input)
    store = JobFolder(spark, args.out)
    extract.extract_orders(
        lines,
        _read_allowed_ids(spark, args),
        store,
        args.load_date,
        args.drop,
        args.cap,
    )


def _load_orders(spark: SparkSession, args: Arguments) -> None:
    """Load allowlisted customers' orders from JSON Lines, failing on any invalid line."""
    lines = read_numbered_lines(spark, args.input)
    store = JobFolder(spark, args.out)
    allowed_ids = _read_allowed_ids(spark, args)
    extract.load_orders(
        lines, allowed_ids, store, args.load_date, args.max_lines, args.drop
    )


def _load_raw(spark: SparkSession, args: Arguments) -> None:
    """Load allowlisted customers' orders, storing all fields and their JSON types in a map."""
    lines = read_numbered_lines(spark, args.input)
    store = JobFolder(spark, args.out)
    extract.load_raw_orders(
        lines, _read_allowed_ids(spark, args), store, args.load_date, args.drop
    )


def _load_check(spark: SparkSession, args: Arguments) -> None:
    """Read JSON Lines with a schema and report record counts."""
    schema = (
        StructType.fromDDL(args.schema)
        if args.schema
        else load_check.SINGLE_PRODUCT_ORDER
    )
    load_check.check_load(spark, args.input, schema, args.partitions).show()


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert new and corrected orders from JSON Lines into the current orders table."""
    store = JobFolder(spark, args.out)
    if args.start_from:
        upsert.initialize_orders_table(
            read_table(spark, args.start_from, "delivery_orders"), store
        )
    merged = upsert.write_upsert(read_numbered_lines(spark, args.input), store)
    merged.groupBy("outcome").count().show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Add a data directory's orders to the enriched orders, recomputing the affected customers."""
    joined = build_joined_orders(read_inputs(spark, args.data_dir), args.load_date)
    recomputed = refresh.write_delivery(joined, JobFolder(spark, args.out))
    recomputed.selectExpr("count(*) > 0 AS refreshed", "count(*) AS n_rows").show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job = _build_stream_job(spark, args)
    reader = spark.readStream.schema(
        schemas.ORDER_FEED_SCHEMA if args.job == "ingest" else schemas.ORDERS_SCHEMA
    )
    if args.max_files:
        reader = reader.option("maxFilesPerTrigger", args.max_files)
    stream = reader.parquet(args.inbox)
    if args.every:
        job.writer(stream).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(stream)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory, and show or save the result."""
    query = QUERIES[args.name]
    result = query(
        spark,
        args.data_dir,
        **dict(_parse_parameter(query, setting) for setting in args.set),
    )
    if args.out:
        JobFolder(spark, args.out).table(args.name, lambda: result)
    else:
        result.show(args.rows, truncate=False)


def _get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and the data directory."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _parse_parameter(query: Query, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parameters = _get_query_parameters(query)
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} takes {', '.join(parameters) or 'nothing'}, not {name}"
        )
    type_name = parameters[name].annotation.removesuffix(" | None")
    try:
        return name, _PARAMETER_PARSERS[type_name](raw_value)
    except ValueError as error:
        raise SystemExit(f"{name}: {error}") from error


def _get_dataset_paths(args: Arguments) -> dict[str, str]:
    return {name: getattr(args, name) for name in DATASETS}


def _build_experiment(args: Arguments) -> Experiment:
    return Experiment(**{name: getattr(args, name) for name in asdict(JANUARY_OFFER)})


def _read_allowed_ids(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.allowed_ids.endswith(CSV_FORMATS):
        return read_any_csv(
            spark, args.allowed_ids, schemas.struct(customer_id=schemas.STRING)
        )
    return spark.read.parquet(args.allowed_ids)


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    store = JobFolder(spark, args.out)
    if args.job in ("dedup", "recency"):
        return FirstCopies(store) if args.job == "dedup" else CustomerRecency(store)
    if not args.data_dir:
        raise SystemExit(f"the stream {args.job} needs --data-dir for its customers")
    consumers = read_table(spark, args.data_dir, "consumers")
    if args.job == "ingest":
        return FeedIngest(store, consumers, args.load_date)
    assignments = read_table(spark, args.data_dir, "ab_assignments")
    memberships = materialize(build_memberships(consumers, assignments))
    if args.job == "lift":
        return LiftMonitor(store, memberships, _build_experiment(args))
    return (HourlyArmTotals if args.job == "hourly-totals" else CustomerMonths)(
        store, memberships
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="orderlift", description=__doc__)
    parser.add_argument(
        "--quiet", action="store_true", help="log neither stages nor reports"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("ingest", _ingest, _add_delivery, _add_out, _add_load_date)
    add_command(
        "ingest-tables", _ingest_tables, _add_data_dir, _add_out, _add_load_date
    )
    add_command("audit-keys", _audit_keys, _add_delivery, _add_out)
    add_command(
        "run",
        _run,
        _add_delivery,
        _add_out,
        _add_load_date,
        _add_experiment,
        _add_reports,
    )
    add_command("cohort-orders", _cohort_orders, _add_out)
    add_command("refresh", _refresh, _add_data_dir, _add_out, _add_load_date)

    subparser = add_command(
        "analyse", _analyse, _add_out, _add_experiment, _add_reports
    )
    subparser.add_argument(
        "--sorted", action="store_true", help="sort the enriched orders"
    )

    load_options = (_add_input, _add_allowed, _add_drop, _add_out, _add_load_date)
    add_command("load-raw", _load_raw, *load_options)

    subparser = add_command("extract", _extract, *load_options)
    subparser.add_argument(
        "--cap",
        type=int,
        default=extract.DEFAULT_ROW_LIMIT,
        help="orders kept; 0 for all",
    )

    subparser = add_command("load-orders", _load_orders, *load_options)
    subparser.add_argument("--max-lines", type=int, help="lines read (default: all)")

    subparser = add_command("load-check", _load_check, _add_input)
    subparser.add_argument(
        "--schema", help='the fields, such as "order_id string, price double"'
    )
    subparser.add_argument(
        "--partitions", type=int, default=load_check.DEFAULT_PARTITIONS
    )

    subparser = add_command("upsert", _upsert, _add_input, _add_out)
    subparser.add_argument(
        "--start-from", metavar="DATA_DIR", help="first store this folder's orders"
    )

    subparser = add_command(
        "stream", _stream, _add_out, _add_load_date, _add_experiment
    )
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="where feed lines or orders arrive"
    )
    subparser.add_argument(
        "--data-dir", help="folder with the consumers and assignments"
    )
    subparser.add_argument(
        "--every", help='such as "5 minutes" (default: catch up once and stop)'
    )
    subparser.add_argument(
        "--max-files", type=int, help="files per batch (default: all that wait)"
    )

    subparser = add_command("query", _query, _add_data_dir)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "--out", help="save the result in this folder instead of showing it"
    )
    subparser.add_argument("--rows", type=int, default=50, help="rows shown")
    subparser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}({', '.join(_get_query_parameters(query))})\n    {query.__doc__}"
        for name, query in QUERIES.items()
    )
    return parser


def _add_out(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="the job's output folder")


def _add_data_dir(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="folder with the tables as NAME.parquet"
    )


def _add_input(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="JSON Lines files, plain or gzipped"
    )


def _add_allowed(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--allowed-ids", required=True, help="Parquet or CSV with a customer_id"
    )


def _add_drop(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--drop",
        nargs="*",
        default=schemas.PII_OR_UNUSED_FIELDS,
        metavar="FIELD",
        help="fields to leave out (default: the personal and unused ones)",
    )


def _add_delivery(parser: argparse.ArgumentParser) -> None:
    for dataset in DATASETS:
        parser.add_argument(
            f"--{dataset}", required=True, help=f"file or folder of {dataset}"
        )


def _add_load_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="stamped on the orders (default: today); give the same one when you restart a run",
    )


def _add_experiment(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "experiment", "Months such as 202412 keep the years apart."
    )
    for name, default in asdict(JANUARY_OFFER).items():
        flag = "--" + name.replace("_", "-")
        group.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _add_reports(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--reports", nargs="*", choices=analysis.REPORTS, help="default: all"
    )
