"""Ingest job: validate the three inputs and write the audience, filtered orders and their join."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlift import schemas
from orderlift.concurrency import run_concurrently
from orderlift.functions.text import try_cast_text
from orderlift.jobs.folder import JobFolder
from orderlift.operators.keys import tally_keys
from orderlift.operators.profile import count_nulls
from orderlift.operators.reshape import union_with_label
from orderlift.plans import audience
from orderlift.plans.quality import KeyChecks, find_key_failures, build_key_report
from orderlift.sources import delivery
from orderlift.sources.json_lines import OTHER_FIELDS_COL
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

DELIVERED_RECORDS = "delivered_records"
AUDIENCE = "audience"
KNOWN_CUSTOMER_ORDERS = "orders"
JOINED_ORDERS = "audience_orders"

_LINEAGE_COLUMNS = ("file_path", "row_no", "member_name")


def read_delivery(
    files: DataFrame,
    out: JobFolder,
    drop: Collection[str] = schemas.PII_OR_UNUSED_FIELDS,
    *,
    keep_undeclared: bool = False,
) -> Inputs:
    """Read typed records from all valid files, with ``file_path``, ``row_no`` and ``member_name``.

    Each file is unpacked once, and dropped fields are never stored. Invalid files are listed with
    their errors in the ``rejected_files`` report. With ``keep_undeclared``, order fields that are
    not in the schema are kept in the ``other_fields`` map.
    """
    consumer_schema, assignment_schema, order_schema = (
        schemas.drop_fields(schema, drop)
        for schema in (
            schemas.CONSUMERS_SCHEMA,
            schemas.ASSIGNMENTS_SCHEMA,
            schemas.ORDER_JSON_SCHEMA,
        )
    )
    csv_columns = sorted({*consumer_schema.names, *assignment_schema.names})
    blocks = delivery.unpack_files(files)
    excluded_fields = drop if keep_undeclared else None
    records = out.table(
        DELIVERED_RECORDS,
        lambda: delivery.parse_records(
            blocks, csv_columns, order_schema.fields, excluded_fields
        ),
    )
    rejected_files = out.report(
        "rejected_files", lambda: delivery.find_rejected_files(records, ["orders"])
    )
    valid_records = delivery.filter_valid_records(records, rejected_files)
    return Inputs(
        consumers=_select_csv_dataset(valid_records, "consumers", consumer_schema),
        assignments=_select_csv_dataset(
            valid_records, "assignments", assignment_schema
        ),
        orders=_select_json_dataset(valid_records, "orders", order_schema),
    )


def ingest_delivery(files: DataFrame, out: JobFolder, load_date: date) -> DataFrame:
    """Run ``ingest`` on delivered files, storing order fields as is and the timestamp as a string.

    Undeclared fields that are not PII are kept in ``other_fields``, where their names cannot
    collide with audience columns.
    """
    inputs = read_delivery(files, out, keep_undeclared=True)
    return ingest(
        replace(inputs, orders=inputs.orders.drop(*_LINEAGE_COLUMNS)), out, load_date
    )


def ingest(inputs: Inputs, out: JobFolder, load_date: date) -> DataFrame:
    """Write the audience, the known customers' orders and their join, and return the join.

    Failed key checks are reported with the keys of the offending rows and do not fail the job.
    """
    audience_df = save_audience(inputs.consumers, inputs.assignments, out)
    # Sample hot keys once for both joins, and not at all if a previous run completed them.
    get_hot_keys = cache(
        lambda: audience.find_hot_customers(inputs.orders, audience_df)
    )

    def build_known_orders() -> DataFrame:
        known_orders_df = audience.known_orders(
            inputs.orders, inputs.consumers, get_hot_keys()
        )
        return audience.prepare_for_storage(known_orders_df, load_date)

    orders = out.table(KNOWN_CUSTOMER_ORDERS, build_known_orders)
    checks = {"orders": (orders, schemas.ORDER_KEY)}
    joined, _ = run_concurrently(
        out.spark,
        lambda: out.table(
            JOINED_ORDERS,
            lambda: audience.join_audience(orders, audience_df, get_hot_keys()),
        ),
        lambda: _report_key_checks("order_keys", checks, out),
    )
    return joined


def save_audience(
    consumers: DataFrame, assignments: DataFrame, out: JobFolder
) -> DataFrame:
    """Write the audience and report the key checks for both customer tables."""
    checks = {
        "consumers": (consumers, schemas.CONSUMER_KEY),
        "assignments": (assignments, schemas.ASSIGNMENT_KEY),
    }
    audience_df, _ = run_concurrently(
        out.spark,
        lambda: out.table(
            AUDIENCE, lambda: audience.build_audience(consumers, assignments)
        ),
        lambda: _report_key_checks("audience_keys", checks, out),
    )
    return audience_df


def audit_keys(files: DataFrame, out: JobFolder) -> DataFrame:
    """Write every delivered record that fails its dataset's key check, with its file and row.

    Only orders of known customers are checked. The reports contain the status of each check and
    the null count per key column.
    """
    inputs = read_delivery(files, out)
    known_orders_df = materialize(
        audience.known_orders(inputs.orders, inputs.consumers)
    )
    checks = {
        "consumers": (inputs.consumers, schemas.CONSUMER_KEY),
        "assignments": (inputs.assignments, schemas.ASSIGNMENT_KEY),
        "orders": (known_orders_df, schemas.ORDER_KEY),
    }
    null_counts = {
        name: count_nulls(df.select(*key)) for name, (df, key) in checks.items()
    }
    failures, _ = run_concurrently(
        out.spark,
        lambda: _report_key_checks("keys", checks, out),
        lambda: out.report(
            "key_nulls", lambda: union_with_label("check_name", null_counts)
        ),
    )
    return failures


def _report_key_checks(name: str, checks: KeyChecks, out: JobFolder) -> DataFrame:
    """Report the key check results, then write and return the failing rows."""

    @cache
    def get_key_counts() -> dict[str, DataFrame]:
        count_tasks = (partial(tally_keys, *check) for check in checks.values())
        return dict(zip(checks, run_concurrently(out.spark, *count_tasks)))

    out.report(name, lambda: build_key_report(checks, get_key_counts()))
    return out.table(
        f"reports/{name}_failing", lambda: find_key_failures(checks, get_key_counts())
    )


def _select_csv_dataset(
    records: DataFrame, dataset: str, schema: StructType
) -> DataFrame:
    fields = (
        try_cast_text(F.col(f"csv_{f.name}"), f.dataType).alias(f.name) for f in schema
    )
    return records.filter(F.col("dataset") == dataset).select(
        *_LINEAGE_COLUMNS, *fields
    )


def _select_json_dataset(
    records: DataFrame, dataset: str, schema: StructType
) -> DataFrame:
    fields = (F.col(f"json_{name}").alias(name) for name in schema.names)
    extra_columns = (name for name in records.columns if name == OTHER_FIELDS_COL)
    return records.filter(F.col("dataset") == dataset).select(
        *_LINEAGE_COLUMNS, *fields, *extra_columns
    )
