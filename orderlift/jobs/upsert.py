"""Upsert an order feed into the current orders table, which has one row per order id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.concurrency import run_concurrently
from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import normalize_orders
from orderlift.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, struct
from orderlift.sources import json_lines
from orderlift.sources.keyed_table import KeyedTable
from orderlift.workspace import materialize

VALUE_COLUMNS = ("customer_id", "merchant_id", "order_ts", "amount")
SCHEMA = struct(
    order_id=STRING,
    customer_id=STRING,
    merchant_id=STRING,
    order_ts=TIMESTAMP_NTZ,
    amount=DOUBLE,
    outcome=STRING,
    merge_no=LONG,
)


def initialize_orders_table(orders: DataFrame, out: JobFolder) -> None:
    """Overwrite the table with each order's latest record, quarantining records without an id."""
    records = normalize_orders(orders).select("record_no", "order_id", *VALUE_COLUMNS)
    null_merge_columns = {"outcome": F.lit(None), "merge_no": F.lit(None)}
    run_concurrently(
        out.spark,
        lambda: _get_orders_table(out).replace(
            _get_latest_records(records, "record_no").withColumns(null_merge_columns)
        ),
        lambda: out.table(
            "set_aside/stored", lambda: records.filter(F.col("order_id").isNull())
        ),
    )


def upsert_feed(feed: DataFrame, out: JobFolder) -> DataFrame:
    """Run ``write_upsert`` and return the full table with each row's ``outcome`` in this merge."""
    write_upsert(feed, out)
    table = _get_orders_table(out)
    is_latest_merge = F.col("merge_no") == table.next_version() - 1
    outcome = F.when(is_latest_merge, F.col("outcome")).otherwise("untouched")
    return table.read().select("order_id", *VALUE_COLUMNS, outcome.alias("outcome"))


def write_upsert(feed: DataFrame, out: JobFolder) -> DataFrame:
    """Upsert the latest feed line for each order and return those rows with their ``outcome``.

    An incoming order overwrites all values, even with nulls. Malformed lines and records without
    an order id are quarantined with a reason. Only incoming orders are written. An interrupted
    merge leaves the table unchanged, and rerunning a completed one changes no order values.
    """
    table = _get_orders_table(out)
    merge_no = table.next_version()
    lines = materialize(json_lines.parse_and_validate_orders(feed))
    reason = F.coalesce("reason", F.when(F.col("order_id").isNull(), "no_order_id"))
    quarantined = lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    out.table(f"set_aside/feed/merge_no={merge_no}", lambda: quarantined)

    incoming = lines.dropna(subset="order_id")
    existing = table.read(matching=incoming).select(
        "order_id", F.struct(*VALUE_COLUMNS).alias("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    upserts = _get_latest_records(lines, "line_no").join(existing, "order_id", "left")
    table.upsert(
        upserts.withColumns({"outcome": outcome, "merge_no": F.lit(merge_no)}), merge_no
    )
    return table.changes(merge_no).drop("merge_no")


def _get_orders_table(out: JobFolder) -> KeyedTable:
    return KeyedTable(out.spark, out.path_of("current_orders"), ["order_id"], SCHEMA)


def _get_latest_records(records: DataFrame, sequence_col: str) -> DataFrame:
    return (
        records.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max_by(F.struct(*VALUE_COLUMNS), sequence_col).alias("latest"))
        .select("order_id", "latest.*")
    )
