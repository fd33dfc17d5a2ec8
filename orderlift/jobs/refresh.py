"""Incremental, per-customer refresh of the enriched orders table from new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import CUSTOMER_KEY
from orderlift.plans.enrichment import ADDED_COLUMNS, enrich_orders
from orderlift.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from orderlift.sources.keyed_table import KeyedTable
from orderlift.workspace import materialize

SCHEMA = struct(
    record_no=LONG,
    customer_id=STRING,
    merchant_id=STRING,
    arm=STRING,
    active=BOOLEAN,
    created_at=TIMESTAMP_NTZ,
    order_ts=TIMESTAMP_NTZ,
    amount=DOUBLE,
    ingestion_date=DATE,
    order_month=INT,
    order_key=STRING,
    month_amount=DOUBLE,
    avg_ticket=DOUBLE,
    month_orders=LONG,
    lifetime_orders=LONG,
    prev_order_ts=TIMESTAMP_NTZ,
    gap_days=LONG,
    load_no=LONG,
)


def apply_delivery(joined_orders: DataFrame, out: JobFolder) -> DataFrame:
    """Run ``write_delivery`` and return the full table, with recomputed rows marked ``refreshed``."""
    write_delivery(joined_orders, out)
    table = _get_history_table(out)
    is_latest_load = F.col("load_no") == table.next_version() - 1
    return table.read().withColumn("refreshed", is_latest_load).drop("load_no")


def write_delivery(joined_orders: DataFrame, out: JobFolder) -> DataFrame:
    """Upsert newly joined orders into the table, creating it if needed, and return the rows written.

    A late-arriving order also changes totals and gaps on older rows, so the full history of each
    customer in the delivery is recomputed. Other customers are not rewritten.
    Existing records are replaced, so reloading a delivery is idempotent. An interrupted refresh
    leaves the table unchanged.
    """
    table = _get_history_table(out)
    load_no = table.next_version()
    history = incoming = materialize(joined_orders.drop("order_id"))
    if load_no:
        existing = table.read(matching=incoming).drop(*ADDED_COLUMNS, "load_no")
        retained = existing.join(incoming.select("record_no"), "record_no", "left_anti")
        history = materialize(retained).unionByName(incoming)
    table.upsert(enrich_orders(history).withColumn("load_no", F.lit(load_no)), load_no)
    return table.changes(load_no).drop("load_no")


def _get_history_table(out: JobFolder) -> KeyedTable:
    return KeyedTable(out.spark, out.path_of("enriched_history"), CUSTOMER_KEY, SCHEMA)
