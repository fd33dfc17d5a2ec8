"""Shared settings and input helpers for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlift.jobs.folder import JobFolder
from orderlift.jobs.ingest import JOINED_ORDERS
from orderlift.plans import audience
from orderlift.plans.months import customer_months
from orderlift.sources.tables import read_inputs, read_table
from orderlift.workspace import new_temp_path

# Fixed so that query results do not depend on the run date.
LOAD_DATE = date(2025, 3, 1)


def new_job_folder(spark: SparkSession, label: str) -> JobFolder:
    """Return a ``JobFolder`` at an unused path in the cluster's shared directory."""
    return JobFolder(spark, new_temp_path(spark, label))


def read_normalized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the orders in ``data_dir``, excluding PII columns."""
    orders = read_table(spark, data_dir, "delivery_orders")
    return audience.normalize_orders(orders).select(*audience.ORDER_COLUMNS)


def read_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly customer aggregates from the inputs in ``data_dir``."""
    return customer_months(read_inputs(spark, data_dir))


def save_joined_orders(data_dir: str, store: JobFolder, load_date: date) -> DataFrame:
    """Build the joined orders from ``data_dir`` and save them as the analysis job's input table."""
    joined = audience.build_joined_orders(read_inputs(store.spark, data_dir), load_date)
    id_cols = ("record_no", "order_id", "customer_id", "merchant_id")
    columns = (
        *id_cols,
        "arm",
        "active",
        "created_at",
        "order_ts",
        "amount",
        "ingestion_date",
    )
    return store.table(JOINED_ORDERS, lambda: joined.select(*columns))
