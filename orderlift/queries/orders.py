"""Queries over the joined orders: enrichment, monthly customer aggregates, sorting and lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.jobs import analysis, refresh
from orderlift.operators.ordering import with_row_number
from orderlift.plans import audience, balance, enrichment, months, spend
from orderlift.queries.common import (
    LOAD_DATE,
    new_job_folder,
    read_customer_months,
    save_joined_orders,
)
from orderlift.schemas import TIMESTAMP_NTZ
from orderlift.sources.tables import Inputs, read_inputs
from orderlift.workspace import materialize

REFRESH_CUTOFF = date(2025, 2, 1)


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, spend and average ticket per customer, arm and month."""
    return months.customer_months(read_inputs(spark, data_dir))


def enrich_orders(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Save each joined order with its customer's monthly metrics and time since the previous order."""
    store = new_job_folder(spark, "enrich")
    return analysis.save_enriched(save_joined_orders(data_dir, store, load_date), store)


def refresh_enriched_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REFRESH_CUTOFF,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the records preceding the first order on or after ``cutoff``, then the rest incrementally."""
    inputs = read_inputs(spark, data_dir)
    is_on_or_after_cutoff = F.col("order_created_at") >= F.lit(cutoff.isoformat()).cast(
        TIMESTAMP_NTZ
    )
    (first_new_record_no,) = (
        inputs.orders.filter(is_on_or_after_cutoff).agg(F.min("record_no")).first()
    )
    is_new = (
        F.lit(False)
        if first_new_record_no is None
        else F.col("record_no") >= first_new_record_no
    )
    store = new_job_folder(spark, "refresh")
    joined = audience.build_joined_orders(inputs, load_date)
    refresh.apply_delivery(joined.filter(~is_new), store)
    return refresh.apply_delivery(joined.filter(is_new), store)


def order_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a customer's orders, per arm and month."""
    joined = audience.build_joined_orders(read_inputs(spark, data_dir))
    order_history = materialize(
        joined.select("record_no", "customer_id", "order_ts", "amount", "arm")
    )
    return enrichment.compute_gap_distribution(enrichment.enrich_orders(order_history))


def month_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's orders by arm and by customer active status."""
    totals = months.aggregate_by_period(
        read_inputs(spark, data_dir), "order_month", F.month, ["active"]
    )
    return balance.compute_month_distribution(totals)


def sorted_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all joined orders, sorted by customer descending, then time ascending."""
    columns = ("customer_id", "order_ts", "record_no", "arm", "amount")
    joined = audience.build_joined_orders(read_inputs(spark, data_dir)).select(*columns)
    sort_keys = [
        F.desc("customer_id"),
        *map(F.asc_nulls_last, ("order_ts", "record_no", "arm")),
    ]
    return with_row_number(joined, sort_keys).select("sort_position", *columns)


def lookup_customer(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Return one customer's joined orders, defaulting to the lowest id with a zero-ticket month."""
    if customer_id is None:
        zero_ticket_customers = spend.zero_ticket_customers(
            read_customer_months(spark, data_dir)
        )
        (customer_id,) = zero_ticket_customers.agg(F.min("customer_id")).first()
    inputs = read_inputs(spark, data_dir)
    # Filter on a literal so the predicate is pushed down to all three scans.
    matches_customer = F.col("customer_id") == F.lit(customer_id)
    tables = (inputs.consumers, inputs.assignments, inputs.orders)
    customer_inputs = Inputs(*(table.filter(matches_customer) for table in tables))
    return audience.build_joined_orders(customer_inputs).select(
        *audience.ORDER_COLUMNS, "arm", "active"
    )
