"""Data quality checks and profiling for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlift.operators import keys, profile, sketches
from orderlift.operators.reshape import union_with_label
from orderlift.plans import accounts, audience, quality, spend
from orderlift.queries.common import read_customer_months, read_normalized_orders
from orderlift.schemas import ASSIGNMENT_KEY, CONSUMER_KEY, ORDER_KEY
from orderlift.sources.tables import read_inputs, read_table
from orderlift.workspace import materialize

HEAVY_HITTER_SHARE = 0.01


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether input keys are non-null and unique, as loaded and after two cleaning stages."""
    return quality.build_staged_key_report(read_inputs(spark, data_dir))


def check_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assignments with null keys or, if there are none, those with duplicate keys."""
    return keys.find_key_violations(
        read_table(spark, data_dir, "ab_assignments"), ASSIGNMENT_KEY
    )


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumers with a null id, status or sign-up time."""
    consumers = read_table(spark, data_dir, "consumers").select(*CONSUMER_KEY)
    return keys.filter_null_keys(consumers, CONSUMER_KEY)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all consumer rows with a duplicate customer id."""
    consumers = read_table(spark, data_dir, "consumers").select(*CONSUMER_KEY)
    return keys.find_duplicate_keys(consumers, audience.CUSTOMER_KEY)


def null_key_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order records with a null in any key column."""
    orders = read_table(spark, data_dir, "delivery_orders").select(
        "record_no", *ORDER_KEY
    )
    return keys.filter_null_keys(orders, ORDER_KEY)


def duplicate_key_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order records with a duplicate key, including the first occurrence."""
    orders = read_table(spark, data_dir, "delivery_orders").select(
        "record_no", *ORDER_KEY
    )
    return keys.find_duplicate_keys(orders, ORDER_KEY, spread_by=["record_no"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the three input tables."""
    table_names = ("consumers", "ab_assignments", "delivery_orders")
    counts = {
        name: profile.count_nulls(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label("table_name", counts)


def order_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (customer, timestamp in seconds) keys shared by multiple distinct orders."""
    return quality.find_order_key_collisions(
        read_table(spark, data_dir, "delivery_orders")
    )


def arm_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers with multiple assignments, and their orders."""
    return quality.arm_conflicts(read_inputs(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders ingest rejects and how much join fan-out inflates counts and amounts."""
    return quality.reconcile_orders(read_inputs(spark, data_dir))


def unknown_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that ingest rejects because their customer is not registered."""
    orders = read_normalized_orders(spark, data_dir).drop("merchant_id")
    return audience.filter_unknown_orders(
        orders, read_table(spark, data_dir, "consumers")
    )


def customer_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down customers by which of the three input tables they appear in."""
    return quality.compute_source_overlap(read_inputs(spark, data_dir))


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on late-arriving orders, to determine when monthly aggregates can be finalized."""
    return quality.build_lateness_report(read_table(spark, data_dir, "delivery_orders"))


def profile_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column of the monthly customer aggregates."""
    return profile.profile_table(materialize(read_customer_months(spark, data_dir)))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of the order columns retained by ingest."""
    return profile.profile_table(
        read_normalized_orders(spark, data_dir).drop("record_no")
    )


def zero_ticket_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with an average ticket of exactly zero in at least one month."""
    return spend.zero_ticket_customers(read_customer_months(spark, data_dir))


def approx_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null and approximate distinct counts for every scalar order column."""
    return sketches.approx_profile(read_table(spark, data_dir, "delivery_orders"))


def heavy_order_keys(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the heavy-hitter customers and merchants whose order volume skews averages and joins."""
    orders = read_table(spark, data_dir, "delivery_orders")
    heavy_hitters = sketches.find_heavy_hitters(
        orders, ["customer_id", "merchant_id"], share
    )
    return heavy_hitters.withColumnRenamed("approx_rows", "approx_orders")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a tax number or an address, and flag groups that span both arms."""
    return accounts.linked_accounts(read_inputs(spark, data_dir))
