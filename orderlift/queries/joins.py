"""General-purpose joins of the inputs. Unlike ingest, these joins are null-safe on customer id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.operators.joins import count_joined, anti_join, semi_join, merge
from orderlift.operators.ordering import with_row_number
from orderlift.plans.audience import CUSTOMER_KEY
from orderlift.queries.common import read_normalized_orders
from orderlift.sources.tables import read_inputs, read_table


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to consumers, disambiguating the two name columns with suffixes."""
    inputs = read_inputs(spark, data_dir)
    orders = inputs.orders.select(
        "record_no", "order_id", "customer_id", "customer_name"
    )
    consumers = inputs.consumers.select(
        "customer_id", "customer_name", "active", "created_at"
    )
    return merge(orders, consumers, CUSTOMER_KEY, "left", spread_by=["record_no"])


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join assignments to consumers, keeping unassigned consumers."""
    return merge(
        _read_assignments(spark, data_dir),
        _read_consumers(spark, data_dir),
        CUSTOMER_KEY,
        "right",
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to assignments, whether or not the customer is registered."""
    orders = read_normalized_orders(spark, data_dir)
    return merge(
        orders,
        _read_assignments(spark, data_dir),
        CUSTOMER_KEY,
        "inner",
        spread_by=["record_no"],
    )


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join assignments and consumers, with no rows filtered out."""
    return merge(
        _read_assignments(spark, data_dir),
        _read_consumers(spark, data_dir),
        CUSTOMER_KEY,
        "outer",
    )


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumers with at least one order, without multiplying rows."""
    orders = read_normalized_orders(spark, data_dir)
    return semi_join(
        _read_consumers(spark, data_dir), orders, CUSTOMER_KEY, match_nulls=True
    )


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumers who have never ordered."""
    orders = read_normalized_orders(spark, data_dir)
    return anti_join(
        _read_consumers(spark, data_dir), orders, CUSTOMER_KEY, match_nulls=True
    )


def join_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assigned customers' orders per merchant, sorted by merchant id."""
    inputs = read_inputs(spark, data_dir)
    counts = count_joined(
        inputs.assignments, inputs.orders, CUSTOMER_KEY, "inner", ["merchant_id"]
    )
    return with_row_number(counts, ["merchant_id"])


def join_group_count_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per arm, largest first, grouping unassigned customers under a null arm."""
    orders = read_normalized_orders(spark, data_dir)
    assignments = _read_assignments(spark, data_dir)
    counts = count_joined(
        orders, assignments, CUSTOMER_KEY, "left", ["arm"], keep_null_groups=True
    )
    return with_row_number(counts, [F.desc("n_rows"), F.asc_nulls_last("arm")])


def _read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_assignments").withColumnRenamed(
        "is_target", "arm"
    )


def _read_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumers").drop("customer_name")
