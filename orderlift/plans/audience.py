"""Build the experiment audience and join it to orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.functions.numbers import nan_to_null
from orderlift.functions.times import parse_instant
from orderlift.operators.joins import anti_join, semi_join, merge
from orderlift.operators.skew import HotKeys, find_join_hot_keys, can_broadcast
from orderlift.schemas import DATE, PII_OR_UNUSED_FIELDS, STRING
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

CUSTOMER_KEY = ("customer_id",)
AUDIENCE_COLUMNS = ("customer_id", "arm", "active", "created_at")
ORDER_COLUMNS = (
    "record_no",
    "order_id",
    "customer_id",
    "merchant_id",
    "order_ts",
    "amount",
)

# Hot customer keys on the orders side and the audience side of the join, in that order.
HotCustomers = tuple[HotKeys, HotKeys]


def build_audience(consumers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Full outer join assignments and consumers on ``customer_id``.

    Assignments without an id are dropped. A consumer without an assignment has a null ``arm``,
    and an assignment without a consumer has null ``active`` and ``created_at``.
    """
    return merge(
        arms(assignments),
        _select_consumer_status(consumers),
        CUSTOMER_KEY,
        "outer",
        match_nulls=False,
    )


def find_hot_customers(orders: DataFrame, audience: DataFrame) -> HotCustomers | None:
    """Find the hot keys for both ``known_orders`` and ``join_audience`` from a single sample.

    Returns None if ``join_audience`` can broadcast either side and so needs no salting.
    """
    if can_broadcast(audience) or can_broadcast(orders.drop(*PII_OR_UNUSED_FIELDS)):
        return None
    return find_join_hot_keys(orders, audience, CUSTOMER_KEY)


def known_orders(
    orders: DataFrame, customers: DataFrame, hot: HotCustomers | None = None
) -> DataFrame:
    """Semi join orders to ``customers``, keeping each matched order once. Null ids never match."""
    all_hot_keys = None if hot is None else hot[0] | hot[1]
    return semi_join(
        orders,
        customers,
        CUSTOMER_KEY,
        spread_by=get_row_id_columns(orders),
        hot=all_hot_keys,
    )


def filter_unknown_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders with no matching customer, the complement of ``known_orders``."""
    return anti_join(
        orders, customers, CUSTOMER_KEY, spread_by=get_row_id_columns(orders)
    )


def prepare_for_storage(orders: DataFrame, load_date: date) -> DataFrame:
    """Drop PII and unused fields from the orders and add ``ingestion_date``."""
    ingestion_date = F.lit(load_date.isoformat()).cast(DATE)
    return orders.drop(*PII_OR_UNUSED_FIELDS).withColumn(
        "ingestion_date", ingestion_date
    )


def join_audience(
    orders: DataFrame, audience: DataFrame, hot: HotCustomers | None = None
) -> DataFrame:
    """Inner join orders to the audience, returning one row per order and matching audience row."""
    return merge(
        orders,
        audience,
        CUSTOMER_KEY,
        "inner",
        match_nulls=False,
        spread_by=get_row_id_columns(orders),
        hot=hot,
    )


def build_joined_orders(inputs: Inputs, load_date: date | None = None) -> DataFrame:
    """Return known customers' orders with arm, consumer status and, if given, the load date.

    The two customer tables are joined first, so the orders go through a single join.
    """
    consumers = _select_consumer_status(inputs.consumers).dropna(subset="customer_id")
    audience = merge(
        consumers, arms(inputs.assignments), CUSTOMER_KEY, "left", match_nulls=False
    )
    orders = normalize_orders(inputs.orders).drop(*PII_OR_UNUSED_FIELDS)
    joined = join_audience(orders, materialize(audience.select(*AUDIENCE_COLUMNS)))
    return prepare_for_storage(joined, load_date) if load_date else joined


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Rename and clean the ``order_ts`` and ``amount`` columns used by the analyses.

    String timestamps must be ISO 8601 instants, and NaN amounts become null.
    """
    column_mapping = {"order_created_at": "order_ts", "order_total_amount": "amount"}
    renamed = orders.withColumnsRenamed(column_mapping)
    if renamed.schema["order_ts"].dataType == STRING:
        renamed = renamed.withColumn("order_ts", parse_instant(F.col("order_ts")))
    return renamed.withColumn("amount", nan_to_null(F.col("amount")))


def arms(assignments: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``arm`` for the assignments with a non-null id."""
    valid_assignments = assignments.dropna(subset="customer_id")
    return valid_assignments.select("customer_id", F.col("is_target").alias("arm"))


def build_memberships(
    consumers: DataFrame, assignments: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``copies``, the join fan-out of an order, per consumer, arm and ``detail_cols``.

    Per-customer totals multiplied by ``copies`` equal the totals over the joined orders, so
    aggregations can skip the order-level join.
    """
    consumer_counts = (
        consumers.dropna(subset="customer_id")
        .groupBy("customer_id", *detail_cols)
        .count()
    )
    assignment_counts = (
        arms(assignments)
        .groupBy("customer_id", "arm")
        .agg(F.count("*").alias("assigned"))
    )
    fan_out = F.col("count") * F.coalesce("assigned", F.lit(1))
    return consumer_counts.join(assignment_counts, "customer_id", "left").select(
        "customer_id", "arm", *detail_cols, fan_out.alias("copies")
    )


def get_row_id_columns(orders: DataFrame) -> list[str]:
    """Return the names of the row id columns present in ``orders``, if any."""
    return [name for name in ("record_no", "line_no") if name in orders.columns]


def _select_consumer_status(consumers: DataFrame) -> DataFrame:
    return consumers.select("customer_id", "active", "created_at")
