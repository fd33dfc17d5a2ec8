"""Enrich orders with monthly customer metrics and the time since the previous order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.functions.times import elapsed_days, format_to_second
from orderlift.operators.joins import join_lookup
from orderlift.operators.ordering import sort_within_groups, with_running_aggregates
from orderlift.operators.skew import find_hot_keys
from orderlift.plans import months
from orderlift.plans.audience import CUSTOMER_KEY, get_row_id_columns
from orderlift.workspace import materialize

ADDED_COLUMNS = (
    "order_month",
    "order_key",
    "month_amount",
    "avg_ticket",
    "month_orders",
    "lifetime_orders",
    "prev_order_ts",
    "gap_days",
)


def order_key() -> Column:
    """Build a non-unique key from the customer ID and order time in seconds; null if either is null."""
    return F.concat("customer_id", F.lit("||"), format_to_second(F.col("order_ts")))


def enrich_orders(joined: DataFrame, month_fn: months.PeriodFn = F.month) -> DataFrame:
    """Return one row per joined order, dropping ``order_id`` and adding ``ADDED_COLUMNS``.

    Monthly and lifetime metrics are totals, not running values. The previous order is looked up
    per customer across months and arms. Non-skewed customers need a single shuffle, while hot keys
    (customers with too many orders for one task) are partitioned by time. ``joined`` should be
    materialized because it is read more than once.
    """
    orders = joined.withColumn("order_month", month_fn(F.col("order_ts")))
    hot_keys = find_hot_keys(orders, CUSTOMER_KEY)
    history = _with_order_history(orders.filter(~hot_keys.matches))
    if hot_keys:
        history = history.unionByName(
            _with_order_history_skewed(hot_keys.rows_of(orders))
        )
    derived = {
        "order_key": order_key(),
        "gap_days": elapsed_days(F.col("prev_order_ts"), F.col("order_ts")),
    }
    base_cols = [name for name in joined.columns if name != "order_id"]
    return history.withColumns(months.monthly_metric_columns() | derived).select(
        *base_cols, *ADDED_COLUMNS
    )


def compute_gap_distribution(enriched: DataFrame) -> DataFrame:
    """Count orders by arm, month and days since the previous order, with their cumulative share."""
    counts = (
        enriched.dropna(subset=["arm", "gap_days"])
        .groupBy("arm", "order_month", "gap_days")
        .agg(F.count("*").alias("n_orders"))
    )
    window = Window.partitionBy("arm", "order_month")
    share = F.sum("n_orders").over(window.orderBy("gap_days")) / F.sum("n_orders").over(
        window
    )
    return counts.withColumn("cumulative_share", share)


def _with_order_history(orders: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(
        *_chronological_sort_keys(orders)
    )
    month_window = Window.partitionBy(*months.MONTH_KEY)
    lagged = orders.withColumn("prev_order_ts", F.lag("order_ts").over(customer_window))
    with_measures = months.with_lifetime_orders(
        lagged.withColumns(months.order_measures())
    )
    return with_measures.withColumns(
        {name: F.sum(name).over(month_window) for name in months.TOTAL_COLUMNS}
    )


def _with_order_history_skewed(orders: DataFrame) -> DataFrame:
    # The sorted copy holds only hot-key customers, so aggregating it avoids a full scan of the orders.
    sorted_orders = sort_within_groups(
        orders, CUSTOMER_KEY, _chronological_sort_keys(orders)
    )
    running = with_running_aggregates(
        sorted_orders, CUSTOMER_KEY, order=None, folds={"order_ts": F.last}
    )
    lagged = running.withColumnRenamed("order_ts_before", "prev_order_ts").drop(
        "order_ts_total"
    )
    totals = months.with_lifetime_orders(
        months.aggregate_orders(sorted_orders, months.MONTH_KEY)
    )
    return join_lookup(
        lagged,
        materialize(totals.drop("first_order_ts")),
        months.MONTH_KEY,
        match_nulls=True,
        spread_by=get_row_id_columns(orders),
    )


def _chronological_sort_keys(orders: DataFrame) -> list[Column]:
    """Return sort keys: order time, row ID, then tie-breakers for rows duplicated by join fan-out."""
    row_id_cols = get_row_id_columns(orders) or ["order_id", "merchant_id", "amount"]
    sort_cols = ("order_ts", *row_id_cols, "arm", "active", "created_at")
    return [F.asc_nulls_last(name) for name in sort_cols if name in orders.columns]
