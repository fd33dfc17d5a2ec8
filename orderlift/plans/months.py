"""Order totals per customer and period, and the customer-month table built from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.functions.numbers import from_cents, to_cents
from orderlift.plans.audience import build_memberships, normalize_orders
from orderlift.sources.tables import Inputs

PeriodFn = Callable[[Column], Column]

MONTH_KEY = ("customer_id", "arm", "order_month")
MONTH_COLUMNS = (
    *MONTH_KEY,
    "month_orders",
    "lifetime_orders",
    "month_amount",
    "avg_ticket",
)
TOTAL_COLUMNS = ("n_orders", "n_amounts", "cents")


def order_measures() -> dict[str, Column]:
    """Return the per-order expressions that are summed into ``TOTAL_COLUMNS``."""
    cents = to_cents(F.col("amount"))
    return {
        "n_orders": F.lit(1),
        "n_amounts": cents.isNotNull().cast("int"),
        "cents": F.coalesce(cents, F.lit(0)),
    }


def aggregate_orders(
    orders: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Aggregate normalized orders into ``TOTAL_COLUMNS`` and ``first_order_ts`` per group."""
    return orders.groupBy(*group_cols).agg(
        *(F.sum(measure).alias(name) for name, measure in order_measures().items()),
        F.min("order_ts").alias("first_order_ts"),
    )


def join_totals_to_arms(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Join customer totals to ``build_memberships`` output, scaling them by the join fan-out."""
    # Partition by customer only, so the join and downstream per-customer windows share one shuffle.
    joined = totals.repartition("customer_id").join(members, "customer_id")
    scaled_totals = {name: F.col(name) * F.col("copies") for name in TOTAL_COLUMNS}
    return joined.withColumns(scaled_totals).drop("copies")


def aggregate_by_period(
    inputs: Inputs,
    period_col: str,
    period_fn: PeriodFn,
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute totals of the joined orders per customer, arm and period.

    Orders are pre-aggregated before any shuffle or join. This leaves one row per customer and
    period regardless of order volume, which avoids skew downstream.
    """
    group_cols = ["customer_id", period_fn(F.col("order_ts")).alias(period_col)]
    totals = aggregate_orders(normalize_orders(inputs.orders), group_cols)
    return join_totals_to_arms(
        totals, build_memberships(inputs.consumers, inputs.assignments, detail_cols)
    )


def customer_months(inputs: Inputs, month_fn: PeriodFn = F.month) -> DataFrame:
    """Compute order count, spend and average ticket per customer, arm and month.

    The default groups by month of year, merging years; pass ``year_month`` to keep them separate.
    """
    return build_months_from_totals(
        aggregate_by_period(inputs, "order_month", month_fn)
    )


def build_months_from_joined(
    joined: DataFrame, month_fn: PeriodFn = F.month
) -> DataFrame:
    """Build the customer-month table from orders that are already joined."""
    orders = joined.withColumn("order_month", month_fn(F.col("order_ts")))
    return build_months_from_totals(aggregate_orders(orders, MONTH_KEY))


def build_months_from_totals(totals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build the customer-month table from totals per ``MONTH_KEY``, keeping the ``extra`` columns."""
    return (
        with_lifetime_orders(totals)
        .withColumns(monthly_metric_columns())
        .select(*MONTH_COLUMNS, *extra)
    )


def with_lifetime_orders(totals: DataFrame) -> DataFrame:
    """Add ``n_timed``, the sum of ``n_orders`` per customer and arm over rows with a non-null month."""
    n_dated = F.when(F.col("order_month").isNotNull(), F.col("n_orders")).otherwise(0)
    return totals.withColumn(
        "n_timed", F.sum(n_dated).over(Window.partitionBy("customer_id", "arm"))
    )


def monthly_metric_columns() -> dict[str, Column]:
    """Return the output metric expressions, derived from ``TOTAL_COLUMNS`` and ``n_timed``.

    All metrics are null when the arm is null; monthly metrics are also null when the month is.
    """
    has_arm = F.col("arm").isNotNull()
    has_arm_and_month = has_arm & F.col("order_month").isNotNull()
    return {
        "month_amount": F.when(has_arm_and_month, from_cents(F.col("cents"))),
        # Divide the integers in a single step so that equal ratios produce identical doubles.
        "avg_ticket": F.when(
            has_arm_and_month, F.try_divide("cents", F.col("n_amounts") * 100)
        ),
        "month_orders": F.when(has_arm_and_month, F.col("n_orders")),
        "lifetime_orders": F.when(has_arm, F.col("n_timed")),
    }


def filter_complete_months(months: DataFrame) -> DataFrame:
    """Return the customer-month rows with a non-null arm and month."""
    return months.filter(F.col("arm").isNotNull() & F.col("order_month").isNotNull())
