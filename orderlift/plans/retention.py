"""Customer acquisition, retention and churn over calendar time, keeping years separate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.times import elapsed_days, month_start, week_start
from orderlift.operators.ordering import get_top_two_values
from orderlift.plans.audience import CUSTOMER_KEY, build_memberships, normalize_orders
from orderlift.plans.months import aggregate_by_period
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

MIGRATION_TYPES = ("new", "retained", "won_back", "lost")


def monthly_migration(inputs: Inputs) -> DataFrame:
    """Count new, retained, won-back (reactivated) and lost customers per arm and month."""
    active_months = aggregate_by_period(inputs, "month", month_start).dropna(
        subset=["arm", "month"]
    )
    window = Window.partitionBy("customer_id", "arm").orderBy("month")
    with_adjacent_months = active_months.withColumns(
        {"previous": F.lag("month").over(window), "next": F.lead("month").over(window)}
    )
    active_status = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous") == F.add_months("month", -1), "retained")
        .otherwise("won_back")
    )
    month_after = F.add_months("month", 1)
    churn_status = F.when(~F.col("next").eqNullSafe(month_after), "lost")
    movements = F.stack(F.lit(2), "month", active_status, month_after, churn_status)
    counts = materialize(
        with_adjacent_months.select("arm", movements.alias("month_start", "movement"))
        .dropna()
        .groupBy("arm", "month_start")
        .agg(
            *(
                F.count_if(F.col("movement") == name).alias(f"n_{name}")
                for name in MIGRATION_TYPES
            )
        )
    )
    # Exclude the month after the data ends, in which every customer would appear lost.
    return counts.filter(
        F.col("month_start") < counts.agg(F.max("month_start")).scalar()
    )


def compute_weekly_retention(inputs: Inputs) -> DataFrame:
    """Compute the share of customers who order in each week, per arm and first-order week."""
    counts = (
        aggregate_by_period(inputs, "week", week_start)
        .dropna(subset=["arm", "week"])
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id", "arm"))
        )
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("arm", "cohort_week", "week_offset")
        .agg(F.count("*").alias("n_customers"))
    )
    # Every customer orders in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("n_customers").over(Window.partitionBy("arm", "cohort_week"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("n_customers") / cohort_size}
    )


def time_to_reorder(
    inputs: Inputs, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute each arm's Kaplan-Meier curve of days from the first to the second distinct order time.

    Customers without a second order are right-censored at the latest order time in either arm.
    """
    order_times = (
        normalize_orders(inputs.orders)
        .select("customer_id", "order_ts")
        .dropna()
        .distinct()
    )
    last_order_times = order_times.groupBy("customer_id").agg(
        F.max("order_ts").alias("last")
    )
    members = build_memberships(inputs.consumers, inputs.assignments).filter(
        experiment.takes_part
    )
    intervals = materialize(
        get_top_two_values(order_times, CUSTOMER_KEY, "order_ts")
        .join(last_order_times, "customer_id")
        .join(members, "customer_id")
        .select("arm", "first", "second", "last")
    )
    end_ts = F.coalesce("second", intervals.agg(F.max("last")).scalar())
    duration_counts = (
        intervals.withColumn("wait_days", elapsed_days(F.col("first"), end_ts))
        .groupBy("arm", "wait_days")
        .agg(F.count("*").alias("n_waits"), F.count("second").alias("n_reordered"))
    )
    # The windows below operate on only one row per arm and day.
    arm_window = Window.partitionBy("arm")
    conditional_survival = 1 - F.col("n_reordered") / F.col("n_at_risk")
    survival = F.product(conditional_survival).over(arm_window.orderBy("wait_days"))
    return (
        duration_counts.withColumn(
            "n_at_risk", F.sum("n_waits").over(arm_window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("n_reordered") > 0)
        .select(
            "arm", "wait_days", "n_at_risk", "n_reordered", survival.alias("survival")
        )
    )
