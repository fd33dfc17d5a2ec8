"""Distribution of orders and ordering customers across experiment arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.distributions import normal_upper_tail
from orderlift.functions.numbers import relative_change
from orderlift.functions.times import month_start
from orderlift.operators import sketches
from orderlift.operators.significance import with_significance
from orderlift.plans.audience import arms
from orderlift.plans.months import aggregate_by_period, filter_complete_months
from orderlift.schemas import DATE
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize


def compute_month_distribution(totals: DataFrame) -> DataFrame:
    """Compute order counts and monthly shares by ``order_month``, ``arm`` and ``active``.

    Rows with a null in any of these columns are excluded, including from the monthly total.
    """
    group_cols = ["order_month", "arm", "active"]
    counts = (
        totals.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("n_orders").alias("n_rows"))
    )
    month_total = F.sum("n_rows").over(Window.partitionBy("order_month"))
    # Scale before dividing so that exact ties are preserved and round half to even.
    share_pct = F.rint(F.col("n_rows") * 10_000 / month_total) / 100
    return counts.withColumns({"month_total": month_total, "share_pct": share_pct})


def count_distinct_customers(months: DataFrame) -> DataFrame:
    """Return exact distinct counts of ordering customers per month and arm, and overall."""
    # Customers have one row per month and arm; flag one row each for the overall count.
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("arm")) == 1
    )
    counts = materialize(
        months.withColumn("is_first", is_first)
        .groupBy("order_month", "arm")
        .agg(F.count("*").alias("n_customers"), F.count_if("is_first").alias("n_first"))
    )
    overall = counts.agg(
        F.lit("overall").alias("grain"),
        F.coalesce(F.sum("n_first"), F.lit(0)).alias("n_customers"),
    )
    monthly = (
        filter_complete_months(counts)
        .drop("n_first")
        .select(F.lit("month_arm").alias("grain"), "*")
    )
    return monthly.unionByName(overall, allowMissingColumns=True)


def estimate_distinct_customers(inputs: Inputs) -> DataFrame:
    """Return exact order and approximate customer counts per arm by day, calendar month and overall.

    Distinct-count sketches are built once per day and merged for the coarser grains.
    """
    daily_sketches = (
        aggregate_by_period(inputs, "day", lambda ts: ts.cast(DATE))
        .dropna(subset=["arm", "day"])
        .groupBy("arm", "day")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            sketches.distinct_sketch(F.col("customer_id")).alias("sketch"),
        )
    )
    grains = ["day", "month", "overall"]
    return (
        daily_sketches.withColumns(
            {"month": month_start(F.col("day")), "overall": F.lit(None).cast(DATE)}
        )
        .unpivot(["arm", "n_orders", "sketch"], grains, "grain", "period_start")
        .groupBy("arm", "grain", "period_start")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            sketches.estimate_distinct("sketch").alias("approx_customers"),
        )
    )


def arm_balance(months: DataFrame, experiment: Experiment = JANUARY_OFFER) -> DataFrame:
    """Compute monthly counts, shares and differences of ordering customers in the two arms."""
    n_control = F.col("n_control")
    n_target = F.col("n_target")
    return _count_arm_sizes(
        filter_complete_months(months), experiment, "order_month"
    ).withColumns(
        {
            "share_control": n_control / (n_control + n_target),
            "share_target": n_target / (n_control + n_target),
            "difference": n_target - n_control,
            "relative_difference": relative_change(n_target, n_control),
        }
    )


def arm_proportion_test(
    months: DataFrame, assignments: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Run a monthly two-sided z-test of the target arm's observed versus assigned customer share."""
    n_total = F.col("n_control") + F.col("n_target")
    target_share = F.try_divide("n_target", n_total)
    assigned_share = _count_arm_sizes(arms(assignments).distinct(), experiment).select(
        target_share
    )

    observed = F.col("observed_share")
    expected = F.col("expected_share")
    z_stat = F.try_divide(
        observed - expected, F.sqrt(expected * (1 - expected) / n_total)
    )
    results = (
        _count_arm_sizes(filter_complete_months(months), experiment, "order_month")
        .withColumns(
            {"observed_share": target_share, "expected_share": assigned_share.scalar()}
        )
        .withColumn("z_stat", z_stat)
        .withColumn("p_value", 2 * normal_upper_tail(F.abs("z_stat")))
    )
    return with_significance(results, experiment)


def _count_arm_sizes(
    customers: DataFrame, experiment: Experiment, *group_cols: str
) -> DataFrame:
    """Compute ``n_control`` and ``n_target``, given one row per customer, arm and group."""
    size_exprs = (
        F.count_if(in_arm).alias(f"n_{arm}") for arm, in_arm in experiment.arms.items()
    )
    return customers.filter(experiment.takes_part).groupBy(*group_cols).agg(*size_exprs)
