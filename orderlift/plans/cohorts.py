"""Membership and subsequent activity of the cohort: customers who ordered in the base month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.times import next_month
from orderlift.plans.audience import normalize_orders
from orderlift.plans.months import MONTH_KEY, filter_complete_months
from orderlift.sources.tables import Inputs


def has_order_in_month(month: int) -> Column:
    """Return an aggregate expression that is true if any of a customer's rows is in ``month``."""
    return F.bool_or(F.col("order_month").eqNullSafe(month))


def build_cohort_flags(
    df: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute ``in_cohort`` for each customer in a DataFrame with an ``order_month`` column."""
    return df.groupBy("customer_id").agg(
        has_order_in_month(experiment.base_month).alias("in_cohort")
    )


def build_known_cohort_flags(
    inputs: Inputs, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Build cohort flags directly from the inputs for registered customers who have orders."""
    month = experiment.month_of(F.col("order_ts"))
    flags = build_cohort_flags(
        normalize_orders(inputs.orders).withColumn("order_month", month), experiment
    )
    return flags.join(
        inputs.consumers.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def with_cohort_flag(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Add ``in_cohort`` to the customer-month table, which has only a few rows per customer."""
    in_cohort = has_order_in_month(experiment.base_month).over(
        Window.partitionBy("customer_id")
    )
    return months.withColumn("in_cohort", in_cohort)


def filter_cohort_months(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Return all customer-month rows of cohort customers, regardless of arm or month."""
    return with_cohort_flag(months, experiment).filter("in_cohort").drop("in_cohort")


def returning_customers(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Return the offer-month rows of returning cohort customers in either arm."""
    month = F.col("order_month")
    both_months = months.filter(
        month.isin(experiment.base_month, experiment.offer_month)
    )
    cohort = filter_cohort_months(both_months, experiment)
    return cohort.filter((month == experiment.offer_month) & experiment.takes_part)


def cohort_members(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Build one row per cohort customer and experiment arm, with a ``returned`` flag.

    Includes order counts and amounts for the ``prior``, ``base`` and ``offer`` months, defaulting to 0.
    """

    def value_in_month(month: int, column: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("order_month") == month, F.col(column))), F.lit(0)
        )

    periods = {
        "prior": experiment.prior_month,
        "base": experiment.base_month,
        "offer": experiment.offer_month,
    }
    agg_exprs = (
        value_in_month(month, f"month_{metric}").alias(f"{period}_{metric}")
        for period, month in periods.items()
        for metric in ("orders", "amount")
    )
    return (
        months.filter(
            experiment.takes_part & F.col("order_month").isin(*periods.values())
        )
        .groupBy("customer_id", "arm")
        .agg(*agg_exprs)
        .filter(F.col("base_orders") > 0)
        .withColumn("returned", F.col("offer_orders") > 0)
    )


def build_presence_flags(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Build 0/1 order flags per customer and arm: ``in_from`` (base month) and ``in_to`` (offer month)."""
    return (
        months.dropna(subset="arm")
        .groupBy("customer_id", "arm")
        .agg(
            has_order_in_month(experiment.base_month).cast("int").alias("in_from"),
            has_order_in_month(experiment.offer_month).cast("int").alias("in_to"),
        )
    )


def migration_matrix(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Count customers per arm and (``in_from``, ``in_to``) pair from ``build_presence_flags``.

    (1, 1) is retained, (1, 0) is lost, (0, 1) is new, and (0, 0) ordered in neither month.
    """
    flags = build_presence_flags(months, experiment)
    return flags.groupBy("in_from", "in_to", "arm").agg(
        F.count("*").alias("n_customers")
    )


def pivot_monthly_orders(
    months: DataFrame, start_month: int, end_month: int | None = None
) -> DataFrame:
    """Return ``orders_start`` and ``orders_next`` per customer and arm with orders in ``start_month``.

    ``end_month`` defaults to the following month of the year. Duplicate rows for a customer, arm
    and month fail the job, since picking either would give an incorrect result.
    """
    month = F.col("order_month")
    end_month_col = (
        next_month(F.lit(start_month)) if end_month is None else F.lit(end_month)
    )
    pivot_label = F.when(month == start_month, "orders_start").when(
        month == end_month_col, "orders_next"
    )
    duplicate_error = F.raise_error(
        F.concat_ws(" ", F.lit("repeated customer month:"), *MONTH_KEY)
    )
    monthly_orders = (
        filter_complete_months(months)
        .groupBy(*MONTH_KEY)
        .agg(F.max("month_orders").alias("month_orders"), F.count("*").alias("n_rows"))
        .filter(F.when(F.col("n_rows") == 1, True).otherwise(duplicate_error))
    )
    return (
        monthly_orders.withColumn("role", pivot_label)
        .groupBy("customer_id", "arm")
        .pivot("role", ["orders_start", "orders_next"])
        .sum("month_orders")
        .dropna(subset="orders_start")
        .fillna(0, ["orders_next"])
    )


def count_order_patterns(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Count cohort customers by arm and by their base-month and offer-month order counts."""
    return (
        pivot_monthly_orders(months, experiment.base_month, experiment.offer_month)
        .groupBy("arm", "orders_next", "orders_start")
        .agg(F.count("*").alias("n_customers"))
    )
