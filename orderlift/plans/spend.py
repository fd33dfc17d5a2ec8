"""Distribution statistics for monthly customer spend and ticket size. Each arm label is a separate group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.numbers import from_cents, round_half_even, to_cents
from orderlift.operators import outliers, quantiles, robust
from orderlift.plans.cohorts import filter_cohort_months, with_cohort_flag
from orderlift.plans.months import MONTH_KEY, filter_complete_months

MONTH_AND_ARM = ("order_month", "arm")
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def spend_cents() -> Column:
    """Return monthly spend in cents, so that quartiles and outlier fences are exact."""
    return to_cents(F.col("month_amount"))


def compute_spend_stats(
    months: DataFrame, group_cols: Sequence[str] = MONTH_AND_ARM
) -> DataFrame:
    """Compute the mean, median, min, max and standard deviation of monthly spend, to two decimals."""
    stats = _stats_to_rounded_amounts(
        quantiles.describe(filter_complete_months(months), group_cols, spend_cents())
    )
    stat_cols = ("mean_value", "median_value", "min_value", "max_value", "std_value")
    return stats.select(*group_cols, *stat_cols)


def compute_cohort_spend_stats(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Run ``compute_spend_stats`` separately for cohort and non-cohort customers."""
    return compute_spend_stats(
        with_cohort_flag(months, experiment), ["in_cohort", *MONTH_AND_ARM]
    )


def compute_cohort_ticket_stats(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute summary statistics and quartiles of the cohort's average ticket, to two decimals."""
    cohort = filter_complete_months(filter_cohort_months(months, experiment))
    return _stats_to_rounded_amounts(
        quantiles.describe(cohort, MONTH_AND_ARM, F.col("avg_ticket") * 100)
    )


def estimate_spend_quartiles(months: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact min and max of monthly spend in one aggregation."""
    estimates = F.percentile_approx(
        "month_amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY
    )
    quartile_cols = ("approx_q1", "approx_median", "approx_q3")
    return (
        filter_complete_months(months)
        .groupBy(*MONTH_AND_ARM)
        .agg(
            F.count("month_amount").alias("n_values"),
            F.min("month_amount").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quartile_cols)),
            F.max("month_amount").alias("max_value"),
        )
    )


def compute_spend_box_plot(months: DataFrame) -> DataFrame:
    """Compute box plot statistics for monthly spend."""
    box_stats = outliers.compute_box_plot(
        filter_complete_months(months), MONTH_AND_ARM, spend_cents()
    )
    return _cents_to_amounts(
        box_stats, "q1", "median_value", "q3", "whisker_low", "whisker_high"
    )


def find_spend_outliers(months: DataFrame) -> DataFrame:
    """Return the customer months whose spend falls outside the box plot whiskers."""
    monthly_spend = filter_complete_months(months).select(*MONTH_KEY, "month_amount")
    with_fences = outliers.with_outlier_fences(
        monthly_spend, MONTH_AND_ARM, spend_cents()
    )
    return _cents_to_amounts(
        with_fences.filter(F.col("side").isNotNull()), "fence_low", "fence_high"
    )


def compute_trimmed_spend(months: DataFrame) -> DataFrame:
    """Summarize monthly spend after iteratively trimming outliers until none remain."""
    trimmed = outliers.trim_outliers_iteratively(
        filter_complete_months(months), MONTH_AND_ARM, spend_cents()
    )
    return _cents_to_amounts(trimmed, "min_kept", "mean_kept", "max_kept")


def compute_robust_spend(months: DataFrame) -> DataFrame:
    """Compute a robust mean of monthly spend using the Huber M-estimator."""
    estimates = robust.estimate_huber_location(
        filter_complete_months(months), MONTH_AND_ARM, spend_cents()
    )
    return _cents_to_amounts(estimates, "median_value", "robust_scale", "robust_mean")


def zero_ticket_customers(months: DataFrame) -> DataFrame:
    """Return the customers whose order amounts sum to exactly zero in at least one month."""
    return months.filter(F.col("avg_ticket") == 0).select("customer_id").distinct()


def _stats_to_rounded_amounts(stats: DataFrame) -> DataFrame:
    """Convert cent statistics to amounts, removing floating-point error first so half cents round to even."""
    rounded_cents = {
        name: round_half_even(F.round(name, 6), 0) for name in quantiles.STATISTICS
    }
    return _cents_to_amounts(stats.withColumns(rounded_cents), *rounded_cents)


def _cents_to_amounts(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: from_cents(F.col(name)) for name in columns})
