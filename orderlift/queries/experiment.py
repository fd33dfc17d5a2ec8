"""A/B test queries for the January offer: arm balance checks and lift estimates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlift.experiment import JANUARY_OFFER
from orderlift.jobs import analysis, end_to_end
from orderlift.operators import resampling
from orderlift.plans import balance, campaign, cohorts, lift, months, quality
from orderlift.queries.common import (
    LOAD_DATE,
    new_job_folder,
    read_customer_months,
    save_joined_orders,
)
from orderlift.sources.tables import read_files, read_inputs, read_table
from orderlift.workspace import new_temp_path


def experiment_analysis(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Save the joined orders, run the full analysis job on them, and return the lift results."""
    store = new_job_folder(spark, "analysis")
    save_joined_orders(data_dir, store, load_date)
    return analysis.analyse(store)


def files_to_verdict(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Run the restartable end-to-end pipeline from source files to lift results."""
    files = read_files(spark, data_dir)
    return end_to_end.run_pipeline(files, new_temp_path(spark, "verdict"), load_date)


def ab_lift(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = lift.METRICS
) -> DataFrame:
    """Compute the lift results directly from the inputs, without saving any output."""
    return lift.compute_returning_customer_lift(
        read_customer_months(spark, data_dir), metrics=metrics
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of ordering customers per month and arm, and overall."""
    return balance.count_distinct_customers(read_customer_months(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ordering customers per arm by day, by month and overall."""
    return balance.estimate_distinct_customers(read_inputs(spark, data_dir))


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of ordering customers in the two arms for each month."""
    return balance.arm_balance(read_customer_months(spark, data_dir))


def arm_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each month's ordering customers for sample ratio mismatch against the assignments."""
    assignments = read_table(spark, data_dir, "ab_assignments")
    return balance.arm_proportion_test(
        read_customer_months(spark, data_dir), assignments
    )


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for an increase in the target arm, per customer metric and month."""
    return lift.run_monthly_tests(read_customer_months(spark, data_dir))


def retention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether retention of December customers is higher in the target arm."""
    return lift.retention_lift(read_customer_months(spark, data_dir))


def intent_to_treat_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the January lift over all assigned consumers, whether or not they ordered."""
    return lift.compute_intent_to_treat_lift(read_inputs(spark, data_dir))


def lift_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift excluding spend outliers, to check whether a few customers drive the result."""
    return lift.lift_without_outliers(read_customer_months(spark, data_dir))


def lift_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift after deduplicating orders and customers and dropping conflicting assignments."""
    deduplicated = quality.deduplicate_inputs(read_inputs(spark, data_dir))
    return lift.compute_returning_customer_lift(months.customer_months(deduplicated))


def lift_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per merchant, controlling the false discovery rate."""
    return lift.lift_by_merchant(read_inputs(spark, data_dir))


def detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's minimum detectable effect and the sample size needed for a 2% lift."""
    return lift.detectable_lift(read_customer_months(spark, data_dir))


def lift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend lift, segmented by December order frequency."""
    return lift.lift_by_segment(read_customer_months(spark, data_dir))


def covariate_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the January lift with each customer's December as a covariate to reduce variance."""
    return lift.covariate_adjusted_lift(read_customer_months(spark, data_dir))


def order_value_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether average order value is higher in the target arm."""
    return lift.order_value_lift(read_customer_months(spark, data_dir))


def spend_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank-sum test on the January spend of returning customers."""
    return lift.spend_rank_sum_test(read_customer_months(spark, data_dir))


def spend_quantile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend quantiles between the arms."""
    return lift.spend_quantile_lift(read_customer_months(spark, data_dir))


def cumulative_daily_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative spend lift by day through January."""
    return lift.cumulative_daily_lift(read_inputs(spark, data_dir))


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each lift by resampling returning customers."""
    returning_customers = cohorts.returning_customers(
        read_customer_months(spark, data_dir)
    )
    return resampling.bootstrap_lift(returning_customers, lift.METRICS, JANUARY_OFFER)


def permutation_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-sided permutation test on the arm labels of returning customers."""
    returning_customers = cohorts.returning_customers(
        read_customer_months(spark, data_dir)
    )
    return resampling.permutation_test(returning_customers, lift.METRICS, JANUARY_OFFER)


def campaign_return(
    spark: SparkSession,
    data_dir: str,
    margin: float = 0.2,
    cost_per_customer: float = 0.25,
    cost_per_order: float = 1.0,
) -> DataFrame:
    """Compute the offer's return net of cost, overall and by December order frequency."""
    inputs = read_inputs(spark, data_dir)
    return campaign.campaign_return(inputs, margin, cost_per_customer, cost_per_order)


def assign_next_experiment(
    spark: SparkSession, data_dir: str, target_share: float = 0.5, seed: int = 42
) -> DataFrame:
    """Save new arm assignments, stratified by January orders, with linked accounts in one arm."""
    assignments = campaign.assign_arms(read_inputs(spark, data_dir), target_share, seed)
    return new_job_folder(spark, "assign").table(
        "next_assignments", lambda: assignments
    )
