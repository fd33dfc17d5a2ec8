"""Lift analysis for the offer: the primary significance test and robustness checks."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.numbers import from_cents, relative_change
from orderlift.operators import outliers, quantiles, significance
from orderlift.operators.joins import join_lookup
from orderlift.operators.reshape import pad_with_range
from orderlift.operators.significance import compare_means, with_significance
from orderlift.plans.audience import CUSTOMER_KEY, build_memberships, normalize_orders
from orderlift.plans.cohorts import cohort_members, returning_customers
from orderlift.plans.months import (
    aggregate_orders,
    join_totals_to_arms,
    filter_complete_months,
)
from orderlift.plans.spend import spend_cents
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

METRICS = ("month_amount", "month_orders")
TEST_COLUMNS = (
    "n_control",
    "n_target",
    "mean_control",
    "mean_target",
    "lift",
    "t_stat",
    "dof",
    "p_value",
)
# Customers with this many base-month orders or more form one segment.
MAX_SEGMENT = 5
MAX_DAYS_IN_MONTH = 31


def compute_returning_customer_lift(
    months: DataFrame,
    experiment: Experiment = JANUARY_OFFER,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Test whether returning cohort customers spend and order more in the target arm.

    Only returning customers are compared, so any effect on retention is excluded; see
    ``retention_lift`` and ``compute_intent_to_treat_lift``. Any numeric column can be a metric.
    """
    results = compare_means(
        returning_customers(months, experiment), metrics, experiment
    )
    return _format_test_results(results, experiment, "metric")


def run_monthly_tests(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Run Welch's t-test per metric and month. Months before the offer should show no difference."""
    customers = filter_complete_months(months).filter(experiment.takes_part)
    results = compare_means(
        customers, [*METRICS, "avg_ticket"], experiment, by=["order_month"]
    )
    return with_significance(results, experiment).drop("lift", "significant")


def retention_lift(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Test whether the cohort's retention rate is higher in the target arm."""
    members = cohort_members(months, experiment)
    return with_significance(
        significance.compare_rates(members, "returned", experiment), experiment
    )


def compute_intent_to_treat_lift(
    inputs: Inputs, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute lift over all assigned consumers, counting those without orders as zero."""
    outcomes = (
        _get_experiment_members(inputs, experiment)
        .join(
            aggregate_orders(_get_offer_month_orders(inputs, experiment), CUSTOMER_KEY),
            "customer_id",
            "left",
        )
        .fillna(0, ["cents", "n_orders"])
        .withColumn("month_amount", from_cents(F.col("cents") * F.col("copies")))
        .withColumn("month_orders", F.col("n_orders") * F.col("copies"))
    )
    return _format_test_results(
        compare_means(outcomes, METRICS, experiment), experiment, "metric"
    )


def lift_without_outliers(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute returning-customer lift excluding spend outliers, detected with both arms pooled."""
    returning = returning_customers(months, experiment).select(
        "order_month", "arm", *METRICS
    )
    flagged = outliers.with_outlier_fences(returning, ["order_month"], spend_cents())
    is_outlier = F.col("side").isNotNull()
    outlier_counts = {
        f"removed_{arm}": F.count_if(in_arm & is_outlier)
        for arm, in_arm in experiment.arms.items()
    }
    masked = flagged.withColumns(
        {name: F.when(~is_outlier, F.col(name)) for name in METRICS}
    )
    results = compare_means(masked, METRICS, experiment, also=outlier_counts)
    return _format_test_results(results, experiment, "metric", *outlier_counts)


def lift_by_segment(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute spend lift by base-month order frequency, with Holm correction for multiple testing."""
    segment = F.least("base_orders", F.lit(MAX_SEGMENT)).cast("int")
    members = cohort_members(months, experiment).withColumn("segment", segment)
    results = compare_means(members, ["offer_amount"], experiment, by=["segment"])
    adjusted = significance.with_holm_adjustment(
        results.select("segment", *TEST_COLUMNS)
    )
    return with_significance(adjusted, experiment, deciding="p_adjusted")


def covariate_adjusted_lift(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute cohort lift using each customer's base-month metrics as covariates (CUPED)."""
    outcome_covariate_pairs = {
        "month_amount": ("offer_amount", "base_amount"),
        "month_orders": ("offer_orders", "base_orders"),
    }
    members = cohort_members(months, experiment)
    results = significance.compare_adjusted_means(
        members, outcome_covariate_pairs, experiment
    )
    return _format_test_results(results, experiment, "metric", "theta")


def order_value_lift(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Test whether returning customers' average order value is higher in the target arm."""
    returning = returning_customers(months, experiment)
    results = significance.compare_ratios(
        returning, "month_amount", "month_orders", experiment
    )
    return with_significance(results, experiment)


def spend_rank_sum_test(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compare returning customers' spend with a rank-sum test, which is robust to long tails."""
    returning = returning_customers(months, experiment)
    return with_significance(
        significance.compare_ranks(returning, spend_cents(), experiment), experiment
    )


def spend_quantile_lift(
    months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute the difference between arms at percentiles 1 to 99 of returning customers' spend."""
    returning = returning_customers(months, experiment)
    percentiles = quantiles.compute_percentiles(returning, ["arm"], spend_cents())
    spend_exprs = (
        from_cents(F.max(F.when(in_arm, F.col("quantile")))).alias(f"spend_{arm}")
        for arm, in_arm in experiment.arms.items()
    )
    spend_control = F.col("spend_control")
    spend_target = F.col("spend_target")
    return (
        pad_with_range(percentiles, "pct", 99)
        .groupBy("pct")
        .agg(*spend_exprs)
        .withColumn("difference", F.round(spend_target - spend_control, 6))
        .withColumn("lift", F.round(relative_change(spend_target, spend_control), 6))
    )


def cumulative_daily_lift(
    inputs: Inputs, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Test cumulative spend lift at the end of each day, without correcting for sequential testing."""
    month = experiment.month_of(F.col("order_ts"))
    # Map the whole base month to day 0, so a customer has at most 32 rows.
    day = F.when(month == experiment.base_month, 0).when(
        month == experiment.offer_month, F.dayofmonth("order_ts")
    )
    orders = normalize_orders(inputs.orders).withColumn("day", day).dropna(subset="day")
    totals = join_totals_to_arms(
        aggregate_orders(orders, ["customer_id", "day"]),
        _get_experiment_members(inputs, experiment),
    )

    window = Window.partitionBy("customer_id", "arm").orderBy("day")
    running_totals = totals.select(
        "arm",
        "day",
        (F.min("day").over(window) == 0).alias("in_cohort"),
        from_cents(F.sum(F.when(F.col("day") > 0, F.col("cents"))).over(window)).alias(
            "spend"
        ),
        (F.lead("day", default=MAX_DAYS_IN_MONTH + 1).over(window) - 1).alias("until"),
    ).filter(F.col("in_cohort") & (F.col("day") > 0))
    daily = running_totals.withColumn(
        "day_of_month", F.explode(F.sequence("day", "until"))
    )
    results = compare_means(
        pad_with_range(daily, "day_of_month", MAX_DAYS_IN_MONTH),
        ["spend"],
        experiment,
        by=["day_of_month"],
    )
    return _format_test_results(results, experiment, "day_of_month")


def lift_by_merchant(
    inputs: Inputs, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compute spend lift per merchant over all assigned consumers.

    Consumers with no orders at a merchant count as zero spend there. The significance test
    controls the false discovery rate across merchants.
    """
    members = materialize(_get_experiment_members(inputs, experiment))
    arm_sizes = members.agg(
        *(F.count_if(in_arm).alias(arm) for arm, in_arm in experiment.arms.items())
    )
    orders = _get_offer_month_orders(inputs, experiment).dropna(subset="merchant_id")
    purchases = materialize(aggregate_orders(orders, [*CUSTOMER_KEY, "merchant_id"]))
    results = significance.compare_sparse_means(
        join_lookup(purchases, members, CUSTOMER_KEY, spread_by=["merchant_id"]),
        from_cents(F.col("cents") * F.col("copies")),
        arm_sizes.first().asDict(),
        experiment,
        by=["merchant_id"],
    )
    adjusted = significance.with_false_discovery_rate(
        results.select("merchant_id", *TEST_COLUMNS)
    )
    return with_significance(adjusted, experiment, deciding="q_value")


def detectable_lift(
    months: DataFrame,
    experiment: Experiment = JANUARY_OFFER,
    power: float = 0.8,
    desired_lift: float = 0.02,
) -> DataFrame:
    """Compute the minimum detectable effect and required sample size for a test on the whole cohort.

    ``detectable_lift`` is the smallest true lift detectable at this cohort size and ``power``.
    ``members_needed`` is the sample size needed to detect ``desired_lift`` at the current arm ratio.
    """
    members = cohort_members(months, experiment).withColumnsRenamed(
        {"offer_amount": "month_amount", "offer_orders": "month_orders"}
    )
    z_sum = NormalDist().inv_cdf(1 - experiment.alpha) + NormalDist().inv_cdf(power)
    diff_variance = F.try_divide("var_control", "n_control") + F.try_divide(
        "var_target", "n_target"
    )
    mde = F.when(
        F.col("mean_control") > 0, z_sum * F.sqrt(diff_variance) / F.col("mean_control")
    )
    n_members = F.col("n_control") + F.col("n_target")
    n_required = n_members * (mde / desired_lift) ** 2
    return compare_means(members, METRICS, experiment).select(
        "metric",
        n_members.alias("n_members"),
        "mean_control",
        mde.alias("detectable_lift"),
        F.when(n_required < 2.0**63, F.ceil(n_required)).alias("members_needed"),
    )


def _get_experiment_members(inputs: Inputs, experiment: Experiment) -> DataFrame:
    return build_memberships(inputs.consumers, inputs.assignments).filter(
        experiment.takes_part
    )


def _get_offer_month_orders(inputs: Inputs, experiment: Experiment) -> DataFrame:
    in_offer_month = experiment.month_of(F.col("order_ts")) == experiment.offer_month
    return normalize_orders(inputs.orders).filter(in_offer_month)


def _format_test_results(
    results: DataFrame, experiment: Experiment, *leading_cols: str
) -> DataFrame:
    return with_significance(results.select(*leading_cols, *TEST_COLUMNS), experiment)
