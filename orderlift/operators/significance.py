"""Significance tests that compare a target arm with a control arm.

Every test computes a few summary statistics in one aggregation and derives the test statistic from
them. P-values are one-sided (target greater) unless stated otherwise, and are left unrounded for
``with_significance``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import Experiment
from orderlift.functions.distributions import normal_upper_tail, student_upper_tail
from orderlift.functions.numbers import nan_to_null, relative_change
from orderlift.operators.ordering import with_running_aggregates
from orderlift.operators.reshape import NamedColumns, aggregate_to_rows, alias_columns
from orderlift.workspace import materialize

P_VALUE_DECIMALS = 6
# A result this small relative to its input terms is floating-point error and is treated as zero.
_ZERO_TOLERANCE = 1e-13


def with_significance(
    results: DataFrame, experiment: Experiment, deciding: str = "p_value"
) -> DataFrame:
    """Add ``significant`` from the unrounded p-value (false if null), then round the p-values."""
    significant = F.coalesce(F.col(deciding) < experiment.alpha, F.lit(False))
    rounded = {name: F.round(name, P_VALUE_DECIMALS) for name in ("p_value", deciding)}
    return results.withColumns({**rounded, "significant": significant})


def compare_means(
    df: DataFrame,
    metrics: Sequence[str],
    experiment: Experiment,
    by: Sequence[str] = (),
    also: NamedColumns | None = None,
) -> DataFrame:
    """Compute the lift and Welch's t-test for each metric, given one row per customer.

    Missing values are skipped. Without ``by``, returns one row per metric even for empty input.
    ``also`` holds extra aggregates to compute in the same pass.
    """

    def build_moments(metric: str) -> NamedColumns:
        value = nan_to_null(F.col(metric).cast("double"))
        return {
            **(also or {}),
            **_aggregate_per_arm(experiment, "n", F.count, value),
            **_aggregate_per_arm(experiment, "mean", _mean, value),
            **_aggregate_per_arm(experiment, "var", _variance, value),
        }

    aggregates = {name: build_moments(name) for name in metrics}
    return welch_test(aggregate_to_rows(df, "metric", aggregates, by))


def compare_sparse_means(
    df: DataFrame,
    value: Column,
    arm_sizes: Mapping[str, int],
    experiment: Experiment,
    by: Sequence[str],
) -> DataFrame:
    """Like ``compare_means``, but count arm members with no row in a group as zero.

    Zeros do not affect a sum, so the ``control`` and ``target`` sizes suffice without zero-filling.
    """
    aggregates = {}
    for arm, in_arm in experiment.arms.items():
        size = F.lit(arm_sizes[arm]).cast("long")
        arm_value = F.when(in_arm, value).otherwise(0.0)
        mean = F.try_divide(_mean(arm_value) * F.count(arm_value), size)
        sum_sq = F.sum(arm_value * arm_value)
        centered_sum_sq = sum_sq - size * mean**2
        variance = F.when(
            centered_sum_sq > _ZERO_TOLERANCE * sum_sq, centered_sum_sq / (size - 1)
        ).otherwise(0.0)
        aggregates |= {
            f"n_{arm}": size,
            f"mean_{arm}": mean,
            f"var_{arm}": F.when(size > 1, variance),
        }
    return welch_test(df.groupBy(*by).agg(*alias_columns(aggregates)))


def compare_adjusted_means(
    df: DataFrame, metrics: Mapping[str, tuple[str, str]], experiment: Experiment
) -> DataFrame:
    """Compare the means of ``y - theta * (x - mean(x))`` for each named column pair (y, x).

    ``theta`` is the pooled regression slope. If ``x`` predates the experiment, the adjustment
    reduces variance without biasing the difference (CUPED; Deng et al., WSDM 2013).
    """

    def build_moments(outcome: Column, covariate: Column) -> NamedColumns:
        covariate_var = _variance(covariate)
        theta = F.when(
            covariate_var > 0, F.covar_samp(outcome, covariate) / covariate_var
        ).otherwise(0.0)

        def adjusted_mean(y: Column, x: Column) -> Column:
            return _mean(y) - theta * (F.avg(x) - F.avg(covariate))

        def adjusted_variance(y: Column, x: Column) -> Column:
            return _residual_variance(y, x, theta)

        return {
            "theta": theta,
            **_aggregate_per_arm(experiment, "n", F.count, outcome),
            **_aggregate_per_arm(experiment, "mean", adjusted_mean, outcome, covariate),
            **_aggregate_per_arm(
                experiment, "var", adjusted_variance, outcome, covariate
            ),
        }

    aggregates = {
        name: build_moments(F.col(y), F.col(x)) for name, (y, x) in metrics.items()
    }
    return welch_test(aggregate_to_rows(df, "metric", aggregates))


def welch_test(moments: DataFrame) -> DataFrame:
    """Add ``lift``, ``t_stat``, ``dof`` and ``p_value`` from each arm's count, mean and variance.

    The test result is null if an arm has fewer than two values, or if both have zero variance.
    """
    n_control = F.col("n_control")
    n_target = F.col("n_target")
    se_sq_control = F.try_divide("var_control", n_control)
    se_sq_target = F.try_divide("var_target", n_target)
    effect_var = F.when(se_sq_control + se_sq_target > 0, se_sq_control + se_sq_target)
    satterthwaite_denom = F.try_divide(
        se_sq_control**2, n_control - 1
    ) + F.try_divide(se_sq_target**2, n_target - 1)
    return moments.withColumns(
        {
            "lift": relative_change(F.col("mean_target"), F.col("mean_control")),
            "t_stat": (F.col("mean_target") - F.col("mean_control"))
            / F.sqrt(effect_var),
            "dof": F.try_divide(effect_var**2, satterthwaite_denom),
        }
    ).withColumn("p_value", student_upper_tail(F.col("t_stat"), F.col("dof")))


def compare_rates(df: DataFrame, flag_col: str, experiment: Experiment) -> DataFrame:
    """Run a pooled two-proportion z-test on a boolean column and return a single row."""
    counts = df.agg(
        *alias_columns(_aggregate_per_arm(experiment, "n", F.count, F.col(flag_col))),
        *alias_columns(
            _aggregate_per_arm(experiment, flag_col, F.count_if, F.col(flag_col))
        ),
    )
    n_control = F.col("n_control")
    n_target = F.col("n_target")
    successes_control = F.col(f"{flag_col}_control")
    successes_target = F.col(f"{flag_col}_target")
    rate_control = F.try_divide(successes_control, n_control)
    rate_target = F.try_divide(successes_target, n_target)
    pooled_rate = F.try_divide(
        successes_control + successes_target, n_control + n_target
    )
    pooled_var = pooled_rate * (1 - pooled_rate)
    effect_var = F.try_divide(pooled_var, n_control) + F.try_divide(
        pooled_var, n_target
    )
    lift = relative_change(rate_target, rate_control)
    output_cols = {
        "rate_control": rate_control,
        "rate_target": rate_target,
        "lift": lift,
    }
    return _z_test(counts, output_cols, rate_target - rate_control, effect_var)


def compare_ratios(
    df: DataFrame, numerator: str, denominator: str, experiment: Experiment
) -> DataFrame:
    """Run a z-test on a ratio of two sums, such as spend per order, and return a single row.

    The variance uses the delta method, because the randomisation unit is the row rather than the
    unit counted by the denominator.
    """

    def ratio(num: Column, denom: Column) -> Column:
        return F.try_divide(_mean(num), F.avg(denom))

    def ratio_variance(num: Column, denom: Column) -> Column:
        residual_var = _residual_variance(num, denom, ratio(num, denom))
        return F.try_divide(residual_var, F.count(num) * F.avg(denom) ** 2)

    ratio_cols = F.col(numerator), F.col(denominator)
    stats = df.agg(
        *alias_columns(_aggregate_per_arm(experiment, "n", F.count, ratio_cols[0])),
        *alias_columns(_aggregate_per_arm(experiment, "ratio", ratio, *ratio_cols)),
        *alias_columns(
            _aggregate_per_arm(experiment, "var", ratio_variance, *ratio_cols)
        ),
    )
    ratio_control = F.col("ratio_control")
    ratio_target = F.col("ratio_target")
    effect_var = F.col("var_control") + F.col("var_target")
    output_cols = {
        "lift": relative_change(ratio_target, ratio_control),
        "std_error": F.sqrt(effect_var),
    }
    return _z_test(stats, output_cols, ratio_target - ratio_control, effect_var).drop(
        "var_control", "var_target"
    )


def compare_ranks(df: DataFrame, value: Column, experiment: Experiment) -> DataFrame:
    """Run a Mann-Whitney U test (normal approximation, tie-corrected) and return a single row.

    U is computed from a running count of control rows over the distinct values, which avoids a
    cross join.
    """
    values = (
        df.filter(experiment.takes_part).select("arm", value.alias("value")).dropna()
    )
    counts = values.groupBy("value").agg(
        *(F.count_if(in_arm).alias(arm) for arm, in_arm in experiment.arms.items())
    )
    running_counts = with_running_aggregates(counts, [], ["value"], {"control": F.sum})
    wins_per_row = F.coalesce("control_before", F.lit(0)) + F.col("control") / 2
    tie_size = (F.col("control") + F.col("target")).cast("double")
    stats = running_counts.agg(
        *(
            F.coalesce(F.sum(arm), F.lit(0)).alias(f"n_{arm}")
            for arm in experiment.arms
        ),
        F.sum(F.col("target") * wins_per_row).alias("_wins"),
        F.when(F.count("*") > 1, F.sum(tie_size**3 - tie_size)).alias("_ties"),
    )
    n = (F.col("n_control") + F.col("n_target")).cast("double")
    n_pairs = F.nullif(
        F.col("n_control").cast("double") * F.col("n_target"), F.lit(0.0)
    )
    u_stat = F.when(n_pairs.isNotNull(), F.col("_wins"))
    u_var = n_pairs / 12 * (n + 1 - F.try_divide("_ties", n * (n - 1)))
    output_cols = {"u_stat": u_stat, "win_probability": u_stat / n_pairs}
    return _z_test(stats, output_cols, u_stat - n_pairs / 2, u_var).drop(
        "_wins", "_ties"
    )


def with_holm_adjustment(results: DataFrame) -> DataFrame:
    """Add ``p_adjusted``, Holm's step-down correction, to a small table with one row per test."""
    p_value = F.col("p_value")
    window = Window.orderBy(p_value.asc_nulls_last())
    n_remaining = F.count(p_value).over(
        window.rangeBetween(0, Window.unboundedFollowing)
    )
    p_adjusted = F.when(
        p_value.isNotNull(), F.least(F.max("_step").over(window), F.lit(1.0))
    )
    return (
        results.withColumn("_step", p_value * n_remaining)
        .withColumn("p_adjusted", p_adjusted)
        .drop("_step")
    )


def with_false_discovery_rate(results: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg correction. Scales to any number of tests."""
    p_value = F.col("p_value")
    # Materialize first: a retried task could round p-values differently and change the sort order.
    flagged_df = materialize(results).withColumn("_n", p_value.isNotNull().cast("long"))
    rank = F.coalesce("_n_before", F.lit(0)) + 1
    ranked_df = with_running_aggregates(
        flagged_df, [], [p_value.asc_nulls_last()], {"_n": F.sum}
    ).withColumns({"_rank": rank, "_step": p_value * F.col("_n_total") / rank})
    running_min_df = with_running_aggregates(
        ranked_df, [], [F.desc("_rank")], {"_step": F.min}
    )
    q_value = F.when(p_value.isNotNull(), F.least("_step", "_step_before"))
    return running_min_df.select(*results.columns, q_value.alias("q_value"))


def _z_test(
    stats: DataFrame, output_cols: NamedColumns, effect: Column, variance: Column
) -> DataFrame:
    results = stats.withColumns(
        {**output_cols, "z_stat": F.try_divide(effect, F.sqrt(variance))}
    )
    return results.withColumn("p_value", normal_upper_tail(F.col("z_stat")))


def _aggregate_per_arm(
    experiment: Experiment,
    prefix: str,
    agg_func: Callable[..., Column],
    *values: Column,
) -> NamedColumns:
    return {
        f"{prefix}_{arm}": agg_func(*(F.when(in_arm, value) for value in values))
        for arm, in_arm in experiment.arms.items()
    }


def _mean(value: Column) -> Column:
    """Return the mean, or exactly 0 if the values cancel out within floating-point tolerance."""
    magnitude = F.greatest(F.abs(F.min(value)), F.abs(F.max(value)))
    return F.when(F.abs(F.avg(value)) <= _ZERO_TOLERANCE * magnitude, 0.0).otherwise(
        F.avg(value)
    )


def _variance(value: Column) -> Column:
    """Return the sample variance, which is exactly 0 if all values are equal."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("double")


def _residual_variance(y: Column, x: Column, slope: Column) -> Column:
    """Return the sample variance of ``y - slope * x``, where ``slope`` is itself an aggregate."""
    variance_sum = _variance(y) + slope**2 * _variance(x)
    variance = variance_sum - 2 * slope * F.covar_samp(y, x)
    return F.when(
        (variance_sum == 0) | (variance <= _ZERO_TOLERANCE * variance_sum), 0.0
    ).otherwise(variance)
