"""Significance tests: degenerate samples, symmetry, and resampling against reference results."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.operators import draws, resampling, significance
from orderlift.queries import experiment, sql
from tests.compare import assert_same_rows, run_sql
from tests.support import table

SWAPPED_ARMS = Experiment(control="target", target="control")
SAMPLES = st.lists(st.integers(-5, 30).map(float), min_size=2, max_size=12)


def arms(spark, control, target):
    rows = [
        *(("control", v) for v in control),
        *(("target", v) for v in target),
        ("other", 1e6),
    ]
    return table(spark, rows, "arm string, v double").repartition(3)


def run_welch_test(spark, control, target, config=JANUARY_OFFER):
    result_df = significance.compare_means(arms(spark, control, target), ["v"], config)
    return significance.with_significance(result_df, config).first()


@pytest.mark.parametrize(
    ("control", "target"),
    [
        ([], [1.0, 2.0]),
        ([1.0], [1.0, 2.0]),
        ([1.0, None], [1.0, 2.0]),
        ([0.1] * 17, [0.7] * 23),
    ],
)
def test_welch_statistics_are_null_for_small_samples_or_zero_variance(
    spark, control, target
):
    row = run_welch_test(spark, control, target)
    assert (row.t_stat, row.dof, row.p_value, row.significant) == (
        None,
        None,
        None,
        False,
    )


def test_lift_is_null_when_control_mean_is_zero(spark):
    row = run_welch_test(spark, [0.1, 0.2, -0.3], [1.0, 2.0])
    assert (row.mean_control, row.lift) == (0.0, None)
    assert row.p_value is not None


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(control=SAMPLES.filter(lambda values: len(set(values)) > 1), target=SAMPLES)
def test_swapping_arms_gives_complementary_p_value(spark, control, target):
    p_value_sum = (
        run_welch_test(spark, control, target).p_value
        + run_welch_test(spark, control, target, SWAPPED_ARMS).p_value
    )
    assert p_value_sum == pytest.approx(1, abs=2e-6)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(control=SAMPLES, target=SAMPLES)
def test_mann_whitney_u_matches_pairwise_comparison(spark, control, target):
    df = arms(spark, control, target)
    row = significance.compare_ranks(df, F.col("v"), JANUARY_OFFER).first()
    assert row.u_stat == sum((t > c) + (t == c) / 2 for t in target for c in control)
    assert (row.z_stat is None) == (len({*control, *target}) == 1)


def test_significance_uses_unrounded_p_value(spark):
    p_values_df = table(spark, [(0.0499999,), (0.05,)], "p_value double")
    assert_same_rows(
        significance.with_significance(p_values_df, JANUARY_OFFER),
        [(0.05, True), (0.05, False)],
    )


def test_holm_adjustment_handles_ties_and_null_p_values(spark):
    expected = [
        (0.01, 0.05),
        (0.01, 0.05),
        (0.012, 0.05),
        (0.6, 1.0),
        (0.7, 1.0),
        (None, None),
    ]
    p_values_df = table(spark, [row[:1] for row in expected], "p_value double")
    assert_same_rows(significance.with_holm_adjustment(p_values_df), expected)


def test_perfect_covariate_or_constant_ratio_has_zero_variance(spark):
    rows = [
        (arm, 10.1 * n, float(n)) for arm in ("control", "target") for n in range(1, 9)
    ]
    df = table(spark, rows, "arm string, y double, x double")
    adjusted = significance.compare_adjusted_means(
        df, {"y": ("y", "x")}, JANUARY_OFFER
    ).first()
    assert (adjusted.theta, adjusted.p_value) == (pytest.approx(10.1), None)
    ratios = significance.compare_ratios(df, "y", "x", JANUARY_OFFER).first()
    assert (ratios.std_error, ratios.z_stat, ratios.p_value) == (0.0, None, None)


@pytest.mark.parametrize("replace", [True, False])
def test_block_draw_counts_sum_to_sample_size(replace):
    sizes = [draws.BLOCK_ROWS] * 4 + [17]
    draw_counts = [
        draws.sample_block_sums(
            np.ones((size, 1), int), block, sum(sizes), 5000, replace, 200, [1]
        )
        for block, size in enumerate(sizes)
    ]
    assert (sum(draw_counts) == 5000).all()
    expected = [5000 * size / sum(sizes) for size in sizes]
    assert [counts.mean() for counts in draw_counts] == pytest.approx(
        expected, rel=0.07
    )


def test_block_sampling_supports_populations_above_numpy_limit():
    ones = np.ones((draws.BLOCK_ROWS, 1), int)
    draw_counts = draws.sample_block_sums(
        ones, 12_345, 10**11, 5 * 10**10, False, 2000, [1]
    )
    assert draw_counts.mean() == pytest.approx(draws.BLOCK_ROWS / 2, rel=0.005)
    assert draw_counts.var() == pytest.approx(draws.BLOCK_ROWS / 4, rel=0.15)


@pytest.mark.parametrize(("n_left", "n_right"), [(3, 10**10), (2, 10**12)])
def test_split_matches_expected_distribution_above_numpy_limit(n_left, n_right):
    sample_sizes = np.full(40_000, n_right // 10)
    left_counts = draws._split(
        np.random.default_rng(1), n_left, n_right, sample_sizes, replace=False
    )
    expected = [
        math.comb(n_left, k) * 0.1**k * 0.9 ** (n_left - k) for k in range(n_left + 1)
    ]
    frequencies = np.bincount(left_counts, minlength=n_left + 1) / len(left_counts)
    assert frequencies == pytest.approx(expected, abs=0.006)


def test_permutation_p_value_approximates_exact_test(spark):
    control = [1.0, 1.0, 2.0, 2.0, 3.0, 1.0]
    target = [1.0, 2.0, 3.0, 3.0, 2.0]
    exact_p_value = np.mean(
        [sum(subset) >= sum(target) for subset in combinations(control + target, 5)]
    )
    row = resampling.permutation_test(
        arms(spark, control, target), ["v"], JANUARY_OFFER
    ).first()
    assert row.approx_p_value == pytest.approx(exact_p_value, abs=0.04)


def test_resampling_handles_degenerate_samples(spark):
    def run_resampling(method, control, target):
        return method(arms(spark, control, target), ["v"], JANUARY_OFFER).first()[1:]

    assert run_resampling(resampling.bootstrap_lift, [], []) == (0, 0, None, None, None)
    assert run_resampling(resampling.bootstrap_lift, [2.0], [1.0, 5.0]) == (
        1,
        2,
        0.5,
        None,
        None,
    )
    assert run_resampling(resampling.bootstrap_lift, [-3.0, 2.0], [1.0, 5.0]) == (
        2,
        2,
        None,
        None,
        None,
    )
    assert run_resampling(resampling.permutation_test, [], [1.0]) == (0, 1, None, None)
    assert run_resampling(resampling.permutation_test, [1.0], []) == (1, 0, None, None)
    assert run_resampling(resampling.permutation_test, [1.0], [1.0]) == (1, 1, 0.0, 1.0)


@pytest.mark.usefixtures("as_if_large")
def test_multi_block_resampling_matches_theory_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    control, target = (rng.normal(mean, 20, 7000).round(2) for mean in (100, 100.3))
    df = arms(spark, control, target)
    std_error = np.sqrt((control.var() + target.var()) / 7000)

    interval = resampling.bootstrap_lift(df, ["v"], JANUARY_OFFER).first()
    assert (
        interval
        == resampling.bootstrap_lift(df.repartition(7), ["v"], JANUARY_OFFER).first()
    )
    assert interval.lift_high - interval.lift_low == pytest.approx(
        3.92 * std_error / 100, rel=0.1
    )
    permutation_result = resampling.permutation_test(df, ["v"], JANUARY_OFFER).first()
    assert permutation_result.approx_p_value == pytest.approx(
        run_welch_test(spark, control, target).p_value, abs=0.04
    )


def test_resampling_queries_match_numpy_reference(spark, data_dir):
    intervals, permutation_results = (
        {row.metric: row for row in query(spark, data_dir).collect()}
        for query in (
            experiment.bootstrap_lift_interval,
            experiment.permutation_lift_test,
        )
    )
    rng = np.random.default_rng(6)
    for metric in ("month_amount", "month_orders"):
        statement = f"SELECT arm, {metric} FROM ({sql.load_sql('returning_customers')}) ORDER BY 2"
        _, rows = run_sql(statement, data_dir)
        control, target = arm_samples = [
            np.array([value for arm, value in rows if arm == name])
            for name in JANUARY_OFFER.arms
        ]
        means = [
            rng.choice(values, (10_000, len(values))).mean(axis=1)
            for values in arm_samples
        ]
        low, high = np.percentile(means[1] / means[0] - 1, [2.5, 97.5])
        assert intervals[metric].lift == pytest.approx(
            target.mean() / control.mean() - 1
        )
        assert intervals[metric][-2:] == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )

        shuffled = rng.permuted(
            np.tile(np.concatenate([control, target]), (10_000, 1)), axis=1
        )
        expected_p_value = (
            shuffled[:, : len(target)].sum(axis=1) >= target.sum() - 1e-6
        ).mean()
        assert permutation_results[metric].difference == pytest.approx(
            target.mean() - control.mean()
        )
        assert permutation_results[metric].approx_p_value == pytest.approx(
            expected_p_value, abs=0.03
        )
