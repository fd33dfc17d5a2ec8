"""Test quantiles, box plots, outlier trimming and the Huber estimator against NumPy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlift.operators import outliers, quantiles, robust
from orderlift.queries import spend, sql
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_folder
from tests.support import table

RNG = np.random.default_rng(4)
GROUPS = {
    "long tail": np.rint(RNG.lognormal(5, 1.5, 600)),
    "both tails": np.rint(RNG.standard_cauchy(200) * 50),
    "mostly equal": np.array([7.0] * 30 + [-100, 8, 900]),
    "on the fence": np.array([0.0, 4, 4, 6, 8, 8, 14]),
    "two heaps": np.array([0.0, 0, 1000, 1000]),
    "small": np.array([1.0, 2, 3, 10]),
    "single": np.array([-5.0]),
    None: np.array([1.0, 2]),
}
VALUE_COLUMN = "v"


@pytest.fixture
def values(spark, as_if_large):
    rows = [(name, float(value)) for name, group in GROUPS.items() for value in group]
    missing_value_rows = [("small", None), ("small", math.nan), ("no values", None)]
    return table(spark, rows + missing_value_rows, f"g string, {VALUE_COLUMN} double")


def is_within_iqr_fences(group):
    q1, q3 = np.quantile(group, [0.25, 0.75])
    return (group >= q1 - 1.5 * (q3 - q1)) & (group <= q3 + 1.5 * (q3 - q1))


def reference_trimmed_stats(group):
    inliers, iterations = group, 0
    while not is_within_iqr_fences(inliers).all():
        inliers = inliers[is_within_iqr_fences(inliers)]
        iterations = iterations + 1
    counts = iterations, len(inliers), len(group) - len(inliers)
    return counts, np.array([inliers.min(), inliers.mean(), inliers.max()])


def reference_huber_estimate(group):
    median = np.median(group)
    scale = 1.4826 * np.median(np.abs(group - median))
    low, high = (group.min(), group.max()) if scale else (median, median)
    for _ in range(200):
        midpoint = (low + high) / 2
        is_below_root = (
            np.clip(group - midpoint, -1.345 * scale, 1.345 * scale).sum() > 0
        )
        low, high = (midpoint, high) if is_below_root else (low, midpoint)
    return np.array([median, scale, low])


def test_describe_matches_numpy(values):
    def compute_summary_stats(group):
        stddev = group.std(ddof=1) if len(group) > 1 else None
        return (
            len(group),
            group.mean(),
            stddev,
            *np.percentile(group, [0, 25, 50, 75, 100]),
        )

    expected = [(name, *compute_summary_stats(group)) for name, group in GROUPS.items()]
    summary_df = quantiles.describe(values, ["g"], F.col(VALUE_COLUMN))
    assert_same_rows(summary_df, [*expected, ("no values", 0, *[None] * 7)])


def test_percentiles_match_numpy(values):
    expected = [
        (name, p, np.percentile(g, p))
        for name, g in GROUPS.items()
        for p in range(1, 100)
    ]
    assert_same_rows(
        quantiles.compute_percentiles(values, ["g"], F.col(VALUE_COLUMN)), expected
    )


def test_box_plot_whiskers_never_end_inside_box(values):
    box_stats = {
        row[0]: row[1:]
        for row in outliers.compute_box_plot(
            values, ["g"], F.col(VALUE_COLUMN)
        ).collect()
    }
    assert box_stats["small"] == (4, 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    assert box_stats["on the fence"] == (7, 4.0, 6.0, 8.0, 0.0, 14.0, 0)
    assert box_stats["single"] == (1, *[-5.0] * 5, 0)


def test_outliers_are_strictly_outside_iqr_fences(values):
    flagged_df = outliers.with_outlier_fences(values, ["g"], F.col(VALUE_COLUMN))
    expected = [
        (name, value, "low" if value < np.median(group) else "high")
        for name, group in GROUPS.items()
        for value in group[~is_within_iqr_fences(group)]
    ]
    assert flagged_df.count() == values.count()
    assert_same_rows(
        flagged_df.dropna(subset="side").select("g", VALUE_COLUMN, "side"), expected
    )


def test_trimming_repeats_until_no_outliers_remain(values):
    reference = {name: reference_trimmed_stats(group) for name, group in GROUPS.items()}
    expected = [(name, *counts, *stats) for name, (counts, stats) in reference.items()]
    assert max(row[1] for row in expected) > 3
    result_df = outliers.trim_outliers_iteratively(values, ["g"], F.col(VALUE_COLUMN))
    assert_same_rows(result_df, [*expected, ("no values", 0, 0, 0, None, None, None)])


def test_huber_location_matches_bisection(values):
    expected = [
        (name, len(group), *reference_huber_estimate(group))
        for name, group in GROUPS.items()
    ]
    assert_same_rows(
        robust.estimate_huber_location(values, ["g"], F.col(VALUE_COLUMN)), expected
    )


@pytest.fixture(scope="module", params=["standard", "odd"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "standard":
        return data_dir
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def monthly_cents(folder):
    groups = defaultdict(list)
    query = f"SELECT order_month, arm, cents FROM ({sql.load_sql('placed_months')})"
    for month, arm, cents in run_sql(query, folder)[1]:
        groups[month, arm].append(cents)
    return {key: np.array(cents) for key, cents in groups.items()}


def test_trimmed_spend_per_month_and_arm(spark, folder, monthly_cents):
    reference = {
        key: reference_trimmed_stats(cents) for key, cents in monthly_cents.items()
    }
    expected = [
        (*key, *counts, *cents / 100) for key, (counts, cents) in reference.items()
    ]
    assert_same_rows(spend.iterative_outlier_trim(spark, folder), expected)


def test_robust_spend_per_month_and_arm(spark, folder, monthly_cents):
    expected = [
        (*key, len(cents), *reference_huber_estimate(cents) / 100)
        for key, cents in monthly_cents.items()
    ]
    assert_same_rows(spend.robust_arm_means(spark, folder), expected)


def test_approx_quartiles_are_within_one_percent_rank_error(
    spark, folder, monthly_cents
):
    rows = spend.approx_spend_quartiles(spark, folder).collect()
    assert {(row.order_month, row.arm) for row in rows} == set(monthly_cents)
    for month, arm, n, min_amount, *estimates, max_amount in rows:
        amounts = monthly_cents[month, arm] / 100
        assert (n, min_amount, max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert (amounts < estimate).sum() <= (probability + 0.01) * n + 1
            assert (amounts <= estimate).sum() >= (probability - 0.01) * n - 1
