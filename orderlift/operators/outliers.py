"""Outlier detection with Tukey's fences: values more than 1.5 IQR below Q1 or above Q3.

A value exactly on a fence is not an outlier. Pass integers, such as cents, to make the comparison
exact: their quartiles and fences are multiples of 1/8. Every operator requires at least one
group column, and nulls form their own group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.operators.joins import join_lookup
from orderlift.operators.quantiles import (
    percentile,
    quartile_columns,
    rank_value_counts,
    value_counts,
)
from orderlift.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    can_broadcast,
    salted_join,
)
from orderlift.workspace import materialize

IQR_MULTIPLIER = 1.5


def with_outlier_fences(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add the group's ``fence_low`` and ``fence_high``, and the outlier ``side`` (low, high or null)."""
    materialized_df = materialize(df)
    box_stats = _compute_quartiles_and_fences(
        rank_value_counts(value_counts(materialized_df, group_cols, value), group_cols),
        group_cols,
    )
    fences = box_stats.select(*group_cols, "fence_low", "fence_high")
    outlier_side = (
        F.when(F.isnan(value), None)
        .when(value < F.col("fence_low"), "low")
        .when(value > F.col("fence_high"), "high")
    )
    return join_lookup(
        materialized_df, fences, group_cols, match_nulls=True
    ).withColumn("side", outlier_side)


def compute_box_plot(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute ``n_values``, the quartiles, both whiskers and ``n_outliers`` per group.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """
    ranked_counts = rank_value_counts(value_counts(df, group_cols, value), group_cols)
    is_inlier = _is_within_fences()
    return (
        join_lookup(
            ranked_counts,
            _compute_quartiles_and_fences(ranked_counts, group_cols),
            group_cols,
            match_nulls=True,
            spread_by=["value"],
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_values"),
            *(F.max(name).alias(name) for name in ("q1", "median_value", "q3")),
            F.least(F.min(F.when(is_inlier, F.col("value"))), F.max("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col("value"))), F.max("q3")).alias(
                "whisker_high"
            ),
            _count_where(~is_inlier).alias("n_outliers"),
        )
    )


def trim_outliers_iteratively(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Remove outliers iteratively until no group has any, and summarise the remaining values.

    Values are ranked once. A group's remaining values always form a contiguous rank range, so each
    iteration only updates the bounds of that range, for all groups at once.
    """
    ranked_counts = materialize(
        rank_value_counts(value_counts(df, group_cols, value), group_cols)
    )
    rank_ranges = materialize(
        ranked_counts.groupBy(*group_cols).agg(
            F.lit(0).alias("n_rounds"),
            F.lit(0).cast("long").alias("n_below"),
            F.sum("n").alias("n_kept"),
        )
    )
    # Every table joined to ranked_counts has one row per group, so one size check covers them all.
    is_broadcastable = can_broadcast(rank_ranges)
    hot_keys = (
        NO_HOT_KEYS if is_broadcastable else find_hot_keys(ranked_counts, group_cols)
    )

    def join_to_counts(group_stats: DataFrame) -> DataFrame:
        lookup = F.broadcast(group_stats) if is_broadcastable else group_stats
        return salted_join(
            ranked_counts,
            lookup,
            group_cols,
            "inner",
            hot_left=hot_keys,
            match_nulls=True,
            spread_by=["value"],
        )

    while True:
        rank_ranges = materialize(_trim_once(rank_ranges, group_cols, join_to_counts))
        if rank_ranges.filter("trimmed").isEmpty():
            return rank_ranges.drop("n_below", "trimmed")


def _trim_once(
    rank_ranges: DataFrame,
    group_cols: Sequence[str],
    join_to_counts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    state_cols = [*group_cols, "n_rounds", "n_below", "n_kept"]
    offset, size = F.col("n_below"), F.col("n_kept")
    fences = (
        join_to_counts(rank_ranges.select(*state_cols))
        .groupBy(*state_cols)
        .agg(
            *_fence_columns(percentile(25, size, offset), percentile(75, size, offset))
        )
    )
    is_inlier = (
        F.col("n_before").between(offset, offset + size - 1) & _is_within_fences()
    )
    n_inliers = _count_where(is_inlier)
    inlier_value = F.when(is_inlier, F.col("value"))
    was_trimmed = n_inliers < F.max(size)
    return (
        join_to_counts(fences)
        .groupBy(*group_cols)
        .agg(
            (F.max("n_rounds") + was_trimmed.cast("int")).alias("n_rounds"),
            n_inliers.alias("n_kept"),
            (F.sum("n") - n_inliers).alias("n_removed"),
            F.min(inlier_value).alias("min_kept"),
            F.try_divide(F.sum(inlier_value * F.col("n")), n_inliers).alias(
                "mean_kept"
            ),
            F.max(inlier_value).alias("max_kept"),
            F.min(F.when(is_inlier, F.col("n_before"))).alias("n_below"),
            was_trimmed.alias("trimmed"),
        )
    )


def _compute_quartiles_and_fences(
    ranked_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    quartiles = ranked_counts.groupBy(*group_cols).agg(*quartile_columns())
    return materialize(quartiles.select("*", *_fence_columns(F.col("q1"), F.col("q3"))))


def _fence_columns(q1: Column, q3: Column) -> list[Column]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return [(q1 - margin).alias("fence_low"), (q3 + margin).alias("fence_high")]


def _is_within_fences() -> Column:
    return F.col("value").between(F.col("fence_low"), F.col("fence_high"))


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
