"""Exact quantiles and descriptive statistics for groups of any size.

Spark's exact ``percentile`` collects a group's values in one task's memory. These operators
pre-aggregate value counts before the shuffle and rank the distinct values across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.functions.numbers import nan_to_null
from orderlift.operators.ordering import with_running_aggregates

STATISTICS = (
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "median_value",
    "q3",
    "max_value",
)


def value_counts(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return the count ``n`` of each distinct ``value`` per group. Null and NaN get a count of 0."""
    values_df = df.select(*group_cols, nan_to_null(value.cast("double")).alias("value"))
    return values_df.groupBy(*group_cols, "value").agg(F.count("value").alias("n"))


def rank_value_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``n_before``, the number of smaller values, and the group totals to value counts.

    The totals are ``n_total``, the number of values, and ``mass_total``, their sum.
    """
    weighted_counts = counts.withColumn("mass", F.col("n") * F.col("value"))
    cumulative_counts = with_running_aggregates(
        weighted_counts,
        group_cols,
        [F.asc_nulls_last("value")],
        {"n": F.sum, "mass": F.sum},
    )
    return cumulative_counts.fillna(0, ["n_before"]).drop("mass", "mass_before")


def percentile(
    percent: int | Column, size: Column | None = None, offset: int | Column = 0
) -> Column:
    """Build a linearly interpolated percentile aggregate over ``rank_value_counts`` output.

    It covers the whole group by default; ``size`` and ``offset`` restrict it to a rank range.
    """
    size = F.col("n_total") if size is None else size
    # Scale positions by 100 to keep them integers and avoid floating-point rounding errors.
    position = offset * 100 + percent * (size - 1)
    start_position = F.col("n_before") * 100
    lower = F.max(F.when(start_position <= position, F.col("value")))
    upper = F.max(F.when(start_position < position + 100, F.col("value")))
    return lower + (upper - lower) * F.max(position % 100) / 100


def quartile_columns() -> list[Column]:
    """Build the ``q1``, ``median_value`` and ``q3`` aggregates over ``rank_value_counts`` output."""
    percents = {"q1": 25, "median_value": 50, "q3": 75}
    return [percentile(percent).alias(name) for name, percent in percents.items()]


def describe(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Compute ``n_values`` and the unrounded ``STATISTICS`` per group, ignoring missing values.

    ``std_value`` is the sample standard deviation, so it is null for a single value.
    """
    mean = F.try_divide("mass_total", "n_total")
    sum_of_squares = F.sum(F.col("n") * (F.col("value") - mean) ** 2)
    n_values = F.sum("n")
    is_constant = F.min("value") == F.max("value")
    stddev = F.when(is_constant, 0.0).otherwise(F.sqrt(sum_of_squares / (n_values - 1)))
    return (
        rank_value_counts(value_counts(df, group_cols, value), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.coalesce(n_values, F.lit(0)).alias("n_values"),
            F.max(mean).alias("mean_value"),
            F.when(n_values > 1, stddev).alias("std_value"),
            F.min("value").alias("min_value"),
            *quartile_columns(),
            F.max("value").alias("max_value"),
        )
    )


def compute_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute the ``quantile`` at every ``pct`` from 1 to 99 for each group with a non-null value."""
    ranked_counts = rank_value_counts(
        value_counts(df, group_cols, value), group_cols
    ).filter(F.col("n") > 0)
    # A value only affects the percentiles that fall within one rank of its own rank range.
    pct_per_rank = F.try_divide(F.lit(100), F.col("n_total") - 1)
    min_pct = F.greatest(F.floor((F.col("n_before") - 1) * pct_per_rank), F.lit(1))
    max_pct = F.least(
        F.ceil((F.col("n_before") + F.col("n")) * pct_per_rank), F.lit(99)
    )
    return (
        ranked_counts.withColumn(
            "pct", F.explode(F.sequence(min_pct.cast("int"), max_pct.cast("int")))
        )
        .groupBy(*group_cols, "pct")
        .agg(percentile(F.col("pct")).alias("quantile"))
    )
