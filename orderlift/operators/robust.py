"""Huber's M-estimator of location, which downweights outliers without dropping them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.operators.joins import join_lookup
from orderlift.operators.ordering import with_running_aggregates
from orderlift.operators.quantiles import percentile, rank_value_counts, value_counts
from orderlift.workspace import materialize

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normal data.
MAD_TO_SCALE = 1.4826
# Clipping threshold in units of scale; gives 95% efficiency relative to the mean on normal data.
HUBER_THRESHOLD = 1.345


def estimate_huber_location(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute the Huber location estimate for each group that has values.

    Returns ``n_values``, ``median_value``, ``robust_scale`` and ``robust_mean``.

    The estimate is the point at which the clipped residuals sum to 0. That sum is a non-increasing
    piecewise linear function, with a breakpoint wherever a value enters or leaves the clipping
    range. Running sums over the sorted breakpoints locate the root exactly, without iteration.
    """

    def with_median(
        base_df: DataFrame, counts_df: DataFrame, output_col: str
    ) -> DataFrame:
        medians = (
            rank_value_counts(counts_df, group_cols)
            .groupBy(*group_cols)
            .agg(percentile(50).alias(output_col))
        )
        return join_lookup(
            base_df,
            materialize(medians),
            group_cols,
            match_nulls=True,
            spread_by=["value"],
        )

    counts = materialize(value_counts(df, group_cols, value).filter(F.col("n") > 0))
    counts = with_median(counts, counts, "median_value")
    deviation = F.col("value") - F.col("median_value")
    counts = with_median(
        counts, counts.select(*group_cols, F.abs(deviation).alias("value"), "n"), "mad"
    )

    scale = MAD_TO_SCALE * F.col("mad")
    threshold = HUBER_THRESHOLD * scale
    breakpoints = counts.withColumn(
        "sign", F.explode(F.array(F.lit(1), F.lit(-1)))
    ).withColumns(
        {
            "corner": deviation - F.col("sign") * threshold,
            "slope": F.col("sign") * F.col("n"),
        }
    )
    running_sums = with_running_aggregates(
        breakpoints.withColumn("height", F.col("slope") * F.col("corner")),
        group_cols,
        ["corner", F.desc("sign")],
        {"n": F.sum, "slope": F.sum, "height": F.sum},
    )

    n_values = (F.col("n_total") / 2).cast("long")
    root = F.try_divide(
        threshold * n_values + F.col("height_before"), F.col("slope_before")
    )
    first_root = F.min_by(root, F.when(root <= F.col("corner"), F.col("corner")))
    shift = F.when(F.max("mad") > 0, first_root).otherwise(0.0)
    return running_sums.groupBy(*group_cols).agg(
        F.max(n_values).alias("n_values"),
        F.max("median_value").alias("median_value"),
        F.max(scale).alias("robust_scale"),
        (F.max("median_value") + shift).alias("robust_mean"),
    )
