"""Bootstrap confidence intervals and permutation tests for metrics with at most two decimals.

Rows are indexed in a deterministic order and split into small blocks. Each block samples its own
part of every replicate, so the table is read once regardless of the number of replicates, arm
sizes are preserved exactly, and a given seed produces the same result under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.experiment import Experiment
from orderlift.functions.numbers import from_cents, relative_change, to_cents
from orderlift.operators import draws
from orderlift.operators.ordering import with_row_number
from orderlift.operators.reshape import NamedColumns, aggregate_to_rows
from orderlift.operators.skew import get_shuffle_partitions
from orderlift.schemas import INT, LONG, struct

cloudpickle.register_pickle_by_value(draws)


def bootstrap_lift(
    df: DataFrame,
    metrics: Sequence[str],
    experiment: Experiment,
    replicates: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return each metric's ``lift`` and its ``1 - alpha`` percentile confidence interval.

    Rows are resampled within each arm. The interval is null if the lift is null or an arm has
    fewer than two rows.
    """
    indexed_df, n_control, n_target = _index_rows_by_arm(df, metrics, experiment)
    index_in_arm = F.col("index") - F.col("in_target") * n_control
    block_sums = _compute_replicate_sums(
        indexed_df.withColumns({"stratum": F.col("in_target"), "index": index_in_arm}),
        metrics,
        strata=[(n_control, n_control), (n_target, n_target)],
        replace=True,
        replicates=replicates,
        seed=seed,
    )
    mean_control, mean_target = (
        F.try_divide(
            F.sum(F.when(F.col("stratum") == stratum, F.col("cents"))), F.lit(size)
        )
        for stratum, size in enumerate((n_control, n_target))
    )
    lifts = block_sums.groupBy("metric", "replicate").agg(
        relative_change(mean_target, mean_control).alias("lift")
    )
    tail = experiment.alpha / 2
    bounds = lifts.groupBy("metric").agg(
        F.percentile("lift", [tail, 1 - tail]).alias("ends")
    )

    lift = relative_change(F.col("mean_target"), F.col("mean_control"))
    interval = F.when(
        lift.isNotNull() & F.lit(min(n_control, n_target) >= 2), F.col("ends")
    )
    return (
        _compute_observed_stats(indexed_df, metrics, n_control, n_target)
        .join(bounds, "metric", "left")
        .withColumns({"lift": lift, "lift_low": interval[0], "lift_high": interval[1]})
        .select("metric", "n_control", "n_target", "lift", "lift_low", "lift_high")
    )


def permutation_test(
    df: DataFrame,
    metrics: Sequence[str],
    experiment: Experiment,
    replicates: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Return each metric's ``difference`` in means and its one-sided permutation p-value."""
    indexed_df, n_control, n_target = _index_rows_by_arm(df, metrics, experiment)
    block_sums = _compute_replicate_sums(
        indexed_df.withColumn("stratum", F.lit(0)),
        metrics,
        strata=[(n_control + n_target, n_target)],
        replace=False,
        replicates=replicates,
        seed=seed,
    )
    permuted_sums = block_sums.groupBy("metric", "replicate").agg(
        F.sum("cents").alias("cents")
    )
    # With fixed arm sizes the difference increases with the target sum, so compare the exact sums.
    is_as_extreme = F.when(
        F.col("difference").isNotNull(), F.col("cents") >= F.col("cents_target")
    )
    return (
        _compute_observed_stats(indexed_df, metrics, n_control, n_target)
        .withColumn("difference", F.col("mean_target") - F.col("mean_control"))
        .join(permuted_sums, "metric", "left")
        .groupBy("metric", "n_control", "n_target", "difference")
        .agg(F.avg(is_as_extreme.cast("int")).alias("approx_p_value"))
    )


def _index_rows_by_arm(
    df: DataFrame, metrics: Sequence[str], experiment: Experiment
) -> tuple[DataFrame, int, int]:
    """Return the complete rows in cents, indexed from 0 with control first, and both arm sizes."""
    cents_df = df.where(experiment.takes_part).select(
        experiment.arms["target"].cast("int").alias("in_target"),
        *(to_cents(F.col(metric)).alias(metric) for metric in metrics),
    )
    indexed_df = with_row_number(cents_df.dropna(), cents_df.columns, "index")
    n_rows, n_target = indexed_df.agg(
        F.count("*"), F.count_if(F.col("in_target") == 1)
    ).first()
    return (
        indexed_df.withColumn("index", F.col("index") - 1),
        n_rows - n_target,
        n_target,
    )


def _compute_observed_stats(
    df: DataFrame, metrics: Sequence[str], n_control: int, n_target: int
) -> DataFrame:
    """Return the arm sizes, arm means and target arm sum in cents for each metric."""

    def build_aggregates(metric: str) -> NamedColumns:
        sum_control = F.sum(F.when(F.col("in_target") == 0, F.col(metric)))
        sum_target = F.sum(F.when(F.col("in_target") == 1, F.col(metric)))
        return {
            "n_control": F.lit(n_control).cast(LONG),
            "n_target": F.lit(n_target).cast(LONG),
            "mean_control": F.try_divide(from_cents(sum_control), F.lit(n_control)),
            "mean_target": F.try_divide(from_cents(sum_target), F.lit(n_target)),
            "cents_target": sum_target,
        }

    return aggregate_to_rows(
        df, "metric", {metric: build_aggregates(metric) for metric in metrics}
    )


def _compute_replicate_sums(
    df: DataFrame,
    metrics: Sequence[str],
    strata: Sequence[tuple[int, int]],
    replace: bool,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return each block's resampled sum in ``cents`` per stratum, replicate and metric.

    Each entry of ``strata`` is a (row count, sample size) pair.
    """
    metric_cols = list(metrics)

    def resample_block(key, pdf):
        stratum, block_id = map(int, key)
        n_rows, n_draws = strata[stratum]
        values = pdf.sort_values("index")[metric_cols].to_numpy()
        sums = draws.sample_block_sums(
            values, block_id, n_rows, n_draws, replace, replicates, [seed, stratum]
        )
        labels = {"stratum": stratum, "replicate": range(replicates)}
        return pd.DataFrame(sums, columns=metric_cols).assign(**labels)

    # Blocks are small but CPU-heavy, so repartition explicitly to stop AQE coalescing them by size.
    n_blocks = sum(1 + n_rows // draws.BLOCK_ROWS for n_rows, _ in strata)
    return (
        df.withColumn("block", F.floor(F.col("index") / draws.BLOCK_ROWS))
        .repartition(min(2 * n_blocks, get_shuffle_partitions(df)), "stratum", "block")
        .groupBy("stratum", "block")
        .applyInPandas(
            resample_block,
            struct(**dict.fromkeys(metric_cols, LONG), stratum=INT, replicate=INT),
        )
        .unpivot(["stratum", "replicate"], metric_cols, "metric", "cents")
    )
