"""Distributed row numbers and running aggregates.

A window over a whole table, or over a few large groups, runs in only a few tasks. These operators
range-partition the rows into blocks instead, process each block independently, and propagate only
one summary row per block to the blocks that follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.operators.skew import get_shuffle_partitions
from orderlift.workspace import materialize

SortKeys = Sequence[str | Column]
AggregateFn = Callable[[str], Column]

# This many samples per block keeps block sizes within about 10% of the target.
_SAMPLES_PER_BLOCK = 100
_BLOCK_COL = "_block"
_ROW_COL = "_row"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_row_number(
    df: DataFrame, order: SortKeys, output_col: str = "sort_position"
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    blocks = _partition_by_range(df, order)
    block_stats = blocks.groupBy(_BLOCK_COL).agg(
        F.count("*").alias("size"), F.max(_ROW_COL).alias("last")
    )
    # There is one row per shuffle partition, so the global window and the broadcast stay small.
    offset = F.sum("size").over(Window.orderBy(_BLOCK_COL)) - F.col("last")
    block_offsets = F.broadcast(block_stats.select(_BLOCK_COL, offset.alias("_shift")))
    row_number = F.col(_ROW_COL) + F.col("_shift")
    return (
        blocks.join(block_offsets, _BLOCK_COL)
        .withColumn(output_col, row_number)
        .drop(_BLOCK_COL, _ROW_COL, "_shift")
    )


def take_top_n(
    df: DataFrame, order: SortKeys, n: int, output_col: str = "sort_position"
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1. Intended for previews."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).withColumn(output_col, row_number)


def get_top_two_values(
    df: DataFrame, group_cols: Sequence[str], column: str, descending: bool = False
) -> DataFrame:
    """Return each group's ``first`` and ``second`` value of a non-null column, keeping duplicates."""
    # Spark pushes the row number limit down into each task, before the shuffle by group.
    order = F.desc(column) if descending else F.asc(column)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order))
    aggregates = (
        F.max(F.when(F.col(_ROW_COL) == rank, F.col(column))).alias(name)
        for rank, name in enumerate(("first", "second"), start=1)
    )
    return (
        df.withColumn(_ROW_COL, row_number)
        .filter(F.col(_ROW_COL) <= 2)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )


def sort_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortKeys
) -> DataFrame:
    """Sort and materialize the input of ``with_running_aggregates`` so callers can reuse it."""
    return _partition_by_range(df, [*group_cols, *order])


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortKeys | None,
    folds: Mapping[str, AggregateFn],
) -> DataFrame:
    """Add running aggregates in the given order within groups of any size.

    ``folds`` maps columns to aggregate functions. For each column this adds ``<column>_before``,
    the aggregate over the group's preceding rows (null on the first row), and ``<column>_total``,
    the aggregate over the whole group. Each function must be able to merge its own partial
    results, as ``F.sum``, ``F.max`` and ``F.last`` can. Pass ``order=None`` if ``df`` comes from
    ``sort_within_groups``.
    """
    blocks = df if order is None else sort_within_groups(df, group_cols, order)
    return _aggregate_across_blocks(blocks, group_cols, folds)


def with_running_aggregates_by_sequence(
    df: DataFrame, sequence_col: str, folds: Mapping[str, AggregateFn]
) -> DataFrame:
    """Add running aggregates over a whole table, ordered by a unique, non-null integer column.

    Unlike ``with_running_aggregates``, this uses fixed block boundaries, so rows are shuffled once
    and never materialized. The input is scanned several times, so it should be materialized first.
    """
    blocks = df.withColumn(_ROW_COL, F.col(sequence_col))
    boundaries = _estimate_block_boundaries(
        blocks.select(F.col(_ROW_COL).cast("double"))
    )
    bucketed_df = Bucketizer(
        splits=boundaries, inputCol=_ROW_COL, outputCol=_BLOCK_COL
    ).transform(blocks)
    return _aggregate_across_blocks(
        bucketed_df.withColumn(_BLOCK_COL, F.col(_BLOCK_COL).cast("int")), [], folds
    )


def _estimate_block_boundaries(sequence_df: DataFrame) -> list[float]:
    """Estimate range boundaries that balance the shuffle partitions, using a bounded sample."""
    n_blocks = get_shuffle_partitions(sequence_df)
    fraction = min(_SAMPLES_PER_BLOCK * n_blocks / max(sequence_df.count(), 1), 1.0)
    samples = sorted(
        value for (value,) in sequence_df.sample(fraction, seed=0).collect()
    ) or [0.0]
    lower_bounds = {
        samples[len(samples) * block_index // n_blocks]
        for block_index in range(n_blocks)
    }
    return [-math.inf, *sorted(lower_bounds), math.inf]


def _aggregate_across_blocks(
    blocks: DataFrame, group_cols: Sequence[str], folds: Mapping[str, AggregateFn]
) -> DataFrame:
    block_window = (
        Window.partitionBy(_BLOCK_COL, *group_cols)
        .orderBy(_ROW_COL)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    running_cols = {
        f"{name}_before": agg_fn(name).over(block_window)
        for name, agg_fn in folds.items()
    }
    total_cols = {
        f"{name}_total": F.first(f"{name}_total").over(block_window) for name in folds
    }
    return (
        blocks.unionByName(
            _build_carry_in_rows(blocks, group_cols, folds), allowMissingColumns=True
        )
        .repartitionById(get_shuffle_partitions(blocks), F.col(_BLOCK_COL))
        .withColumns(running_cols | total_cols)
        .filter(F.col(_ROW_COL).isNotNull())
        .drop(_BLOCK_COL, _ROW_COL)
    )


def _build_carry_in_rows(
    blocks: DataFrame, group_cols: Sequence[str], folds: Mapping[str, AggregateFn]
) -> DataFrame:
    """Build one unnumbered row per group and block that aggregates the group's preceding blocks."""
    block_summaries = blocks.groupBy(*group_cols, _BLOCK_COL).agg(
        *(_aggregate_block(agg_fn, name).alias(name) for name, agg_fn in folds.items())
    )
    # A group has at most one summary row per shuffle partition, so these windows stay small.
    group_window = Window.partitionBy(*group_cols).orderBy(_BLOCK_COL)
    preceding_window = group_window.rowsBetween(*_PRECEDING_FRAME)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_summaries.select(
        *group_cols,
        _BLOCK_COL,
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in folds.items()
        ),
        *(
            agg_fn(name).over(full_window).alias(f"{name}_total")
            for name, agg_fn in folds.items()
        ),
    )


def _aggregate_block(agg_fn: AggregateFn, column: str) -> Column:
    # F.last is non-deterministic in a groupBy, so select the last row explicitly with max_by.
    return F.max_by(column, _ROW_COL) if agg_fn is F.last else agg_fn(column)


def _partition_by_range(df: DataFrame, order: SortKeys) -> DataFrame:
    """Sort the rows and add a block ID and a row ID that is consecutive within each block.

    Spark resamples the range boundaries on every action, so the result is materialized.
    """
    index_cols = {
        _BLOCK_COL: F.spark_partition_id(),
        _ROW_COL: F.monotonically_increasing_id(),
    }
    # Break ties by source partition so that rows with equal sort keys can span multiple blocks.
    sorted_df = df.withColumn(_BLOCK_COL, F.spark_partition_id()).orderBy(
        *order, _BLOCK_COL
    )
    return materialize(sorted_df.withColumns(index_cols))
