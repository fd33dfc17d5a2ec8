"""Single-pass estimates from mergeable sketches, for tables too large to count exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from orderlift.functions.missing import col_nan_to_null
from orderlift.operators.reshape import aggregate_to_rows

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
# Table-wide sketches are pre-merged in this many tasks, so that no single task merges them all.
NUM_MERGE_TASKS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def estimate_distinct(sketch_col: str) -> Column:
    """Aggregate a column of ``distinct_sketch`` results into an approximate distinct count."""
    merged = F.hll_union_agg(sketch_col)
    # Union the sketch with itself to make the estimate independent of insertion order.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_profile(df: DataFrame) -> DataFrame:
    """Return the exact ``n_values`` and estimated ``approx_distinct`` of every scalar column."""
    col_names = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    values = [col_nan_to_null(df, name) for name in col_names]
    partial_df = _group_by_merge_task(df).agg(
        *(F.count(value).alias(f"n_{index}") for index, value in enumerate(values)),
        *(
            distinct_sketch(value).alias(f"sketch_{index}")
            for index, value in enumerate(values)
        ),
    )
    final_aggregates = {
        name: {
            "n_values": F.coalesce(F.sum(f"n_{index}"), F.lit(0)),
            "approx_distinct": estimate_distinct(f"sketch_{index}"),
        }
        for index, name in enumerate(col_names)
    }
    return aggregate_to_rows(partial_df, "column_name", final_aggregates)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's non-null values that account for at least ``min_share`` of all rows.

    Returns ``key_column``, ``key_value``, ``approx_rows`` and the exact ``n_total``. The count
    error is at most ``min_share / 4`` of the rows, so every value at or above ``min_share`` is
    returned, and none below ``min_share / 2``.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    max_error = min_share / 4
    # A frequent-items sketch overcounts by at most 3.5 / size of the rows.
    sketch_size = math.ceil(3.5 / max_error)
    k = math.ceil(2 / min_share)
    keys_df = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted_df = keys_df.unpivot([], list(columns), "key_column", "key_value")
    partial_df = _group_by_merge_task(unpivoted_df, "key_column").agg(
        F.count("*").alias("n_total"),
        F.expr(f"approx_top_k_accumulate(key_value, {sketch_size})").alias("sketch"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {k})"
    )
    return (
        partial_df.groupBy("key_column")
        .agg(F.sum("n_total").alias("n_total"), top_k.alias("top"))
        .select(
            "key_column", F.inline("top").alias("key_value", "approx_rows"), "n_total"
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("approx_rows") >= (min_share - max_error) * F.col("n_total"))
    )


def _group_by_merge_task(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_task", F.spark_partition_id() % NUM_MERGE_TASKS).groupBy(
        *group_cols, "_task"
    )
