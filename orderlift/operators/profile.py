"""Exact column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlift.functions.missing import named, col_nan_to_null
from orderlift.operators.quantiles import describe
from orderlift.operators.reshape import aggregate_to_rows


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_nulls`` per top-level column in one scan. NaN counts as null."""
    counts = {
        name: {
            "n_rows": F.count("*"),
            "n_nulls": F.count_if(col_nan_to_null(df, name).isNull()),
        }
        for name in df.columns
    }
    return aggregate_to_rows(df, "column_name", counts)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count and type-specific statistics.

    Numeric columns get the exact statistics from ``describe``. All others are profiled as strings:
    ``n_unique``, the mode as ``top_value`` (the smallest on a tie), and its ``top_count``.
    The input is scanned twice, so it should be materialized first.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]

    frequencies = (
        _unpivot_columns(df, non_numeric_cols, "string")
        .groupBy("column_name", "value")
        .agg(F.count("value").alias("n"))
    )
    is_not_null = F.col("value").isNotNull()
    string_stats = frequencies.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        F.count("value").alias("n_unique"),
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("top_value"),
        F.max(F.when(is_not_null, F.col("n"))).alias("top_count"),
    )
    numeric_stats = describe(
        _unpivot_columns(df, numeric_cols, "double"), ["column_name"], F.col("value")
    )
    return string_stats.unionByName(numeric_stats, allowMissingColumns=True)


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot columns into (``column_name``, ``value``) rows.

    A null placeholder row is added per column so that every column appears even for empty input.
    """
    column_name = F.explode(F.lit(list(columns)).cast("array<string>")).alias(
        "column_name"
    )
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        column_name, F.lit(None).cast(data_type).alias("value")
    )
    if not columns:
        return placeholders
    cast_df = df.select(*(named(name).cast(data_type).alias(name) for name in columns))
    return cast_df.unpivot(
        [], [named(name) for name in columns], "column_name", "value"
    ).union(placeholders)
