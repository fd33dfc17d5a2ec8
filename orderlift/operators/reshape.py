"""Helpers for reshaping DataFrames into reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NamedColumns = Mapping[str, Column]


def alias_columns(columns: NamedColumns) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)


def aggregate_to_rows(
    df: DataFrame,
    label_col: str,
    aggregates: Mapping[str, NamedColumns],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute sets of aggregates with the same schema in one pass, as one labelled row per set."""
    structs = (
        F.struct(F.lit(name).alias(label_col), *alias_columns(exprs))
        for name, exprs in aggregates.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def pad_with_range(df: DataFrame, col_name: str, max_value: int) -> DataFrame:
    """Append an otherwise null row for each of 1 to ``max_value``, so a group-by includes all."""
    range_df = df.sparkSession.range(1, max_value + 1, numPartitions=1)
    padding_df = range_df.select(F.col("id").cast("int").alias(col_name))
    return df.unionByName(padding_df, allowMissingColumns=True)
