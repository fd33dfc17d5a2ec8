"""Large row limits and exact-size sampling.

``orderBy(...).limit(n)`` shuffles ``n`` rows from every partition into a single one. These
operators estimate a cutoff first and compute distributed row numbers only for the rows up to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.operators.ordering import with_row_number
from orderlift.workspace import materialize

RowFilter = Callable[[DataFrame], DataFrame]

# The cutoff is the maximum of this many sampled keys, which is accurate to about 10%.
_NUM_SAMPLE_POINTS = 100
_GROWTH_FACTOR = 8
_POSITION_COL = "_position"
_SAMPLE_HASH_COL = "_draw"


def _keep_all(df: DataFrame) -> DataFrame:
    return df


def limit_scanned_rows(
    df: DataFrame, sequence_col: str, limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows by a unique, non-null column, adding ``scan_position``.

    A limit of 0 or ``None`` returns all rows.
    """
    if not _has_limit(limit):
        return with_row_number(df, [sequence_col], "scan_position")
    numbered_df = with_row_number(
        _filter_prefix(df, sequence_col, limit, _keep_all),
        [sequence_col],
        "scan_position",
    )
    return numbered_df.filter(F.col("scan_position") <= limit)


def limit_matching_rows(
    df: DataFrame, sequence_col: str, limit: int | None, row_filter: RowFilter
) -> DataFrame:
    """Return the first ``limit`` rows that pass ``row_filter``, or all of them for 0 or ``None``.

    ``row_filter`` must evaluate each row independently and preserve the sequence column. It only
    runs on as much of the table as is needed to reach the limit, so put expensive parsing in it.
    """
    if not _has_limit(limit):
        return row_filter(df)
    return _take_ordered(
        _filter_prefix(df, sequence_col, limit, row_filter), [sequence_col], limit
    )


def sample_exact(
    df: DataFrame,
    id_cols: Sequence[str],
    size: int,
    seed: int,
    row_filter: RowFilter = _keep_all,
) -> DataFrame:
    """Sample exactly ``size`` rows that pass ``row_filter``, or all of them if there are fewer.

    Rows are selected by a seeded hash of their ID, so the result does not depend on the order or
    partitioning of the input.
    """
    if not _has_limit(size):
        return row_filter(df).limit(0)
    hashed_df = df.withColumn(_SAMPLE_HASH_COL, F.xxhash64(F.lit(seed), *id_cols))
    return _take_ordered(
        _filter_prefix(hashed_df, _SAMPLE_HASH_COL, size, row_filter),
        [_SAMPLE_HASH_COL, *id_cols],
        size,
    ).drop(_SAMPLE_HASH_COL)


def _has_limit(limit: int | None) -> bool:
    if limit is not None and limit < 0:
        raise ValueError(f"a number of rows cannot be negative: {limit}")
    return bool(limit)


def _take_ordered(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    return (
        with_row_number(df, order, _POSITION_COL)
        .filter(F.col(_POSITION_COL) <= n)
        .drop(_POSITION_COL)
    )


def _filter_prefix(
    df: DataFrame, sort_col: str, n: int, row_filter: RowFilter
) -> DataFrame:
    """Return the filtered rows up to a cutoff on ``sort_col``: at least ``n``, or all if fewer."""
    prefix_size = max(2 * n, _NUM_SAMPLE_POINTS)
    while True:
        sampled_keys = (
            df.select(sort_col)
            .sample(_NUM_SAMPLE_POINTS / prefix_size, seed=0)
            .orderBy(sort_col)
            .limit(_NUM_SAMPLE_POINTS)
        )
        n_sampled, cutoff = sampled_keys.agg(F.count("*"), F.max(sort_col)).first()
        if n_sampled < _NUM_SAMPLE_POINTS:
            return row_filter(df)
        filtered_df = materialize(row_filter(df.filter(F.col(sort_col) <= cutoff)))
        if filtered_df.count() >= n:
            return filtered_df
        prefix_size *= _GROWTH_FACTOR
