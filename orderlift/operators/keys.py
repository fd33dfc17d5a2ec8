"""Not-null and uniqueness checks for key columns, and queries for the rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.functions.missing import any_missing, named
from orderlift.operators.joins import join_lookup
from orderlift.operators.skew import find_hot_keys_from_counts, can_broadcast
from orderlift.workspace import materialize

_IS_TOTAL = "_is_total"


def tally_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialize ``n_copies`` for each duplicate or null key, plus a row with the total count.

    Pass the result as ``key_counts`` so the other checks can skip counting and sampling the table.
    """
    counts = df.groupingSets([list(key), []], *key).agg(
        F.count("*").alias("n_copies"), (F.grouping_id() != 0).alias(_IS_TOTAL)
    )
    is_invalid = (F.col("n_copies") > 1) | any_missing(df, key)
    return materialize(counts.filter(F.col(_IS_TOTAL) | is_invalid))


def check_key(
    df: DataFrame, key: Sequence[str], key_counts: DataFrame | None = None
) -> DataFrame:
    """Validate a key and return one row with ``n_rows``, ``status``, ``n_bad_rows`` and ``passed``.

    Missing values (``nulls``) take precedence over duplicate keys (``duplicates``, counting first
    occurrences too). The status is ``ok`` if there are neither or the table is empty.
    """
    if key_counts is None:
        counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
        result = _verdict(F.col("_rows"), any_missing(df, key))
        return counts.agg(result.alias("verdict")).select("verdict.*")
    result = _verdict(
        F.when(~F.col(_IS_TOTAL), F.col("n_copies")), any_missing(df, key)
    )
    n_rows = F.coalesce(F.sum(F.when(F.col(_IS_TOTAL), F.col("n_copies"))), F.lit(0))
    return key_counts.agg(result.withField("n_rows", n_rows).alias("verdict")).select(
        "verdict.*"
    )


def check_key_in_stages(
    df: DataFrame, key: Sequence[str], full_key: Sequence[str]
) -> DataFrame:
    """Report the ``check_key`` result at three cleaning stages, in a single scan.

    The stages are: as loaded, after dropping null keys, and after also deduplicating on
    ``full_key``. ``key`` must be a subset of ``full_key`` or equal to it.
    """
    counts = (
        df.groupBy(*full_key)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("_rows"), F.count("*").alias("_variants"))
    )
    has_null_key = any_missing(df, key)
    row_counts_by_stage = {
        "as_loaded": F.col("_rows"),
        "nulls_dropped": F.when(~has_null_key, F.col("_rows")),
        "repeats_dropped": F.when(~has_null_key, F.col("_variants")),
    }
    results = counts.agg(
        *(
            _verdict(row_count, has_null_key).alias(stage)
            for stage, row_count in row_counts_by_stage.items()
        )
    )
    return results.unpivot([], list(row_counts_by_stage), "stage", "verdict").select(
        "stage", "verdict.*"
    )


def filter_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a missing value in at least one key column."""
    return df.filter(any_missing(df, key))


def find_duplicate_keys(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
    *,
    or_missing: bool = False,
) -> DataFrame:
    """Return every row with a duplicate key, adding ``n_copies``. Key comparison is null-safe.

    With ``or_missing``, the same pass also returns any other rows with a missing key value.
    """
    if key_counts is None:
        counts = df.groupBy(*key).agg(F.count("*").alias("n_copies"))
    else:
        counts = key_counts.filter(~F.col(_IS_TOTAL)).drop(_IS_TOTAL)
    invalid_keys = counts.filter(F.col("n_copies") > 1)
    if or_missing:
        invalid_keys = invalid_keys.union(
            filter_null_keys(counts.filter(F.col("n_copies") == 1), key)
        )
    hot_keys = None
    if key_counts is not None and not can_broadcast(invalid_keys):
        hot_keys = find_hot_keys_from_counts(key_counts, key, "n_copies", _IS_TOTAL)
    return join_lookup(
        df, invalid_keys, key, match_nulls=True, spread_by=spread_by, hot=hot_keys
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the failing rows counted by ``check_key``, with its ``status``; empty if it passes."""
    null_key_rows = filter_null_keys(df, key)
    if not null_key_rows.isEmpty():
        return null_key_rows.withColumn("status", F.lit("nulls"))
    return (
        find_duplicate_keys(df, key)
        .drop("n_copies")
        .withColumn("status", F.lit("duplicates"))
    )


def find_invalid_key_rows(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with a null or duplicate key, labelled with their ``problem``.

    Rows with missing key values are labelled ``nulls`` and list those columns in ``null_columns``.
    The remaining rows are labelled ``duplicates`` and have ``n_copies`` set.
    """
    key_counts = tally_keys(df, key) if key_counts is None else key_counts
    has_null_key = any_missing(df, key)
    null_columns = F.concat_ws(
        ",", *(F.when(any_missing(df, [name]), name) for name in key)
    )
    return find_duplicate_keys(df, key, spread_by, key_counts, or_missing=True).select(
        *map(named, df.columns),
        F.when(has_null_key, "nulls").otherwise("duplicates").alias("problem"),
        F.when(has_null_key, null_columns).alias("null_columns"),
        F.when(~has_null_key, F.col("n_copies")).alias("n_copies"),
    )


def _verdict(row_count: Column, has_null_key: Column) -> Column:
    """Build the check result struct as an aggregate expression over per-key row counts."""

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    n_nulls = count_rows_where(has_null_key)
    n_duplicates = count_rows_where(row_count > 1)
    n_bad_rows = F.when(n_nulls > 0, n_nulls).otherwise(n_duplicates)
    status = (
        F.when(n_nulls > 0, "nulls")
        .when(n_duplicates > 0, "duplicates")
        .otherwise("ok")
    )
    return F.struct(
        count_rows_where(F.lit(True)).alias("n_rows"),
        status.alias("status"),
        n_bad_rows.alias("n_bad_rows"),
        (n_bad_rows == 0).alias("passed"),
    )
