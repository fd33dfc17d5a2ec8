"""Materialization, join, sampling and UDF helpers that bound per-task resource usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm.kernels.workers import map_in_slices
from orderlift.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    can_broadcast,
    salted_join,
)
from orderlift.workspace import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join an arbitrarily skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise hot
    keys are detected by sampling, so ``df`` should be cheap to read twice, and are salted using
    the ``spread_by`` column.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = find_hot_keys(df, keys)
    return salted_join(
        df, lookup_df, keys, how, hot_left=hot_keys, spread_by=[spread_by]
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join per-document results on ``key``, handling skew from heavily duplicated rows.

    Computing a key hashes the full text, so hot key detection is limited to rows with a hot
    ``doc_id``.
    """
    hot_keys = NO_HOT_KEYS
    if not can_broadcast(results) and (hot_ids := find_hot_keys(docs, ["doc_id"])):
        hot_keys = find_hot_keys(docs.filter(hot_ids.matches), ["key"])
    return salted_join(docs, results, ["key"], "left", hot_left=hot_keys)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for model fitting, selected by a hash of their values.

    A hash filter first downsamples to about twice that number, so few rows are shuffled.
    """
    row_hash = F.xxhash64(*df.columns)
    downsampled = df.filter(
        F.pmod(row_hash, F.lit(max(df.count() // (2 * max_rows), 1))) == 0
    )
    return downsampled.distinct().orderBy(row_hash, *df.columns).limit(max_rows)


def make_batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on a few megabytes of values at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_in_slices(batch_fn, batches)

    return F.arrow_udf(apply, result_type)
