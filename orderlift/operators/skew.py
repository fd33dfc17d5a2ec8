"""Detection of hot keys and skewed scans, and mitigation by salting and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from orderlift.operators.reshape import alias_columns

SAMPLE_FRACTION = 0.01
# A key with fewer rows than this cannot overload a task, regardless of its share of the table.
MIN_HOT_ROWS = 20_000
# The equivalent threshold for the row pairs that a key produces in a join.
MIN_HOT_PAIRS = 2_000_000
# Several salts per shuffle partition let hash partitioning distribute a hot key evenly.
SALTS_PER_PARTITION = 4

_SALT_COL = "_salt"
_IS_COPY_COL = "_is_copy"


@dataclass(frozen=True)
class HotKeys:
    """Key values, cast to strings, that each account for a large share of a table's rows."""

    columns: tuple[str, ...] = ()
    values: frozenset[tuple[str | None, ...]] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.values)

    def __sub__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.columns, self.values - other.values)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.columns, self.values | other.values)

    @property
    def filled(self) -> HotKeys:
        """The subset of keys that contain no nulls."""
        return HotKeys(
            self.columns, frozenset(key for key in self.values if None not in key)
        )

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key and false otherwise, never null."""
        if not self:
            return F.lit(False)
        literals = [
            F.lit(list(key)).cast("array<string>")
            for key in sorted(self.values, key=repr)
        ]
        return _keys_as_strings(self.columns).isin(literals)

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a hot key. Per-column filters allow pushdown and page skipping."""
        for name, values in zip(self.columns, map(set, zip(*self.values))):
            is_hot_value = F.col(name).cast("string").isin(sorted(values - {None}))
            df = df.filter(
                is_hot_value | F.col(name).isNull() if None in values else is_hot_value
            )
        return df.filter(self.matches)


NO_HOT_KEYS = HotKeys()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    There are at most twice as many hot keys as partitions, which bounds the data collected to the
    driver. Counts come from a sample; they affect only how rows are distributed, never the result.
    """
    sample = df.select(_keys_as_strings(keys).alias("key")).sample(
        SAMPLE_FRACTION, seed=0
    )
    # The rollup adds a null-key row with the sample size, which is always the largest count.
    return _collect_hot_keys(
        sample.rollup("key").count(), keys, MIN_HOT_ROWS * SAMPLE_FRACTION
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, is_total_col: str
) -> HotKeys:
    """Like ``find_hot_keys``, but use per-key counts and a grand total row instead of a sample."""
    key = F.when(~F.col(is_total_col), _keys_as_strings(keys))
    return _collect_hot_keys(
        counts.select(key, count_col).toDF("key", "count"), keys, MIN_HOT_ROWS
    )


def find_join_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Find the keys to salt on each side of a join, from a single sample of both sides.

    A key is hot by row count, as in ``find_hot_keys``, or hot on its larger side if its row pairs
    would fill over half of an output partition. Each of the three metrics yields at most twice as
    many keys as partitions.
    """
    max_keys = 2 * get_shuffle_partitions(left)
    min_counts = {
        "n_left": MIN_HOT_ROWS,
        "n_right": MIN_HOT_ROWS,
        "n_pairs": MIN_HOT_PAIRS,
    }

    def build_ranking(metric: str) -> Column:
        load = F.col(metric)
        entry = F.struct(load.alias("load"), "key", "n_left", "n_right")
        candidate = F.when(load >= min_counts[metric], entry)
        # Spark's top-k aggregate has no public API yet. It lets us rank by all metrics in one pass.
        top_k = InternalFunction.collect_top_k(candidate, max_keys, False)
        return F.struct(F.sum(load).alias("total"), top_k.alias("largest")).alias(
            metric
        )

    rankings = (
        _estimate_key_counts(left, right, keys)
        .agg(*map(build_ranking, min_counts))
        .first()
    )

    def get_hot_rows(metric: str) -> list[Row]:
        total, top_k = rankings[metric]
        return [row for row in top_k if row.load >= total / max_keys]

    def to_hot_keys(rows: Iterable[Row]) -> HotKeys:
        return HotKeys(tuple(keys), frozenset(tuple(row.key) for row in rows))

    hot_by_pairs = get_hot_rows("n_pairs")
    right_heavy = to_hot_keys(row for row in hot_by_pairs if row.n_right > row.n_left)
    hot_left = to_hot_keys(get_hot_rows("n_left") + hot_by_pairs)
    hot_right = to_hot_keys(get_hot_rows("n_right"))
    return hot_left - right_heavy, hot_right | right_heavy


def repartition_if_skewed(df: DataFrame, row_id_col: str, min_rows: int) -> DataFrame:
    """Repartition a scan before expensive per-row work if one task would be a straggler.

    That happens when an unsplittable file or row group holds more than twice the per-core share of
    the rows, and at least ``min_rows``. Counting the rows does not read any columns.
    """
    partition_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if total_rows and max_rows >= min_rows and max_rows * n_cores > 2 * total_rows:
        return df.repartition(get_shuffle_partitions(df), row_id_col)
    return df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot_left: HotKeys = NO_HOT_KEYS,
    hot_right: HotKeys = NO_HOT_KEYS,
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join on keys with matching names and types, salting each hot key across all tasks.

    Each row of a hot key gets one salt, and the matching rows on the other side are replicated once
    per salt; all other keys join as usual. A hot key must exist on the side it is declared for, and
    semi and anti joins support hot keys on the left only. Key columns appear once in the result.

    The salt is a hash of the ``spread_by`` columns (ideally a row id) on a side that has them, and
    otherwise the row's input partition id. Both are deterministic across task retries.
    """
    # A null key that cannot match is still salted, but has no matching rows to replicate.
    replicated_right = hot_left if match_nulls else hot_left.filled
    hot_right = hot_right - replicated_right
    replicated_left = hot_right if match_nulls else hot_right.filled
    is_salted = bool(hot_left or hot_right)
    if is_salted:
        n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(left)
        left = _with_salt(left, hot_left, replicated_left, n_salts, spread_by)
        right = _with_salt(right, hot_right, replicated_right, n_salts, spread_by)

    right_aliases = {
        name: f"_right_{name}" for name in (*keys, _SALT_COL, _IS_COPY_COL)
    }
    condition = [
        (
            F.col(key).eqNullSafe(F.col(right_aliases[key]))
            if match_nulls
            else F.col(key) == F.col(right_aliases[key])
        )
        for key in ([*keys, _SALT_COL] if is_salted else keys)
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_aliases[key]) for key in keys}
        )
    if is_salted and how in ("left", "right", "full"):
        # Drop unmatched replicas: the original row did match, under a different salt.
        joined = joined.filter(
            ~F.col(_IS_COPY_COL) | ~F.col(right_aliases[_IS_COPY_COL])
        )
    return joined.drop(_SALT_COL, _IS_COPY_COL, *right_aliases.values())


def _collect_hot_keys(
    counts: DataFrame, keys: Sequence[str], min_count: float
) -> HotKeys:
    """Collect the hot keys from a ``count`` per ``key``, where the null key holds the total."""
    max_keys = 2 * get_shuffle_partitions(counts)
    top_rows = (
        counts.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = max((count for _, count in top_rows), default=0)
    hot_values = (
        tuple(key)
        for key, count in top_rows
        if key is not None and count * max_keys >= total
    )
    return HotKeys(tuple(keys), frozenset(hot_values))


def _estimate_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate ``n_left``, ``n_right`` and ``n_pairs`` per ``key`` from a sample."""
    sides = (
        side.select(
            _keys_as_strings(keys).alias("key"), F.lit(is_left).alias("is_left")
        )
        for side, is_left in ((left, True), (right, False))
    )
    sample = DataFrame.union(*sides).sample(SAMPLE_FRACTION, seed=0)
    n_left = F.count_if("is_left") / SAMPLE_FRACTION
    n_right = F.count_if(~F.col("is_left")) / SAMPLE_FRACTION
    estimates = {"n_left": n_left, "n_right": n_right, "n_pairs": n_left * n_right}
    return sample.groupBy("key").agg(*alias_columns(estimates))


def _with_salt(
    df: DataFrame,
    salted_keys: HotKeys,
    replicated_keys: HotKeys,
    n_salts: int,
    spread_by: Sequence[str],
) -> DataFrame:
    has_spread_cols = bool(spread_by) and set(spread_by) <= set(df.columns)
    salt_source = F.hash(*spread_by) if has_spread_cols else F.spark_partition_id()
    salt = F.when(salted_keys.matches, F.pmod(salt_source, F.lit(n_salts))).otherwise(0)
    df = df.withColumns({_SALT_COL: salt, _IS_COPY_COL: replicated_keys.matches})
    if not replicated_keys:
        return df
    all_salts = F.sequence(F.lit(0), F.lit(n_salts - 1))
    return df.withColumn(
        _SALT_COL,
        F.explode(F.when(F.col(_IS_COPY_COL), all_salts).otherwise(F.array(_SALT_COL))),
    )


def _keys_as_strings(keys: Sequence[str]) -> Column:
    return F.array(*(F.col(key).cast("string") for key in keys))
