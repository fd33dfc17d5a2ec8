"""Equi-joins on key columns that have the same name on both sides.

Spark broadcasts a side that fits the session's broadcast threshold; otherwise the join shuffles,
with hot keys salted. Only ``prefilter_by_keys`` uses a broadcast hint, after checking the row
count. Detecting hot keys costs an extra scan, which callers can skip by passing them as ``hot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    find_join_hot_keys,
    can_broadcast,
    salted_join,
)
from orderlift.workspace import materialize

# Caps the key hash broadcast at about 200 MB.
MAX_BROADCAST_HASHES = 4_000_000

_JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "right": "right",
    "outer": "full",
    "full": "full",
}


def merge(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    spread_by: Sequence[str] = (),
    hot: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Join two tables with pandas ``merge`` semantics, handling key skew on either side.

    The join is null-safe unless ``match_nulls`` is False. Join keys appear once in the output,
    and other columns present on both sides are renamed with ``suffixes``.
    """
    how = _normalize_join_type(how)
    left, right = _align_key_types(left, right, keys)
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes)
    )
    hot_left, hot_right = _find_hot_keys_per_side(left, right, keys, how, hot)
    return salted_join(
        left,
        right,
        keys,
        how,
        hot_left=hot_left,
        hot_right=hot_right,
        match_nulls=match_nulls,
        spread_by=spread_by,
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has only a few rows per key, such as an aggregate."""
    rows, lookup = _align_key_types(rows, lookup, keys)
    if can_broadcast(lookup):
        hot = NO_HOT_KEYS
    elif hot is None:
        hot = find_hot_keys(rows, keys)
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        hot_left=hot,
        match_nulls=match_nulls,
        spread_by=spread_by,
    )


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Multiple matches do not duplicate a row."""
    distinct_keys = other.select(*keys).distinct()
    return join_lookup(
        rows,
        distinct_keys,
        keys,
        "left_semi",
        match_nulls=match_nulls,
        spread_by=spread_by,
        hot=hot,
    )


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows with no match in ``other``, the complement of ``semi_join``."""
    distinct_keys = other.select(*keys).distinct()
    return join_lookup(
        rows,
        distinct_keys,
        keys,
        "left_anti",
        match_nulls=match_nulls,
        spread_by=spread_by,
    )


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table at scan time to the rows whose key hash occurs in ``batch``.

    A subsequent join then shuffles data in proportion to the batch. The filter is null-safe and
    never drops a matching row, but hash collisions may keep a few unmatched ones. The table is
    returned unchanged if it is small enough to broadcast or the batch has too many keys.
    """
    if can_broadcast(rows):
        return rows
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    key_hashes = materialize(
        batch.select(F.xxhash64(*cast_keys).alias("_hash")).distinct()
    )
    if key_hashes.count() > MAX_BROADCAST_HASHES:
        return rows
    join_condition = F.xxhash64(*keys) == F.col("_hash")
    return materialize(rows.join(F.broadcast(key_hashes), join_condition, "left_semi"))


def count_joined(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    group_cols: Sequence[str],
    *,
    keep_null_groups: bool = False,
) -> DataFrame:
    """Return ``n_rows`` per group of ``merge(left, right, keys, how)`` without the full join.

    Each side is pre-aggregated to a count per key and group, and the counts are multiplied.
    """
    ambiguous_cols = (set(group_cols) & set(left.columns) & set(right.columns)) - set(
        keys
    )
    if ambiguous_cols:
        raise ValueError(f"both sides have the group columns {sorted(ambiguous_cols)}")
    left, right = _align_key_types(left, right, keys)

    def pre_aggregate(side: DataFrame, count_col: str) -> tuple[DataFrame, HotKeys]:
        side_group_cols = [
            name for name in group_cols if name in side.columns and name not in keys
        ]
        counts = side.groupBy(*keys, *side_group_cols).agg(
            F.count("*").alias(count_col)
        )
        # A side without extra group columns aggregates to one row per key, so it has no skew.
        return counts, find_hot_keys(side, keys) if side_group_cols else NO_HOT_KEYS

    (left, hot_left), (right, hot_right) = pre_aggregate(
        left, "_n_left"
    ), pre_aggregate(right, "_n_right")
    joined_counts = salted_join(
        left,
        right,
        keys,
        _normalize_join_type(how),
        hot_left=hot_left,
        hot_right=hot_right,
        match_nulls=True,
        spread_by=group_cols,
    )
    if not keep_null_groups:
        joined_counts = joined_counts.dropna(subset=list(group_cols))
    n_pairs = F.coalesce("_n_left", F.lit(1)) * F.coalesce("_n_right", F.lit(1))
    return joined_counts.groupBy(*group_cols).agg(F.sum(n_pairs).alias("n_rows"))


def _normalize_join_type(how: str) -> str:
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {sorted(_JOIN_TYPES)}, not {how!r}")
    return _JOIN_TYPES[how]


def _find_hot_keys_per_side(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    known_hot_keys: tuple[HotKeys, HotKeys] | None,
) -> tuple[HotKeys, HotKeys]:
    """Return each side's hot keys, skipping detection if the join will be a broadcast join."""
    broadcast_candidates = {
        "inner": (right, left),
        "left": (right,),
        "right": (left,),
        "full": (),
    }[how]
    if any(can_broadcast(side) for side in broadcast_candidates):
        return NO_HOT_KEYS, NO_HOT_KEYS
    return known_hot_keys or find_join_hot_keys(left, right, keys)


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    mismatched_keys = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if not mismatched_keys:
        return left, right
    common_schema = (
        left.select(*mismatched_keys).union(right.select(*mismatched_keys)).schema
    )
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)
