"""Test joins against a nested-loop reference, with hot keys on either side."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlift.operators import joins, skew
from tests.compare import assert_same_rows
from tests.support import get_physical_plan, settings, table

# (left row count, right row count) for each join key.
ROW_COUNTS_BY_KEY = {
    "hot left": (40, 2),
    "hot right": (2, 40),
    "hot both": (20, 20),
    "hot left only": (25, 0),
    "hot right only": (0, 25),
    None: (15, 2),
    "plain": (1, 2),
    "left only": (1, 0),
    "right only": (0, 1),
    "": (1, 1),
}
LEFT_ROWS = [
    (key, i) for key, (count, _) in ROW_COUNTS_BY_KEY.items() for i in range(count)
]
RIGHT_ROWS = [
    (key, -i) for key, (_, count) in ROW_COUNTS_BY_KEY.items() for i in range(count)
]
JOIN_TYPES = ["inner", "left", "right", "outer"]

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def sides(spark):
    return tuple(
        table(spark, rows, "k string, v int") for rows in (LEFT_ROWS, RIGHT_ROWS)
    )


def nested_loop_join(how, match_nulls=True):
    def find_matches(key, rows):
        return [
            value
            for row_key, value in rows
            if row_key == key and (match_nulls or key is not None)
        ]

    rows = [
        (key, value, right_value)
        for key, value in LEFT_ROWS
        for right_value in find_matches(key, RIGHT_ROWS)
    ]
    if how in ("left", "outer"):
        rows += [
            (key, value, None)
            for key, value in LEFT_ROWS
            if not find_matches(key, RIGHT_ROWS)
        ]
    if how in ("right", "outer"):
        rows += [
            (key, None, value)
            for key, value in RIGHT_ROWS
            if not find_matches(key, LEFT_ROWS)
        ]
    return rows


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(("match_nulls", "spread_by"), [(True, ["v_x"]), (False, [])])
def test_salted_merge_matches_nested_loop_join(sides, how, match_nulls, spread_by):
    merged_df = joins.merge(
        *sides, ["k"], how, match_nulls=match_nulls, spread_by=spread_by
    )
    assert merged_df.columns == ["k", "v_x", "v_y"]
    assert "_salt" in get_physical_plan(merged_df)
    assert_same_rows(merged_df, nested_loop_join(how, match_nulls))


@pytest.mark.parametrize("match_nulls", [True, False])
def test_semi_and_anti_join_are_complementary(sides, match_nulls):
    right_keys = {key for key, _ in RIGHT_ROWS if match_nulls or key is not None}
    matched_df = joins.semi_join(*sides, ["k"], match_nulls=match_nulls)
    unmatched_df = joins.anti_join(*sides, ["k"], match_nulls=match_nulls)
    assert_same_rows(matched_df, [row for row in LEFT_ROWS if row[0] in right_keys])
    assert_same_rows(
        unmatched_df, [row for row in LEFT_ROWS if row[0] not in right_keys]
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("keep_nulls", [True, False])
def test_count_joined_matches_nested_loop_join(sides, how, keep_nulls):
    left_df = sides[0].toDF("k", "a")
    right_df = sides[1].toDF("k", "b")
    counts_df = joins.count_joined(
        left_df, right_df, ["k"], how, ["k", "b"], keep_null_groups=keep_nulls
    )
    expected_counts = Counter((key, b) for key, _, b in nested_loop_join(how))
    expected = [
        (*group, n)
        for group, n in expected_counts.items()
        if keep_nulls or None not in group
    ]
    assert_same_rows(counts_df, expected)


def test_merge_handles_composite_hot_keys_of_different_types(spark):
    left_df = table(spark, [(1, None)] * 9 + [(None, 1)] * 9, "a int, b int")
    right_df = table(
        spark, [(1.0, None, "x"), (2.0, 2, "y")], "a double, b long, tag string"
    )
    expected = [(1.0, None, "x")] * 9 + [(None, 1, None)] * 9 + [(2.0, 2, "y")]
    assert_same_rows(joins.merge(left_df, right_df, ["a", "b"], "outer"), expected)


def test_joins_reject_invalid_arguments(sides):
    with pytest.raises(ValueError, match="how must be"):
        joins.merge(*sides, ["k"], "cross")
    with pytest.raises(ValueError, match="both sides"):
        joins.count_joined(*sides, ["k"], "inner", ["v"])


def test_lookup_join_balances_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(120_000).withColumn("k", key)
    assert skew.find_hot_keys(skewed_df, ["k"]).values == {("0",)}
    joined_df = joins.join_lookup(
        skewed_df, spark.range(5000).toDF("k"), ["k"], spread_by=["id"]
    )
    partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
    partition_sizes = [n for _, n in partition_ids_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(10**6).toDF("k")
    lookup_df = spark.range(1000).toDF("k")
    for threshold, expect_broadcast in (("1MB", True), ("1KB", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                "Broadcast"
                in get_physical_plan(joins.join_lookup(df, lookup_df, ["k"]))
            ) == expect_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_merge_salts_key_that_is_skewed_only_in_join_output(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_PAIRS", 1000)
    df = spark.range(20_000).selectExpr("id", "if(id < 300, NULL, id) AS k")
    assert not skew.find_hot_keys(df, ["k"])
    joined_df = joins.merge(df, df, ["k"], "inner", spread_by=["id_x"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 300 + 19_700
    assert max(partition_sizes) < 300 * 300 / 2


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_detection_scans_each_side_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def make_skewed_df(hot_key: int):
        def assign_key(row_id):
            rows_read.add(1)
            return row_id if row_id % 3 else hot_key

        return spark.range(0, 900, 1, 2).select(
            F.udf(assign_key, "long")("id").alias("k")
        )

    left_hot_keys, right_hot_keys = skew.find_join_hot_keys(
        make_skewed_df(-1), make_skewed_df(-2), ["k"]
    )
    assert (left_hot_keys.values, right_hot_keys.values) == ({("-1",)}, {("-2",)})
    assert rows_read.value == 2 * 900


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_applies_only_when_batch_fits_broadcast_limit(spark, monkeypatch):
    df = table(spark, [(1,), (2,), (None,)], "k long")
    batch_df = table(spark, [(2,), (None,), (2,)], "k int")
    assert_same_rows(joins.prefilter_by_keys(df, batch_df, ["k"]), [(2,), (None,)])
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 1)
    assert joins.prefilter_by_keys(df, batch_df, ["k"]) is df
