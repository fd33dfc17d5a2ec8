"""Test row numbering, running aggregates, row limits and sampling across multiple partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderlift.operators import limits, ordering
from orderlift.queries import ingest, sql
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_folder
from tests.support import get_physical_plan, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_consecutive_with_ties_and_nulls(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", "b", "é"]), rng.choice([None, 1, 2, 3]))
        for _ in range(300)
    ]
    sort_order = [F.desc("text"), F.asc_nulls_last("n")]
    numbered_df = ordering.with_row_number(
        table(spark, rows, "text string, n int"), sort_order
    )
    rows.sort(key=lambda row: (-ord(row[0]), row[1] or 9))
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(rows, start=1)],
    )


def test_running_aggregates_span_partitions(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, *["big"] * 3, f"g{n % 9}"]),
            n,
            *rng.choices([None, *range(9)], k=3),
        )
        for n in range(400)
    ]
    running_df = ordering.with_running_aggregates(
        table(spark, rows, "g string, n int, a int, b int, c int"),
        ["g"],
        ["n"],
        {"a": F.sum, "b": F.max, "c": F.last},
    )

    def compute_aggregates(window_rows):
        a, b = (
            [row[index] for row in window_rows if row[index] is not None]
            for index in (2, 3)
        )
        return (
            sum(a) if a else None,
            max(b, default=None),
            window_rows[-1][4] if window_rows else None,
        )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        for i, row in enumerate(group):
            expected.append(
                (*row, *compute_aggregates(group[:i]), *compute_aggregates(group))
            )
    aggregate_cols = [
        f"{name}_{suffix}" for suffix in ("before", "total") for name in "abc"
    ]
    assert_same_rows(running_df.select(*"gnabc", *aggregate_cols), expected)


@pytest.mark.parametrize("size", [0, 1, 600])
def test_running_aggregates_by_sequence_handle_gaps_and_values_beyond_double_precision(
    spark, size
):
    rng = random.Random(4)
    sequence = [
        *range(-200, 0),
        *(n**3 for n in range(200)),
        *range(2**62, 2**62 + 200),
    ][:size]
    rows = [(n, rng.choice([None, *range(9)])) for n in sequence]
    shuffled_df = table(spark, rng.sample(rows, size), "n long, v int")
    running_df = ordering.with_running_aggregates_by_sequence(
        shuffled_df, "n", {"v": F.sum}
    )

    def sum_non_null(window_rows):
        values = [value for _, value in window_rows if value is not None]
        return sum(values) if values else None

    expected = [
        (*row, sum_non_null(rows[:i]), sum_non_null(rows)) for i, row in enumerate(rows)
    ]
    assert_same_rows(running_df.select("n", "v", "v_before", "v_total"), expected)


def test_skewed_sequence_yields_balanced_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("id * id * id AS n", "1 AS v")
    running_df = ordering.with_running_aggregates_by_sequence(
        skewed_df, "n", {"v": F.sum}
    )
    partition_sizes = (
        running_df.groupBy(F.spark_partition_id()).agg(F.count("v_before")).collect()
    )
    assert max(n for _, n in partition_sizes) < 1.5 * 40_000 / 8


def test_top_two_values_applies_partial_limit_before_shuffle(spark):
    df = table(spark, [("a", 5), ("a", 9), ("a", 9), ("b", 1)], "g string, v int")
    assert_same_rows(
        ordering.get_top_two_values(df, ["g"], "v"), [("a", 5, 9), ("b", 1, None)]
    )
    largest_df = ordering.get_top_two_values(df, ["g"], "v", descending=True)
    assert "row_number(), 2, Partial" in get_physical_plan(largest_df)
    assert_same_rows(largest_df, [("a", 9, 9), ("b", 1, None)])


@pytest.fixture
def numbers(spark):
    return spark.range(0, 30_000, 3, numPartitions=5).toDF("n")


@pytest.mark.parametrize(
    ("cap", "count"), [(4, 4), (700, 700), (10**7, 10_000), (0, 10_000)]
)
def test_limit_scanned_rows_returns_first_rows(numbers, cap, count):
    expected = [(3 * i, i + 1) for i in range(count)]
    assert_same_rows(limits.limit_scanned_rows(numbers, "n", cap), expected)


@pytest.mark.parametrize(("cap", "count"), [(4, 4), (30, 30), (900, 500), (None, 500)])
def test_limit_matching_rows_scans_until_limit_is_reached(numbers, cap, count):
    limited_df = limits.limit_matching_rows(
        numbers, "n", cap, lambda df: df.filter("n >= 27000 AND n % 2 = 0")
    )
    assert_same_rows(limited_df, [(27_000 + 6 * i,) for i in range(count)])


def test_rejects_negative_limit(numbers):
    with pytest.raises(ValueError, match="negative"):
        limits.limit_scanned_rows(numbers, "n", -1)


def test_sample_depends_on_seed_and_not_on_partitioning(numbers):
    def collect_sample(df, size, seed):
        return sorted(
            row.n for row in limits.sample_exact(df, ["n"], size, seed).collect()
        )

    sample = collect_sample(numbers, 500, 42)
    assert len(set(sample)) == len(sample) == 500
    assert sample == collect_sample(
        numbers.orderBy(F.desc("n")).repartition(3), 500, 42
    )
    assert len(set(sample) & set(collect_sample(numbers, 500, 43))) < 60
    assert collect_sample(numbers, 0, 42) == []
    assert len(collect_sample(numbers, 10**6, 42)) == 10_000


def test_sample_of_edge_case_data_has_no_duplicates(spark, tmp_path):
    folder = write_edge_case_folder(tmp_path)
    _, population = run_sql(sql.load_sql("known_orders"), folder)
    sample = [
        tuple(row) for row in ingest.sample_orders(spark, folder, size=60).collect()
    ]
    assert len(set(sample) & set(population)) == len(sample) == 60
    assert_same_rows(ingest.sample_orders(spark, folder), population)


def test_order_sample_is_representative_of_known_orders(spark, data_root):
    folder = str(data_root / "sf0.1")
    _, population = run_sql(sql.load_sql("known_orders"), folder)
    sample = [tuple(row) for row in ingest.sample_orders(spark, folder).collect()]
    assert len(set(sample)) == len(sample) == 50_000
    assert set(sample) <= set(population)
    for key_fn in (lambda row: row[2], lambda row: row[4] and row[4].month):
        sample_counts = Counter(map(key_fn, sample))
        for value, n in Counter(map(key_fn, population)).items():
            assert abs(sample_counts[value] / len(sample) - n / len(population)) < 0.015
