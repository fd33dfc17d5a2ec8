"""Test exact profiles against pandas and sketch estimates against exact counts."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlift.operators import profile, sketches
from orderlift.queries import experiment, quality, sql
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_folder
from tests.support import table, write_data_folder


@pytest.fixture(params=["standard", "odd", "empty"])
def folder(request, data_root, tmp_path):
    if request.param == "standard":
        return str(data_root / "sf0.1")
    return (
        write_edge_case_folder(tmp_path)
        if request.param == "odd"
        else write_data_folder(tmp_path)
    )


@pytest.fixture
def orders(folder):
    return pd.read_parquet(f"{folder}/delivery_orders.parquet").drop(columns="items")


def test_approx_distinct_per_column_is_within_tolerance(spark, folder, orders):
    rows = quality.approx_order_profile(spark, folder).collect()
    assert [row.column_name for row in rows] == list(orders.columns)
    for name, n_values, estimate in rows:
        assert n_values == orders[name].count()
        assert estimate == pytest.approx(orders[name].nunique(), rel=0.03)


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    df = spark.range(20_000, numPartitions=1)
    shuffled_df = df.union(df).orderBy(F.hash("id")).repartition(30)
    expected, actual = (
        sketches.approx_profile(input_df).first().approx_distinct
        for input_df in (df, shuffled_df)
    )
    assert expected == actual


def test_heavy_hitters_are_within_error_bounds(spark, folder, orders):
    heavy_hitters = {
        tuple(row[:2]): row[2:]
        for row in quality.heavy_order_keys(spark, folder).collect()
    }
    exact_counts = {
        (name, value): n
        for name in ("customer_id", "merchant_id")
        for value, n in orders[name].value_counts().items()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * len(orders)} <= set(
        heavy_hitters
    )
    for key, (estimate, total) in heavy_hitters.items():
        assert total == len(orders)
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_finds_heavy_hitter_at_threshold_in_long_tail(spark):
    key_expr = """
        CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 250 = 1 THEN 'light'
             WHEN id % 9 > 0 THEN string(id) END
    """
    df = spark.range(200_000, numPartitions=40).selectExpr(f"{key_expr} AS k")
    (row,) = sketches.find_heavy_hitters(df, ["k"], 0.01).collect()
    assert (row.key_value, row.approx_rows) == ("just", pytest.approx(2000, abs=500))


def test_approx_distinct_customers_per_period_is_within_tolerance(spark, folder):
    reference_sql = f"""
        SELECT arm, grain, start, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest(['day', 'month', 'overall']) AS grain,
                   unnest([order_ts::DATE, date_trunc('month', order_ts)::DATE, NULL]) AS start
            FROM ({sql.load_sql("audience_orders")})
            WHERE arm IS NOT NULL AND order_ts IS NOT NULL
        )
        GROUP BY ALL
    """
    _, rows = run_sql(reference_sql, folder)
    expected = {row[:3]: (row[3], pytest.approx(row[4], rel=0.04)) for row in rows}
    estimates = experiment.approx_distinct_customers(spark, folder).collect()
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_exact_order_profile_matches_pandas(spark, data_dir):
    orders_pdf = pd.read_parquet(f"{data_dir}/delivery_orders.parquet")
    stats_by_column = {
        row[0]: row[1:] for row in quality.profile_table(spark, data_dir).collect()
    }
    assert stats_by_column["merchant_id"][:4] == tuple(
        orders_pdf["merchant_id"].describe()
    )
    assert stats_by_column["order_ts"][1] == orders_pdf["order_created_at"].nunique()
    count, *statistics = orders_pdf["order_total_amount"].describe()
    assert stats_by_column["amount"] == pytest.approx(
        (count, None, None, None, *statistics)
    )


def test_profiles_string_only_and_numeric_only_tables(spark):
    strings_df = table(spark, [("b", None), ("a", None)], "`a.b` string, none string")
    expected = [("a.b", 2, 2, "a", 1, *[None] * 7), ("none", 0, 0, *[None] * 9)]
    assert_same_rows(profile.profile_table(strings_df), expected)
    expected = [("id", 1, None, None, None, 0.0, None, *[0.0] * 5)]
    assert_same_rows(profile.profile_table(spark.range(1)), expected)
