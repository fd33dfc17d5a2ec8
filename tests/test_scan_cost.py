"""Test how many times the jobs scan their input tables. All orders are synthetic."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.jobs import ingest
from orderlift.operators import keys
from orderlift.operators.skew import HotKeys
from orderlift.plans.enrichment import enrich_orders
from orderlift.sources.keyed_table import KeyedTable
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize
from tests.compare import assert_same_rows
from tests.support import (
    paths_for_large_data,
    count_rows_read,
    settings,
    table,
    collect_task_metrics,
)


def materialize_orders(
    spark: SparkSession, num_rows: int, customer_id_expr: str
) -> DataFrame:
    orders_df = spark.range(0, num_rows, 1, 1).selectExpr(
        "id AS record_no",
        f"string({customer_id_expr}) AS customer_id",
        "timestampadd(HOUR, nullif(int(id % 900), 7), timestamp_ntz '2025-01-01') AS order_ts",
        "double(nullif(id % 11, 0)) AS amount",
        "if(id % 13 = 0, NULL, 'target') AS arm",
    )
    return materialize(orders_df)


@pytest.mark.parametrize(
    ("is_hot", "passes"),
    [("id % 8 = 0", 4.5), ("id < 25000", 3)],
    ids=["scattered", "stored together"],
)
def test_enrichment_with_hot_customer_stays_within_scan_budget(
    spark, tmp_path, is_hot, passes
):
    num_rows = 200_000
    orders_df = materialize_orders(spark, num_rows, f"if({is_hot}, -1, id)")
    rows_read = count_rows_read(
        spark, lambda: materialize(enrich_orders(orders_df)), tmp_path / "log"
    )
    assert num_rows <= rows_read < passes * num_rows


def test_hot_key_enrichment_matches_default_path_with_nulls_and_duplicates(spark):
    unique_df = materialize_orders(
        spark, 1_000, "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END"
    )
    orders_df = unique_df.union(unique_df.filter("record_no % 5 = 0"))
    expected = enrich_orders(orders_df).collect()
    with paths_for_large_data(spark):
        assert_same_rows(enrich_orders(orders_df), expected)


def test_hot_key_filter_returns_only_matching_rows(spark):
    rows = [
        (text, number) for text in ("a", "a ", "", None) for number in (1, 2, None)
    ] * 2
    df = materialize(table(spark, rows, "k string, n long"))
    hot_keys = HotKeys(("k", "n"), frozenset({("a", "1"), (None, "2"), ("", None)}))
    assert_same_rows(hot_keys.rows_of(df), [("a", 1), (None, 2), ("", None)] * 2)
    null_hot_keys = HotKeys(("k",), frozenset({(None,)}))
    assert_same_rows(null_hot_keys.rows_of(df), df.filter("k IS NULL"))
    assert HotKeys(("k",)).rows_of(df).isEmpty()


def test_keyed_table_read_does_not_shuffle_latest_upsert(spark, tmp_path):
    initial_df = table(
        spark, [("0", -1), (None, -1), ("kept", -1), ("kept", -1)], "k string, v long"
    )
    updates_df = spark.range(0, 5_000, 1, 2).selectExpr(
        "string(nullif(id % 5, 4)) AS k", "id AS v"
    )
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), ["k"], initial_df.schema)
    keyed_table.upsert(initial_df, 0)
    keyed_table.upsert(updates_df, 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        task_metrics = collect_task_metrics(
            spark, lambda: keyed_table.read().collect(), tmp_path / "log"
        )
        assert_same_rows(
            keyed_table.read(), updates_df.union(initial_df.filter("k = 'kept'"))
        )
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 100
    )


def test_ingest_scans_orders_at_most_five_times(spark, out, tmp_path):
    num_rows = 20_000
    timestamp_expr = "timestamp_ntz '2025-01-01'"
    customer_ids_df = spark.range(0, 10, 1, 1).selectExpr("string(id) AS customer_id")
    consumers_df = customer_ids_df.selectExpr(
        "*", "true AS active", f"{timestamp_expr} AS created_at"
    )
    assignments_df = customer_ids_df.selectExpr("*", "'target' AS is_target")
    orders_df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS record_no",
        "string(nullif(id % 19990, 15)) AS order_id",
        "string(id % 10) AS customer_id",
        "'m' AS merchant_id",
        f"{timestamp_expr} AS order_created_at",
    )
    inputs = Inputs(*map(materialize, (consumers_df, assignments_df, orders_df)))
    run_date = date(2025, 3, 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_read = count_rows_read(
            spark, lambda: ingest.ingest(inputs, out, run_date), tmp_path / "log"
        )
    assert num_rows <= rows_read < 5.1 * num_rows
    assert out.read(ingest.JOINED_ORDERS).count() == num_rows
    assert_same_rows(
        out.read("reports/order_keys"), [("orders", num_rows, "nulls", 1, False)]
    )
    violation_counts_df = (
        out.read("reports/order_keys_failing").groupBy("problem", "n_copies").count()
    )
    assert_same_rows(violation_counts_df, [("nulls", None, 1), ("duplicates", 2, 20)])


@pytest.mark.parametrize("large", [False, True])
def test_key_checks_with_precomputed_counts_handle_edge_case_keys(spark, large):
    valid_rows = [(1, "a", 1.0), (2, "a ", 1.0), (3, "", 1.0)]
    duplicate_rows = [(4, "b", 0.0), (5, "b", -0.0), (6, "b", 0.0)]
    null_key_rows = [(7, "a", float("nan")), (8, None, 1.0), *[(9, None, None)] * 3]
    key_cols = ["k", "x"]
    with paths_for_large_data(spark) if large else nullcontext():
        for rows in (
            [],
            valid_rows,
            valid_rows + duplicate_rows,
            valid_rows + duplicate_rows + null_key_rows,
        ):
            df = table(spark, rows, "n long, k string, x double")
            key_counts = keys.tally_keys(df, key_cols)
            assert_same_rows(
                keys.check_key(df, key_cols, key_counts), keys.check_key(df, key_cols)
            )
            invalid_rows = (
                keys.find_invalid_key_rows(df, key_cols, ["n"], key_counts)
                .drop(*key_cols)
                .collect()
            )
            assert len(invalid_rows) == len(rows[3:])
    expected = [(n, "duplicates", None, 3) for n in (4, 5, 6)] + [
        (9, "nulls", "k,x", None)
    ] * 3
    assert_same_rows(
        invalid_rows, [*expected, (7, "nulls", "x", None), (8, "nulls", "k", None)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_key_validation_splits_hot_key_across_partitions(spark, hot_key):
    df = spark.range(0, 10_000, 1, 2).selectExpr(
        "id", f"if(id % 5 = 0, {hot_key}, id) AS k"
    )
    invalid_df = keys.find_invalid_key_rows(df, ["k"], ["id"]).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [n for _, n in invalid_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 2_000
    assert max(partition_sizes) < 1_000
