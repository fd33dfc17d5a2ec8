"""Test the physical plan properties that determine how queries scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlift.operators.ordering import with_running_aggregates
from orderlift.operators.skew import repartition_if_skewed
from orderlift.plans.audience import build_joined_orders
from orderlift.plans.enrichment import enrich_orders
from orderlift.queries.catalog import QUERIES
from orderlift.sources.tables import read_inputs
from orderlift.workspace import materialize
from tests.support import get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_ab_lift_scans_orders_once_prunes_columns_and_aggregates_before_join(
    spark, small_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES["ab_lift"](spark, small_dir))
    (scan_output,) = re.findall(
        r"FileScan parquet \[([^\]]*order_created_at[^\]]*)\]", plan
    )
    columns = re.findall(r"(\w+)#", scan_output)
    assert columns == ["customer_id", "order_created_at", "order_total_amount"]
    pre_join_plan = plan[plan.index("SortMergeJoin") : plan.index(scan_output)]
    assert "partial_sum" in pre_join_plan
    assert re.search(r"Filter .*month\(.* IN \(12,1\)", pre_join_plan)
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize("name", ["migration_matrix", "cohort_month_pivot", "ab_lift"])
def test_per_customer_steps_do_not_shuffle_after_join(spark, small_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "hashpartitioning(customer_id" not in plan[: plan.index("SortMergeJoin")]


def test_enrichment_without_hot_keys_uses_one_shuffle(spark, small_dir):
    joined_df = materialize(build_joined_orders(read_inputs(spark, small_dir)))
    assert get_physical_plan(enrich_orders(joined_df)).count("Exchange") == 1


def test_running_aggregates_shuffle_sorted_rows_once(spark):
    running_df = with_running_aggregates(
        spark.range(100).withColumn("g", F.lit(0)), ["g"], ["id"], {"id": F.sum}
    )
    plan = get_physical_plan(running_df)
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert "SinglePartition" not in plan


def test_late_order_report_shuffles_orders_once_before_window(spark, small_dir):
    plan = get_physical_plan(QUERIES["late_order_report"](spark, small_dir))
    assert plan[plan.index("Window [max") : plan.index("Union")].count("Exchange") == 1
    assert plan.count("FileScan") == plan.count(
        "struct<record_no:bigint,order_created_at:"
    )


def test_repartitions_only_large_skewed_input(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    balanced_df = spark.range(0, 2000, 1, 16)
    skewed_df = balanced_df.union(spark.range(0, 1000, 1, 1))
    assert repartition_if_skewed(balanced_df, "id", min_rows=10) is balanced_df
    assert repartition_if_skewed(skewed_df, "id", min_rows=5000) is skewed_df
    partition_ids_df = repartition_if_skewed(skewed_df, "id", min_rows=10).select(
        F.spark_partition_id()
    )
    assert max(Counter(partition_ids_df.collect()).values()) < 500


def test_customer_lookup_pushes_filter_down_to_scan(spark, small_dir):
    plan = get_physical_plan(
        QUERIES["lookup_customer"](spark, small_dir, customer_id="c1")
    )
    assert plan.count("EqualTo(customer_id,c1)") == plan.count("FileScan")


@pytest.mark.usefixtures("as_if_large")
def test_hot_customer_with_identical_timestamps_is_split_across_partitions(spark):
    joined_df = spark.range(90_000).selectExpr(
        "id AS record_no",
        "string(if(id % 3 = 0, -1, id % 10000)) AS customer_id",
        "timestamp_ntz '2025-01-01 12:00:00' AS order_ts",
        "1d AS amount",
        "'target' AS arm",
    )
    enriched_df = enrich_orders(joined_df).withColumn("task", F.spark_partition_id())
    hot_customer_df = materialize(enriched_df).filter("customer_id = '-1'")
    partition_sizes = [n for _, n in hot_customer_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 15_000
    assert (
        hot_customer_df.filter("prev_order_ts IS NULL OR month_orders <> 30000").count()
        == 1
    )
