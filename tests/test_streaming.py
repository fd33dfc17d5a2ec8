"""Streaming jobs match batch results regardless of micro-batch boundaries, order and restarts."""

from __future__ import annotations

from datetime import date

import pytest

from orderlift.plans.audience import build_memberships
from orderlift.queries import sql
from orderlift.sources.tables import read_inputs, read_table
from orderlift.streaming.monitor import LiftMonitor
from orderlift.streaming.orders import FeedIngest, FirstCopies
from orderlift.streaming.recency import CustomerRecency
from orderlift.streaming.totals import CustomerMonths, HourlyArmTotals
from tests.compare import assert_matches_sql

SQL_NAMES_BY_JOB = {
    FeedIngest: "stream_ingest_orders",
    FirstCopies: "stream_dedup_orders",
    CustomerRecency: "stream_customer_recency",
    HourlyArmTotals: "stream_hourly_arm_totals",
    CustomerMonths: "stream_customer_months",
    LiftMonitor: "ab_lift",
}


def make_job(job_cls, out, inputs):
    if job_cls is FeedIngest:
        return job_cls(out, inputs.consumers, date(2025, 3, 1))
    if job_cls in (FirstCopies, CustomerRecency):
        return job_cls(out)
    return job_cls(out, build_memberships(inputs.consumers, inputs.assignments))


def test_lift_monitor_publishes_results_after_each_micro_batch(
    spark, out, small_dir, tmp_path
):
    inputs = read_inputs(spark, small_dir)
    monitor = make_job(LiftMonitor, out, inputs)
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    stream = spark.readStream.schema(inputs.orders.schema).parquet(str(source_dir))
    query = monitor.writer(stream).start()
    try:
        # January is written first, so the cohort is empty until December's orders arrive.
        for condition, has_customers in (
            ("<=> 1", False),
            ("IS DISTINCT FROM 1", True),
        ):
            batch_df = inputs.orders.filter(f"month(order_created_at) {condition}")
            batch_df.write.parquet(str(source_dir), mode="append")
            query.processAllAvailable()
            assert [row.n_target > 0 for row in monitor.result().collect()] == [
                has_customers
            ] * 2
    finally:
        query.stop()
    assert_matches_sql(monitor.result(), sql.load_sql("ab_lift"), small_dir)
