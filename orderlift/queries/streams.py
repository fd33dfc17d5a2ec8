"""Queries that replay a saved table through a streaming job in batches, restarting after each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlift.plans.audience import build_memberships
from orderlift.queries.common import LOAD_DATE, new_job_folder
from orderlift.schemas import PII_OR_UNUSED_FIELDS
from orderlift.sources.tables import read_feed, read_inputs, read_table
from orderlift.streaming.job import StreamJob
from orderlift.streaming.monitor import LiftMonitor
from orderlift.streaming.orders import FeedIngest, FirstCopies
from orderlift.streaming.recency import CustomerRecency
from orderlift.streaming.replay import replay
from orderlift.streaming.totals import CustomerMonths, HourlyArmTotals
from orderlift.workspace import materialize


def stream_ingest_orders(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest known customers' orders from the raw feed as a stream."""
    consumers = read_table(spark, data_dir, "consumers")
    job = FeedIngest(new_job_folder(spark, "feed-stream"), consumers, load_date)
    return replay(read_feed(spark, data_dir), "line_no", job)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, keeping the first occurrence of each order."""
    return _replay_orders(data_dir, FirstCopies(new_job_folder(spark, "dedup-stream")))


def stream_hourly_arm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and spend per hour and arm from the stream."""
    job = HourlyArmTotals(
        new_job_folder(spark, "hourly-stream"), _load_memberships(spark, data_dir)
    )
    return _replay_orders(data_dir, job)


def stream_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly customer aggregates from the stream."""
    job = CustomerMonths(
        new_job_folder(spark, "months-stream"), _load_memberships(spark, data_dir)
    )
    return _replay_orders(data_dir, job)


def stream_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's latest order and the time since their previous order."""
    return _replay_orders(
        data_dir, CustomerRecency(new_job_folder(spark, "recency-stream"))
    )


def stream_lift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift results published after the final micro-batch."""
    job = LiftMonitor(
        new_job_folder(spark, "lift-stream"), _load_memberships(spark, data_dir)
    )
    return _replay_orders(data_dir, job)


def _load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return materialize(build_memberships(inputs.consumers, inputs.assignments))


def _replay_orders(data_dir: str, job: StreamJob) -> DataFrame:
    orders = read_table(job.out.spark, data_dir, "delivery_orders")
    return replay(orders.drop(*PII_OR_UNUSED_FIELDS), "record_no", job)
