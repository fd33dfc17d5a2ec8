"""Test that a synthetic order batch shuffles about as many rows when the history grows 10x."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderlift.jobs import refresh, upsert
from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import prepare_for_storage, normalize_orders
from orderlift.streaming.monitor import LiftMonitor
from orderlift.streaming.orders import FirstCopies
from orderlift.streaming.recency import CustomerRecency
from orderlift.streaming.totals import CustomerMonths
from tests.support import collect_task_metrics

Step = Callable[[], object]


def orders(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate two orders per customer, one on December 31 and one on January 1."""
    return spark.range(start, end, 1, 2).selectExpr(
        "id AS record_no",
        "string(id) AS order_id",
        "string(id div 2) AS customer_id",
        "'m' AS merchant_id",
        "timestampadd(DAY, int(pmod(id, 2)), timestamp_ntz '2024-12-31') AS order_created_at",
        "double(id % 7) AS order_total_amount",
    )


def streamed(kind: type, out: JobFolder, history: DataFrame, batch: DataFrame) -> Step:
    customers_df = history.filter("record_no % 2 = 0")
    members_df = customers_df.selectExpr(
        "customer_id", "'target' AS arm", "1L AS copies"
    )
    job_args = [] if kind in (FirstCopies, CustomerRecency) else [members_df]
    job = kind(out, *job_args)
    input_path = out.path_of("inbox")
    history.write.parquet(input_path)
    stream_df = out.spark.readStream.schema(history.schema).parquet(input_path)
    job.catch_up(stream_df)
    batch.write.parquet(input_path, mode="append")
    return lambda: job.catch_up(stream_df)


def merged(out: JobFolder, history: DataFrame, batch: DataFrame) -> Step:
    upsert.initialize_orders_table(history, out)
    feed_df = batch.selectExpr(
        "record_no AS line_no", "to_json(struct(order_id)) AS line_text"
    )
    return lambda: upsert.write_upsert(feed_df, out)


def refreshed(out: JobFolder, history: DataFrame, batch: DataFrame) -> Step:
    def to_joined_orders(df: DataFrame) -> DataFrame:
        prepared_df = prepare_for_storage(normalize_orders(df), date(2025, 3, 1))
        return prepared_df.selectExpr(
            "*", "'target' AS arm", "true AS active", "order_ts AS created_at"
        )

    refresh.write_delivery(to_joined_orders(history), out)
    return lambda: refresh.write_delivery(to_joined_orders(batch), out)


def shuffled_rows(spark: SparkSession, step: Step, log_dir: Path) -> int:
    """Run the step and return the total number of shuffle records written."""
    task_metrics = collect_task_metrics(spark, step, log_dir)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


STREAMING_JOBS = (FirstCopies, CustomerRecency, CustomerMonths, LiftMonitor)
JOBS = {
    job_class.__name__: partial(streamed, job_class) for job_class in STREAMING_JOBS
}
JOBS |= {"upsert": merged, "refresh": refreshed}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS)
def test_shuffle_size_does_not_grow_with_history(
    spark, tmp_path, name, record_property
):
    shuffle_counts = []
    for history_size in (2_000, 20_000):
        out = JobFolder(spark, str(tmp_path / f"job-{history_size}"))
        step = JOBS[name](out, orders(spark, 0, history_size), orders(spark, -50, 50))
        shuffle_counts.append(
            shuffled_rows(spark, step, tmp_path / f"log-{history_size}")
        )
    record_property("shuffled_rows", shuffle_counts)
    assert 0 < shuffle_counts[1] <= 1.1 * shuffle_counts[0]
    if name in ("CustomerRecency", "CustomerMonths", "LiftMonitor"):
        assert list(Path(out.path).rglob("*.changelog"))
