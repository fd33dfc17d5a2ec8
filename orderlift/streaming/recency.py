"""Streaming job that tracks when each customer last ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from orderlift.functions.times import elapsed_days
from orderlift.jobs.folder import JobFolder
from orderlift.plans.audience import CUSTOMER_KEY
from orderlift.schemas import LONG, STRING, TIMESTAMP_NTZ, struct
from orderlift.sources.keyed_table import KeyedTable
from orderlift.streaming.job import StreamJob, skip_batch


class CustomerRecency(StreamJob):
    """Track each customer's order count, two latest order timestamps and the days between them.

    The state store holds the count and the two latest timestamps, regardless of arrival order.
    Each batch upserts only the customers it contains and never reads the output table.
    """

    SCHEMA = struct(
        customer_id=STRING,
        n_orders=LONG,
        last_order_ts=TIMESTAMP_NTZ,
        prev_order_ts=TIMESTAMP_NTZ,
        gap_days=LONG,
    )

    def __init__(self, out: JobFolder) -> None:
        super().__init__(out)
        self.table = KeyedTable(
            out.spark, out.path_of("recency"), CUSTOMER_KEY, self.SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = stream.select("customer_id", "order_created_at").dropna()
        # Spark's top-k aggregate has no public API yet. It partially aggregates hot keys in each task.
        latest_timestamps = InternalFunction.collect_top_k(
            F.col("order_created_at"), 2, False
        )
        return orders.groupBy(*CUSTOMER_KEY).agg(
            F.count("*").alias("n_orders"),
            F.sort_array(latest_timestamps, asc=False).alias("latest"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_version():
            skip_batch(batch)
            return
        last_ts = F.get("latest", 0)
        prev_ts = F.get("latest", 1)
        timestamp_columns = {"last_order_ts": last_ts, "prev_order_ts": prev_ts}
        updates = batch.withColumns(timestamp_columns).withColumn(
            "gap_days", elapsed_days(prev_ts, last_ts)
        )
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
