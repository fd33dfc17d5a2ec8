"""Streaming jobs that append orders to a table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.functions.numbers import nan_to_null
from orderlift.jobs.folder import JobFolder
from orderlift.operators.joins import prefilter_by_keys
from orderlift.plans.audience import prepare_for_storage, known_orders
from orderlift.schemas import (
    DATE,
    DOUBLE,
    LONG,
    ORDER_KEY,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from orderlift.sources.json_lines import parse_orders
from orderlift.sources.sinks import write_parquet
from orderlift.streaming.job import StreamJob
from orderlift.workspace import materialize


class FeedIngest(StreamJob):
    """Parse raw feed lines and append the orders of known customers, with PII removed."""

    def __init__(self, out: JobFolder, consumers: DataFrame, load_date: date) -> None:
        super().__init__(out)
        self.consumers = consumers
        self.load_date = load_date
        self.path = out.path_of("orders")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_for_storage(
            parse_orders(stream).drop("bad_time"), self.load_date
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        # Hot key detection takes an extra pass, so cache the batch to avoid parsing it twice.
        batch.persist()
        try:
            write_parquet(
                known_orders(batch, self.consumers), self.path, f"batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.out.spark.read.parquet(self.path).drop("batch_id")


class FirstCopies(StreamJob):
    """Keep the first record for each order key and drop duplicates, however late they arrive.

    Previously seen keys are looked up in the output table, so no streaming state grows with the
    number of orders. A duplicate has the same timestamp as its original, so each batch scans only
    the day partitions it touches and shuffles only the stored keys that recur in the batch.
    """

    SCHEMA = struct(
        record_no=LONG,
        customer_id=STRING,
        merchant_id=STRING,
        order_id=STRING,
        order_created_at=TIMESTAMP_NTZ,
        amount=DOUBLE,
        batch_id=LONG,
        day=DATE,
    )

    def __init__(self, out: JobFolder) -> None:
        super().__init__(out)
        self.path = out.path_of("first_copies")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "record_no",
            *ORDER_KEY,
            nan_to_null(F.col("order_total_amount")).alias("amount"),
            F.col("order_created_at").cast(DATE).alias("day"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(*ORDER_KEY, "day").agg(
            F.min("record_no").alias("record_no"),
            F.min_by("amount", "record_no").alias("amount"),
        )
        if batch_id:
            deduplicated = materialize(deduplicated)
            join_condition = [
                F.col(name).eqNullSafe(F.col(f"seen_{name}")) for name in ORDER_KEY
            ]
            deduplicated = deduplicated.join(
                self._seen_keys(deduplicated, batch_id), join_condition, "left_anti"
            )
        rebalanced = deduplicated.hint("rebalance", "day")
        write_parquet(
            rebalanced, self.path, f"batch_id={batch_id}", partition_by=["day"]
        )

    def result(self) -> DataFrame:
        return self._saved().drop("batch_id", "day")

    def _saved(self) -> DataFrame:
        return self.out.spark.read.schema(self.SCHEMA).parquet(self.path)

    def _seen_keys(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys written by earlier batches that may also occur in this batch."""
        day = F.col("day")
        days, has_null_day = batch.agg(
            F.collect_set(day), F.bool_or(day.isNull())
        ).first()
        partition_filter = day.isin(days) | (day.isNull() & F.lit(bool(has_null_day)))
        existing_keys = (
            self._saved()
            .filter((F.col("batch_id") < batch_id) & partition_filter)
            .select(*ORDER_KEY)
        )
        return prefilter_by_keys(existing_keys, batch, ORDER_KEY).toDF(
            *(f"seen_{name}" for name in ORDER_KEY)
        )
