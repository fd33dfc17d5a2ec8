"""Streaming jobs that maintain running totals of orders joined to experiment arms.

Each job takes the output of ``build_memberships`` as a static table, ideally a materialized one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.functions.numbers import from_cents
from orderlift.functions.times import hour_start
from orderlift.jobs.folder import JobFolder
from orderlift.operators.joins import prefilter_by_keys
from orderlift.plans import months
from orderlift.plans.audience import CUSTOMER_KEY, normalize_orders
from orderlift.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, struct
from orderlift.sources.keyed_table import KeyedTable
from orderlift.streaming.job import StreamJob, skip_batch
from orderlift.workspace import materialize


class HourlyArmTotals(StreamJob):
    """Aggregate orders and spend per hour and arm. Late orders are bucketed by event time."""

    KEY = ("hour_start", "arm")
    SCHEMA = struct(hour_start=TIMESTAMP_NTZ, arm=STRING, n_orders=LONG, cents=LONG)

    def __init__(self, out: JobFolder, members: DataFrame) -> None:
        super().__init__(out)
        self.members = members.dropna(subset="arm")
        self.table = KeyedTable(
            out.spark, out.path_of("hourly_totals"), self.KEY, self.SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_timestamped_orders(stream).withColumn(
            "hour_start", hour_start(F.col("order_ts"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        customer_totals = months.aggregate_orders(batch, [*CUSTOMER_KEY, "hour_start"])
        totals = (
            months.join_totals_to_arms(customer_totals, self.members)
            .select(*self.SCHEMA.names, F.lit(True).alias("is_new"))
            .unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self.KEY)
            .agg(
                F.sum("n_orders").alias("n_orders"),
                F.sum("cents").alias("cents"),
                F.bool_or("is_new").alias("changed"),
            )
        )
        self.table.upsert(totals.filter("changed"), batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("amount", from_cents(F.col("cents")))
            .drop("cents")
        )


class CustomerMonths(StreamJob):
    """Maintain the customer-month table by month of year, upserting the customers in each batch.

    The state store holds one fixed-size row per customer with totals for all twelve months. An
    updated state row is therefore enough to recompute the lifetime order count on each of the
    customer's monthly rows, without reading the output table.
    """

    SCHEMA = struct(
        customer_id=STRING,
        arm=STRING,
        order_month=INT,
        month_orders=LONG,
        lifetime_orders=LONG,
        month_amount=DOUBLE,
        avg_ticket=DOUBLE,
    )

    def __init__(self, out: JobFolder, members: DataFrame) -> None:
        super().__init__(out)
        self.members = members.dropna(subset="arm")
        self.table = KeyedTable(
            out.spark, out.path_of("customer_months"), CUSTOMER_KEY, self.SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def aggregate_month(month: int) -> Column:
            in_month = F.col("month") == month
            sums = (
                F.sum(F.when(in_month, F.col(name))).alias(name)
                for name in months.TOTAL_COLUMNS
            )
            return F.struct(F.lit(month).alias("order_month"), *sums)

        return (
            filter_timestamped_orders(stream)
            .withColumns(months.order_measures() | {"month": F.month("order_ts")})
            .groupBy(*CUSTOMER_KEY)
            .agg(F.array(*map(aggregate_month, range(1, 13))).alias("months"))
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.table.next_version():
            skip_batch(batch)
            return
        totals = materialize(
            batch.select(*CUSTOMER_KEY, F.inline("months")).dropna(subset="n_orders")
        )
        members = prefilter_by_keys(self.members, totals, CUSTOMER_KEY)
        self.table.upsert(
            months.build_months_from_totals(
                months.join_totals_to_arms(totals, members)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


def filter_timestamped_orders(stream: DataFrame) -> DataFrame:
    """Select customer ID, timestamp and amount, dropping orders with a null ID or timestamp."""
    orders = normalize_orders(stream).select("customer_id", "order_ts", "amount")
    return orders.dropna(subset=["customer_id", "order_ts"])
