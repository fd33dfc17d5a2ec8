"""Data quality checks for the inputs, and the impact of input issues on the joined orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.numbers import from_cents
from orderlift.operators import keys
from orderlift.operators.ordering import with_running_aggregates_by_sequence
from orderlift.operators.reshape import union_with_label
from orderlift.plans.audience import (
    CUSTOMER_KEY,
    arms,
    known_orders,
    build_memberships,
    normalize_orders,
)
from orderlift.plans.enrichment import order_key
from orderlift.plans.months import aggregate_orders
from orderlift.schemas import ASSIGNMENT_KEY, CONSUMER_KEY, ORDER_KEY
from orderlift.sources.tables import Inputs

# Exclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {
    "under_minute": 60,
    "under_hour": 3_600,
    "under_day": 86_400,
    "under_week": 604_800,
}
# Columns that trace a row back to its source.
_LINEAGE_COLUMNS = ("file_path", "row_no", "record_no", "line_no")

KeyChecks = Mapping[str, tuple[DataFrame, Sequence[str]]]


def build_key_report(
    checks: KeyChecks, key_counts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run each named key check, reusing precomputed ``tally_keys`` output when provided."""
    key_counts = key_counts or {}
    results = {
        name: keys.check_key(*check, key_counts.get(name))
        for name, check in checks.items()
    }
    return union_with_label("check_name", results)


def find_key_failures(
    checks: KeyChecks, key_counts: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run ``find_invalid_key_rows`` on only the key and lineage columns of each named check."""
    key_counts = key_counts or {}
    failures = []
    for name, (df, key_cols) in checks.items():
        lineage_cols = [column for column in _LINEAGE_COLUMNS if column in df.columns]
        labeled = df.select(F.lit(name).alias("check_name"), *lineage_cols, *key_cols)
        failures.append(
            keys.find_invalid_key_rows(
                labeled, key_cols, lineage_cols, key_counts.get(name)
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), failures)


def build_staged_key_report(inputs: Inputs) -> DataFrame:
    """Validate the input keys as loaded and after each cleaning stage.

    The customer ID is also checked on its own: a customer in both arms passes the composite key
    check, but their orders are duplicated by the join.
    """
    checks = {
        "consumers_full": (inputs.consumers, CONSUMER_KEY, CONSUMER_KEY),
        "consumers_id": (inputs.consumers, CUSTOMER_KEY, CONSUMER_KEY),
        "assignments_full": (inputs.assignments, ASSIGNMENT_KEY, ASSIGNMENT_KEY),
        "assignments_id": (inputs.assignments, CUSTOMER_KEY, ASSIGNMENT_KEY),
        "orders_full": (
            known_orders(inputs.orders, inputs.consumers),
            ORDER_KEY,
            ORDER_KEY,
        ),
    }
    return union_with_label(
        "check_name",
        {name: keys.check_key_in_stages(*check) for name, check in checks.items()},
    )


def find_order_key_collisions(orders: DataFrame) -> DataFrame:
    """Return the derived order keys that map to more than one order ID."""
    return (
        normalize_orders(orders)
        .filter(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy(order_key().alias("order_key"))
        .agg(
            F.count_distinct("order_id").alias("n_order_ids"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.col("n_order_ids") > 1)
    )


def arm_conflicts(inputs: Inputs, experiment: Experiment = JANUARY_OFFER) -> DataFrame:
    """Return customers with multiple assignment rows and their orders affected by join fan-out."""
    conflicts = (
        arms(inputs.assignments)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_assignments"),
            F.count_distinct("arm").alias("n_arms"),
            has_both_arms(experiment).alias("in_both_arms"),
        )
        .filter(F.col("n_assignments") > 1)
    )
    order_counts = inputs.orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders")
    )
    return conflicts.join(order_counts, "customer_id", "left").fillna(0, ["n_orders"])


def has_both_arms(experiment: Experiment) -> Column:
    """Return an aggregate expression that is true if the group contains both arm labels."""
    has_control, has_target = (
        F.count_if(in_arm) > 0 for in_arm in experiment.arms.values()
    )
    return has_control & has_target


def reconcile_orders(inputs: Inputs) -> DataFrame:
    """Return one row reconciling order counts and amounts between the source and joined tables."""
    totals = aggregate_orders(normalize_orders(inputs.orders), CUSTOMER_KEY)
    fanout = (
        build_memberships(inputs.consumers, inputs.assignments)
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("all_copies"),
            F.sum(F.when(F.col("arm").isNull(), F.col("copies"))).alias(
                "armless_copies"
            ),
        )
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    n_orders = F.col("n_orders")
    cents = F.col("cents")
    has_id = F.col("customer_id").isNotNull()
    is_known = F.col("all_copies").isNotNull()
    return totals.join(fanout, "customer_id", "left").agg(
        sum_or_zero(n_orders).alias("n_read"),
        sum_or_zero(F.when(~has_id, n_orders)).alias("n_null_customer"),
        sum_or_zero(F.when(has_id & ~is_known, n_orders)).alias("n_unknown_customer"),
        sum_or_zero(F.when(is_known, n_orders)).alias("n_kept"),
        sum_or_zero(n_orders * F.col("all_copies")).alias("n_joined"),
        sum_or_zero(n_orders * F.col("armless_copies")).alias("n_joined_without_arm"),
        from_cents(sum_or_zero(F.when(is_known, cents))).alias("amount_kept"),
        from_cents(sum_or_zero(cents * F.col("all_copies"))).alias("amount_joined"),
    )


def deduplicate_inputs(inputs: Inputs) -> Inputs:
    """Deduplicate the inputs, keeping only the columns needed to compute totals.

    Each consumer appears once, and customers with conflicting labels get a null arm. Orders are
    deduplicated by customer and order ID, using the time and amount of the last record. Records
    with a null order ID cannot be identified as duplicates and are all kept.
    """
    assignments = inputs.assignments.groupBy("customer_id").agg(
        F.when(F.min("is_target") == F.max("is_target"), F.min("is_target")).alias(
            "is_target"
        )
    )
    fallback_key = F.when(F.col("order_id").isNull(), F.col("record_no")).alias(
        "unnamed_record"
    )
    value_cols = ("merchant_id", "order_created_at", "order_total_amount")
    orders = inputs.orders.groupBy("customer_id", "order_id", fallback_key).agg(
        *(F.max_by(name, "record_no").alias(name) for name in value_cols)
    )
    return Inputs(
        inputs.consumers.select("customer_id").distinct(), assignments, orders
    )


def compute_source_overlap(inputs: Inputs) -> DataFrame:
    """Count customers by the combination of input tables they appear in."""
    sources = {
        "in_consumers": inputs.consumers,
        "in_assignments": inputs.assignments,
        "in_orders": inputs.orders,
    }
    source_ids = union_with_label(
        "source", {name: df.select("customer_id") for name, df in sources.items()}
    )
    return (
        source_ids.dropna()
        .groupBy("customer_id")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
        .groupBy(*sources)
        .agg(F.count("*").alias("n_customers"))
    )


def build_lateness_report(orders: DataFrame) -> DataFrame:
    """Count orders by lateness band, relative to the maximum event time among earlier arrivals."""
    event_times = orders.select("record_no", F.col("order_created_at").alias("time"))
    running = with_running_aggregates_by_sequence(
        event_times, "record_no", {"time": F.max}
    )
    ts = F.col("time")
    prev_max_ts = F.col("time_before")
    band = F.when(ts.isNull(), "no_time").when(
        prev_max_ts.isNull() | (prev_max_ts <= ts), "in_order"
    )
    for name, seconds in LATENESS_BANDS.items():
        band = band.when(
            prev_max_ts - ts < F.make_dt_interval(secs=F.lit(seconds)), name
        )
    counts = running.groupBy(band.otherwise("week_or_more").alias("lateness_band")).agg(
        F.count("*").alias("n_orders")
    )
    # An unpartitioned window is safe here because there is only one row per band.
    total_orders = F.sum("n_orders").over(Window.partitionBy())
    return counts.withColumn("order_share", F.col("n_orders") / total_orders)
