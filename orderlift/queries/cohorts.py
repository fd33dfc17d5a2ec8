"""Queries for the December cohort, customer retention and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER
from orderlift.jobs import analysis
from orderlift.operators.ordering import take_top_n, with_row_number
from orderlift.plans import cohorts, months, retention
from orderlift.queries.common import (
    LOAD_DATE,
    new_job_folder,
    read_customer_months,
    save_joined_orders,
)
from orderlift.schemas import LONG, STRING, struct
from orderlift.sources.csv_files import read_csv
from orderlift.sources.tables import read_inputs
from orderlift.workspace import materialize

PREVIEW_ROWS = 20
ORDER_PATTERNS_SCHEMA = struct(
    arm=STRING, orders_next=LONG, orders_start=LONG, n_customers=LONG
)


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ids of known ordering customers, split by whether they ordered in December."""
    flags = materialize(cohorts.build_known_cohort_flags(read_inputs(spark, data_dir)))
    return analysis.save_cohort_lists(flags, new_job_folder(spark, "cohort"))


def cohort_orders(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Save the enriched orders and the cohort ids, then read back the cohort's orders."""
    store = new_job_folder(spark, "cohort")
    enriched = analysis.save_enriched(
        save_joined_orders(data_dir, store, load_date), store
    )
    base_month_orders = enriched.filter(
        F.col("order_month") == JANUARY_OFFER.base_month
    )
    store.table(
        analysis.COHORT_IDS, lambda: base_month_orders.select("customer_id").distinct()
    )
    return analysis.cohort_orders(store)


def cohort_preview(
    spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the cohort's first ``n`` customer months, sorted by customer descending, then time."""
    totals = months.aggregate_by_period(
        read_inputs(spark, data_dir), "order_month", F.month
    )
    cohort = cohorts.filter_cohort_months(
        months.build_months_from_totals(totals, extra=["first_order_ts"])
    )
    sort_keys = [
        F.desc("customer_id"),
        F.asc_nulls_last("first_order_ts"),
        F.asc_nulls_last("arm"),
    ]
    return take_top_n(cohort, sort_keys, n).select(
        "sort_position", *months.MONTH_COLUMNS
    )


def cohort_ticket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cohort's customer months by ascending average ticket to surface anomalies."""
    columns = (*months.MONTH_KEY, "avg_ticket")
    cohort = cohorts.filter_cohort_months(read_customer_months(spark, data_dir)).select(
        *columns
    )
    sort_keys = [F.asc_nulls_last(name) for name in ("avg_ticket", *months.MONTH_KEY)]
    return with_row_number(cohort, sort_keys).select("sort_position", *columns)


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag December and January order activity for each ordering customer and arm."""
    return cohorts.build_presence_flags(read_customer_months(spark, data_dir))


def migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, churned and new customers between December and January, per arm."""
    return cohorts.migration_matrix(read_customer_months(spark, data_dir))


def cohort_month_pivot(
    spark: SparkSession, data_dir: str, start: int = JANUARY_OFFER.base_month
) -> DataFrame:
    """Pivot each customer's order counts for the start month and the next month into columns."""
    return cohorts.pivot_monthly_orders(read_customer_months(spark, data_dir), start)


def cohort_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cohort customer counts by December and January order count, and read the CSV back."""
    store = new_job_folder(spark, "patterns")
    path = analysis.export_order_patterns(read_customer_months(spark, data_dir), store)
    return read_csv(
        spark, path, ORDER_PATTERNS_SCHEMA, line_breaks_in_fields=True, null_tokens=()
    )


def monthly_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per arm and calendar month."""
    return retention.monthly_migration(read_inputs(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention triangle for each arm, by week of first order."""
    return retention.compute_weekly_retention(read_inputs(spark, data_dir))


def time_to_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily survival curve of time to second order for each arm."""
    return retention.time_to_reorder(read_inputs(spark, data_dir))
