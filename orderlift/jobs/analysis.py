"""Analysis job: evaluate the experiment on the joined orders and build follow-up cohort outputs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.concurrency import run_concurrently
from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.jobs.folder import JobFolder
from orderlift.jobs.ingest import JOINED_ORDERS
from orderlift.operators.profile import profile_table
from orderlift.plans import balance, cohorts, spend
from orderlift.plans.audience import known_orders, get_row_id_columns, normalize_orders
from orderlift.plans.enrichment import enrich_orders
from orderlift.plans.lift import compute_returning_customer_lift
from orderlift.plans.months import build_months_from_joined, aggregate_orders

ENRICHED_ORDERS = "enriched_orders"
CUSTOMER_MONTHS = "customer_months"
COHORT_IDS = "cohort_ids"
OTHER_IDS = "other_ids"
ORDER_PATTERNS = "order_patterns"
VERDICT = "verdict"


class ReportInputs(NamedTuple):
    """Inputs available to each report builder."""

    joined: DataFrame
    months: DataFrame
    experiment: Experiment


def _build_month_distribution(saved: ReportInputs) -> DataFrame:
    month = saved.experiment.month_of(F.col("order_ts")).alias("order_month")
    return balance.compute_month_distribution(
        aggregate_orders(saved.joined, [month, "arm", "active"])
    )


def _build_migration_matrix(saved: ReportInputs) -> DataFrame:
    matrix = cohorts.migration_matrix(saved.months, saved.experiment)
    return matrix.orderBy(*matrix.columns)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "profile": lambda saved: profile_table(saved.months),
    "spend_stats": lambda saved: spend.compute_spend_stats(saved.months),
    "arm_balance": lambda saved: balance.arm_balance(saved.months, saved.experiment),
    "migration_matrix": _build_migration_matrix,
    "month_distribution": _build_month_distribution,
    "distinct_customers": lambda saved: balance.count_distinct_customers(saved.months),
    "box_plot": lambda saved: spend.compute_spend_box_plot(saved.months),
    "cohort_spend_stats": lambda saved: spend.compute_cohort_spend_stats(
        saved.months, saved.experiment
    ),
    "cohort_ticket_stats": lambda saved: spend.compute_cohort_ticket_stats(
        saved.months, saved.experiment
    ),
    "zero_tickets": lambda saved: spend.zero_ticket_customers(saved.months),
}
STANDARD_REPORTS = ("profile", "spend_stats", "arm_balance", "migration_matrix")


def analyse(
    store: JobFolder,
    experiment: Experiment = JANUARY_OFFER,
    reports: Collection[str] = STANDARD_REPORTS,
    sort_orders: bool = False,
) -> DataFrame:
    """Analyse the joined orders that ingest wrote to the store and return the ``verdict`` report.

    Also writes the enriched orders, the customer months, the cohort and non-cohort ID lists, the
    cohort's order patterns and the requested ``REPORTS``.
    """
    unknown_reports = set(reports) - set(REPORTS)
    if unknown_reports:
        raise ValueError(f"unknown reports: {sorted(unknown_reports)}")
    joined = normalize_orders(store.read(JOINED_ORDERS))
    verdict, _ = run_concurrently(
        store.spark,
        lambda: _analyse_customers(joined, store, experiment, reports),
        lambda: save_enriched(joined, store, experiment, sort_orders),
    )
    return verdict


def save_enriched(
    joined: DataFrame,
    store: JobFolder,
    experiment: Experiment = JANUARY_OFFER,
    sort: bool = False,
) -> DataFrame:
    """Write the enriched orders, optionally sorted by customer ID descending, then order time."""

    def build_enriched() -> DataFrame:
        enriched = enrich_orders(joined, experiment.month_of)
        sort_keys = (
            F.desc("customer_id"),
            F.asc_nulls_last("order_ts"),
            *get_row_id_columns(enriched),
        )
        return enriched.orderBy(*sort_keys) if sort else enriched

    return store.table(ENRICHED_ORDERS, build_enriched)


def save_cohort_lists(cohort_flags: DataFrame, store: JobFolder) -> DataFrame:
    """Write the cohort and non-cohort ID lists and return their union, flagged by ``in_cohort``."""

    def save_ids(name: str, in_cohort: bool) -> DataFrame:
        ids = cohort_flags.filter(F.col("in_cohort") == in_cohort).select("customer_id")
        return store.table(name, lambda: ids).withColumn("in_cohort", F.lit(in_cohort))

    return save_ids(COHORT_IDS, True).unionByName(save_ids(OTHER_IDS, False))


def export_order_patterns(
    customer_months: DataFrame, store: JobFolder, experiment: Experiment = JANUARY_OFFER
) -> str:
    """Export the cohort's order patterns as sorted CSV and return the path."""
    patterns = cohorts.count_order_patterns(customer_months, experiment)
    return store.export(ORDER_PATTERNS, lambda: patterns.orderBy(*patterns.columns))


def cohort_orders(store: JobFolder) -> DataFrame:
    """Read the enriched orders, across all months, for customers in the saved cohort ID list."""
    return known_orders(store.read(ENRICHED_ORDERS), store.read(COHORT_IDS))


def _analyse_customers(
    joined: DataFrame,
    store: JobFolder,
    experiment: Experiment,
    reports: Collection[str],
) -> DataFrame:
    customer_months = store.table(
        CUSTOMER_MONTHS, lambda: build_months_from_joined(joined, experiment.month_of)
    )

    def save_report(name: str) -> None:
        store.report(
            name,
            lambda: REPORTS[name](ReportInputs(joined, customer_months, experiment)),
        )

    verdict, *_ = run_concurrently(
        store.spark,
        lambda: store.report(
            VERDICT,
            lambda: compute_returning_customer_lift(customer_months, experiment),
        ),
        lambda: save_cohort_lists(
            cohorts.build_cohort_flags(customer_months, experiment), store
        ),
        lambda: export_order_patterns(customer_months, store, experiment),
        *(partial(save_report, name) for name in set(reports)),
    )
    return verdict
