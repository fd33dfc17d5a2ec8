"""Queries for the distribution of customer spend per month and arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlift.plans import spend
from orderlift.queries.common import read_customer_months


def monthly_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, min, max and standard deviation of monthly spend."""
    return spend.compute_spend_stats(read_customer_months(spark, data_dir))


def cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend statistics for the December cohort and for all other customers."""
    return spend.compute_cohort_spend_stats(read_customer_months(spark, data_dir))


def cohort_ticket_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the December cohort's average ticket, including exact quartiles."""
    return spend.compute_cohort_ticket_stats(read_customer_months(spark, data_dir))


def approx_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of monthly spend."""
    return spend.estimate_spend_quartiles(read_customer_months(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for monthly spend."""
    return spend.compute_spend_box_plot(read_customer_months(spark, data_dir))


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer months whose spend falls outside the box plot whiskers."""
    return spend.find_spend_outliers(read_customer_months(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly spend after iteratively trimming outliers until none remain."""
    return spend.compute_trimmed_spend(read_customer_months(spark, data_dir))


def robust_arm_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean of monthly spend that downweights outliers instead of dropping them."""
    return spend.compute_robust_spend(read_customer_months(spark, data_dir))
