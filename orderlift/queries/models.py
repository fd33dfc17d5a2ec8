"""Model scores for the December cohort. Prediction queries also save a holdout evaluation report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlift.models import anomalies, customers, odds, segments
from orderlift.plans.cohorts import build_known_cohort_flags
from orderlift.queries.common import (
    new_job_folder,
    read_customer_months,
    read_normalized_orders,
)
from orderlift.sources.tables import read_inputs, read_table

Transform = Callable[[DataFrame], DataFrame]


def return_odds_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the offer and December order frequency on the odds of returning."""
    return odds.fit_return_odds(read_customer_months(spark, data_dir))


def return_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each December customer's probability of ordering again, to identify churn risk."""
    return _score_and_evaluate(
        spark, data_dir, customers.return_probabilities, customers.return_quality
    )


def next_month_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each December customer's January spend, for budgeting an offer."""
    return _score_and_evaluate(
        spark, data_dir, customers.spend_forecast, customers.forecast_quality
    )


def customer_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank December customers by predicted spend uplift from the offer."""
    return _score_and_evaluate(
        spark, data_dir, customers.uplift_scores, customers.uplift_quality
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group December customers into four segments by order frequency and ticket size."""
    return segments.customer_segments(read_customer_months(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each cohort order record, using a model fitted on all orders."""
    cohort = build_known_cohort_flags(read_inputs(spark, data_dir)).filter("in_cohort")
    return anomalies.score_orders(read_normalized_orders(spark, data_dir), cohort)


def _score_and_evaluate(
    spark: SparkSession, data_dir: str, score: Transform, assess: Transform
) -> DataFrame:
    consumers = read_table(spark, data_dir, "consumers")
    scores = score(
        customers.build_member_history(read_customer_months(spark, data_dir), consumers)
    )
    new_job_folder(spark, "model").report("held_out_quality", lambda: assess(scores))
    return scores
