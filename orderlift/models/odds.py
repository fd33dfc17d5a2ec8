"""Logistic regression of customer return on the offer and prior order frequency."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.plans.cohorts import cohort_members
from orderlift.workspace import materialize

TERMS = ("intercept", "target", "log_orders", "target_x_log_orders")


def fit_return_odds(
    customer_months: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Fit an unpenalised logistic regression of return on arm, log orders and their interaction.

    Members with the same arm and order count are aggregated into one weighted row, which gives
    the same fit as one row per member. Coefficients and standard errors are null if there is no
    unique, finite maximum likelihood estimate.
    """
    training_df = materialize(
        cohort_members(customer_months, experiment)
        .groupBy(
            experiment.arms["target"].cast("double").alias("target"), "base_orders"
        )
        .agg(
            F.count("*").alias("n"), F.avg(F.col("returned").cast("int")).alias("label")
        )
    )
    n_members, n_estimable_arms = _check_separation(training_df).first()
    nulls = [None] * len(TERMS)
    coefficients, std_errors = (
        _fit_logistic_regression(training_df)
        if n_estimable_arms == 2
        else (nulls, nulls)
    )
    result_columns = {
        "term": pa.array(TERMS),
        "coefficient": pa.array(coefficients, pa.float64()),
        "std_error": pa.array(std_errors, pa.float64()),
        "n_members": pa.array([n_members or 0] * len(TERMS), pa.int64()),
    }
    return customer_months.sparkSession.createDataFrame(pa.table(result_columns))


def _check_separation(training_df: DataFrame) -> DataFrame:
    """Return one row with the member count and the number of arms without separation.

    An arm has separation if an order count threshold splits its outcomes. The model fits one line
    per arm, so the estimate is finite and unique if and only if neither arm has separation.
    """
    returned_orders = F.when(F.col("label") > 0, F.col("base_orders"))
    churned_orders = F.when(F.col("label") < 1, F.col("base_orders"))
    has_overlap = (F.min(returned_orders) < F.max(churned_orders)) & (
        F.min(churned_orders) < F.max(returned_orders)
    )
    arm_stats = training_df.groupBy("target").agg(
        F.sum("n").alias("n"), has_overlap.alias("overlaps")
    )
    return arm_stats.agg(F.sum("n"), F.count_if("overlaps"))


def _fit_logistic_regression(training_df: DataFrame) -> tuple[list[float], list[float]]:
    target = F.col("target")
    log_orders = F.log("base_orders")
    features = array_to_vector(F.array(target, log_orders, target * log_orders))
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="n", tol=1e-10, maxIter=100
    )
    model = estimator.fit(training_df.withColumn("features", features))
    *slope_errors, intercept_error = model.summary.coefficientStandardErrors
    return [model.intercept, *model.coefficients.toArray()], [
        intercept_error,
        *slope_errors,
    ]
