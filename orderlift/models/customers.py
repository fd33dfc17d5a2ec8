"""Return-probability, next-month spend and offer uplift models for cohort members.

The features are the experiment arm, account status and order history up to the base month. All
scores are out-of-fold predictions, so the quality reports show held-out metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.numbers import round_half_even
from orderlift.models.crossfit import cross_fit
from orderlift.operators.ordering import with_row_number
from orderlift.operators.significance import compare_means, compare_ranks
from orderlift.plans.cohorts import cohort_members
from orderlift.workspace import materialize

_CENT = 0.01


def build_member_history(
    months: DataFrame, consumers: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Materialize ``cohort_members`` with 0/1 ``in_target`` and ``is_active`` columns."""
    status = consumers.groupBy("customer_id").agg(
        F.max(F.col("active").eqNullSafe(True).cast("int")).alias("is_active")
    )
    members = cohort_members(months, experiment).join(status, "customer_id")
    return materialize(
        members.withColumn("in_target", experiment.arms["target"].cast("int"))
    )


def return_probabilities(history: DataFrame) -> DataFrame:
    """Return each member's probability of ordering in the offer month and the actual outcome."""
    log_order_counts = [F.log("base_orders"), F.log1p("prior_orders")]
    features = [F.col("in_target"), F.col("is_active"), *log_order_counts]
    probability = cross_fit(history, features, F.col("returned"), "binomial").predict(
        features
    )
    return history.select(
        "customer_id", "arm", "returned", probability.alias("return_probability")
    )


def return_quality(scores: DataFrame) -> DataFrame:
    """Compute the calibration, Brier score and ROC AUC of the probabilities as a single row."""
    score = F.col("return_probability")
    outcome = F.col("returned").cast("double")
    # AUC is the probability that a positive outscores a negative, as the rank-sum test estimates.
    by_outcome = scores.withColumn("arm", F.col("returned").cast("string"))
    rank_test = compare_ranks(
        by_outcome, score, Experiment(control="false", target="true")
    )
    return scores.agg(
        F.count("*").alias("n_customers"),
        F.avg(outcome).alias("share_returned"),
        F.avg(score).alias("mean_probability"),
        F.avg((score - outcome) ** 2).alias("brier_score"),
    ).withColumn("area_under_roc", rank_test.select("win_probability").scalar())


def spend_forecast(history: DataFrame) -> DataFrame:
    """Return each member's predicted and actual spend in the offer month."""
    predict_spend = _fit_spend_model(history)
    return history.select(
        "customer_id",
        "arm",
        F.col("offer_amount").alias("actual_spend"),
        predict_spend(F.col("in_target")).alias("predicted_spend"),
    )


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Compute the totals and MAE of ``spend_forecast``, plus a mean baseline's MAE, as one row."""
    actual = F.col("actual_spend")
    predicted = F.col("predicted_spend")
    return forecast.withColumn("mean_spend", forecast.agg(F.avg(actual)).scalar()).agg(
        F.count("*").alias("n_customers"),
        F.sum(actual).alias("actual_total"),
        F.sum(predicted).alias("predicted_total"),
        F.avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("mean_spend") - actual)).alias("error_of_mean"),
    )


def uplift_scores(history: DataFrame) -> DataFrame:
    """Predict each member's spend with and without the offer, and rank members by the difference.

    Rank 1, in decile 1, has the highest uplift.
    """
    predict_spend = _fit_spend_model(history)
    scores = history.select(
        "customer_id",
        "arm",
        F.col("offer_amount").alias("actual_spend"),
        predict_spend(F.lit(0)).alias("spend_without_offer"),
        predict_spend(F.lit(1)).alias("spend_with_offer"),
    ).withColumn("uplift", F.col("spend_with_offer") - F.col("spend_without_offer"))
    ranked = with_row_number(
        scores, [F.desc("uplift"), "customer_id", "arm"], "uplift_rank"
    )
    decile_position = (
        10 * (F.col("uplift_rank") - 1) / history.agg(F.count("*")).scalar()
    )
    return ranked.withColumn("uplift_decile", F.floor(decile_position).cast("int") + 1)


def uplift_quality(
    scores: DataFrame, experiment: Experiment = JANUARY_OFFER
) -> DataFrame:
    """Compare predicted uplift with observed uplift between arms per ``uplift_scores`` decile."""
    predicted = {"predicted_uplift": F.avg("uplift")}
    tests = compare_means(
        scores, ["actual_spend"], experiment, ["uplift_decile"], predicted
    )
    observed = (F.col("mean_target") - F.col("mean_control")).alias("observed_uplift")
    return tests.select(
        "uplift_decile", "n_control", "n_target", *predicted, observed, "p_value"
    )


def _fit_spend_model(history: DataFrame) -> Callable[[Column], Column]:
    """Fit a model and return a function that maps a 0/1 offer indicator to expected spend.

    Spend is linear in earlier order counts, with a slope that depends on average order value and
    account status, and the offer interacts with every term. The model is fitted on winsorised
    values so that one extreme amount or account cannot distort it. Each fold's model is then
    rescaled to match the actual total spend of its training members.
    """
    orders_cap, spend_cap = _compute_outlier_thresholds(
        history, ["base_orders", "base_amount"]
    )
    orders, prior_orders = (
        F.least(name, F.lit(orders_cap)) for name in ("base_orders", "prior_orders")
    )
    log_order_value = F.log1p(
        F.greatest("base_amount", F.lit(0.0)) / F.col("base_orders")
    )
    covariates = [
        orders,
        orders * log_order_value,
        orders * F.col("is_active"),
        prior_orders,
    ]

    def build_features(offer: Column) -> list[Column]:
        return [offer, *covariates, *(offer * covariate for covariate in covariates)]

    train_features = build_features(F.col("in_target"))
    spend = F.col("offer_amount")
    clipped_spend = F.least(F.greatest(spend, F.lit(0.0)), F.lit(spend_cap))
    unscaled_model = cross_fit(history, train_features, clipped_spend, "gaussian")
    model = unscaled_model.scaled_to_total(history, train_features, spend, floor=_CENT)
    return lambda offer: model.predict(build_features(offer))


def _compute_outlier_thresholds(history: DataFrame, columns: Sequence[str]) -> Row:
    """Return, per column, the value three standard deviations above the mean on a log scale."""
    log_values = (F.log1p(F.greatest(name, F.lit(0))) for name in columns)
    thresholds = (
        round_half_even(F.expm1(F.avg(x) + 3 * F.stddev_pop(x))) for x in log_values
    )
    return history.agg(
        *(F.coalesce(threshold, F.lit(0.0)) for threshold in thresholds)
    ).first()
