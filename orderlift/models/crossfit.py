"""Cross-fitted generalised linear models that give out-of-fold predictions for every customer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlift.concurrency import run_concurrently
from orderlift.workspace import materialize

Family = Literal["binomial", "gaussian"]

FOLDS = 5
# A coefficient's last digits depend on task completion order; rounding makes runs reproducible.
WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class FoldModel:
    """A fitted model for one fold, or a ``constant`` if the training outcomes did not vary.

    If ``floor`` is set, predictions are clipped to that minimum and then multiplied by ``scale``.
    """

    intercept: float = 0.0
    weights: Sequence[float] = ()
    constant: float | None = None
    floor: float | None = None
    scale: float = 1.0

    def predict(self, features: Sequence[Column], family: Family) -> Column:
        """Return the predicted outcome."""
        fitted = self._fitted(features, family)
        return (
            fitted
            if self.floor is None
            else F.greatest(fitted, F.lit(self.floor)) * self.scale
        )

    def _fitted(self, features: Sequence[Column], family: Family) -> Column:
        if self.constant is not None:
            return F.lit(self.constant)
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features, strict=True)
        )
        score = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-score)) if family == "binomial" else score


@dataclass(frozen=True)
class CrossFit:
    """One model per fold of customers, each trained on all the other folds."""

    family: Family
    models: Sequence[FoldModel]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the prediction from the model that held out this row's customer."""
        predictions = (
            F.when(fold() == number, model.predict(features, self.family))
            for number, model in enumerate(self.models)
        )
        return F.coalesce(*predictions)

    def scaled_to_total(
        self, df: DataFrame, features: Sequence[Column], outcome: Column, floor: float
    ) -> CrossFit:
        """Rescale each model so its predictions sum to the outcome total on its training folds."""
        floored_models = [replace(model, floor=floor) for model in self.models]

        def compute_scale(number: int, model: FoldModel) -> Column:
            columns = (outcome, model.predict(features, self.family))
            ratio = F.try_divide(
                *(F.sum(F.when(fold() != number, column)) for column in columns)
            )
            return F.round(F.greatest(ratio, F.lit(0.0)), WEIGHT_DECIMALS)

        scales = df.agg(
            F.array(*map(compute_scale, range(FOLDS), floored_models)).alias("scales")
        ).first()[0]
        return replace(
            self,
            models=[
                replace(model, scale=scale)
                for model, scale in zip(floored_models, scales)
            ],
        )


def fold() -> Column:
    """Assign a fold by hashing ``customer_id``, so all of a customer's rows share one fold."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS))


def cross_fit(
    df: DataFrame, features: Sequence[Column], outcome: Column, family: Family
) -> CrossFit:
    """Fit a logistic (``binomial``) or least-squares (``gaussian``) model once per fold.

    Rows with identical features are first aggregated into one weighted row, which does not affect
    the fit. With low-cardinality features, all folds and iterations then cost little more than that
    single aggregation pass.
    """
    weighted_rows = materialize(
        df.withColumns(
            {"fold": fold(), "point": F.array(*features).cast("array<double>")}
        )
        .groupBy("fold", "point")
        .agg(F.count("*").alias("weight"), F.avg(outcome.cast("double")).alias("label"))
    )
    summaries = weighted_rows.groupBy("fold").agg(
        F.sum("weight").alias("size"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
    )
    training = weighted_rows.withColumn("features", array_to_vector("point"))
    fit = partial(_fit_fold, training, summaries.take(FOLDS), family)
    fit_tasks = (partial(fit, number) for number in range(FOLDS))
    return CrossFit(family, run_concurrently(df.sparkSession, *fit_tasks))


def _fit_fold(
    training: DataFrame, summaries: Sequence[Row], family: Family, number: int
) -> FoldModel:
    train_summaries = [summary for summary in summaries if summary.fold != number]
    label_bounds = {
        value for summary in train_summaries for value in (summary.low, summary.high)
    }
    if len(label_bounds) < 2:
        return FoldModel(constant=max(label_bounds, default=0.0))
    # An L2 penalty of 1/n keeps coefficients finite with constant features or perfect separation.
    penalty = 1 / sum(summary.size for summary in train_summaries)
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, maxIter=100, tol=1e-4
    )
    model = estimator.fit(training.filter(F.col("fold") != number))
    return FoldModel(
        round(model.intercept, WEIGHT_DECIMALS),
        model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist(),
    )
