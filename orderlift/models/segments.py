"""Customer segmentation by order frequency and average ticket."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.concurrency import run_concurrently
from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.workspace import materialize

NUM_INITIALIZATIONS = 4
POINTS_PER_TASK = 250_000
# Floating-point sums depend on row order, so round them to keep reruns reproducible.
_MOMENT_DECIMALS = 9
_COST_DIGITS = 7


def customer_segments(
    customer_months: DataFrame,
    experiment: Experiment = JANUARY_OFFER,
    n_segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means on standardised log orders and log average ticket.

    Features come from the base month. Customers with identical features are aggregated into one
    weighted point, which does not affect the result. Segments are numbered from 0 in ascending
    order of order frequency.
    """
    base_month_df = customer_months.filter(
        F.col("order_month") == experiment.base_month
    )
    customers = materialize(
        base_month_df.select(
            "customer_id", "arm", "month_orders", "avg_ticket"
        ).dropna()
    )
    log_features = [
        F.log("month_orders"),
        F.log1p(F.greatest("avg_ticket", F.lit(0.0))),
    ]
    features = _standardise_features(customers, log_features)
    points = materialize(customers.groupBy(F.array(*features).alias("point")).count())
    n_points = points.count()
    if n_points < 2:
        return customers.withColumn("segment", F.lit(0))

    model = _fit_best_kmeans(points, n_points, n_segments, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        customers.withColumn("features", array_to_vector(F.array(*features)))
    )
    return predictions.select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_best_kmeans(
    points: DataFrame, n_points: int, n_segments: int, seed: int
) -> KMeansModel:
    """Fit k-means with several initialisations and return the model with the lowest cost.

    A single initialisation can waste a cluster on a few outliers.
    """
    # Initial centroids are sampled per partition, so the seed only gives reproducible results
    # with deterministic partitioning and row order.
    training_df = (
        points.repartition(1 + n_points // POINTS_PER_TASK, "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector("point"))
    )

    def fit(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments,
            seed=seed + seed_offset,
            weightCol="count",
            maxIter=300,
            tol=1e-7,
        )
        return kmeans.fit(training_df)

    models = run_concurrently(
        points.sparkSession,
        *(partial(fit, seed_offset) for seed_offset in range(NUM_INITIALIZATIONS)),
    )
    return min(
        models,
        key=lambda model: float(f"{model.summary.trainingCost:.{_COST_DIGITS}g}"),
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. A constant feature becomes 0."""

    def mean_and_stddev(feature: Column) -> Column:
        moments = (F.avg(feature), F.stddev_pop(feature))
        return F.array(*(F.round(moment, _MOMENT_DECIMALS) for moment in moments))

    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*map(mean_and_stddev, features)).first()
        )
    ]
