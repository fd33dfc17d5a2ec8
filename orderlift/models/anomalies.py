"""Anomaly detection for order amounts, adjusted for customer and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.functions.numbers import round_half_even
from orderlift.operators.joins import join_lookup, semi_join
from orderlift.plans.audience import get_row_id_columns
from orderlift.workspace import materialize

# Orders at least this many standard deviations from their expected amount are flagged.
ANOMALY_THRESHOLD = 3.5
SCORE_DECIMALS = 6
# Log-scale variances below this value are floating-point noise.
_VARIANCE_EPSILON = 1e-12


def score_orders(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Add ``expected_amount``, ``anomaly_score``, ``direction`` and ``is_anomaly`` to typed orders.

    The log amount is modelled as a merchant effect plus a customer effect. Each effect is a
    leave-one-out estimate over paid orders, so an outlier cannot mask itself, and is shrunk towards
    the overall mean for small groups. The score is the absolute z-score of the residual. Free and
    refunded orders are scored but excluded from fitting. Orders with a null amount get no score.

    If ``customers`` is given, only their orders are returned, but fitting still uses all orders.
    """
    signed_log = F.signum("amount") * F.log1p(F.abs("amount"))
    df = orders.withColumns({"_actual": signed_log, "_expected": F.lit(0.0)})
    df = _add_group_effect(df, "merchant_id")
    df = _add_group_effect(df, "customer_id", only=customers)

    raw_z_score = (F.col("_actual") - F.col("_expected")) / F.sqrt("_variance")
    z_score = F.col("_surprise")
    return df.withColumn(
        "_surprise", round_half_even(raw_z_score, SCORE_DECIMALS)
    ).select(
        *orders.columns,
        round_half_even(F.expm1("_expected")).alias("expected_amount"),
        F.abs(z_score).alias("anomaly_score"),
        F.when(z_score > 0, "high").when(z_score < 0, "low").alias("direction"),
        F.coalesce(F.abs(z_score) >= ANOMALY_THRESHOLD, F.lit(False)).alias(
            "is_anomaly"
        ),
    )


def _add_group_effect(
    df: DataFrame, key: str, only: DataFrame | None = None
) -> DataFrame:
    """Add the group effect for ``key`` to ``_expected`` and set the residual ``_variance``."""
    residual = F.when(F.col("amount") > 0, F.col("_actual") - F.col("_expected"))
    group_stats = materialize(
        df.groupBy(key).agg(
            F.count(residual).alias("_n"),
            F.coalesce(F.sum(residual), F.lit(0.0)).alias("_sum"),
            (F.var_pop(residual) * F.count(residual)).alias("_squares"),
        )
    )
    mean, within_var, between_var = _estimate_variance_components(group_stats)
    if only is not None:
        group_stats = semi_join(group_stats, only, [key])
    n_others = F.col("_n") - residual.isNotNull().cast("int")
    centered_sum = F.col("_sum") - F.coalesce(residual, F.lit(0.0)) - n_others * mean
    shrinkage_weight = between_var / (n_others * between_var + within_var)
    return (
        join_lookup(
            df, group_stats, [key], match_nulls=True, spread_by=get_row_id_columns(df)
        )
        .withColumn("_variance", within_var * (1 + shrinkage_weight))
        .withColumn(
            "_expected", F.col("_expected") + mean + shrinkage_weight * centered_sum
        )
        .drop("_n", "_sum", "_squares")
    )


def _estimate_variance_components(group_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the overall mean and the within- and between-group variances by one-way ANOVA."""
    n = F.col("_n").cast("double")
    total = F.col("_sum")
    terms = (F.lit(1), n, n * n, total, total * total / n, F.col("_squares"))
    sums = group_stats.filter(n > 0).agg(*map(F.sum, terms)).first()
    n_groups, n_rows, sum_n_squared, grand_total, uncorrected_ss_between, ss_within = (
        sums
    )
    if not n_groups:
        return 0.0, 1.0, 0.0
    mean = grand_total / n_rows
    ss_between = uncorrected_ss_between - n_rows * mean**2
    if n_groups in (1, n_rows):
        return mean, max((ss_between + ss_within) / n_rows, _VARIANCE_EPSILON), 0.0
    within_var = max(ss_within / (n_rows - n_groups), _VARIANCE_EPSILON)
    between_var = (ss_between - (n_groups - 1) * within_var) / (
        n_rows - sum_n_squared / n_rows
    )
    return mean, within_var, max(between_var, 0.0)
