"""Test model scores for held-out quality, target leakage, determinism and degenerate inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlift.models import anomalies, customers, odds, segments
from orderlift.queries import models, sql
from orderlift.queries.catalog import QUERIES
from orderlift.queries.common import read_customer_months
from orderlift.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_edge_case_folder
from tests.support import table, write_data_folder

MONTHLY_SCHEMA = "customer_id string, arm string, order_month int, month_orders long, month_amount double"


def area_under_roc(scores, labels):
    pairwise_signs = np.sign(
        scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    )
    return (pairwise_signs.mean() + 1) / 2


def fit_logistic_regression(members):
    target, orders, returned = np.array(members, float).T
    x = np.column_stack(
        [np.ones(len(members)), target, np.log(orders), target * np.log(orders)]
    )
    coefficients = np.zeros(4)
    for _ in range(60):
        p = (1 + np.tanh(x @ coefficients / 2)) / 2
        fisher_information = (x.T * (p * (1 - p))) @ x
        coefficients += np.linalg.solve(fisher_information, x.T @ (returned - p))
    std_errors = np.sqrt(np.diag(np.linalg.inv(fisher_information)))
    return [(*row, len(members)) for row in zip(odds.TERMS, coefficients, std_errors)]


def create_monthly_df(spark, members):
    rows = [
        (str(i), "target" if target else "control", month, orders, 1.0)
        for i, (target, orders, returned) in enumerate(members)
        for month in ([12, 1] if returned else [12])
    ]
    return table(spark, rows, MONTHLY_SCHEMA)


def test_return_odds_match_reference_on_standard_data(spark, data_dir):
    columns = "arm = 'target', base_orders, offer_orders > 0"
    _, members = run_sql(
        f"SELECT {columns} FROM ({sql.load_sql('cohort_members')})", data_dir
    )
    assert_same_rows(
        models.return_odds_regression(spark, data_dir),
        fit_logistic_regression(members),
        1e-8,
    )


MIXED_CONTROL = [(0, 1, 0), (0, 1, 1), (0, 1, 0), (0, 2, 0), (0, 2, 1), (0, 3, 1)]


@pytest.mark.parametrize(
    "target",
    [
        [(1, 1, 0)] * 3000 + [(1, 2, 1)] * 3000 + [(1, 3, 0), (1, 90_000, 1)],
        [(1, 1, 1), (1, 2, 0), (1, 3, 1)],
        [(1, 1000, 0), (1, 1001, 1), (1, 1002, 0), (1, 1003, 1), (1, 1, 0)],
    ],
)
def test_return_odds_match_reference_near_separation(spark, target):
    members = MIXED_CONTROL + target
    assert_same_rows(
        odds.fit_return_odds(create_monthly_df(spark, members)),
        fit_logistic_regression(members),
        1e-6,
    )


@pytest.mark.parametrize(
    "target",
    [
        [],
        [(1, 1, 1), (1, 2, 1)],
        [(1, 2, 0), (1, 2, 1)],
        [(1, 1, 0), (1, 2, 0), (1, 2, 1), (1, 3, 1)],
    ],
)
def test_return_odds_are_null_without_finite_mle(spark, target):
    members = MIXED_CONTROL + target
    expected = [(term, None, None, len(members)) for term in odds.TERMS]
    assert_same_rows(odds.fit_return_odds(create_monthly_df(spark, members)), expected)


def test_return_probabilities_are_calibrated_and_beat_order_count_baseline(
    spark, data_dir
):
    scores_df = models.return_probability_scores(spark, data_dir)
    columns, rows = run_sql(sql.load_sql("cohort_members"), data_dir)
    merged_pdf = scores_df.toPandas().merge(
        pd.DataFrame(rows, columns=columns), validate="one_to_one"
    )
    assert len(merged_pdf) == len(rows)
    assert (merged_pdf.returned == (merged_pdf.offer_orders > 0)).all()
    assert merged_pdf.return_probability.mean() == pytest.approx(
        merged_pdf.returned.mean(), abs=0.01
    )
    auc = area_under_roc(merged_pdf.return_probability, merged_pdf.returned)
    assert auc > area_under_roc(merged_pdf.base_orders, merged_pdf.returned)
    assert customers.return_quality(scores_df).first().area_under_roc == pytest.approx(
        auc
    )
    assert_same_rows(
        models.return_probability_scores(spark, data_dir), scores_df, tolerance=0
    )


def test_forecast_matches_actual_total_and_beats_mean_baseline(spark, data_dir):
    forecast_df = models.next_month_spend_forecast(spark, data_dir)
    forecast_pdf = forecast_df.toPandas()
    metrics = customers.forecast_quality(forecast_df).first()
    actual = forecast_pdf.actual_spend
    predicted = forecast_pdf.predicted_spend
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.03)
    assert metrics.mean_absolute_error == pytest.approx(
        (predicted - actual).abs().mean()
    )
    assert metrics.error_of_mean == pytest.approx((actual.mean() - actual).abs().mean())
    assert metrics.mean_absolute_error < 0.9 * metrics.error_of_mean


@pytest.mark.parametrize(
    "outlier",
    [
        {"offer_amount": 99_999.99},
        {"base_amount": 99_999.99},
        {"base_orders": 1500, "base_amount": 60_000.0},
        {"base_orders": 1500, "base_amount": 60_000.0, "offer_amount": 70_000.0},
    ],
)
def test_forecast_is_robust_to_single_outlier(standard_history, outlier):
    is_outlier = (
        F.col("customer_id") == standard_history.agg(F.min("customer_id")).first()[0]
    )
    overrides = {
        name: F.when(is_outlier, x).otherwise(F.col(name))
        for name, x in outlier.items()
    }
    forecast_df = customers.spend_forecast(standard_history.withColumns(overrides))
    metrics = customers.forecast_quality(forecast_df).first()
    assert metrics.predicted_total == pytest.approx(metrics.actual_total, rel=0.1)
    assert metrics.mean_absolute_error < metrics.error_of_mean


@pytest.fixture(scope="module")
def standard_history(spark, data_dir):
    consumers_df = read_table(spark, data_dir, "consumers")
    return customers.build_member_history(
        read_customer_months(spark, data_dir), consumers_df
    )


@pytest.fixture
def planted(spark):
    """Return a synthetic cohort in which the offer doubles spend for active accounts only."""
    rng = np.random.default_rng(8)
    n = 3000
    target = rng.integers(0, 2, n)
    active = rng.integers(0, 2, n)
    orders = rng.integers(1, 6, n)
    spend = rng.poisson(orders * (1 + target * active)) * 10.0
    members = {
        "customer_id": [f"c{i}" for i in range(n)],
        "arm": np.where(target, "target", "control"),
        "in_target": target,
        "is_active": active,
        "prior_orders": 0,
        "base_orders": orders,
        "base_amount": orders * 10.0,
        "offer_amount": spend,
        "returned": spend > 0,
    }
    return spark.createDataFrame(pd.DataFrame(members))


def test_customer_outcome_does_not_leak_into_own_score(planted):
    perturbed_amount = F.when(F.col("customer_id") == "c0", 5000.0).otherwise(
        F.col("offer_amount")
    )
    before, after = (
        {
            row.customer_id: row.predicted_spend
            for row in customers.spend_forecast(df).collect()
        }
        for df in (planted, planted.withColumn("offer_amount", perturbed_amount))
    )
    assert before["c0"] == after["c0"]
    assert before != after


def test_uplift_scores_recover_synthetic_treatment_effect(planted):
    scores_df = customers.uplift_scores(planted)
    ranked_pdf = (
        scores_df.toPandas().merge(planted.toPandas()).sort_values("uplift_rank")
    )
    assert ranked_pdf.uplift.corr(ranked_pdf.base_orders * ranked_pdf.is_active) > 0.97
    assert ranked_pdf.uplift.is_monotonic_decreasing
    assert list(ranked_pdf.uplift_decile.value_counts()) == [300] * 10
    deciles_pdf = customers.uplift_quality(scores_df).toPandas()
    assert deciles_pdf.predicted_uplift.corr(deciles_pdf.observed_uplift) > 0.95


def test_segments_are_compact_converged_and_deterministic(spark, data_dir):
    segments_df = models.customer_segments(spark, data_dir)
    segments_pdf = segments_df.toPandas()
    points = pd.DataFrame(
        {
            "a": np.log(segments_pdf.month_orders),
            "b": np.log1p(segments_pdf.avg_ticket.clip(0)),
        }
    )
    points = (points - points.mean()) / points.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(segments_pdf.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.a.is_monotonic_increasing
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.99
    assert compute_inertia(segments_pdf.segment) < compute_inertia(
        pd.qcut(segments_pdf.avg_ticket, 4, labels=False)
    )
    assert_same_rows(models.customer_segments(spark, data_dir), segments_df)


@pytest.mark.parametrize("tickets", [[5.0, 5.0], [-1.0, 0.0, 80.0]])
def test_segmentation_handles_fewer_points_than_clusters(spark, tickets):
    rows = [(str(i), "target", 12, 1, ticket) for i, ticket in enumerate(tickets)]
    monthly_df = table(spark, rows, MONTHLY_SCHEMA).withColumnRenamed(
        "month_amount", "avg_ticket"
    )
    segments_df = segments.customer_segments(monthly_df).select("avg_ticket", "segment")
    assert_same_rows(segments_df, [(ticket, int(ticket > 50)) for ticket in tickets])


def test_near_identical_tickets_yield_four_segments(spark):
    tickets = [0.0, *(1000 + i % 100 / 100 for i in range(500))]
    rows = [(str(i), "target", 12, 1, ticket) for i, ticket in enumerate(tickets)]
    monthly_df = table(spark, rows, MONTHLY_SCHEMA).withColumnRenamed(
        "month_amount", "avg_ticket"
    )
    assert {
        row.segment for row in segments.customer_segments(monthly_df).collect()
    } == {0, 1, 2, 3}


def test_anomaly_scores_use_customer_and_merchant_baselines(spark):
    rng = np.random.default_rng(9)
    customer_ids = rng.integers(0, 100, 3000)
    merchant_ids = rng.integers(0, 10, 3000)
    baseline_amounts = np.exp(
        2 + customer_ids / 50 + merchant_ids / 5 + rng.normal(0, 0.1, 3000)
    )
    rows = [
        (n, f"c{customer_ids[n]}", f"m{merchant_ids[n]}", amount)
        for n, amount in enumerate(baseline_amounts)
    ]
    # The same amount is far too high for the first customer-merchant pair, far too low for the
    # second and typical for the third.
    test_orders = [
        (-1, "c0", "m0", 50.0),
        (-2, "c99", "m9", 50.0),
        (-3, "c50", "m4", 50.0),
        (-4, "c1", None, None),
    ]
    schema = "record_no long, customer_id string, merchant_id string, amount double"
    scored_df = anomalies.score_orders(table(spark, rows + test_orders, schema))
    top_anomalies_df = (
        scored_df.orderBy(F.desc("anomaly_score"))
        .limit(2)
        .select("record_no", "direction")
    )
    assert_same_rows(top_anomalies_df, [(-1, "high"), (-2, "low")])
    flags_df = scored_df.where("record_no < 0").select("record_no", "is_anomaly")
    assert_same_rows(flags_df, [(-1, True), (-2, True), (-3, False), (-4, False)])


def test_each_cohort_order_record_is_scored_once(spark, data_dir):
    scored_df = models.order_anomaly_scores(spark, data_dir)
    reference_sql = f"SELECT DISTINCT record_no, amount IS NULL FROM ({sql.load_sql('cohort_orders')})"
    is_unscored = F.col("anomaly_score").isNull()
    assert_same_rows(
        scored_df.select("record_no", is_unscored), run_sql(reference_sql, data_dir)[1]
    )
    assert 0 < scored_df.where("is_anomaly").count() < 0.03 * scored_df.count()


@pytest.mark.parametrize(
    ("name", "score"),
    [
        ("return_probability_scores", "return_probability"),
        ("next_month_spend_forecast", "predicted_spend"),
        ("customer_uplift_scores", "spend_with_offer"),
        ("customer_segments", "segment"),
        ("order_anomaly_scores", "expected_amount"),
    ],
)
def test_scoring_handles_edge_case_and_empty_inputs(spark, tmp_path, name, score):
    for seed in (0, 7):
        folder = write_edge_case_folder(tmp_path / str(seed), seed)
        scores = QUERIES[name](spark, folder).toPandas()[score]
        assert len(scores) > 0
        assert np.isfinite(scores).all() and (scores >= 0).all()
    assert QUERIES[name](spark, write_data_folder(tmp_path / "empty")).isEmpty()
