"""Degenerate experiments: statistical tests must return null for undefined results, not fail."""

from __future__ import annotations

import math
from functools import partial

import pytest

from orderlift.concurrency import run_concurrently
from orderlift.queries import sql
from orderlift.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.support import parse_timestamp, write_data_folder

# One (arm, December amount, January amount) tuple per customer.
EXPERIMENTS = {
    "only one arm": [
        ("target", 10.1, None),
        ("target", 20.2, 6.6),
        ("target", 30.3, 9.9),
    ],
    "everyone alike": [("control", 10.1, 10.1), ("target", 10.1, 10.1)] * 7,
    "refunds cancel the control arm": [
        ("control", 1.0, 0.1),
        ("control", 2.0, 0.2),
        ("control", math.nan, -0.3),
        ("target", 1.0, 5.0),
    ],
}
STAT_TEST_QUERIES = (
    "ab_lift",
    "welch_ttest",
    "arm_proportion_test",
    "retention_lift",
    "lift_without_outliers",
    "lift_by_segment",
    "lift_by_merchant",
    "covariate_adjusted_lift",
    "order_value_lift",
    "spend_rank_sum_test",
    "spend_quantile_lift",
    "cumulative_daily_lift",
    "detectable_lift",
)


@pytest.mark.parametrize("case", EXPERIMENTS)
def test_undefined_statistics_are_null(spark, tmp_path, case):
    customers = {f"c{index}": row for index, row in enumerate(EXPERIMENTS[case])}
    orders = [
        (None, customer_id, "m1", parse_timestamp(order_date), amount)
        for customer_id, (_, *amounts) in customers.items()
        for order_date, amount in zip(("2024-12-03", "2025-01-09"), amounts)
    ]
    input_dir = write_data_folder(
        tmp_path,
        consumers=[(customer_id,) for customer_id in customers],
        ab_assignments=[
            (customer_id, arm) for customer_id, (arm, *_) in customers.items()
        ],
        delivery_orders=[(record_no, *order) for record_no, order in enumerate(orders)],
    )

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, input_dir), sql.load_sql(name), input_dir
        )

    run_concurrently(spark, *(partial(check_query, name) for name in STAT_TEST_QUERIES))
