"""Tests on a small synthetic experiment with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest
from pyspark.errors import PySparkException

from orderlift import Experiment
from orderlift.operators.keys import check_key, find_key_violations
from orderlift.plans import cohorts, lift, months
from orderlift.queries.catalog import QUERIES
from orderlift.sources.tables import read_inputs
from tests.compare import assert_same_rows
from tests.support import parse_timestamp, write_data_folder

CONSUMERS = [(f"c{number}", number != 4) for number in range(1, 9)]
ASSIGNMENTS = [
    *((customer, "target") for customer in ("c1", "c2", "c5", "c9", None)),
    *((customer, "control") for customer in ("c3", "c4", "c6", "c8")),
]
ORDERS = [
    ("c1", "2018-12-31 23:00", 10),
    ("c1", "2019-01-01 01:00", 30),
    ("c1", "2019-01-10 12:00", 50),
    ("c2", "2018-12-05 12:00", 20),
    ("c2", "2018-12-05 12:00", 40),
    ("c2", "2019-01-20 11:00", 60),
    ("c3", "2018-12-10 10:00", 15),
    ("c3", "2019-01-15 10:00", 20),
    ("c4", "2018-12-12 09:00", 25),
    ("c4", "2019-01-03 09:00", 0),
    ("c5", "2019-01-07 20:00", 35),
    ("c6", "2018-12-24 19:00", 45),
    ("c7", "2018-12-02 08:00", 12),
    ("c9", "2018-12-03 08:00", 99),
]
RECORDS = [
    (record_no, f"o{record_no}", customer, "m1", parse_timestamp(time), amount)
    for record_no, (customer, time, amount) in enumerate(ORDERS, start=1)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("example"),
        consumers=CONSUMERS,
        ab_assignments=ASSIGNMENTS,
        delivery_orders=RECORDS,
    )


@pytest.fixture
def run(spark, folder):
    return lambda name, **options: QUERIES[name](spark, folder, **options)


def test_key_checks(spark, folder):
    inputs = read_inputs(spark, folder)
    key_columns = ["customer_id", "order_created_at"]
    assert_same_rows(check_key(inputs.consumers, ["customer_id"]), [(8, "ok", 0, True)])
    assert_same_rows(
        check_key(inputs.assignments, ["customer_id"]), [(9, "nulls", 1, False)]
    )
    assert_same_rows(
        check_key(inputs.orders, key_columns), [(14, "duplicates", 2, False)]
    )
    duplicates_df = find_key_violations(inputs.orders, key_columns).select(
        "order_id", "status"
    )
    assert_same_rows(duplicates_df, [("o4", "duplicates"), ("o5", "duplicates")])


def test_gap_days_counts_full_24_hour_periods(run):
    gaps_df = run("enrich_orders").select("record_no", "gap_days")
    assert gaps_df.count() == 13
    assert_same_rows(
        gaps_df.dropna(), [(2, 0), (3, 9), (5, 0), (6, 45), (8, 36), (10, 22)]
    )


def test_customer_months(run):
    rows = {
        (row.customer_id, row.order_month): row[3:]
        for row in run("customer_months").collect()
    }
    assert len(rows) == 11
    assert rows["c1", 1] == (2, 3, 80.0, 40.0)
    assert rows["c2", 12] == (2, 3, 60.0, 30.0)
    assert rows["c7", 12] == (None, None, None, None)


def test_cohort_reports(run):
    assert_same_rows(
        run("migration_matrix"),
        [
            (0, 1, "target", 1),
            (1, 0, "control", 1),
            (1, 1, "control", 2),
            (1, 1, "target", 2),
        ],
    )
    assert_same_rows(
        run("cohort_order_patterns"),
        [
            ("control", 0, 1, 1),
            ("control", 1, 1, 2),
            ("target", 1, 2, 1),
            ("target", 2, 1, 1),
        ],
    )
    assert_same_rows(run("cohort_split").filter("NOT in_cohort"), [("c5", False)])
    assert_same_rows(run("zero_ticket_customers"), [("c4",)])
    assert_same_rows(
        run("lookup_customer", customer_id="c3").select("record_no"), [(7,), (8,)]
    )


def test_ab_lift(run):
    expected = [
        ("month_amount", 2, 2, 10.0, 70.0, 6.0, 4.242641, 2.0, 0.025658, True),
        ("month_orders", 2, 2, 1.0, 1.5, 0.5, 1.0, 1.0, 0.25, False),
    ]
    assert_same_rows(run("ab_lift"), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    ("base", "offer", "size"), [(201812, 201901, 2), (201712, 201901, 0)]
)
def test_experiment_accepts_yyyymm_months(spark, folder, base, offer, size):
    experiment = Experiment(base_month=base, offer_month=offer)
    months_df = months.customer_months(read_inputs(spark, folder), experiment.month_of)
    sizes_df = lift.compute_returning_customer_lift(months_df, experiment).select(
        "n_control", "n_target"
    )
    assert_same_rows(sizes_df, [(size, size)] * 2)


def test_non_returning_cohort_has_zero_next_orders(run):
    pivot_df = run("cohort_month_pivot", start=1)
    assert_same_rows(pivot_df.groupBy("orders_next").count(), [(0, 5)])


def test_pivot_raises_on_duplicate_customer_month(run):
    months_df = run("customer_months")
    duplicated_df = months_df.unionByName(
        months_df.filter("customer_id = 'c1' AND order_month = 1")
    )
    with pytest.raises(PySparkException, match="repeated customer month: c1 target 1"):
        cohorts.pivot_monthly_orders(duplicated_df, 12).count()


def test_lift_by_merchant_includes_customers_without_orders(run):
    # January's spend is 20, 0, 0 and 0 in the control arm, and 80, 60 and 35 in the target arm.
    t_stat = (175 / 3 - 5) / sqrt(100 / 4 + 1525 / 3 / 3)
    actual = [row[:7] for row in run("lift_by_merchant").collect()]
    assert_same_rows(actual, [("m1", 4, 3, 5.0, 175 / 3, 175 / 15 - 1, t_stat)])


def test_required_sample_size_rounds_up(run):
    # Before rounding, the sample sizes are 251,166.4 and 62,791.6.
    z_sum = 1.6448536270 + 0.8416212336
    expected = [
        ("month_amount", 5, 20 / 3, z_sum * sqrt(400 / 9 + 100) / (20 / 3), 251_167),
        ("month_orders", 5, 2 / 3, z_sum * sqrt(1 / 9 + 1 / 4) / (2 / 3), 62_792),
    ]
    assert_same_rows(run("detectable_lift"), expected)


def test_cumulative_daily_lift(run):
    changes = {
        1: (0, 1, None, 30.0),
        3: (1, 1, 0.0, 30.0),
        10: (1, 1, 0.0, 80.0),
        15: (2, 1, 10.0, 80.0),
        20: (2, 2, 10.0, 70.0),
    }
    expected = [
        (day, *changes[max(x for x in changes if x <= day)]) for day in range(1, 32)
    ]
    assert_same_rows(
        [row[:5] for row in run("cumulative_daily_lift").collect()], expected
    )


def test_ordering_customers_match_assigned_arm_proportions(run):
    expected = [
        (12, 3, 2, 0.4, 0.5, -sqrt(0.2), 0.654721, False),
        (1, 2, 3, 0.6, 0.5, sqrt(0.2), 0.654721, False),
    ]
    assert_same_rows(run("arm_proportion_test"), expected)


def test_time_to_reorder_censors_customers_without_reorder(run):
    # c5 is right-censored on day 12, and c6 on day 26.
    expected = [
        ("target", 0, 3, 1, 2 / 3),
        ("target", 45, 1, 1, 0.0),
        ("control", 22, 3, 1, 2 / 3),
        ("control", 36, 1, 1, 0.0),
    ]
    assert_same_rows(run("time_to_reorder"), expected)


def test_monthly_migration(run):
    december = date(2018, 12, 1)
    january = date(2019, 1, 1)
    expected = [
        ("target", december, 2, 0, 0, 0),
        ("target", january, 1, 2, 0, 0),
        ("control", december, 3, 0, 0, 0),
        ("control", january, 0, 2, 0, 1),
    ]
    assert_same_rows(run("monthly_migration"), expected)


def test_weekly_cohort_retention(run):
    weekly_counts_by_cohort = {
        ("target", date(2018, 12, 3)): {0: 1, 6: 1},
        ("target", date(2018, 12, 31)): {0: 1, 1: 1},
        ("target", date(2019, 1, 7)): {0: 1},
        ("control", date(2018, 12, 10)): {0: 2, 3: 1, 5: 1},
        ("control", date(2018, 12, 24)): {0: 1},
    }
    expected = [
        (*cohort, week, n, weekly_counts[0], n / weekly_counts[0])
        for cohort, weekly_counts in weekly_counts_by_cohort.items()
        for week, n in weekly_counts.items()
    ]
    assert_same_rows(run("weekly_cohort_retention"), expected)


def test_order_gap_distribution(run):
    gaps = {("target", 12): [0], ("target", 1): [0, 9, 45], ("control", 1): [22, 36]}
    expected = [
        (*group, gap, 1, rank / len(days))
        for group, days in gaps.items()
        for rank, gap in enumerate(days, start=1)
    ]
    assert_same_rows(run("order_gap_distribution"), expected)


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    """Return a query runner for the example data with duplicates and conflicts added.

    c2 is registered twice, c3 is assigned twice and c6 is in both arms. c1's first January order
    is resent with a December timestamp, and c3 has two identical orders with a null order ID.
    """
    extra_records = [
        (15, "o2", "c1", "m1", parse_timestamp("2018-12-31 23:30"), 33),
        (16, None, "c3", "m1", parse_timestamp("2019-01-16 10:00"), 5),
        (17, None, "c3", "m1", parse_timestamp("2019-01-16 10:00"), 5),
    ]
    path = write_data_folder(
        tmp_path_factory.mktemp("dirty"),
        consumers=[*CONSUMERS, ("c2", True)],
        ab_assignments=[*ASSIGNMENTS, ("c3", "control"), ("c6", "target")],
        delivery_orders=RECORDS + extra_records,
    )
    return lambda name: QUERIES[name](spark, path)


def test_deduplicates_resent_orders_and_keeps_orders_with_null_ids(dirty):
    expected = [("month_amount", 2, 2, 15.0, 55.0), ("month_orders", 2, 2, 2.0, 1.0)]
    assert_same_rows(
        [row[:5] for row in dirty("lift_without_repeats").collect()], expected
    )


def test_reports_arm_conflicts_and_join_fan_out(dirty):
    assert_same_rows(
        dirty("arm_conflicts"), [("c3", 2, 1, False, 4), ("c6", 2, 2, True, 1)]
    )
    assert_same_rows(
        dirty("ingest_reconciliation"), [(17, 0, 1, 16, 24, 1, 405.0, 615.0)]
    )


def test_key_checks_by_stage(dirty):
    results = {
        "consumers_full": [(9, "nulls", 9), (0, "ok", 0), (0, "ok", 0)],
        "consumers_id": [(9, "duplicates", 2), (9, "duplicates", 2), (8, "ok", 0)],
        "assignments_full": [(11, "nulls", 1), (10, "duplicates", 2), (9, "ok", 0)],
        "assignments_id": [
            (11, "nulls", 1),
            (10, "duplicates", 4),
            (9, "duplicates", 2),
        ],
        "orders_full": [(16, "nulls", 2), (14, "ok", 0), (14, "ok", 0)],
    }
    expected = [
        (name, stage, *result, result[1] == "ok")
        for name, stage_results in results.items()
        for stage, result in zip(
            ("as_loaded", "nulls_dropped", "repeats_dropped"), stage_results
        )
    ]
    assert_same_rows(dirty("check_keys"), expected)


def test_campaign_return(dirty):
    # The target arm spends 50, 60 and 35 in one order each, and the control arm 30, 0 and 0.
    std_error = 3 * 0.2 * sqrt(300 / 3 + 475 / 3 / 3)
    expected = ("all", 3, 3, 3.75, 115.0, 19.25, 19.25 / 3.75, std_error)
    assert_same_rows(dirty("campaign_return").filter("segment = 'all'"), [expected])
