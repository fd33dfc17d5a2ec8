"""Test stratified random assignment of arms for the next experiment."""

from __future__ import annotations

from orderlift.plans.campaign import assign_arms
from orderlift.queries import experiment, sql
from orderlift.sources.tables import Inputs, read_inputs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_data import write_edge_case_folder
from tests.support import paths_for_large_data, write_data_folder

UNITS_SQL = f"""
    SELECT customer_id, coalesce(group_id, customer_id) AS unit_id,
           least(coalesce(sum(n) OVER (PARTITION BY unit_id), 0), 5) AS stratum
    FROM (SELECT DISTINCT customer_id FROM consumers WHERE customer_id IS NOT NULL)
    LEFT JOIN ({sql.load_sql("linked_accounts")}) USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, count(*) AS n FROM delivery_orders
        WHERE month(order_created_at) = 1 GROUP BY customer_id
    ) USING (customer_id)
"""


def test_assigns_half_of_each_stratum_to_target_arm(spark, data_dir):
    assignments_df = experiment.assign_next_experiment(spark, data_dir)
    assert_matches_sql(assignments_df.drop("new_arm"), UNITS_SQL, data_dir)
    units = (
        assignments_df.drop("customer_id").distinct().toPandas().sort_values("unit_id")
    )
    assert units.unit_id.is_unique
    in_target = units.new_arm == "target"
    assert all(
        group.sum() == len(group) // 2 for _, group in in_target.groupby(units.stratum)
    )
    lower_half = in_target.iloc[: len(units) // 2]
    assert abs(lower_half.mean() - in_target.mean()) < 2 / len(lower_half) ** 0.5


def test_assignment_is_independent_of_partitioning_and_duplicates(spark, tmp_path):
    inputs = read_inputs(spark, write_edge_case_folder(tmp_path / "odd"))
    expected = assign_arms(inputs, 0.29, seed=1).collect()
    duplicated_df = inputs.consumers.union(inputs.consumers).repartition(5)
    with paths_for_large_data(spark):
        actual_df = assign_arms(
            Inputs(duplicated_df, inputs.assignments, inputs.orders), 0.29, seed=1
        )
        assert_same_rows(actual_df, expected)


def test_empty_input_returns_no_assignments(spark, tmp_path):
    assert experiment.assign_next_experiment(
        spark, write_data_folder(tmp_path)
    ).isEmpty()
