"""Detection of linked accounts, through which an offer can leak into the control arm."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.operators.components import connected_components
from orderlift.operators.joins import join_lookup
from orderlift.plans.audience import arms
from orderlift.plans.quality import has_both_arms
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

LINKING_FIELDS = ("cpf", "delivery_address_external_id")


def linked_accounts(
    inputs: Inputs,
    experiment: Experiment = JANUARY_OFFER,
    fields: Sequence[str] = LINKING_FIELDS,
) -> DataFrame:
    """Find customers linked, directly or transitively, by a shared value in any of ``fields``.

    Each row has its group's smallest customer id, the group's size, and whether it spans both arms.
    """
    components = connected_components(
        _build_edges(inputs.orders, fields), "customer_id", "first_user"
    )
    members = components.toDF("customer_id", "group_id")
    customer_arms = arms(inputs.assignments).filter(experiment.takes_part).distinct()
    group_stats = (
        members.join(customer_arms, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            F.count_distinct("customer_id").alias("group_size"),
            has_both_arms(experiment).alias("mixed_arms"),
        )
    )
    return join_lookup(members, group_stats, ["group_id"], spread_by=["customer_id"])


def _build_edges(orders: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Link each customer sharing a value to its smallest customer id, avoiding all-pairs edges."""
    customer_fields = materialize(orders.select("customer_id", *fields).distinct())
    customer_values = customer_fields.unpivot(
        "customer_id", list(fields), "field", "value"
    ).filter(F.col("customer_id").isNotNull() & (F.col("value") != ""))
    shared_values = (
        customer_values.groupBy("field", "value")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter(F.col("first_user") != F.col("last_user"))
    )
    return join_lookup(
        customer_values, shared_values, ["field", "value"], spread_by=["customer_id"]
    )
