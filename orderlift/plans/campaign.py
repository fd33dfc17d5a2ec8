"""Campaign return on investment and arm assignment for the next experiment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.functions.numbers import from_cents
from orderlift.operators.joins import join_lookup
from orderlift.operators.ordering import with_running_aggregates
from orderlift.operators.reshape import alias_columns
from orderlift.operators.significance import compare_means
from orderlift.plans.accounts import linked_accounts
from orderlift.plans.audience import build_memberships, normalize_orders
from orderlift.plans.lift import MAX_SEGMENT
from orderlift.plans.months import order_measures
from orderlift.plans.quality import deduplicate_inputs
from orderlift.sources.tables import Inputs
from orderlift.workspace import materialize

POOLED_SEGMENT = "all"


def campaign_return(
    inputs: Inputs,
    margin: float,
    cost_per_customer: float,
    cost_per_order: float,
    experiment: Experiment = JANUARY_OFFER,
) -> DataFrame:
    """Compute the offer's net return per base-month order count ``segment`` and for ``all``.

    Inputs are deduplicated first, and assigned consumers without orders are included. Only the
    target arm incurs costs. ``extra_spend`` is its spend in excess of the control arm's mean, and
    ``margin`` is the fraction earned on it. ``std_error`` is the standard error of ``net_return``.
    """
    deduped = deduplicate_inputs(inputs)
    month = experiment.month_of(F.col("order_ts"))
    in_offer_month = month == experiment.offer_month
    agg_exprs = {
        "base_orders": F.count_if(month == experiment.base_month),
        "offer_orders": F.count_if(in_offer_month),
        "spend": from_cents(F.sum(F.when(in_offer_month, order_measures()["cents"]))),
    }
    activity = (
        normalize_orders(deduped.orders)
        .groupBy("customer_id")
        .agg(*alias_columns(agg_exprs))
    )
    assigned = build_memberships(deduped.consumers, deduped.assignments).filter(
        experiment.takes_part
    )
    members = assigned.join(activity, "customer_id", "left").fillna(0, list(agg_exprs))

    n_orders = F.col("base_orders")
    segment = F.when(n_orders < MAX_SEGMENT, n_orders.cast("string")).otherwise(
        f"{MAX_SEGMENT}+"
    )
    target_cost = cost_per_customer + cost_per_order * F.col("offer_orders")
    cost = F.when(experiment.arms["target"], target_cost).otherwise(0.0)
    segmented = members.withColumn(
        "segment", F.explode(F.array(segment, F.lit(POOLED_SEGMENT)))
    )
    # Add a placeholder row with a null arm so the pooled segment is reported even when empty.
    placeholder = segmented.sparkSession.range(0, 1, 1, 1).select(
        F.lit(POOLED_SEGMENT).alias("segment")
    )
    segmented = segmented.unionByName(placeholder, allowMissingColumns=True)
    avg_control, avg_target = (
        F.avg(F.when(in_arm, F.col("spend"))) for in_arm in experiment.arms.values()
    )
    results = compare_means(
        segmented.withColumn("profit", margin * F.col("spend") - cost),
        ["profit"],
        experiment,
        by=["segment"],
        also={"offer_cost": F.sum(cost), "spend_gain": avg_target - avg_control},
    )

    extra_spend = F.col("n_target") * F.col("spend_gain")
    net_return = margin * extra_spend - F.col("offer_cost")
    diff_variance = F.try_divide("var_control", "n_control") + F.try_divide(
        "var_target", "n_target"
    )
    return results.select(
        "segment",
        "n_control",
        "n_target",
        "offer_cost",
        extra_spend.alias("extra_spend"),
        net_return.alias("net_return"),
        F.when(F.col("offer_cost") > 0, net_return / F.col("offer_cost")).alias("roi"),
        (F.col("n_target") * F.sqrt(diff_variance)).alias("std_error"),
    )


def assign_arms(
    inputs: Inputs,
    target_share: float,
    seed: int,
    experiment: Experiment = JANUARY_OFFER,
) -> DataFrame:
    """Assign each consumer a ``new_arm``, randomized by ``unit_id`` so linked accounts share an arm.

    Units are stratified by their consumers' offer-month order count. Within each ``stratum``,
    ``target_share`` of the units (rounded down) go to the target arm. Selection uses a seeded
    hash, so the result is independent of input order and partitioning.
    """
    if not 0 <= target_share <= 1:
        raise ValueError(f"the target share must be from 0 to 1, not {target_share}")
    in_offer_month = experiment.month_of(F.col("order_ts")) == experiment.offer_month
    order_counts = (
        normalize_orders(inputs.orders)
        .filter(in_offer_month)
        .groupBy("customer_id")
        .count()
    )
    customers = materialize(
        inputs.consumers.select("customer_id")
        .dropna()
        .distinct()
        .join(linked_accounts(inputs, experiment), "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("unit_id"),
            "count",
        )
    )
    stratum = F.least(F.coalesce(F.sum("count"), F.lit(0)), F.lit(MAX_SEGMENT)).cast(
        "int"
    )
    units = customers.groupBy("unit_id").agg(
        stratum.alias("stratum"), F.lit(1).alias("units")
    )
    sort_keys = [F.xxhash64(F.lit(seed), "unit_id"), "unit_id"]
    ranked = with_running_aggregates(units, ["stratum"], sort_keys, {"units": F.sum})
    # Use integer arithmetic: 100 * 0.29 is just under 29 in double precision.
    numerator, denominator = (
        Fraction(target_share).limit_denominator().as_integer_ratio()
    )
    is_target = (F.coalesce("units_before", F.lit(0)) + 1) * denominator <= F.col(
        "units_total"
    ) * numerator
    arm = (
        F.when(is_target, experiment.target)
        .otherwise(experiment.control)
        .alias("new_arm")
    )
    unit_arms = ranked.select("unit_id", "stratum", arm)
    assigned = join_lookup(customers, unit_arms, ["unit_id"], spread_by=["customer_id"])
    return assigned.select("customer_id", "unit_id", "stratum", "new_arm")
