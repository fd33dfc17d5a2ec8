"""Streaming job that keeps the experiment's significance test results up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.jobs.folder import JobFolder
from orderlift.operators.joins import prefilter_by_keys
from orderlift.operators.reshape import NamedColumns, alias_columns
from orderlift.operators.significance import with_significance, welch_test
from orderlift.plans.audience import CUSTOMER_KEY
from orderlift.plans.months import order_measures
from orderlift.schemas import DOUBLE, BOOLEAN, LONG, STRING, struct
from orderlift.sources.keyed_table import KeyedTable
from orderlift.streaming.job import StreamJob, skip_batch
from orderlift.streaming.totals import filter_timestamped_orders
from orderlift.workspace import materialize

_EXACT_DECIMAL = DecimalType(38, 0)
_MEASURES = ("base_orders", "offer_orders", "offer_cents")
# Maps each metric to its measure column and the divisor that converts it to reporting units.
_METRICS = {"month_amount": ("offer_cents", 100), "month_orders": ("offer_orders", 1)}


class LiftMonitor(StreamJob):
    """Publish significance test results for all orders received so far after each micro-batch.

    The state store holds three totals per customer, and a persisted table holds the exact count,
    sum and sum of squares per metric and arm. Each batch retracts its customers' previous values
    from these moments and adds the new ones, so its cost does not grow with the history.
    """

    MOMENTS = struct(
        metric=STRING, arm=STRING, n=LONG, total=_EXACT_DECIMAL, squares=_EXACT_DECIMAL
    )
    VERDICT = struct(
        metric=STRING,
        n_control=LONG,
        n_target=LONG,
        mean_control=DOUBLE,
        mean_target=DOUBLE,
        lift=DOUBLE,
        t_stat=DOUBLE,
        dof=DOUBLE,
        p_value=DOUBLE,
        significant=BOOLEAN,
    )

    def __init__(
        self, out: JobFolder, members: DataFrame, experiment: Experiment = JANUARY_OFFER
    ) -> None:
        if experiment.keeps_years_apart:
            raise ValueError(
                "the monitor keeps months of the year; give the months as 1 to 12"
            )
        super().__init__(out)
        self.members = members.filter(experiment.takes_part)
        self.experiment = experiment
        self.moments = KeyedTable(
            out.spark, out.path_of("moments"), ["metric"], self.MOMENTS
        )
        self.verdicts = KeyedTable(
            out.spark, out.path_of("verdict"), ["metric"], self.VERDICT
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the updated customer totals with the orders that caused the updates."""
        month = F.month("order_ts")
        in_base, in_offer = (
            (month == month_number).cast("long")
            for month_number in (
                self.experiment.base_month,
                self.experiment.offer_month,
            )
        )
        measures = dict(
            zip(_MEASURES, (in_base, in_offer, in_offer * order_measures()["cents"]))
        )
        eligible_orders = filter_timestamped_orders(stream).filter(
            in_base + in_offer > 0
        )
        orders = eligible_orders.select(
            *CUSTOMER_KEY, *alias_columns(measures), F.lit(False).alias("is_total")
        )
        totals = orders.groupBy(*CUSTOMER_KEY).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        return totals.withColumn("is_total", F.lit(True)).unionByName(orders)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self.moments.next_version():
            skip_batch(batch)
        else:
            combined = self._changes(batch).unionByName(self.moments.read())
            sums = (F.sum(name).alias(name) for name in ("n", "total", "squares"))
            self.moments.replace(combined.groupBy("metric", "arm").agg(*sums), batch_id)
        self.verdicts.replace(self._verdict(), batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the signed deltas to the moments for the customers in this batch."""

        def build_snapshot(sign: int, order_weight: int) -> Column:
            weight = F.when(F.col("is_total"), 1).otherwise(order_weight)
            sums = (F.sum(weight * F.col(name)).alias(name) for name in _MEASURES)
            return F.struct(F.lit(sign).alias("n"), *sums)

        current_and_previous = F.array(
            build_snapshot(1, 0), build_snapshot(-1, -1)
        ).alias("both")
        snapshots = (
            batch.groupBy(*CUSTOMER_KEY)
            .agg(current_and_previous)
            .select(*CUSTOMER_KEY, F.inline("both"))
        )
        retained = materialize(
            snapshots.filter(F.least("base_orders", "offer_orders") > 0)
        )
        members = retained.join(
            prefilter_by_keys(self.members, retained, CUSTOMER_KEY), "customer_id"
        )
        values = {
            metric: F.col(name) * F.col("copies")
            for metric, (name, _) in _METRICS.items()
        }
        unpivoted = members.unpivot(
            ["arm", "n"], alias_columns(values), "metric", "value"
        )
        value = F.col("value").cast(_EXACT_DECIMAL)
        signed_value = value * F.col("n")
        return unpivoted.withColumns(
            {"total": signed_value, "squares": signed_value * value}
        ).drop("value")

    def _verdict(self) -> DataFrame:
        """Run Welch's t-test on the four rows of moments, which use exact integer arithmetic."""
        moments_by_key = {
            (row.metric, row.arm): row for row in self.moments.read().collect()
        }
        arm_labels = {
            "control": self.experiment.control,
            "target": self.experiment.target,
        }
        test_inputs = []
        for metric, (_, divisor) in _METRICS.items():
            stat_columns = {"metric": F.lit(metric)}
            for arm, label in arm_labels.items():
                stat_columns |= _arm_stat_columns(
                    arm, moments_by_key.get((metric, label)), divisor
                )
            test_inputs.append(F.struct(*alias_columns(stat_columns)))
        moments = self.out.spark.range(0, 1, 1, 1).select(
            F.inline(F.array(*test_inputs))
        )
        return with_significance(welch_test(moments), self.experiment)


def _arm_stat_columns(arm: str, moments: Row | None, divisor: int) -> NamedColumns:
    n, total, sum_squares = map(int, moments[2:]) if moments else (0, 0, 0)
    mean = total / (n * divisor) if n else None
    variance = (
        (n * sum_squares - total**2) / (n * (n - 1) * divisor**2) if n > 1 else None
    )
    return {
        f"n_{arm}": F.lit(n).cast(LONG),
        f"mean_{arm}": F.lit(mean).cast(DOUBLE),
        f"var_{arm}": F.lit(variance).cast(DOUBLE),
    }
