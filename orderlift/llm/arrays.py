"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it.

    Otherwise Spark would re-evaluate it for each element of any array the body iterates over.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row and never inlined into a later filter or loop."""
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(values, lambda _, i: i)


def sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` elements. The array must be cheap to evaluate."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(0)))
    return F.transform(
        starts, lambda _, i: combine(*(values[i + offset] for offset in range(width)))
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan (running totals), doubling the stride on each pass."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(totals[i - stride], x)
            ),
        )

    def scan(array: Column) -> Column:
        strides = F.expr("transform(sequence(0, 30), bits -> shiftleft(1, bits))")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(array)), array, scan_step
        )

    return bind_once(values, scan)
