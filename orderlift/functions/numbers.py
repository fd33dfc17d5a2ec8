"""Column expressions for monetary amounts, rounding and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(value), value)


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents so that sums are exact in any aggregation order."""
    return F.rint(nan_to_null(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units."""
    return cents / 100


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round half to even, scaling before and after so that the result matches NumPy."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def relative_change(new: Column, base: Column) -> Column:
    """Return ``new / base - 1``, or null if ``base`` is not positive."""
    return F.when(base > 0, new / base - 1)
