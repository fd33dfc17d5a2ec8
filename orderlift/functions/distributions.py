"""Tail probabilities computed with the Commons Math library bundled with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
_SERIES_TERMS = 120


def normal_upper_tail(z: Column) -> Column:
    """Return ``P(Z > z)`` for a standard normal ``Z``, or null if ``z`` is null."""
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2
    )


def student_upper_tail(t: Column, dof: Column) -> Column:
    """Return ``P(T > t)`` for Student's ``T`` with any ``dof``, or null if either input is null."""
    central_prob = _incomplete_beta(t * t / (dof + t * t), dof / 2)
    return F.when(t.isNotNull() & dof.isNotNull(), (1 - F.signum(t) * central_prob) / 2)


def _incomplete_beta(x: Column, b: Column) -> Column:
    """Compute the regularised incomplete beta function ``I_x(1/2, b)``.

    Commons Math may evaluate it via ``1 - x``, which loses precision for very small ``x``. In that
    range the power series is used instead; it fully converges within ``_SERIES_TERMS`` terms.
    """
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(0)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * x * (b + n + 0.5) / (n + 1.5),
    )
    factor = (
        2
        * F.sqrt(x)
        * F.exp(
            b * F.log1p(-x) - _call_special_function("Beta", "logBeta", F.lit(0.5), b)
        )
    )
    library_result = _call_special_function("Beta", "regularizedBeta", x, F.lit(0.5), b)
    use_series = (x < 0.01) & (b * x < _SERIES_TERMS / 4)
    return F.when(use_series, F.least(factor * series, F.lit(1.0))).otherwise(
        library_result
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), F.lit(method), *double_args
    ).cast("double")
