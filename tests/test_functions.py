"""Tests for column expressions and experiment configuration."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlift import Experiment
from orderlift.functions import distributions, numbers, times
from tests.support import parse_timestamp, table


@pytest.fixture
def apply(spark):
    def evaluate(func, data_type, *columns):
        names = [f"c{index}" for index in range(len(columns))]
        df = table(
            spark, zip(*columns), ", ".join(f"{name} {data_type}" for name in names)
        )
        return [value for (value,) in df.select(func(*map(F.col, names))).collect()]

    return evaluate


def test_round_half_even_scales_before_rounding(apply):
    assert apply(numbers.round_half_even, "double", [0.125, 1.015, 0.545]) == [
        0.12,
        1.01,
        0.55,
    ]


def test_to_cents(apply):
    assert apply(numbers.to_cents, "double", [0.29, -1.1, math.nan, None]) == [
        29,
        -110,
        None,
        None,
    ]


def test_relative_change_is_null_without_positive_baseline(apply):
    changes = apply(
        numbers.relative_change, "double", [3.0] * 4, [2.0, 0.0, -1.0, None]
    )
    assert changes == [0.5, None, None, None]


def test_calendar_periods_ignore_session_time_zone(apply):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    timestamps = [
        parse_timestamp("2024-03-10 02:30:59.999999"),
        parse_timestamp("2024-12-30 00:00:00"),
    ]

    def evaluate_as_strings(func):
        return [str(value) for value in apply(func, "timestamp_ntz", timestamps)]

    assert evaluate_as_strings(times.format_to_second) == [
        "2024-03-10 02:30:59",
        "2024-12-30 00:00:00",
    ]
    assert evaluate_as_strings(times.hour_start) == [
        "2024-03-10 02:00:00",
        "2024-12-30 00:00:00",
    ]
    assert evaluate_as_strings(times.week_start) == ["2024-03-04", "2024-12-30"]
    assert evaluate_as_strings(times.month_start) == ["2024-03-01", "2024-12-01"]
    assert evaluate_as_strings(times.year_month) == ["202403", "202412"]
    assert apply(times.next_month, "int", [1, 11, 12]) == [2, 12, 1]


def test_parse_instant_accepts_only_iso_8601_formats(apply):
    iso_strings = [
        "2025-01-01T00:30Z",
        "2024-12-31T21:30:00.000000000-03",
        "2025-01-01T06:00:00+0530",
    ]
    parsed = apply(times.parse_instant, "string", [*iso_strings, None])
    assert parsed == [parse_timestamp("2025-01-01 00:30")] * 3 + [None]
    with pytest.raises(PySparkException, match="not an ISO 8601 instant: pending"):
        apply(times.parse_instant, "string", ["pending"])


STATISTICS = [-40.0, -2.5, -1e-3, 0.0, 0.7, 1.96, 12.0]


@pytest.mark.parametrize(
    ("dof", "closed_form"),
    [
        (1.0, lambda t: 0.5 - math.atan(t) / math.pi),
        (2.0, lambda t: 0.5 - t / (2 * math.sqrt(2 + t * t))),
        (9e6, lambda t: NormalDist().cdf(-t)),
        (1e11, lambda t: NormalDist().cdf(-t)),
    ],
)
def test_student_upper_tail_matches_closed_form(apply, dof, closed_form):
    tail_probs = apply(
        distributions.student_upper_tail, "double", STATISTICS, [dof] * len(STATISTICS)
    )
    assert tail_probs == pytest.approx([closed_form(t) for t in STATISTICS], abs=3e-8)


@pytest.mark.parametrize("dof", [1e7, 1e10])
def test_student_upper_tail_is_accurate_for_large_dof(apply, dof):
    normal = NormalDist()
    # Normal tail probability plus the first-order correction; the error is O(1 / dof ** 2).
    expected = [
        normal.cdf(-t) + normal.pdf(t) * (t**3 + t) / (4 * dof) for t in STATISTICS
    ]
    tail_probs = apply(
        distributions.student_upper_tail, "double", STATISTICS, [dof] * len(STATISTICS)
    )
    assert tail_probs == pytest.approx(expected, abs=2e-12, rel=0)


@pytest.mark.parametrize(
    ("base", "offer", "prior"), [(12, 1, 11), (1, 2, 12), (202501, 202502, 202412)]
)
def test_prior_month(base, offer, prior):
    assert Experiment(base_month=base, offer_month=offer).prior_month == prior


@pytest.mark.parametrize(
    "settings",
    [
        {"control": "target"},
        {"base_month": 1},
        {"base_month": 13},
        {"base_month": 202412},
        {"alpha": 1},
    ],
)
def test_experiment_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Experiment(**settings)
