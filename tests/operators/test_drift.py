"""Tests for drift statistics, using distributions with known results."""

import math
from statistics import mean, pstdev

import pytest

from loadwatch.operators import drift
from loadwatch.operators.periods import union_periods
from tests.support import make_df, collect_sorted_tuples


def make_periods_df(spark, groups, value_type="double"):
    """Build a period-labeled DataFrame from a mapping of name to (baseline, current) values."""
    period_rows = (
        [(name, x) for name, samples in groups.items() for x in samples[period]]
        for period in range(2)
    )
    return union_periods(
        *[make_df(spark, f"name string, x {value_type}", rows) for rows in period_rows]
    )


def test_distribution_shift_computes_psi_and_drift_percentage(spark):
    groups = {
        "moved": ([1, 2] * 5, [1] * 8 + [2] * 2),
        "only baseline": ([1, 2], []),
        "same": ([1, 2, None], [math.nan, 2, 1] * 3),
    }
    shift_df = drift.distribution_shift(make_periods_df(spark, groups), ["x"], ["name"])
    assert collect_sorted_tuples(shift_df, "name", "psi", "drift_pct") == [
        ("moved", pytest.approx(0.3 * math.log(4)), pytest.approx(30)),
        ("only baseline", None, None),
        ("same", 0, 0),
    ]


def test_mean_shift_from_value_counts_matches_direct_calculation(spark):
    near_int_max = [2_000_000_000 + n * n % 47 for n in range(500)]
    varying_groups = {
        "large": (near_int_max, [value + 9 for value in near_int_max]),
        "tied": ([-1.5] * 30 + [0.0, 0.25, 8.0], [2.0] * 3),
    }
    undefined_groups = {
        "flat": ([0.1] * 7 + [None], [5.0]),
        "new": ([], [1.0]),
        "gone": ([1.0, 2.0], []),
    }
    shift_df = drift.distribution_shift(
        make_periods_df(spark, varying_groups | undefined_groups), ["x"], ["name"]
    )
    assert dict(collect_sorted_tuples(shift_df, "name", "mean_shift")) == dict.fromkeys(
        undefined_groups
    ) | {
        name: pytest.approx((mean(current) - mean(baseline)) / pstdev(baseline))
        for name, (baseline, current) in varying_groups.items()
    }


def test_ks_distance_is_symmetric_and_handles_ties(spark):
    groups = {
        "apart": ([0] * 20, [1] * 20),
        "down": ([3, 4, 5, 6], [1, 2, 3, 4]),
        "empty": ([1], [math.inf]),
        "tied": ([7] * 5, [7] * 50),
        "up": ([1, 2, 3, 4], [3, 4, 5, 6]),
    }
    drift_df = drift.ks_drift(make_periods_df(spark, groups), ["x"], ["name"])
    assert collect_sorted_tuples(drift_df, "name", "ks_distance", "drifted") == [
        ("apart", 1.0, True),
        ("down", 0.5, False),
        ("empty", None, False),
        ("tied", 0.0, False),
        ("up", 0.5, False),
    ]


def test_null_empty_string_and_null_string_are_distinct_categories(spark):
    periods_df = make_periods_df(
        spark, {"only": ([None, "a"], ["", "null", "a"])}, "string"
    )
    drift_df = drift.psi_category_drift(periods_df, ["x"])
    assert collect_sorted_tuples(drift_df, "new_categories", "vanished_categories") == [
        (2, 1)
    ]


def test_null_rate_increase_is_flagged_only_above_threshold(spark):
    def make_values(null_count):
        return [None] * null_count + [1] * (60 - null_count)

    groups = {
        "on": (make_values(1), make_values(4)),
        "over": (make_values(1), make_values(5)),
    }
    change_df = drift.null_rate_change(make_periods_df(spark, groups), ["x"], ["name"])
    assert collect_sorted_tuples(change_df, "name", "change_points", "flagged") == [
        ("on", 5.0, False),
        ("over", pytest.approx(20 / 3), True),
    ]


def test_moment_drift_requires_nonzero_baseline_variance(spark):
    groups = {
        "flat": ([0.1] * 7, [5, 9]),
        "narrowed": ([0, 2], [1, 1]),
        "on both limits": ([0, 2], [-0.5, 3.5]),
        "shifted": ([0, 2], [-1, 1]),
    }
    drift_df = drift.moment_drift(make_periods_df(spark, groups), ["x"], ["name"])
    assert collect_sorted_tuples(
        drift_df, "name", "mean_shift", "deviation_ratio", "drifted"
    ) == [
        ("flat", None, None, False),
        ("narrowed", 0.0, 0.0, True),
        ("on both limits", 0.5, 2.0, False),
        ("shifted", -1.0, 1.0, True),
    ]


def test_concept_drift_is_flagged_only_when_error_rate_increases(spark):
    low_error = [1] * 10 + [0] * 90
    high_error = [1] * 40 + [0] * 60
    groups = {
        "better": (high_error, low_error),
        "flawless": ([0], [0]),
        "worse": (low_error, high_error),
    }
    predictions_df = make_periods_df(spark, groups, "int").selectExpr(
        "*", "0 AS prediction"
    )
    z = 0.3 / math.sqrt(0.25 * 0.75 * 0.02)
    assert collect_sorted_tuples(
        drift.concept_drift(predictions_df, "x", by=["name"]), "name", "z", "drifted"
    ) == [
        ("better", pytest.approx(-z), False),
        ("flawless", None, False),
        ("worse", pytest.approx(z), True),
    ]
