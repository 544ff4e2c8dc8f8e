"""Tests that sketch-based plans match brute-force results within their error bounds."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from loadwatch.plans import drift, health, outliers
from loadwatch.plans.common import LOADS_CTE, READINGS_CTE
from tests.support import group_rows, records, run_sql


def read_metrics(data_dir):
    sql = f"WITH {READINGS_CTE} SELECT *, observed_at::DATE AS day FROM readings"
    return run_sql(data_dir, sql).to_pylist()


def get_sorted_values_by_group(rows, *columns):
    groups = group_rows([row for row in rows if row["v"] is not None], *columns)
    return {key: np.sort([row["v"] for row in group]) for key, group in groups.items()}


def assert_near_quantile(estimate, population, probability, rank_error):
    n = len(population)
    assert estimate in population
    assert (population < estimate).sum() <= (probability + rank_error) * n + 1
    assert (population <= estimate).sum() >= (probability - rank_error) * n - 1


def test_approx_iqr_fences_have_exact_outlier_counts(spark, data_dir):
    populations = get_sorted_values_by_group(
        read_metrics(data_dir), "table_name", "feature"
    )
    actual = group_rows(
        records(outliers.iqr_fences_approx(spark, data_dir)), "table_name", "feature"
    )
    assert actual.keys() == populations.keys()
    for key, (row,) in actual.items():
        population = populations[key]
        margin = 1.5 * (row["q3"] - row["q1"])
        assert row["value_count"] == len(population)
        assert_near_quantile(row["q1"], population, 0.25, 0.001)
        assert_near_quantile(row["q3"], population, 0.75, 0.001)
        assert (row["lower_bound"], row["upper_bound"]) == (
            row["q1"] - margin,
            row["q3"] + margin,
        )
        assert row["low_outliers"] == (population < row["lower_bound"]).sum()
        assert row["high_outliers"] == (population > row["upper_bound"]).sum()


def test_approx_deciles_have_exact_bin_counts(spark, data_dir):
    actual = group_rows(records(drift.psi_bins_approx(spark, data_dir)), "feature")
    periods = group_rows(read_metrics(data_dir), "feature", "is_current")
    assert len(actual) == 5
    for (feature,), bins in actual.items():
        bins.sort(key=lambda row: row["bin_number"])
        baseline, current = (
            [row["v"] for row in periods[feature, is_current]]
            for is_current in (False, True)
        )
        null_bin_edge, *edges, last_bin_edge = [row["upper_edge"] for row in bins]
        assert (null_bin_edge, last_bin_edge, len(edges)) == (None, None, 9)
        for k, edge in enumerate(edges, start=1):
            assert_near_quantile(
                edge, np.array([v for v in baseline if v is not None]), k / 10, 0.001
            )

        base_counts, cur_counts = (
            np.bincount(
                [0 if v is None else 1 + np.searchsorted(edges, v) for v in sample],
                None,
                11,
            )
            for sample in (baseline, current)
        )
        base_freq = np.maximum(base_counts / len(baseline), 1e-6)
        cur_freq = np.maximum(cur_counts / len(current), 1e-6)
        assert [row["base_rows"] for row in bins] == list(base_counts)
        assert [row["cur_rows"] for row in bins] == list(cur_counts)
        assert [row["psi_part"] for row in bins] == pytest.approx(
            (cur_freq - base_freq) * np.log(cur_freq / base_freq)
        )


def test_approx_ks_distance_between_days_is_within_tolerance(spark, data_dir):
    daily_values = get_sorted_values_by_group(read_metrics(data_dir), "feature", "day")
    result = records(drift.ks_drift_approx(spark, data_dir))
    actual = group_rows(result, "feature", "earlier_date", "later_date")
    assert actual.keys() == {
        (*a, b[1]) for a, b in combinations(sorted(daily_values), 2) if a[0] == b[0]
    }
    for (feature, earlier, later), (row,) in actual.items():
        a, b = daily_values[feature, earlier], daily_values[feature, later]
        points = np.concatenate([a, b])
        cdf_diffs = a.searchsorted(points, "right") / len(a) - b.searchsorted(
            points, "right"
        ) / len(b)
        critical_value = math.sqrt(-math.log(0.025) / 2 * (1 / len(a) + 1 / len(b)))
        assert (row["earlier_n"], row["later_n"]) == (len(a), len(b))
        assert row["ks_distance"] == pytest.approx(np.abs(cdf_diffs).max(), abs=0.01)
        assert row["drifted"] == (row["ks_distance"] > critical_value)


def test_weekly_duration_percentiles_are_within_two_percent_rank_error(spark, data_dir):
    sql = f"""WITH {LOADS_CTE}
        SELECT table_name, end_time::DATE AS day, date_diff('second', start_time, end_time) AS v
        FROM loads WHERE start_time <= end_time"""
    daily_durations = get_sorted_values_by_group(
        run_sql(data_dir, sql).to_pylist(), "table_name", "day"
    )
    result = records(health.duration_quantiles_approx(spark, data_dir))
    actual = group_rows(result, "table_name", "end_date")
    assert actual.keys() == daily_durations.keys()
    for (table, day), (row,) in actual.items():
        weekly_durations = np.concatenate(
            [daily_durations.get((table, day - timedelta(lag)), []) for lag in range(7)]
        )
        assert row["load_count"] == len(weekly_durations)
        assert row["p50_seconds"] <= row["p95_seconds"] <= row["p99_seconds"]
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_seconds"], weekly_durations, percentile / 100, 0.02
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {LOADS_CTE}
        SELECT ingested_at::DATE AS day, batch_id AS loads, table_name AS tables FROM loads"""
    loads_by_day = group_rows(run_sql(data_dir, sql).to_pylist(), "day")
    actual = group_rows(
        records(health.distinct_loads_approx(spark, data_dir)), "ingest_date"
    )
    assert actual.keys() == loads_by_day.keys()
    seen = {"loads": set(), "tables": set()}
    for day, (row,) in sorted(actual.items()):
        assert row["row_count"] == len(loads_by_day[day])
        for name, cumulative_values in seen.items():
            daily_values = {load[name] for load in loads_by_day[day] if load[name]}
            cumulative_values |= daily_values
            assert row[f"day_{name}"] == pytest.approx(
                len(daily_values), rel=0.05, abs=2
            )
            assert row[f"{name}_to_date"] == pytest.approx(
                len(cumulative_values), rel=0.05, abs=2
            )
