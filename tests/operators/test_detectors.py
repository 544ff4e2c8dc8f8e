"""Tests for the rule-based anomaly detectors, using cases that can be verified by hand."""

import math
from random import Random

import numpy as np
import pytest

from loadwatch.models.forest import compute_iforest_scores
from loadwatch.operators import outliers, zscores
from loadwatch.operators.anomalies import detect_anomalies
from loadwatch.operators.clipping import zscore_clipping
from loadwatch.operators.ordered import SlicedWindow
from loadwatch.operators.quantiles import bin_edges, quantiles
from loadwatch.schemas import ANOMALIES
from loadwatch.settings import ForestSettings, MonitorSettings
from tests.support import make_df, load, make_loads_df, collect_sorted_tuples, values

# Case name -> (ordered row counts, expected z-score of the last count).
LATEST_SCORE_CASES = {
    "spike": ([100] * 9 + [1_000_000], 3.0),
    "dip": ([100] * 9 + [-1], -3.0),
    "tiny step near the integer limit": ([2**31 - 2] * 9 + [2**31 - 1], 3.0),
    "fewest rows that can fire": ([100] * 7 + [999], math.sqrt(7)),
    "too few rows": ([100] * 6 + [999], math.sqrt(6)),
    "two spikes mask each other": ([100] * 8 + [999] * 2, 2.0),
    "earlier spike": ([100] * 4 + [999] + [100] * 5, -1 / 3),
    "null that has left the window": ([None] + [100] * 9 + [999], 3.0),
    "null in the window": ([None] + [100] * 8 + [999], None),
    "flat": ([100] * 10, 0.0),
    "single": ([100], 0.0),
}


def make_series_df(spark, groups, value_type="int"):
    rows = [
        (name, i, x) for name, series in groups.items() for i, x in enumerate(series)
    ]
    return make_df(spark, f"name string, i int, x {value_type}", rows)


def test_latest_zscore_window_includes_current_row(spark):
    df = make_series_df(
        spark, {name: counts for name, (counts, _) in LATEST_SCORE_CASES.items()}
    )
    expected = {name: z for name, (_, z) in LATEST_SCORE_CASES.items()}
    scored_df = zscores.window_moments(df, "x", ["name"], ["i"])
    assert dict(collect_sorted_tuples(scored_df, "name", "zscore")) == pytest.approx(
        expected
    )
    assert values(scored_df.filter("name = 'flat'"), "deviation") == [1.0]
    expected_flagged = sorted(
        name for name, z in expected.items() if z and abs(z) >= 2.5
    )
    assert (
        values(zscores.zscore_latest(df, "x", ["name"], ["i"]), "name")
        == expected_flagged
    )


def test_zscore_threshold_is_inclusive_for_windows_and_exclusive_for_groups(spark):
    df = make_series_df(spark, {"z is exactly 2": [0, 0, 0, 0, 7]})
    assert zscores.zscore_latest(df, "x", ["name"], ["i"], threshold=2).count() == 1
    assert zscores.zscore_rolling(df, "x", ["name"], ["i"], threshold=2).count() == 1
    assert zscores.zscore_outliers(df, "x", ["name"], threshold=2).isEmpty()


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize("n", [2, 50])
def test_rolling_zscores_match_brute_force_for_short_and_long_windows(spark, n):
    rng = Random(n)
    counts = [None if i % 211 == 7 else rng.randrange(40) for i in range(2200)]
    expected = {}
    for i in range(len(counts)):
        window = counts[max(0, i + 1 - n) : i + 1]
        if None not in window and len(set(window)) > 1:
            expected[i] = (window[-1] - np.mean(window)) / np.std(window)

    df = make_series_df(spark, {"only": counts}).selectExpr(
        "name", "i", "x + 2000000000 AS x", f"{n} AS n"
    )
    fixed_size_df = zscores.zscore_rolling(df, "x", ["name"], ["i"], n, threshold=0)
    window = SlicedWindow(df, ["name"], ["i"])
    per_group_df = zscores.with_rolling_zscore(df, "x", window, "n").dropna(
        subset="zscore"
    )
    assert dict(collect_sorted_tuples(fixed_size_df, "i", "zscore")) == pytest.approx(
        expected
    )
    assert dict(collect_sorted_tuples(per_group_df, "i", "zscore")) == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("slicing")
def test_quantiles_are_exact(spark):
    rng = Random(2)
    groups = {
        "hot": [rng.random() for _ in range(500)],
        None: [1.0] * 90 + [5.0],
        "one": [3.0],
    }
    df = make_series_df(spark, groups | {"none": [None]}, "double")
    probabilities = {"least": 0.0, "p70": 0.7, "p995": 0.995, "most": 1.0}
    actual = {
        name: stats
        for name, *stats in collect_sorted_tuples(
            quantiles(df, "x", ["name"], probabilities)
        )
    }
    edges = dict(collect_sorted_tuples(bin_edges(df, "x", ["name"], 4)))
    assert actual.keys() == groups.keys()
    for name, series in groups.items():
        expected = np.quantile(series, list(probabilities.values()))
        assert actual[name] == pytest.approx([len(series), *expected])
        assert edges[name] == list(
            np.quantile(series, [0.25, 0.5, 0.75], method="inverted_cdf")
        )


def test_iqr_outliers_exclude_values_equal_to_bounds(spark):
    groups = {
        "beyond": [*range(1, 9), 14],
        "on": [*range(1, 9), 13],
        "tied": [4, 5, 5, 5, 5, None],
    }
    outliers_df = outliers.iqr_outliers(make_series_df(spark, groups), "x", ["name"])
    assert collect_sorted_tuples(
        outliers_df, "name", "x", "lower_bound", "upper_bound", "side"
    ) == [
        ("beyond", 14, -3.0, 13.0, "high"),
        ("tied", 4, 5.0, 5.0, "low"),
    ]


def test_moving_average_excludes_current_row(spark):
    df = make_series_df(spark, {"only": [10, 15, -15, 4]})
    deviation_df = outliers.moving_avg_deviation(df, "x", ["name"], ["i"], n=2)
    assert collect_sorted_tuples(
        deviation_df, "i", "moving_avg", "rel_gap", "flagged"
    ) == [
        (0, None, None, False),
        (1, 10.0, 0.5, False),
        (2, 12.5, 2.2, True),
        (3, 0.0, None, False),
    ]


@pytest.mark.parametrize("task_limit", [4, 1000])
def test_clipping_detects_masked_outliers_within_or_across_tasks(spark, task_limit):
    groups = {
        "wide": [9, 10, 11] * 10 + [100, 10**6],
        None: [5] * 20 + [6],
        "flat": [1] * 9,
    }
    outliers_df = zscore_clipping(
        make_series_df(spark, groups), "x", ["name"], task_limit=task_limit
    )
    *columns, scores = zip(
        *collect_sorted_tuples(outliers_df, "name", "x", "clip_round", "zscore"),
        strict=True,
    )
    assert columns == [(None, "wide", "wide"), (6, 100, 10**6), (1, 2, 1)]
    remaining = [groups[None], groups["wide"][:-1], groups["wide"]]
    assert scores == pytest.approx(
        [(x[-1] - np.mean(x)) / np.std(x) for x in remaining]
    )


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize(
    "detect",
    [
        lambda df: zscores.zscore_latest(df, "x", [], ["i"]),
        lambda df: zscores.zscore_rolling(df, "x", [], ["i"]),
        lambda df: zscores.zscore_outliers(df, "x", []),
        lambda df: outliers.iqr_outliers(df, "x", []),
        lambda df: zscore_clipping(df, "x", []),
        lambda df: compute_iforest_scores(df, ["x"], ["i"], [], shard_rows=10).filter(
            "iso_pred = -1"
        ),
    ],
    ids=["latest", "rolling", "whole", "fences", "clipping", "forest"],
)
def test_all_rows_form_one_group_without_grouping_columns(spark, detect):
    assert values(detect(make_series_df(spark, {"any": [5] * 30 + [99]})), "x") == [99]


def test_load_is_logged_once_per_detector_with_placeholders_for_nulls(spark):
    normal_loads = [
        load(i, status=status)
        for i, status in enumerate(["FAILED", "failed ", None] * 3)
    ]
    anomalies_df = detect_anomalies(
        make_loads_df(spark, [*normal_loads, load(9, 10**6, "failed", None)])
    )
    assert collect_sorted_tuples(
        anomalies_df, "row_id", "anomaly_type", "zscore", "table_name", "load_timestamp"
    ) == [
        (9, "failed", -9999.0, "unknown", ""),
        (9, "zscore", 3.0, "unknown", ""),
    ]


@pytest.mark.parametrize(
    ("rules", "forest", "fired"),
    [
        (False, False, []),
        (False, True, ["iso_forest"]),
        (True, False, ["failed", "zscore"]),
    ],
)
def test_anomaly_schema_is_independent_of_enabled_detectors(
    spark, rules, forest, fired
):
    loads_df = make_loads_df(spark, [*map(load, range(9)), load(9, 10**6, "failed")])
    anomalies_df = detect_anomalies(
        loads_df, MonitorSettings(enable_rules=rules, enable_forest=forest)
    )
    assert anomalies_df.schema.simpleString() == ANOMALIES.simpleString()
    assert values(anomalies_df, "anomaly_type") == fired


@pytest.mark.parametrize(
    ("kind", "choice"),
    [
        (MonitorSettings, {"window_n": 0}),
        (MonitorSettings, {"z_threshold": math.nan}),
        (ForestSettings, {"trees": 0}),
        (ForestSettings, {"contamination": 0.6}),
    ],
)
def test_invalid_settings_raise_value_error(kind, choice):
    with pytest.raises(ValueError):
        kind(**choice)
