"""Tests for plans that fit models, using reference implementations and held-out accuracy."""

import math

import numpy as np
import pytest

from loadwatch.plans import models, monitor
from loadwatch.plans.common import BASELINE_END, LABELS_CTE, LOADS_CTE
from loadwatch.schemas import MEASURES, ROW_COUNT
from tests.support import group_rows, records, run_sql, read_input_rows
from tests.textbook_forest import assert_close_scores, compute_average_scores


def all_finite(vector):
    return all(value is not None and math.isfinite(value) for value in vector)


def read_valid_profiles(data_dir):
    profiles = read_input_rows(data_dir, "load_features")
    with_vectors = [
        row | {"vector": [row[name] for name in MEASURES]} for row in profiles
    ]
    return {row["profile_id"]: row for row in with_vectors if all_finite(row["vector"])}


def column_to_array(rows, column):
    return np.array([row[column] for row in rows])


def assert_top_decile_is_flagged(rows):
    scores = column_to_array(rows, "score")
    max_inlier_score = np.sort(scores)[9 * (len(scores) - 1) // 10]
    assert (
        column_to_array(rows, "iso_pred") == np.where(scores > max_inlier_score, -1, 1)
    ).all()


def assert_one_forest_per_table(scored, get_vector):
    tables = sorted(group_rows(scored, "table_name").values(), key=len, reverse=True)
    for rows in tables:
        assert_top_decile_is_flagged(rows)
        pairs = {(tuple(get_vector(row)), row["score"]) for row in rows}
        assert len(pairs) == len(dict(pairs))
    # The reference implementation is slow, so sample tables across the range of sizes.
    sampled_tables = tables[:: math.ceil(len(tables) / 6)]
    expected = [
        compute_average_scores([get_vector(row) for row in rows])
        for rows in sampled_tables
    ]
    actual = [column_to_array(rows, "score") for rows in sampled_tables]
    assert_close_scores(np.concatenate(actual), np.concatenate(expected))


def test_row_count_iforest_matches_reference(spark, data_dir):
    scored = records(models.iforest_scores(spark, data_dir))
    loads_with_counts = [
        row
        for row in read_input_rows(data_dir, "table_batches")
        if row[ROW_COUNT] is not None
    ]
    assert sorted(column_to_array(scored, "row_id")) == sorted(
        column_to_array(loads_with_counts, "row_id")
    )
    assert_one_forest_per_table(scored, lambda row: [row[ROW_COUNT]])


def test_multivariate_iforest_scores_and_explanations(spark, data_dir):
    profiles = read_valid_profiles(data_dir)
    scored = records(models.iforest_multivariate(spark, data_dir))
    assert sorted(column_to_array(scored, "profile_id")) == sorted(profiles)
    assert_one_forest_per_table(
        scored, lambda row: profiles[row["profile_id"]]["vector"]
    )

    explanations = group_rows(
        records(models.iforest_explanations(spark, data_dir)), "profile_id"
    )
    assert explanations.keys() == {
        (row["profile_id"],) for row in scored if row["iso_pred"] == -1
    }
    for (profile_id,), contributions in explanations.items():
        contributions.sort(key=lambda row: row["measure_rank"])
        measure_values = {row["measure"]: row["value"] for row in contributions}
        assert measure_values == {name: profiles[profile_id][name] for name in MEASURES}
        assert (np.diff(column_to_array(contributions, "splits_saved")) <= 0).all()


def test_high_dimensional_iforest_scores_only_valid_fill_vectors(spark, data_dir):
    profiles = read_input_rows(data_dir, "load_features")
    fill_vectors = {row["profile_id"]: row["column_fill"] for row in profiles}
    valid_ids = {
        key
        for key, vector in fill_vectors.items()
        if vector and len(vector) == 16 and all_finite(vector)
    }
    actual = group_rows(
        records(models.iforest_high_dimensional(spark, data_dir)), "usable"
    )
    usable = actual[(True,)]
    unusable = actual[(False,)]
    assert sorted(column_to_array(usable, "profile_id")) == sorted(valid_ids)
    assert sorted(column_to_array(unusable, "profile_id")) == sorted(
        fill_vectors.keys() - valid_ids
    )
    assert {(row["score"], row["iso_pred"]) for row in unusable} == {(None, None)}
    assert_top_decile_is_flagged(usable)
    expected = compute_average_scores(
        [fill_vectors[row["profile_id"]] for row in usable]
    )
    assert_close_scores(column_to_array(usable, "score"), expected)


def test_saved_iforest_applies_baseline_cutoff_to_later_loads(spark, data_dir):
    profiles = read_valid_profiles(data_dir)
    scored = records(models.iforest_saved_model_stream(spark, data_dir))
    assert sorted(column_to_array(scored, "profile_id")) == sorted(profiles)
    inputs = [profiles[row["profile_id"]] for row in scored]
    in_baseline = column_to_array(inputs, "observed_at") < BASELINE_END
    vectors = column_to_array(inputs, "vector")
    scores, (cutoff,) = column_to_array(scored, "score"), set(
        column_to_array(scored, "cutoff")
    )
    assert (
        column_to_array(scored, "period_name")
        == np.where(in_baseline, "baseline", "current")
    ).all()
    assert cutoff == pytest.approx(np.quantile(scores[in_baseline], 0.9))
    assert (
        column_to_array(scored, "iso_pred") == np.where(scores > cutoff, -1, 1)
    ).all()
    assert_close_scores(scores, compute_average_scores(vectors[in_baseline], vectors))


def test_iforest_monitor_respects_contamination_and_detects_isolated_spikes(
    spark, data_dir
):
    anomalies = group_rows(
        records(monitor.monitor_forest_stream(spark, data_dir)), "anomaly_type"
    )
    expected_by_rule = group_rows(
        run_sql(data_dir, monitor.MONITOR_STREAM_SQL).to_pylist(), "anomaly_type"
    )
    for rule, expected in expected_by_rule.items():
        assert sorted(column_to_array(anomalies[rule], "row_id")) == sorted(
            column_to_array(expected, "row_id")
        )
    assert {(row["zscore"], row["iso_pred"]) for row in anomalies[("iso_forest",)]} == {
        (-9999.0, -1)
    }

    flagged_ids = set(column_to_array(anomalies[("iso_forest",)], "row_id"))
    spike_count = 0
    assert (
        set(
            column_to_array(
                records(models.iforest_anomalies(spark, data_dir)), "row_id"
            )
        )
        == flagged_ids
    )
    loads_with_counts = [
        row
        for row in read_input_rows(data_dir, "table_batches")
        if row[ROW_COUNT] is not None
    ]
    for rows in group_rows(loads_with_counts, "micro_batch_id").values():
        count_flag_pairs = sorted(
            (row[ROW_COUNT], row["row_id"] in flagged_ids) for row in rows
        )
        counts, flags = zip(*count_flag_pairs, strict=True)
        assert sum(flags) <= math.ceil(len(rows) / 10)
        assert len(set(count_flag_pairs)) == len(set(counts))
        if 8 <= len(rows) <= 256 and counts[-1] - counts[-2] > 100 * (
            counts[-2] - counts[0]
        ):
            assert flags[-1]
            spike_count += 1
    assert spike_count


def compute_roc_auc(scores, labels):
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return ((differences > 0) + (differences == 0) / 2).mean()


def build_design_matrix(profiles):
    log_features = np.log(0.01 + np.abs(column_to_array(profiles, "vector")))
    return np.column_stack([np.ones(len(log_features)), log_features])


def fit_logistic_regression(features, labels):
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    return weights


def test_retrained_models_reach_reference_logistic_regression_auc(spark, data_dir):
    label_rows = run_sql(
        data_dir, f"WITH {LABELS_CTE} SELECT * FROM labels"
    ).to_pylist()
    labels = {row["profile_id"]: row["label"] for row in label_rows}
    profiles = read_valid_profiles(data_dir)
    scored = records(models.concept_drift_retrain(spark, data_dir))
    held_out_ids = [
        key
        for key, row in profiles.items()
        if row["observed_at"] >= models.HELD_OUT_FROM
    ]
    output_labels = {row["profile_id"]: row["label"] for row in scored}
    assert output_labels == {key: labels.get(key) for key in held_out_ids}

    test_rows = [row for row in scored if row["label"] is not None]
    test_features = build_design_matrix(
        [profiles[row["profile_id"]] for row in test_rows]
    )
    test_labels = column_to_array(test_rows, "label")
    training = [
        profiles[key] for key in profiles.keys() & labels.keys() - set(held_out_ids)
    ]
    for column, is_recent in (
        ("stale_probability", False),
        ("fresh_probability", True),
    ):
        rows = [
            row for row in training if (row["observed_at"] >= BASELINE_END) == is_recent
        ]
        train_labels = np.array([labels[row["profile_id"]] for row in rows])
        reference_auc = compute_roc_auc(
            test_features
            @ fit_logistic_regression(build_design_matrix(rows), train_labels),
            test_labels,
        )
        assert (
            compute_roc_auc(column_to_array(test_rows, column), test_labels)
            >= reference_auc - 0.01
        )


def test_expected_volume_model_fits_training_data(spark, data_dir):
    sql = f"""WITH {LOADS_CTE} SELECT row_id, hour(table_time) AS hour, isodow(table_time) AS weekday
        FROM loads WHERE x > 0 AND table_time IS NOT NULL"""
    time_features = {row["row_id"]: row for row in run_sql(data_dir, sql).to_pylist()}
    predictions = records(models.expected_volume_model(spark, data_dir))
    assert sorted(column_to_array(predictions, "row_id")) == sorted(time_features)

    large_table_count = 0
    for rows in group_rows(
        [row | time_features[row["row_id"]] for row in predictions], "table_name"
    ).values():
        training = [row for row in rows if row["in_training"]]
        if len(training) < 20:
            assert {(row["expected_count"], row["flagged"]) for row in rows} == {
                (None, False)
            }
            continue
        time_slots = group_rows(rows, "hour", "weekday")
        assert len(
            group_rows(rows, "hour", "weekday", "expected_count", "upper_bound")
        ) == len(time_slots)
        for row in rows:
            assert 0 < row["lower_bound"] <= row["expected_count"] <= row["upper_bound"]
            assert row["flagged"] != (
                row["lower_bound"] <= row[ROW_COUNT] <= row["upper_bound"]
            )
        if len(training) >= 200:
            assert_tight_fit(training)
            large_table_count += 1
    assert large_table_count


def assert_tight_fit(training):
    counts = column_to_array(training, ROW_COUNT)
    hour_buckets = column_to_array(training, "hour") // 6
    medians = np.array(
        [np.median(counts[hour_buckets == bucket]) for bucket in hour_buckets]
    )
    within_bounds = (column_to_array(training, "lower_bound") < counts) & (
        counts < column_to_array(training, "upper_bound")
    )
    mean_abs_log_error = np.abs(
        np.log(counts / column_to_array(training, "expected_count"))
    ).mean()
    assert column_to_array(training, "flagged").mean() <= 0.15
    assert within_bounds.mean() <= 0.95
    assert mean_abs_log_error <= np.abs(np.log(counts / medians)).mean() + 0.02
