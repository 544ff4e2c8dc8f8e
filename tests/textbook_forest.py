"""Recursive reference implementation used to validate the distributed isolation forest."""

import math

import numpy as np


def compute_average_scores(train_data, test_data=None, num_trees=300):
    """Compute anomaly scores using enough trees to approximate their mean over all seeds."""
    train_data = np.asarray(train_data, float)
    test_data = train_data if test_data is None else np.asarray(test_data, float)
    sample_size = min(256, len(train_data))
    if sample_size == 1:
        return np.full(len(test_data), 0.5)
    rng = np.random.default_rng(1)
    path_length_sums = np.zeros(len(test_data))
    for _ in range(num_trees):
        sample = train_data[rng.choice(len(train_data), sample_size, replace=False)]
        path_length_sums += _compute_path_lengths(
            sample, test_data, math.ceil(math.log2(sample_size)), rng
        )
    return 2 ** (-path_length_sums / num_trees / _average_path_length(sample_size))


def assert_close_scores(actual, expected):
    errors = np.abs(np.asarray(actual) - np.asarray(expected))
    assert np.median(errors) <= 0.04
    assert np.quantile(errors, 0.99) <= 0.1


def _compute_path_lengths(sample, points, remaining_depth, rng):
    if (
        len(sample) == 1
        or not remaining_depth
        or not len(points)
        or (sample == sample[0]).all()
    ):
        return _average_path_length(len(sample))
    feature_mins = sample.min(axis=0)
    feature_maxs = sample.max(axis=0)
    splittable_features = np.flatnonzero(feature_maxs > feature_mins)
    feature = splittable_features[rng.integers(len(splittable_features))]
    threshold = rng.uniform(feature_mins[feature], feature_maxs[feature])
    left_sample_mask = sample[:, feature] <= threshold
    left_points_mask = points[:, feature] <= threshold
    path_lengths = np.ones(len(points))
    path_lengths[left_points_mask] += _compute_path_lengths(
        sample[left_sample_mask], points[left_points_mask], remaining_depth - 1, rng
    )
    path_lengths[~left_points_mask] += _compute_path_lengths(
        sample[~left_sample_mask], points[~left_points_mask], remaining_depth - 1, rng
    )
    return path_lengths


def _average_path_length(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772) - 2 * (size - 1) / size
    )
