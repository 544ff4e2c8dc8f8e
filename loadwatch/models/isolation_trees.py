"""Task-local NumPy isolation trees (Liu, Ting and Zhou, "Isolation Forest", 2008).

Trees are built level by level, vectorized across all groups in a task. Random draws are determined
by the seed and the node's position in its tree, so it does not matter which groups share a task.
Point matrices have shape (n_features, n_points).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from loadwatch.settings import ForestSettings

# The per-tree hash combines this many high and low bits of the sampling key, modulo this prime.
TICKET_BITS, LOT_RANGE = 30, 2**31 - 1


class TreeArrays(NamedTuple):
    """One tree per group, stored as parallel node arrays; node g is the root of group g.

    A point goes to node `left` if its `feature` is at most `threshold`, else to `left + 1`. Leaves
    point to themselves. `path` is the node's depth plus the expected remaining depth of its rows.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    path: np.ndarray


def average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the average number of random splits needed to isolate one of `sizes` rows."""
    harmonic = np.log(np.maximum(sizes - 1, 1)) + np.euler_gamma
    return np.where(sizes > 2, 2 * harmonic - 2 * (sizes - 1) / sizes, sizes - 1)


def sampling_hash_coefficients(settings: ForestSettings) -> np.ndarray:
    """Return the two coefficients that each tree uses to hash a row's sampling key."""
    return np.random.default_rng(settings.seed).integers(
        1, LOT_RANGE, (settings.trees, 2)
    )


def tree_sample_masks(
    sampling_keys: np.ndarray, sizes: np.ndarray, settings: ForestSettings
) -> Iterator[np.ndarray]:
    """Yield one mask per tree, selecting each group's `sample_size` rows with the lowest hashes."""
    high_bits = (sampling_keys.view(np.uint64) >> (64 - TICKET_BITS)).view(np.int64)
    low_bits = sampling_keys % 2**TICKET_BITS
    starts = np.cumsum(sizes) - sizes
    needs_sampling = sizes > settings.sample_size
    for high_coef, low_coef in sampling_hash_coefficients(settings):
        mask = np.repeat(~needs_sampling, sizes)
        for start, size in zip(
            starts[needs_sampling], sizes[needs_sampling], strict=True
        ):
            rows = slice(start, start + size)
            hashes = (
                high_bits[rows] * high_coef + low_bits[rows] * low_coef
            ) % LOT_RANGE
            indices = np.argpartition(
                hashes * size + np.arange(size), settings.sample_size
            )
            mask[start + indices[: settings.sample_size]] = True
        yield mask


def build_forests(
    points: np.ndarray,
    sampling_keys: np.ndarray,
    sizes: np.ndarray,
    settings: ForestSettings,
) -> Iterator[TreeArrays]:
    """Yield trees for consecutive groups of `sizes` points, sampled with `tree_sample_masks`."""
    for tree_id, mask in enumerate(
        tree_sample_masks(sampling_keys, sizes, settings), 1
    ):
        rng = np.random.default_rng([settings.seed, tree_id])
        sample = points.compress(mask, axis=1)
        sample_sizes = sizes.clip(max=settings.sample_size)
        yield _build_trees(
            sample, sample_sizes, rng.random((2, 2 * settings.sample_size))
        )


def isolation_scores(
    forest: Iterable[TreeArrays],
    points: np.ndarray,
    roots: np.ndarray,
    contributions: np.ndarray | None = None,
) -> np.ndarray:
    """Score each point using the trees at its root: near 1 is anomalous, 0.5 or less is normal.

    `contributions`, shaped like `points`, accumulates each feature's path length reduction in place.
    """
    total_path = np.zeros(len(roots))
    total_expected = np.zeros(len(roots))
    for trees in forest:
        nodes = roots
        while True:
            features = trees.feature.take(nodes)
            goes_right = _select_feature_values(
                points, features
            ) > trees.threshold.take(nodes)
            children = trees.left.take(nodes) + goes_right
            if np.array_equal(children, nodes):
                break
            if contributions is not None:
                path_reduction = trees.path.take(nodes) - trees.path.take(children)
                contributions[features, np.arange(len(nodes))] += path_reduction
            nodes = children
        total_path += trees.path.take(nodes)
        total_expected += trees.path.take(roots)
    is_singleton = total_expected == 0
    return 2.0 ** -((total_path + is_singleton) / (total_expected + is_singleton))


def _build_trees(
    points: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> TreeArrays:
    """Build one tree per group, level by level.

    `draws` has one column per heap position: the root is 1, and p has children 2p and 2p + 1.
    """
    remaining_depth = average_path_length(np.arange(1, sizes.max() + 1))
    positions = np.ones_like(sizes)
    max_depths = np.ceil(np.log2(sizes))
    levels, first_node = [], 0
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        depth = len(levels)
        width = len(sizes)
        mins = np.minimum.reduceat(points, starts, axis=1)
        maxs = np.maximum.reduceat(points, starts, axis=1)
        can_split = (maxs > mins).any(axis=0) & (depth < max_depths)
        split_nodes = np.flatnonzero(can_split)
        positions = positions.take(split_nodes)
        split_sizes = sizes.take(split_nodes)
        features, thresholds = _choose_splits(
            mins.take(split_nodes, axis=1),
            maxs.take(split_nodes, axis=1),
            *draws.take(positions, axis=1)
        )
        left_offsets = 2 * np.arange(len(split_nodes))

        level = _make_leaves(first_node, depth + remaining_depth.take(sizes - 1))
        first_node += width
        level.feature[split_nodes], level.threshold[split_nodes] = features, thresholds
        level.left[split_nodes] = first_node + left_offsets
        levels.append(level)

        points = points.compress(np.repeat(can_split, sizes), axis=1)
        parents = np.repeat(np.arange(len(split_nodes)), split_sizes)
        children = 2 * parents + (
            _select_feature_values(points, features.take(parents))
            > thresholds.take(parents)
        )
        points = points.take(np.argsort(children, kind="stable"), axis=1)
        sizes = np.bincount(children)
        max_depths = np.repeat(max_depths.take(split_nodes), 2)
        positions = np.column_stack([2 * positions, 2 * positions + 1]).ravel()
    return TreeArrays(*map(np.concatenate, zip(*levels, strict=True)))


def _choose_splits(
    mins: np.ndarray,
    maxs: np.ndarray,
    feature_draws: np.ndarray,
    threshold_draws: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a non-constant feature per node and a threshold that leaves both children non-empty."""
    varying_counts = np.cumsum(maxs > mins, axis=0)
    features = (varying_counts <= feature_draws * varying_counts[-1]).sum(axis=0)
    low = _select_feature_values(mins, features)
    high = _select_feature_values(maxs, features)
    thresholds = low * (1 - threshold_draws) + high * threshold_draws
    return features, np.where(
        (low <= thresholds) & (thresholds < high), thresholds, low
    )


def _make_leaves(first_node: int, path_lengths: np.ndarray) -> TreeArrays:
    count = len(path_lengths)
    return TreeArrays(
        np.zeros(count, int),
        np.full(count, np.inf),
        first_node + np.arange(count),
        path_lengths,
    )


def _select_feature_values(points: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the value of feature `features[i]` for each point i."""
    if len(points) == 1:
        return points[0]
    return points.take(features * len(features) + np.arange(len(features)))
