"""Balanced sampling of one bounded cell of documents by the cube method (Deville and Tillé, 2004).

Each step moves the inclusion probabilities along a direction that preserves the expected document
and word counts, until another probability reaches 0 or 1. The sign of the step is chosen at random
so that the expected value of every probability is unchanged.
"""

import itertools

import numpy as np

# Document count and word count. The flight phase leaves at most this many fractional probabilities.
NUM_CONSTRAINTS = 2

_TOLERANCE = 1e-9
# Documents above this share of a cell's words are resolved first, so none reach the landing phase.
_HEAVY_SHARE = 1 / 256


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most `NUM_CONSTRAINTS` of `probs` to 0 or 1. `sizes` must be descending."""
    probs = _snap_to_bounds(probs)
    heavy_threshold = _HEAVY_SHARE * sizes.sum()
    while len(fractional := find_fractional_indices(probs)) > NUM_CONSTRAINTS:
        direction = None
        if sizes[fractional[0]] > heavy_threshold:
            direction = _projected_direction(probs[fractional], sizes[fractional])
        if direction is not None:
            groups = fractional[None]
            directions = direction[None]
        else:
            groups = fractional[: len(fractional) // 3 * 3].reshape(-1, 3)
            directions = _triple_directions(sizes[groups])
        probs[groups] = _take_random_step(probs[groups], directions, rng)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few fractional probabilities, minimizing word count, then document count error."""
    fractional = find_fractional_indices(probs)
    rounded = probs.copy()

    def compute_errors(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = rounding - probs[fractional]
        return round(abs(delta @ sizes[fractional]), 6), abs(delta.sum())

    rounded[fractional] = min(
        itertools.product((0, 1), repeat=len(fractional)), key=compute_errors
    )
    return rounded


def find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _projected_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Return a direction that moves the first document; the rest compensate, weighted by variance.

    Projects its unit vector onto the constraints' null space. Returns None if the constraints fix
    its probability.
    """
    std_devs = np.sqrt(probs * (1 - probs))
    constraints = std_devs[:, None] * np.column_stack(
        [np.ones(len(sizes)), sizes / sizes[0]]
    )
    unit_vector = np.eye(1, len(sizes))[0]
    projection = (
        unit_vector
        - constraints @ np.linalg.lstsq(constraints, unit_vector, rcond=None)[0]
    )
    return std_devs * projection if projection[0] > 1e-6 else None


def _triple_directions(sizes: np.ndarray) -> np.ndarray:
    """Return the cross product of (1, 1, 1) and the sizes of each document triple."""
    directions = np.cross(np.ones(3), sizes)
    directions[~directions.any(axis=1)] = 1, -1, 0
    return directions


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction to the unit cube's boundary."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / abs(directions)).min(
            axis=1
        )
        backward = (np.where(directions > 0, probs, 1 - probs) / abs(directions)).min(
            axis=1
        )
    step_size = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    return _snap_to_bounds(probs + step_size[:, None] * directions)


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(abs(probs - probs.round()) < _TOLERANCE, abs(probs.round()), probs)
