"""Balanced sampling by the cube method (Deville and Tillé 2004), for two balancing variables.

Each unit has an inclusion probability and a row of two `balancing_vars`. The flight phase runs a
random walk until nearly all probabilities are 0 or 1, preserving both expected totals and each
unit's expected value. The landing phase rounds the remaining probabilities.
"""

import numpy as np

LANDING_UNITS = 8

_TOLERANCE = 1e-9
# An error of one average unit in the second total costs as much as 0.1 of one in the first.
_LANDING_WEIGHTS = np.array([1.0, 0.1])


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return probabilities with the same totals and at most `LANDING_UNITS` undecided units.

    Any three units have a direction in the null space of the two constraints. Each iteration moves
    a batch of triples along their directions until one unit in each triple reaches 0 or 1.
    """
    probs = probs.astype(np.float64)
    while len(units := rng.permutation(find_undecided_units(probs))) > LANDING_UNITS:
        triples = units[: 3 * min(len(units) // 3, len(units) - LANDING_UNITS)].reshape(
            -1, 3
        )
        current = probs[triples]
        direction = _null_space_directions(balancing_vars[triples])
        forward = _max_step_sizes(current, direction)
        backward = _max_step_sizes(current, -direction)
        step = np.where(
            rng.random(len(current)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left undecided by `run_flight_phase`, minimizing balancing error.

    Ties are broken at random, weighted by each rounding's likelihood under `probs`.
    """
    units = find_undecided_units(probs)
    if not len(units):
        return probs
    roundings = np.arange(2 ** len(units))[:, None] >> np.arange(len(units)) & 1
    errors = (
        (roundings - probs[units])
        @ balancing_vars[units]
        / np.maximum(balancing_vars[units].mean(0), 1)
    )
    costs = ((errors * _LANDING_WEIGHTS) ** 2).sum(axis=1)
    best_roundings = roundings[costs <= costs.min() + _TOLERANCE]
    likelihoods = np.where(best_roundings, probs[units], 1 - probs[units]).prod(axis=1)
    rounded_probs = probs.copy()
    rounded_probs[units] = rng.choice(best_roundings, p=likelihoods / likelihoods.sum())
    return rounded_probs


def _null_space_directions(balancing_vars: np.ndarray) -> np.ndarray:
    """Return the cross product of the two constraints for each triple.

    If the constraints are parallel, fall back to a direction that changes only the first two units.
    """
    first = balancing_vars[:, :, 0]
    second = balancing_vars[:, :, 1]
    directions = np.cross(first, second)
    fallback_directions = np.column_stack(
        [second[:, 1], -second[:, 0], np.zeros(len(second))]
    )
    return np.where(
        directions.any(axis=1, keepdims=True), directions, fallback_directions
    )


def _max_step_sizes(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step that keeps each triple inside the unit cube."""
    distances = np.where(directions > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (distances / abs(directions)).min(axis=1)
