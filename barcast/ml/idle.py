"""Fast paths that exploit activation sparsity in ReLU networks with a linear output.

A unit that outputs zero for every row of a block adds nothing to the next layer, so its weights are
dropped from the matrix multiplication. A row or batch is *inactive* if the entire last hidden layer
outputs zero for it. All gradients except that of the output bias are then zero, and Adam updates
the other parameters from residual momentum alone. Every row is still read and every step is still
taken; only arithmetic with a known result is skipped.

Linear bounds on the units (Singh et al., 2018) give an origin-centered ellipsoid in which every
input is inactive. Rows outside it, or all rows if there is none, need a forward pass. The bounds
account for parameter drift from residual momentum, so one ellipsoid stays valid for many steps.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from barcast.ml.network import Adam, MomentDecay, Network

# Rows per matrix multiplication. Can be larger than in a dense pass, as few units are usually active.
_BLOCK_ROWS = 256

# Number of steps after which parameters that have stopped changing are excluded from updates.
_STEPS_PER_INTERVAL = 32

# With zero gradient, each Adam update is at most 0.912 times the previous one, so all future updates
# sum to at most 10.4 times the last. Rounding can halve the last update and double future ones.
_DRIFT_PER_MOVE = 42

# While any parameter can drift further than this, the ellipsoid is too small to be worth computing.
_SMALL_DRIFT = 2.0**-11

# Candidate radii in scaled units, and the chunk size for computing per-row radii.
_RADII = np.geomspace(2.0**-14, 2, 63)
_SCAN_ROWS = 1024

# Minimum length of an ellipsoid axis, as a fraction of the longest axis.
_MIN_AXIS_LENGTH = 0.125


class _Cloud(NamedTuple):
    """Rows and their radii: the norms of their inputs under the ellipsoid defined by `axes`."""

    rows: np.ndarray
    axes: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, inputs: np.ndarray) -> "_Cloud":
        axes, lengths = _fit_ellipsoid(inputs[:_BLOCK_ROWS])
        squared_radii = np.empty(len(inputs))
        to_unit_ball = axes / lengths
        for start in range(0, len(inputs), _SCAN_ROWS):
            projected = inputs[start : start + _SCAN_ROWS] @ to_unit_ball
            squared_radii[start : start + _SCAN_ROWS] = np.einsum(
                "ij,ij->i", projected, projected
            )
        return cls(rows, axes * lengths, np.sqrt(squared_radii))

    def part(self, start: int, stop: int | None = None) -> "_Cloud":
        return _Cloud(self.rows[start:stop], self.axes, self.radii[start:stop])


def outputs(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Predict, skipping inactive units. Matches `Network.predict` if all parameters are finite."""
    network_f64 = network.with_parameters(
        network.parameters.astype(np.float64, copy=False)
    )
    weights, bias, _ = network_f64.layers[-1]
    weighted_sums = np.zeros(len(inputs))
    is_inactive = np.zeros(len(inputs), bool)
    if len(inputs) > _BLOCK_ROWS:
        points = _Cloud.of(inputs, inputs)
        is_inactive = points.radii < _find_inactive_radius(network_f64, points.axes)
    for row_indices in _iter_possibly_active_rows(is_inactive):
        activations, active_units = _last_hidden(network_f64, inputs[row_indices])
        weighted_sums[row_indices] = activations @ weights[active_units, 0]
    return weighted_sums + bias


def run_adam_steps(
    network: Network,
    optimizer: Adam,
    rows: np.ndarray,
    batch_size: int,
    lr: float,
    moment_decay: MomentDecay | None = None,
) -> None:
    """Take one Adam step, in place, for each batch of `rows`, whose first column is the label.

    Calls that start from the same Adam moments can share a `moment_decay` to avoid recomputation.
    """
    decay = moment_decay.decay if moment_decay else Adam.decay
    grads = network.with_parameters(np.empty_like(network.parameters))
    get_points = cache(lambda: _Cloud.of(rows, rows[:, 1:]))
    start = 0
    while start < len(rows):
        batch = rows[start : start + batch_size]
        start = start + batch_size
        network.backpropagate(batch[:, 1:], batch[:, 0], grads)
        if grads.layers[-1].weights.any() or grads.parameters[:-1].any():
            optimizer.step(network.parameters, grads.parameters, lr)
            continue
        prev_params = network.parameters.copy()
        optimizer.step(network.parameters, grads.parameters, lr)
        updates = network.parameters - prev_params
        subset_opt = _step_inactive_batches(
            network, optimizer, updates, get_points().part(start), batch_size, lr
        )
        n_steps = subset_opt.steps - optimizer.steps
        decay(optimizer, n_steps)
        optimizer.sums[:, -1] = subset_opt.sums[:, -1]
        start += n_steps * batch_size


def _step_inactive_batches(
    network: Network,
    optimizer: Adam,
    updates: np.ndarray,
    pending: _Cloud,
    size: int,
    lr: float,
) -> Adam:
    """Step through the leading inactive batches and return the final parameter subset's optimizer.

    With zero gradient, each update is smaller than the previous one, so a parameter whose entry in
    the last step's `updates` is zero stays constant. The output bias is always updated.
    """
    indices = np.arange(len(updates))
    subset_opt = optimizer
    radius = 0.0
    while len(pending.rows):
        changed = np.append(updates[:-1] != 0, True)
        indices = indices[changed]
        subset_opt = Adam(subset_opt.sums.compress(changed, axis=1), subset_opt.steps)
        drift_bounds = _DRIFT_PER_MOVE * np.abs(updates[changed][:-1])
        if (
            not radius
            and len(pending.rows) > _BLOCK_ROWS
            and drift_bounds.max(initial=0) < _SMALL_DRIFT
        ):
            drift = np.zeros_like(network.parameters)
            drift[indices[:-1]] = drift_bounds
            radius = _find_inactive_radius(network, pending.axes, drift)
        if len(indices) == 1:
            _step_output_bias(
                network, subset_opt, pending.rows, pending.radii < radius, size, lr
            )
            break
        chunk = pending.part(0, _STEPS_PER_INTERVAL * size)
        pending = pending.part(_STEPS_PER_INTERVAL * size)
        prev_steps = subset_opt.steps
        updates = _step_parameter_subset(
            network, subset_opt, indices, chunk.rows, chunk.radii < radius, size, lr
        )
        if (subset_opt.steps - prev_steps) * size < len(chunk.rows):
            break
    return subset_opt


def _step_parameter_subset(
    network: Network,
    optimizer: Adam,
    indices: np.ndarray,
    rows: np.ndarray,
    is_inactive: np.ndarray,
    size: int,
    lr: float,
) -> np.ndarray:
    """Update the parameters at `indices` while batches are inactive, and return the last updates.

    `is_inactive` marks the rows known to be inactive, which need no forward pass.
    """
    params = network.parameters[indices]
    prev_params = params
    for start in range(0, len(rows), size):
        batch = rows[start : start + size]
        if not is_inactive[start : start + size].all():
            network.parameters[indices] = params
            if _last_hidden(network, batch[:, 1:])[0].size:
                break
        prev_params = params.copy()
        gradient = np.zeros(len(params), params.dtype)
        gradient[-1] = _bias_gradient(params[-1], batch[:, 0])
        optimizer.step(params, gradient, lr)
    network.parameters[indices] = params
    return params - prev_params


def _step_output_bias(
    network: Network,
    optimizer: Adam,
    rows: np.ndarray,
    is_inactive: np.ndarray,
    size: int,
    lr: float,
) -> None:
    """Update the output bias while batches are inactive and all other parameters are constant."""
    labels = rows[:, 0]
    for row_indices in _iter_possibly_active_rows(is_inactive):
        activations, _ = _last_hidden(network, rows[row_indices, 1:])
        if len(active_indices := row_indices[activations.any(axis=1)]):
            labels = labels[: active_indices[0] // size * size]
            break
    labels = np.ascontiguousarray(labels)
    batches = (labels[start : start + size] for start in range(0, len(labels), size))
    network.parameters[-1] = optimizer.steps_of_one(
        network.parameters[-1], _bias_gradient, batches, lr
    )


def _bias_gradient(bias: np.floating, labels: np.ndarray) -> np.floating:
    return np.add.reduce((bias - labels) * (2 / len(labels)))


def _iter_possibly_active_rows(is_inactive: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of rows not known to be inactive, in ascending blocks."""
    row_indices = np.flatnonzero(~is_inactive)
    for start in range(0, len(row_indices), _BLOCK_ROWS):
        yield row_indices[start : start + _BLOCK_ROWS]


def _fit_ellipsoid(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes of the input directions, as columns, and their lengths (up to 1).

    The choice of axes only affects speed: these leave fewer rows outside than a sphere would.
    """
    valid_inputs = inputs[np.isfinite(inputs).all(axis=1) & inputs.any(axis=1)].astype(
        np.float64
    )
    directions = valid_inputs / np.abs(valid_inputs).max(axis=1, keepdims=True)
    variances, axes = np.linalg.eigh(directions.T @ directions)
    return (
        axes,
        np.maximum(variances / variances.max(initial=1), _MIN_AXIS_LENGTH**4) ** 0.25,
    )


def _find_inactive_radius(
    network: Network, axes: np.ndarray, drift: np.ndarray | float = 0.0
) -> float:
    """Binary search for the largest radius at which the ellipsoid is provably inactive; 0 if none.

    The bound holds under float32 rounding and with each parameter perturbed by up to its `drift`.
    """
    rounding_error = 4 * (max(network.widths) + 2) * np.finfo(np.float32).eps
    tolerance = network.with_parameters(
        drift + rounding_error * (np.abs(network.parameters) + drift)
    )
    verified_radius, candidates = 0.0, _RADII
    while len(candidates):
        mid = len(candidates) // 2
        if _is_ellipsoid_inactive(network, tolerance, axes, candidates[mid]):
            verified_radius = candidates[mid]
            candidates = candidates[mid + 1 :]
        else:
            candidates = candidates[:mid]
    return verified_radius


def _is_ellipsoid_inactive(
    network: Network, tolerance: Network, axes: np.ndarray, radius: float
) -> bool:
    """Check whether the scaled ellipsoid is provably inactive for all parameters within `tolerance`.

    For `x` in the unit ball, the pre-activations lie within `error` of `center + x @ coeffs`. ReLU
    preserves this affine form: it is bounded by its chord and the parallel line through the origin.
    """
    hidden_layers = list(zip(network.layers[:-1], tolerance.layers[:-1], strict=True))
    coeffs = radius * axes.T
    active_units = slice(None)
    center = np.zeros(len(axes))
    error = np.zeros(len(axes))
    upper = np.linalg.norm(coeffs, axis=0)
    for (weights, bias, _), layer_tol in hidden_layers:
        weights = weights[active_units].astype(np.float64, copy=False)
        center = center @ weights + bias
        coeffs = coeffs @ weights
        error = (
            error @ np.abs(weights)
            + upper @ layer_tol.weights[active_units]
            + layer_tol.bias
        )
        half_width = np.sqrt(np.einsum("ij,ij->j", coeffs, coeffs)) + error
        (active_units,) = np.maximum(center + half_width, 0).nonzero()
        center = center[active_units]
        half_width = half_width[active_units]
        lower = np.minimum(center - half_width, 0)
        upper = center + half_width
        slope = upper / (upper - lower)
        center = slope * (center - lower / 2)
        error = slope * (error[active_units] - lower / 2)
        coeffs = slope * coeffs.take(active_units, axis=1)
    return not len(upper)


def _last_hidden(
    network: Network, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray | slice]:
    """Return the activations and indices of the last hidden layer's units active on any row."""
    activations, active_units = inputs, slice(None)
    for weights, bias, _ in network.layers[:-1]:
        weighted_sums = activations @ weights[active_units]
        (active_units,) = np.maximum(
            weighted_sums.max(axis=0, initial=-np.inf) + bias, 0
        ).nonzero()
        activations = weighted_sums.take(active_units, axis=1)
        if len(active_units):
            activations += bias[active_units]
            np.maximum(activations, 0, out=activations)
    return activations, active_units
