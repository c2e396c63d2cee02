"""NumPy implementation of a dense regression network and its Adam optimizer."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# The moments of inactive units decay into subnormal floats, which are very slow on CPUs.
# Periodically flush negligible values to zero.
_FLUSH_STEPS, _NEGLIGIBLE = 64, 1e-28

# Rows per matrix multiplication, sized so that the activations stay in the CPU cache.
BLOCK_ROWS = 128

# Minimum number of weights in a layer for skipping inactive inputs to be worthwhile.
_LARGE_LAYER = 8192

# Maximum number of moment snapshots that `MomentDecay` caches, excluding the initial one.
_MAX_STAGES = 32


class Layer(NamedTuple):
    """A dense `relu` or `linear` layer. `weights[i][j]` connects input i to output j."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str


@dataclass(frozen=True)
class Network:
    """A single-output dense network with its weights and biases stored in one flat vector."""

    widths: tuple[int, ...]
    activations: tuple[str, ...]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[Layer]) -> "Network":
        """Build a single-output network from layers, validating their shapes and activations."""
        widths = (len(layers[0].weights), *(len(layer.bias) for layer in layers))
        for number, (layer, shape) in enumerate(
            zip(layers, pairwise(widths), strict=True), 1
        ):
            if layer.weights.shape != shape:
                raise ValueError(
                    f"layer {number} has shape {layer.weights.shape}, not {shape}"
                )
            if layer.activation not in ("relu", "linear"):
                raise ValueError(
                    f"layer {number} has the unknown activation {layer.activation}"
                )
        if widths[-1] != 1:
            raise ValueError(f"the last layer has {widths[-1]} outputs, not one")
        flat = [
            part.ravel() for layer in layers for part in (layer.weights, layer.bias)
        ]
        return cls(
            widths, tuple(layer.activation for layer in layers), np.concatenate(flat)
        )

    @classmethod
    def untrained(
        cls, n_inputs: int, hidden_sizes: Sequence[int], seed: int
    ) -> "Network":
        """Initialize a float32 ReLU network with a linear output and Glorot-uniform weights."""
        rng = np.random.default_rng(seed)
        layers = []
        for shape in pairwise((n_inputs, *hidden_sizes, 1)):
            limit = np.sqrt(6 / sum(shape))
            layers.append(
                Layer(rng.uniform(-limit, limit, shape), np.zeros(shape[1]), "relu")
            )
        network = cls.from_layers(
            [*layers[:-1], layers[-1]._replace(activation="linear")]
        )
        return network.with_parameters(network.parameters.astype(np.float32))

    def __reduce__(self):
        return Network, (self.widths, self.activations, self.parameters)

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        return replace(self, parameters=parameters)

    @cached_property
    def layers(self) -> list[Layer]:
        """The layers as views of `parameters`."""
        layers, rest = [], self.parameters
        for (n_in, n_out), activation in zip(
            pairwise(self.widths), self.activations, strict=True
        ):
            weights, bias, rest = np.split(rest, [n_in * n_out, (n_in + 1) * n_out])
            layers.append(Layer(weights.reshape(n_in, n_out), bias, activation))
        return layers

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each row, computed in double precision."""
        network_f64 = self.with_parameters(
            self.parameters.astype(np.float64, copy=False)
        )
        outputs = np.empty(len(inputs))
        skip_inactive = len(inputs) >= BLOCK_ROWS and np.isfinite(self.parameters).all()
        matmul = _matmul_active_units if skip_inactive else np.matmul
        for start in range(0, len(inputs), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            outputs[block] = network_f64._forward(inputs[block], matmul)[-1][:, 0]
        return outputs

    def backpropagate(
        self, inputs: np.ndarray, labels: np.ndarray, gradients: "Network"
    ) -> float:
        """Return the mean squared error and write its gradient to `gradients.parameters`."""
        activations = self._forward(inputs)
        errors = activations[-1] - labels[:, None]
        delta = errors * (2 / len(inputs))
        for depth in reversed(range(len(self.layers))):
            layer = self.layers[depth]
            layer_grad = gradients.layers[depth]
            if layer.activation == "relu":
                delta *= activations[depth + 1] > 0
            np.matmul(activations[depth].T, delta, out=layer_grad.weights)
            delta.sum(axis=0, out=layer_grad.bias)
            if depth:
                delta = delta @ layer.weights.T
        return float(np.vdot(errors, errors)) / len(inputs)

    def _forward(
        self, inputs: np.ndarray, matmul: Callable = np.matmul
    ) -> list[np.ndarray]:
        activations = [inputs]
        for weights, bias, activation in self.layers:
            output = matmul(activations[-1], weights)
            output += bias
            activations.append(
                np.maximum(output, 0, out=output) if activation == "relu" else output
            )
        return activations


def _matmul_active_units(signals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `signals @ weights`, skipping all-zero input columns when that is faster."""
    if len(signals) == BLOCK_ROWS and weights.size >= _LARGE_LAYER:
        (active_units,) = signals.any(axis=0).nonzero()
        if 2 * len(active_units) < len(weights):
            signals = signals.take(active_units, axis=1)
            weights = weights[active_units]
    return np.matmul(signals, weights)


@dataclass
class Adam:
    """Adam optimizer state: moments stored as decayed sums of gradients and squared gradients."""

    sums: np.ndarray
    steps: int = 0

    @classmethod
    def fresh(cls, network: Network) -> "Adam":
        return cls(np.zeros((2, len(network.parameters)), network.parameters.dtype))

    def step(
        self, parameters: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Update `parameters` in place. `gradient` is overwritten as a scratch buffer."""
        self.steps += 1
        grad_sum, sq_sum = self.sums
        grad_sum *= _MEAN_DECAY
        grad_sum += gradient
        sq_sum *= _SQUARE_DECAY
        sq_sum += np.square(gradient, out=gradient)

        epsilon, step_size = self._corrections(learning_rate)
        update = np.sqrt(sq_sum, out=gradient)
        update += epsilon
        np.divide(grad_sum, update, out=update)
        update *= step_size
        parameters -= update
        if self.steps % _FLUSH_STEPS == 0:
            _flush_to_zero(self.sums)

    def steps_of_one[B](
        self,
        value: np.floating,
        compute_gradient: Callable[[np.floating, B], np.floating],
        batches: Iterable[B],
        learning_rate: float,
    ) -> np.floating:
        """Return a single parameter's value after one `step` per batch, using scalars for speed."""
        grad_sum, sq_sum = self.sums[:, 0]
        for batch in batches:
            self.steps += 1
            gradient = compute_gradient(value, batch)
            grad_sum = grad_sum * _MEAN_DECAY + gradient
            sq_sum = sq_sum * _SQUARE_DECAY + gradient * gradient
            epsilon, step_size = self._corrections(learning_rate)
            value -= grad_sum / (type(sq_sum)(math.sqrt(sq_sum)) + epsilon) * step_size
            if self.steps % _FLUSH_STEPS == 0:
                grad_sum, sq_sum = _flush_to_zero(np.array([grad_sum, sq_sum]))
        self.sums[:, 0] = grad_sum, sq_sum
        return value

    def _corrections(self, learning_rate: float) -> tuple[float, float]:
        """Return the epsilon and step size that make the sums act as bias-corrected moments."""
        mean_scale = (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self.steps)
        rms_scale = ((1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**self.steps)) ** 0.5
        return _EPSILON / rms_scale, learning_rate * mean_scale / rms_scale

    def decay(self, n_steps: int) -> None:
        """Advance the optimizer state by `n_steps` zero-gradient steps."""
        for sums, factor in zip(self.sums, (_MEAN_DECAY, _SQUARE_DECAY), strict=True):
            for step in range(self.steps + 1, self.steps + n_steps + 1):
                sums *= factor
                if step % _FLUSH_STEPS == 0 and not _flush_to_zero(sums).any():
                    break
        self.steps += n_steps


class MomentDecay:
    """A cache of the moments in `start`, decayed over up to `n_steps` zero-gradient steps.

    Optimizers initialized from `start` have identical moments wherever their gradients have stayed
    zero. Those moments are decayed once for all of them and cached lazily as evenly spaced
    snapshots. Snapshots begin after one step, the earliest that a zero gradient can be detected.
    """

    def __init__(self, start: Adam, n_steps: int):
        self._spacing = _FLUSH_STEPS * (n_steps // (_FLUSH_STEPS * _MAX_STAGES + 1) + 1)
        self._stages = [_decay_moments(start, 1)]

    def decay(self, optimizer: Adam, n_steps: int) -> None:
        """Apply the exact equivalent of `optimizer.decay(n_steps)`, reusing cached snapshots."""
        n_done = optimizer.steps - self._stages[0].steps
        end_step = optimizer.steps + n_steps
        first = math.ceil(n_done / self._spacing)
        last = min((n_done + n_steps) // self._spacing, _MAX_STAGES)
        if first < last:
            before = self._stage(first)
            after = self._stage(last)
            optimizer.decay(before.steps - optimizer.steps)
            (changed_indices,) = (optimizer.sums != before.sums).any(axis=0).nonzero()
            changed_state = Adam(
                optimizer.sums.take(changed_indices, axis=1), before.steps
            )
            changed_state.decay(after.steps - before.steps)
            optimizer.sums[:], optimizer.steps = after.sums, after.steps
            optimizer.sums[:, changed_indices] = changed_state.sums
        optimizer.decay(end_step - optimizer.steps)

    def _stage(self, index: int) -> Adam:
        while len(self._stages) <= index:
            self._stages.append(_decay_moments(self._stages[-1], self._spacing))
        return self._stages[index]


def _decay_moments(optimizer: Adam, n_steps: int) -> Adam:
    copy = Adam(optimizer.sums.copy(), optimizer.steps)
    copy.decay(n_steps)
    return copy


def _flush_to_zero(sums: np.ndarray) -> np.ndarray:
    sums *= np.abs(sums) > _NEGLIGIBLE
    return sums
