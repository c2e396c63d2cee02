"""Residual learning: predict the change from the previous close instead of the price level.

A ReLU network cannot extrapolate, so one trained on price levels fails as soon as a series leaves
the training range. Price changes look the same at any level, so the previous close is subtracted
from both the target and the price features. Both subtractions are linear and can be folded into
the weights, so the saved model is a plain network on the scaled inputs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barcast.columns import PRICE_LAGS, TARGET
from barcast.ml.network import Layer, Network
from barcast.operators.scaling import Scaler

# Two units in every hidden layer pass the price level through, using x = relu(x) - relu(-x).
_SIGNS = np.array([1.0, -1.0])
_N_PASSTHROUGH_UNITS = len(_SIGNS)


class Baseline(NamedTuple):
    """An affine map from the scaled price in column `anchor` to the scale of every column.

    Column 0 is the label. Non-price columns have a slope and an offset of 0.
    """

    anchor: int
    slopes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, scaler: Scaler, hidden: Sequence[int]) -> "Baseline | None":
        """Build a baseline anchored at `lag_close`, falling back to the first price feature.

        Returns `None` if there is no price feature, the target is not the first column, a column
        has zero range, or the hidden layers are absent or too narrow for the passthrough units.
        """
        names = [stats.feature for stats in scaler]
        price_idx = [names.index(name) for name in PRICE_LAGS if name in names]
        wide_enough = min(hidden, default=0) > _N_PASSTHROUGH_UNITS
        if not (
            price_idx
            and names[0] == TARGET
            and wide_enough
            and all(r.width for r in scaler)
        ):
            return None
        mins, widths = np.array([(stats.min_value, stats.width) for stats in scaler]).T
        anchor = price_idx[0]
        scales = np.isin(range(len(names)), [0, *price_idx]) / widths
        return cls(anchor, widths[anchor] * scales, (mins[anchor] - mins) * scales)

    def untrained(self, hidden: Sequence[int], seed: int) -> Network:
        """Create the trainable subnetwork, initialised to predict no price change."""
        network = Network.untrained(
            len(self.slopes) - 1, [n - _N_PASSTHROUGH_UNITS for n in hidden], seed
        )
        network.layers[-1].weights[:] = 0
        return network

    def moves(self, rows: np.ndarray) -> np.ndarray:
        """Subtract each row's anchor price from its label and price features."""
        baselines = rows[:, [self.anchor]] * self.slopes
        baselines += self.offsets
        return np.subtract(rows, baselines, out=baselines)

    def fold(self, residual_model: Network) -> Network:
        """Build the full-width network that adds the predicted change to the anchor price."""
        first, *middle, last = residual_model.layers
        weights = np.pad(
            first.weights.astype(np.float64), ((0, 0), (0, _N_PASSTHROUGH_UNITS))
        )
        weights[self.anchor - 1] += np.r_[-self.slopes[1:] @ first.weights, _SIGNS]
        bias = first.bias - self.offsets[1:] @ first.weights
        layers = [Layer(weights, np.pad(bias, (0, _N_PASSTHROUGH_UNITS)), "relu")]
        for layer in middle:
            weights = np.pad(layer.weights, (0, _N_PASSTHROUGH_UNITS))
            weights[-_N_PASSTHROUGH_UNITS:, -_N_PASSTHROUGH_UNITS:] = np.eye(
                _N_PASSTHROUGH_UNITS
            )
            layers.append(
                Layer(weights, np.pad(layer.bias, (0, _N_PASSTHROUGH_UNITS)), "relu")
            )
        weights = np.vstack([last.weights, self.slopes[0] * _SIGNS[:, None]])
        return Network.from_layers(
            [*layers, Layer(weights, last.bias + self.offsets[0], "linear")]
        )
