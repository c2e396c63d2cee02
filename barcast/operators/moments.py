"""Compute the means and co-moments of many columns in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barcast.functions.numeric import double_array
from barcast.operators.reduction import as_matrix, tree_reduce


@dataclass(frozen=True)
class Moments:
    """Mergeable column statistics. `scatter[i, j]` sums the products of two columns' deviations."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of the rows whose values are all finite."""
        rows = rows[np.isfinite(rows).all(axis=1)]
        mean = rows.sum(axis=0) / max(len(rows), 1)
        deviations = rows - mean
        col_min = rows.min(axis=0, initial=np.inf)
        col_max = rows.max(axis=0, initial=-np.inf)
        return cls(len(rows), mean, deviations.T @ deviations, col_min, col_max)

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        return Moments(
            count,
            self.mean + delta * weight,
            self.scatter + other.scatter + np.outer(delta, delta) * self.count * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or `None` unless both vary."""
        if not (self.low[i] < self.high[i] and self.low[j] < self.high[j]):
            return None
        denominator = np.sqrt(self.scatter[i, i] * self.scatter[j, j])
        return float(np.clip(self.scatter[i, j] / denominator, -1.0, 1.0))


def column_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute moments over rows where all `cols` are finite, with one matrix product per batch."""
    n_cols = len(cols)
    vectors = df.select(double_array(cols).alias("values"))
    moments = tree_reduce(
        vectors,
        lambda batch: [Moments.of(as_matrix(batch["values"], n_cols))],
        Moments.merge,
    )
    return moments or Moments.of(np.empty((0, n_cols)))
