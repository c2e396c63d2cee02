"""Ridge regression, used as a benchmark for the network."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from barcast.ml.catalog import Forecaster
from barcast.ml.network import Layer, Network
from barcast.operators.moments import column_moments
from barcast.operators.scaling import ColumnRange


def fit_ridge(
    df: DataFrame, target: str, features: Sequence[str], penalty: float = 1e-6
) -> Forecaster | None:
    """Minimize the mean squared error plus `penalty` times the squared weights, in scaled units.

    Computes the column ranges and covariances in a single pass, then solves the normal equations.
    Returns a model with one linear layer, or `None` if `df` is empty.
    """
    columns = [target, *features]
    moments = column_moments(df, columns)
    if not moments.count:
        return None
    bounds = moments.low.tolist(), moments.high.tolist()
    scaler = tuple(map(ColumnRange, range(len(columns)), columns, *bounds))
    widths = np.array([col_range.width for col_range in scaler])
    means = (moments.mean - moments.low) / widths
    covariance = moments.scatter / moments.count / np.outer(widths, widths)
    regularized_cov = covariance[1:, 1:] + penalty * np.eye(len(features))
    weights = np.linalg.solve(regularized_cov, covariance[1:, :1])
    layer = Layer(weights, means[0] - means[1:] @ weights, "linear")
    return Forecaster(Network.from_layers([layer]), scaler)
