"""Regression and correlation aggregates. Metrics ignore rows where either input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Correlations this close to zero are treated as floating-point error.
_NEGLIGIBLE_CORRELATION = 1e-9


def mse(actual: str, predicted: str) -> Column:
    """Return the mean squared error."""
    error = col(predicted) - col(actual)
    return avg(error * error)


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, predicted))


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(col(predicted) - col(actual)))


def r2(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination (R-squared).

    It is negative for a forecast worse than the mean, and null when `actual` is constant.
    """
    paired_actual = _null_if_unpaired(actual, predicted)
    return when(
        has_variance(paired_actual),
        1 - try_divide(mse(actual, predicted), var_pop(paired_actual)),
    )


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for fewer than two pairs or a constant column."""
    left = _null_if_unpaired(x, y)
    right = _null_if_unpaired(y, x)
    r = try_divide(covar_pop(x, y), stddev_pop(left) * stddev_pop(right))
    clamped = when(F.abs(r) <= _NEGLIGIBLE_CORRELATION, 0.0).when(
        F.abs(r) > 1, signum(r)
    )
    return when(has_variance(left) & has_variance(right), clamped.otherwise(r))


def has_variance(column: Column | str) -> Column:
    """Check whether the column is non-constant.

    Comparing min and max is exact, unlike a variance merged from partial aggregates.
    """
    return F.min(column) < F.max(column)


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return the aggregates `n_rows`, `mse`, `rmse`, `mae` and `r2`."""
    metrics = [
        metric(actual, predicted).alias(metric.__name__)
        for metric in (mse, rmse, mae, r2)
    ]
    return [count("*").alias("n_rows"), *metrics]


def _null_if_unpaired(name: str, other: str) -> Column:
    return when(col(other).isNotNull(), col(name))
