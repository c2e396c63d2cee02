"""Multi-column summary statistics, with exact or approximate quantiles, for groups of any size.

Sorting collects a group's values in one task, as Spark's exact `percentile` would, so it is only
used for groups whose row count is within the limit. For a large group, a sketch with a guaranteed
rank error first brackets each quantile; only the values inside the brackets are ranked exactly.

A summary has one row per group and column: `by`, the column's 1-based `pos`, the `STATISTICS` of
its finite values, and their `quantiles`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    floor,
    greatest,
    inline,
    percentile_approx,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from barcast import config
from barcast.functions.metrics import has_variance
from barcast.functions.numeric import double_array
from barcast.operators.joins import join_lookup
from barcast.operators.reduction import as_arrays, as_matrix
from barcast.operators.selection import melt, append_null_row
from barcast.operators.series import Series
from barcast.runtime import ship_package
from barcast.sources.workspace import materialize

STATISTICS = ("n_values", "mean", "std", "min_value", "max_value")

_BRACKET_ACCURACY = 1000


def approximate_summary(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 2500,
) -> DataFrame:
    """Summarize in one pass, with a relative quantile rank error of at most 1 / `accuracy`."""
    stddev = when(has_variance("value"), stddev_samp("value")).when(
        count("value") > 1, 0.0
    )
    return (
        melt(df if by else append_null_row(df), cols, keep=by)
        .groupBy(*by, "pos")
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            stddev.alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", [*map(float, probabilities)], accuracy).alias(
                "quantiles"
            ),
        )
    )


def exact_summary(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize with quantile p interpolated at position p * (n - 1) of the sorted values."""
    max_group_rows = config.group_rows(df.sparkSession)
    if not by:
        if df.count() > max_group_rows:
            return _bracketed_summary(df, cols, probabilities, by)
        melted = melt(append_null_row(df), cols).withColumnRenamed("pos", "_column")
        per_column = _sorted_summary(melted, ["value"], probabilities, by=["_column"])
        return per_column.drop("pos").withColumnRenamed("_column", "pos")

    large_groups = (
        df.groupBy(*by)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_group_rows)
    )
    if large_groups.isEmpty():
        return _sorted_summary(df, cols, probabilities, by)
    large_groups = materialize(large_groups)
    small_group_rows = _join_group_stats(df, large_groups, by, "left_anti")
    large_group_rows = _join_group_stats(df, large_groups, by, "left_semi")
    return _sorted_summary(small_group_rows, cols, probabilities, by).unionByName(
        _bracketed_summary(large_group_rows, cols, probabilities, by)
    )


def _join_group_stats(
    df: DataFrame, group_stats: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    hashed = df.withColumn("_row", xxhash64(*df.columns))
    return join_lookup(hashed, group_stats, by, "_row", how).drop("_row")


def _sorted_summary(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Summarize each group in a single task. Only suitable for groups known to be small."""
    ship_package(df.sparkSession)

    def summarize_group(table: pa.Table) -> pa.Table:
        key_columns = {name: pa.repeat(table[name][0], len(cols)) for name in by}
        return pa.table(
            key_columns
            | _summarize(as_matrix(table["_values"], len(cols)).T, probabilities)
        )

    packed = df.select(*by, double_array(cols).alias("_values"))
    schema = (
        f"{packed.select(*by).schema.toDDL()}, pos int, n_values bigint, mean double, std double, "
        "min_value double, max_value double, quantiles array<double>"
    )
    return packed.groupBy(*by).applyInArrow(summarize_group, schema)


def _summarize(
    columns: np.ndarray, probabilities: Sequence[float]
) -> dict[str, pa.Array]:
    is_finite = np.isfinite(columns)
    sorted_values = np.sort(np.where(is_finite, columns, np.nan))
    counts = is_finite.sum(axis=1)
    positions = np.outer(counts - 1, [0, 1, *probabilities]).clip(min=0)
    lower, upper = (
        np.take_along_axis(sorted_values, round_fn(positions).astype(int), axis=1)
        for round_fn in (np.floor, np.ceil)
    )
    # Subtract the minimum so that a constant column has a standard deviation of exactly 0.
    shifted = sorted_values - lower[:, :1]
    shifted_mean = np.nansum(shifted, axis=1) / counts.clip(min=1)
    variance = np.nansum((shifted - shifted_mean[:, None]) ** 2, axis=1) / (
        counts - 1
    ).clip(min=1)
    quantiles = (lower + (upper - lower) * (positions % 1))[:, 2:]
    return {
        "pos": pa.array(range(1, len(columns) + 1), pa.int32()),
        "n_values": pa.array(counts),
        "mean": pa.array(lower[:, 0] + shifted_mean, mask=counts == 0),
        "std": pa.array(np.sqrt(variance), mask=counts < 2),
        "min_value": pa.array(lower[:, 0], mask=counts == 0),
        "max_value": pa.array(lower[:, 1], mask=counts == 0),
        "quantiles": pc.if_else(counts > 0, as_arrays(quantiles), None),
    }


def _bracketed_summary(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Summarize large groups in two passes: bracket each quantile, then count the values inside."""
    group_cols = [*by, "pos"]
    margin = 3 / _BRACKET_ACCURACY
    bounds = [
        bound
        for p in sorted(probabilities)
        for bound in (max(p - margin, 0), min(p + margin, 1))
    ]
    approx_stats = approximate_summary(df, cols, bounds, by, _BRACKET_ACCURACY)
    sorted_stats = sort_array(collect_list(struct("pos", *STATISTICS, "quantiles")))
    group_stats = materialize(
        approx_stats.groupBy(*by).agg(sorted_stats.alias("_columns"))
    )

    if by:
        with_stats = _join_group_stats(df, group_stats, by, "inner")
    else:
        with_stats = df.withColumn("_columns", group_stats.scalar())
    melted = melt(with_stats, cols, keep=[*by, "_columns"]).withColumns(
        {
            name: element_at("_columns", col("pos"))[name]
            for name in ("n_values", "quantiles")
        }
    )
    # With few values, the neighbours used for interpolation may lie outside the margin.
    is_sparse = col("value").isNull() | (col("n_values") < 2 * _BRACKET_ACCURACY)
    value = when(is_sparse, col("value")).otherwise(
        _snap_to_brackets(len(probabilities))
    )
    histogram = materialize(
        melted.groupBy(*group_cols, "n_values", value.alias("value")).agg(
            count("*").alias("_copies")
        )
    )
    exact_quantiles = (
        Series(histogram, ["value"], group_cols)
        .running_sum("_through", when(col("value").isNotNull(), col("_copies")))
        .groupBy(struct(*group_cols).alias("_group"), "n_values")
        .agg(array(*map(_interpolate_quantile, probabilities)).alias("quantiles"))
    )
    statistics = group_stats.select(*by, inline("_columns")).drop(
        "n_values", "quantiles"
    )
    return (
        statistics.withColumn("_group", struct(*group_cols))
        .join(exact_quantiles, "_group")
        .drop("_group")
    )


def _snap_to_brackets(n_brackets: int) -> Column:
    """Clamp values outside the brackets to a bracket bound, preserving the ranks inside them."""
    value, bounds = col("value"), col("quantiles")
    clamped = (
        when(value <= bounds[2 * index + 1], greatest(value, bounds[2 * index]))
        for index in range(n_brackets)
    )
    return coalesce(*clamped, bounds[2 * n_brackets - 1])


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate a quantile from a histogram with inclusive cumulative counts in `_through`."""
    position = (col("n_values") - 1) * probability
    lower, upper = (
        F.min(when(col("_through") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))
