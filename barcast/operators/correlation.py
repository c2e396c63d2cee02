"""Screen features by their correlation with a target and with each other."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regr_count

from barcast.functions.metrics import pearson
from barcast.functions.numeric import finite_or_null
from barcast.operators.moments import column_moments
from barcast.operators.selection import (
    keep_columns,
    melt,
    column_name_at,
    append_null_row,
)
from barcast.sources.tables import local_table

CORRELATION_THRESHOLD = 0.7


def target_correlation(
    df: DataFrame, target: str, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of each column with `target` in one pass.

    Returns `by`, `feature`, its 1-based `pos`, `n_rows` and `r`. Each column uses the rows where
    both it and the target are finite.
    """
    with_target = df.withColumn("_target", finite_or_null(target))
    melted = melt(
        with_target if by else append_null_row(with_target), cols, keep=[*by, "_target"]
    )
    return (
        melted.groupBy(*by, "pos")
        .agg(
            regr_count("_target", "value").alias("n_rows"),
            pearson("value", "_target").alias("r"),
        )
        .select(*by, column_name_at(cols).alias("feature"), "pos", "n_rows", "r")
    )


def exceeds_threshold(
    threshold: float = CORRELATION_THRESHOLD, absolute: bool = False
) -> Column:
    """Check whether `r`, or its magnitude if `absolute`, is strictly above the threshold."""
    strength = F.abs("r") if absolute else col("r")
    return coalesce(strength > threshold, lit(False))


def correlated_features(
    df: DataFrame,
    target: str,
    cols: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> list[str]:
    """Return the names of the columns that exceed the correlation threshold, in input order."""
    selected = target_correlation(df, target, cols).filter(
        exceeds_threshold(threshold, absolute)
    )
    return [cols[pos - 1] for pos in sorted(row.pos for row in selected.collect())]


def select_correlated(
    df: DataFrame,
    target: str,
    cols: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Drop the columns in `cols` that do not exceed the correlation threshold."""
    cols_to_drop = set(cols) - set(
        correlated_features(df, target, cols, threshold, absolute)
    )
    return keep_columns(df, [name for name in df.columns if name not in cols_to_drop])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations `r` over the `n_rows` rows where all of `cols` are finite."""
    moments = column_moments(df, cols)
    rows = (
        {
            "feature_a": a,
            "feature_b": b,
            "n_rows": moments.count,
            "r": moments.correlation(i, j),
        }
        for (i, a), (j, b) in combinations(enumerate(cols), 2)
    )
    schema = "feature_a string, feature_b string, n_rows bigint, r double"
    return local_table(df.sparkSession, rows, schema)
