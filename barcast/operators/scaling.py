"""Min-max scaling. Fit and transform are separate, so ranges can be fitted on training data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, map_from_entries, struct, transform

from barcast.columns import SCALED_PREFIX, scaled_column_names
from barcast.functions.numeric import double_literal, is_finite_sql, quoted, range_width
from barcast.operators.joins import join_lookup


class ColumnRange(NamedTuple):
    """The fitted min and max of one column. Both are `None` if it had no finite values."""

    pos: int
    feature: str
    min_value: float | None
    max_value: float | None

    @property
    def width(self) -> float | None:
        """The scaling denominator: max - min, or 1 for a constant column."""
        if self.min_value is None:
            return None
        return self.max_value - self.min_value or 1.0


# Ranges in column order. A forecaster's scaler lists the target first, then the input features.
Scaler = tuple[ColumnRange, ...]


def group_ranges(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's finite min and max per group, as the arrays `lows` and `highs`."""
    finite_exprs = [
        f"if({is_finite_sql(name)}, {name}, NULL)" for name in map(quoted, cols)
    ]

    def aggregate_columns(agg_name: str) -> Column:
        aggs_sql = ", ".join(f"{agg_name}({expr})" for expr in finite_exprs)
        return F.expr(f"CAST(array({aggs_sql}) AS array<double>)")

    return df.groupBy(*by).agg(
        aggregate_columns("min").alias("lows"), aggregate_columns("max").alias("highs")
    )


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Fit a min-max scaler on each column's finite values in one pass."""
    return as_scaler(cols, *group_ranges(df, cols).first())


def as_scaler(
    cols: Sequence[str], min_values: Sequence[float], max_values: Sequence[float]
) -> Scaler:
    """Convert one row of `group_ranges` output to a scaler."""
    return tuple(map(ColumnRange, range(len(cols)), cols, min_values, max_values))


def minmax_scale(
    df: DataFrame,
    scaler: Scaler,
    constant: float | None = None,
    prefix: str = SCALED_PREFIX,
) -> DataFrame:
    """Add (x - min) / (max - min) for each column of the scaler, without clipping.

    A column that was constant when fitted is scaled to `constant` if provided; otherwise its
    denominator is 1.
    """

    def build_scaling_sql(col_range: ColumnRange) -> str:
        if constant is not None and col_range.min_value == col_range.max_value:
            return double_literal(constant)
        min_sql = double_literal(col_range.min_value)
        width_sql = double_literal(col_range.width)
        return f"({quoted(col_range.feature)} - {min_sql}) / {width_sql}"

    scaled_exprs = (
        f"{build_scaling_sql(col_range)} AS {quoted(prefix + col_range.feature)}"
        for col_range in scaler
    )
    return df.selectExpr("*", *scaled_exprs)


def minmax_inverse(df: DataFrame, scaler: Scaler, cols: Mapping[str, str]) -> DataFrame:
    """Convert scaled columns back to original units. `cols` maps each to its scaler feature."""
    ranges = {col_range.feature: col_range for col_range in scaler}
    return df.withColumns(
        {
            name: F.col(name) * ranges[feature].width + ranges[feature].min_value
            for name, feature in cols.items()
        }
    )


def scale_by_group(
    df: DataFrame,
    ranges_df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Add each column scaled by its group's `group_ranges`. Non-finite values become null."""
    width_sql = "if(highs[i] = lows[i], 1, highs[i] - lows[i])"
    scaling_sql = f"if({is_finite_sql('x')}, (x - lows[i]) / {width_sql}, NULL)"
    array_sql = (
        f"transform(array({', '.join(map(quoted, cols))}), (x, i) -> {scaling_sql})"
    )
    joined_df = join_lookup(df, ranges_df, by, spread_by)
    return _with_array_elements(joined_df, array_sql, scaled_column_names(cols)).drop(
        "lows", "highs"
    )


def unscale_by_model(
    df: DataFrame,
    ranges_df: DataFrame,
    col: str,
    features: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Replace a scaled array column with the columns `features` in original units.

    Ranges are joined on `model_name`, and their `pos` indexes the array. Unmatched rows are
    dropped, and non-finite values become null.
    """
    width = range_width(F.col("min_value"), F.col("max_value")).alias("width")
    entries = collect_list(struct("feature", struct("pos", "min_value", width)))
    model_ranges_df = ranges_df.groupBy("model_name").agg(
        map_from_entries(entries).alias("_ranges")
    )
    ordered_ranges = transform(lit(list(features)), lambda name: F.col("_ranges")[name])
    joined_df = join_lookup(
        df,
        model_ranges_df.withColumn("_ranges", ordered_ranges),
        ["model_name"],
        spread_by,
    )
    value_sql = f"{quoted(col)}[own.pos]"
    inverse_sql = (
        f"if({is_finite_sql(value_sql)}, {value_sql} * own.width + own.min_value, NULL)"
    )
    array_sql = f"transform(_ranges, own -> {inverse_sql})"
    return _with_array_elements(joined_df, array_sql, features).drop(col, "_ranges")


def _with_array_elements(
    df: DataFrame, array_sql: str, names: Sequence[str]
) -> DataFrame:
    """Add the elements of an array expression as columns.

    Repeating the same expression for dozens of columns would make codegen emit a single method
    that is too large for the JVM to compile.
    """
    element_exprs = (
        f"get(_elements, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    )
    return df.withColumn("_elements", F.expr(array_sql)).selectExpr(
        "* EXCEPT (_elements)", *element_exprs
    )
