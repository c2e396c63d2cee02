"""Summary statistics for data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from barcast.functions.numeric import quoted
from barcast.operators.selection import melt, column_name_at
from barcast.operators.series import Series
from barcast.operators.summaries import approximate_summary, exact_summary

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def table_shape(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with `n_rows`, `n_columns` and any `extra_aggs`, computed in one pass."""
    return df.agg(
        count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"), *extra_aggs
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, `n_present` and `n_infinite`, plus the table's shape.

    `n_present` counts the values that are neither null nor NaN.
    """

    def build_counts_sql(pos: int, field: StructField) -> str:
        name = quoted(field.name)
        present_sql, infinite_sql = f"count({name})", "0L"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            present_sql = f"count(nanvl({name}, NULL))"
            infinite_sql = f"count_if(abs({name}) = double('inf'))"
        return f"struct({pos} AS pos, {present_sql} AS n_present, {infinite_sql} AS n_infinite)"

    counts_sql = ", ".join(
        build_counts_sql(pos, field) for pos, field in enumerate(df.schema, start=1)
    )
    totals_df = table_shape(df, expr(f"array({counts_sql}) AS columns"))
    return totals_df.selectExpr("n_rows", "n_columns", "inline(columns)").select(
        column_name_at(df.columns).alias("column_name"),
        "pos",
        column_name_at([data_type for _, data_type in df.dtypes]).alias("data_type"),
        "n_rows",
        "n_columns",
        "n_present",
        "n_infinite",
    )


def describe(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each column's finite values.

    Defaults to all numeric columns. Quartiles are approximate if `exact` is false.
    """
    if cols is None:
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        cols = [name for name in numeric_cols if name not in by]
    summarize = exact_summary if exact else approximate_summary
    return summarize(df, cols, list(QUARTILES.values()), by).select(
        *by,
        column_name_at(cols).alias("column_name"),
        "n_values",
        "mean",
        "std",
        "min_value",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(QUARTILES)),
        "max_value",
    )


def series_overview(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence[str],
    buckets: int = 100,
    by: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """Downsample for a line chart, keeping the first, last, min and max value of each row bucket.

    Plotting these four points per pixel column looks the same as plotting every row (Jugel et al.,
    "M4", 2014). Rows are numbered from 0 before non-finite values are dropped.
    """
    return aggregate_chart_buckets(
        Series(df, order_by, by, version=version).numbered(), cols, buckets, by
    )


def aggregate_chart_buckets(
    numbered_df: DataFrame,
    cols: Sequence[str],
    buckets: int = 100,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `series_overview` aggregates for rows already numbered by `Series.numbered`."""
    bucketed_df = numbered_df.selectExpr(
        "*",
        "row_no - 1 AS _row",
        f"int({int(buckets)} * (row_no - 1) div n_rows) AS bucket",
    )
    aggregates = {
        "n_values": count("*"),
        "first_row": F.min("_row"),
        "last_row": F.max("_row"),
        "start_value": min_by("value", "_row"),
        "end_value": max_by("value", "_row"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    return (
        melt(bucketed_df, cols, keep=[*by, "bucket", "_row"])
        .filter("value IS NOT NULL")
        .groupBy(*by, "pos", "bucket")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .select(*by, column_name_at(cols).alias("column_name"), "bucket", *aggregates)
    )
