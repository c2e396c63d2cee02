"""Jobs for exploratory data analysis of the bars."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from barcast.columns import BAR_KEY, MEASURE_LAGS, MEASURE_COLUMNS, OHLC_COLUMNS, TARGET
from barcast.functions.numeric import all_finite
from barcast.operators import profiling, selection
from barcast.operators.bars import bar_gaps, get_latest_bars, filter_dated_bars
from barcast.operators.correlation import exceeds_threshold, target_correlation
from barcast.operators.series import Series
from barcast.plans.inputs import read_bars
from barcast.runtime import run_concurrently
from barcast.sources.tables import read_table, table_path
from barcast.sources.workspace import Workspace, materialize, staged

CHART_COLUMNS = ("close", "open", "high", "low", "sma5", "ema5", "adx5", "roc5", "cci5")

DROPPED_COLUMNS = ("date", "volume")
KEPT = (
    "typprice",
    "close",
    "roc5",
    "ht_trendline",
    "symbol",
    "bar_id",
    "volume",
    "sma50",
)


def explore_bars_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the bars, and find which of the previous bar's measures correlate with close.

    Writes `preview`, `shape`, `profile`, `statistics`, `charts`, `correlations` and
    `selected_features`, and returns the correlations.
    """
    bars = read_table(spark, data_dir, "bars")
    workspace = Workspace(spark, output)

    def write_correlations(lagged_bars: DataFrame) -> DataFrame:
        pairs = lagged_bars.filter(all_finite(TARGET, *MEASURE_LAGS))
        corr_df = target_correlation(pairs, TARGET, MEASURE_LAGS)
        corr_df = workspace.write(
            "correlations", corr_df.withColumn("selected", exceeds_threshold())
        )
        workspace.write(
            "selected_features", corr_df.filter("selected").select("pos", "feature")
        )
        return corr_df

    def write_charts_and_correlations() -> DataFrame:
        with staged(_with_row_numbers_and_lags(bars)) as lagged_bars:
            charts = profiling.aggregate_chart_buckets(
                lagged_bars, CHART_COLUMNS, by=["symbol"]
            )
            actions = partial(write_correlations, lagged_bars), partial(
                workspace.write, "charts", charts
            )
            return run_concurrently(spark, *actions)[0]

    def write_profile() -> None:
        profile = workspace.write("profile", profiling.profile_columns(bars))
        workspace.write(
            "shape", profile.filter("pos = 1").select("n_rows", "n_columns")
        )

    correlations, *_ = run_concurrently(
        spark,
        write_charts_and_correlations,
        lambda: workspace.write(
            "statistics", profiling.describe(bars, MEASURE_COLUMNS)
        ),
        lambda: workspace.write("preview", _table_preview(bars)),
        write_profile,
    )
    return correlations


def first_and_last_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five raw records per symbol, ordered by `bar_id`."""
    value_cols = [*OHLC_COLUMNS, "volume"]
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "side").orderBy("bar_id")
    )
    preview = _preview(read_bars(spark, data_dir, value_cols), by=["symbol"])
    return preview.select(
        "symbol", "side", row_number.alias("place"), "bar_id", "date", *value_cols
    )


def prune_and_drop_incomplete(
    spark: SparkSession,
    data_dir: str,
    drop: Sequence[str] = DROPPED_COLUMNS,
    keep: Sequence[str] = KEPT,
) -> DataFrame:
    """Prune the bars' columns, then drop rows with a null or NaN in any remaining column."""
    pruned = selection.drop_columns(read_table(spark, data_dir, "bars"), drop)
    return selection.drop_incomplete(selection.keep_columns(pruned, keep))


def profile_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column in the stored schema, with its type and count of non-missing values."""
    return profiling.profile_columns(spark.read.parquet(table_path(data_dir, "bars")))


def describe_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure over all raw records, with exact quartiles."""
    return profiling.describe(read_table(spark, data_dir, "bars", MEASURE_COLUMNS))


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure over all raw records in one pass, with approximate quartiles."""
    measures = read_table(spark, data_dir, "bars", MEASURE_COLUMNS)
    return profiling.describe(measures, exact=False).drop("std")


def describe_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure per symbol over the latest bar revisions, with exact quartiles."""
    bars = materialize(get_latest_bars(read_bars(spark, data_dir, MEASURE_COLUMNS)))
    return profiling.describe(bars, MEASURE_COLUMNS, by=["symbol"])


def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each of the nine chart series to 100 buckets per symbol."""
    bars = filter_dated_bars(read_bars(spark, data_dir, CHART_COLUMNS))
    return profiling.series_overview(
        bars, CHART_COLUMNS, ["date"], by=["symbol"], version="bar_id"
    )


def find_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps, where missing bars make a lag span more than five minutes."""
    return bar_gaps(read_bars(spark, data_dir))


def _preview(bars: DataFrame, by: list[str]) -> DataFrame:
    head = selection.head(bars, ["bar_id"], by=by).withColumn("side", lit("head"))
    tail = selection.tail(bars, ["bar_id"], by=by).withColumn("side", lit("tail"))
    return head.unionByName(tail)


def _table_preview(bars: DataFrame) -> DataFrame:
    """Return the head and tail rows, ranking ids first so only matching files are read in full."""
    ids = [row.bar_id for row in _preview(bars.select("bar_id"), by=[]).collect()]
    return _preview(bars.filter(col("bar_id").isin(ids)), by=[])


def _with_row_numbers_and_lags(bars: DataFrame) -> DataFrame:
    """Number and lag the latest bar revisions in one shuffle, for both charts and correlations."""
    packed = filter_dated_bars(bars).select(
        "bar_id", *BAR_KEY, struct(*MEASURE_COLUMNS).alias("own")
    )
    series = Series(packed, ["date"], ["symbol"], version="bar_id", lookback=1)
    numbered = series.numbered({"previous": F.lag("own").over(series.window)})
    lag_exprs = (
        f"previous.{name} AS {lag}"
        for name, lag in zip(MEASURE_COLUMNS, MEASURE_LAGS, strict=True)
    )
    chart_exprs = (f"own.{name}" for name in CHART_COLUMNS)
    return numbered.selectExpr("symbol", "row_no", "n_rows", *chart_exprs, *lag_exprs)
