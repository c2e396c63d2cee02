"""Jobs that build lag features from preceding rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lag, lit, xxhash64

from barcast.columns import (
    BAR_KEY,
    MEASURE_LAGS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    TARGET,
    lag_column_names,
)
from barcast.incremental.lagged_table import LaggedTable
from barcast.operators.bars import filter_dated_bars
from barcast.operators.lags import lag_by_value, lag_columns, lag_history
from barcast.operators.series import Series
from barcast.operators.vectors import feature_dimension, select_features_and_label
from barcast.plans.inputs import read_bars, read_pairs
from barcast.sources.csv import export_csv
from barcast.sources.tables import read_table
from barcast.sources.workspace import Workspace


def lag_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag every measure per symbol in `bar_id` order, without deduplicating revisions."""
    bars = read_bars(spark, data_dir, MEASURE_COLUMNS)
    with_lags = lag_columns(bars, MEASURE_COLUMNS, ["bar_id"], by=["symbol"])
    return with_lags.selectExpr("bar_id", "symbol", TARGET, *MEASURE_LAGS)


def lag_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous row's values in ascending order of close, across all symbols."""
    cols = ("bar_id", "date", "volume", *MEASURE_COLUMNS)
    with_lags = lag_by_value(
        read_table(spark, data_dir, "bars", cols), cols, TARGET, ["bar_id"]
    )
    return with_lags.selectExpr("bar_id", TARGET, *lag_column_names(cols))


def lag_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers and lag columns, treating all events as a single series."""
    # Break ties by file position so that runs of duplicate rows can be split across partitions.
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index")
    events = read_table(spark, data_dir, "events", ["event_id", "ts", "value"])
    with_tiebreaker = events.withColumn("place", tiebreaker)
    series = Series(with_tiebreaker, ["ts", "event_id", "value", "place"], lookback=1)
    lags = {f"lag_{name}": lag(name).over(series.window) for name in ("ts", "value")}
    return series.numbered(lags).select("row_no", *events.columns, *lags)


def lag_several_bars(spark: SparkSession, data_dir: str, depth: int = 12) -> DataFrame:
    """Add the previous `depth` closes to each deduplicated bar (12 bars span one hour)."""
    bars = filter_dated_bars(read_bars(spark, data_dir, [TARGET]))
    return lag_history(
        bars, TARGET, depth, ["date"], ["symbol"], version="bar_id"
    ).drop("bar_id")


def assemble_features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the previous bar's prices into a feature array, with close as the label."""
    return feature_dimension(
        select_features_and_label(read_pairs(spark, data_dir), TARGET, BAR_KEY)
    )


def export_lagged_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each close and the previous bar's prices as CSV to the `pairs` directory."""
    return export_csv(
        read_pairs(spark, data_dir), Workspace(spark, output).path("pairs")
    )


def refresh_lagged_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lagged table from bars received within an hour, then merge late-arriving bars.

    Returns the pairs inserted, updated or deleted by the late bars.
    """
    bars = read_bars(spark, data_dir, [*PRICE_COLUMNS, "received_at"])
    is_on_time = expr("received_at <= date + INTERVAL 1 HOUR")
    table = LaggedTable(spark, Workspace(spark, output).root.path)
    table.commit(bars.filter(is_on_time), label="timely")
    n_commits_before = table.n_commits
    table.commit(bars.filter(~is_on_time), label="late")
    return table.last_changes().filter(lit(table.n_commits > n_commits_before))
