"""Jobs that monitor live forecast error and price drift to detect when a model needs retraining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    sqrt,
    to_date,
    unix_date,
)

from barcast.columns import BAR_KEY, BAR_SECONDS, PRICE_LAGS, PRICE_COLUMNS, TARGET
from barcast.functions import metrics
from barcast.functions.numeric import all_finite, range_width, snap_to_zero
from barcast.functions.times import period_start
from barcast.ml.catalog import RANGES, resolve_version_dir
from barcast.operators.bars import get_latest_bars
from barcast.operators.joins import join_lookup
from barcast.operators.matching import join_forecasts_to_actuals
from barcast.operators.revisions import latest
from barcast.operators.selection import melt, column_name_at, top_per_group
from barcast.operators.series import Series
from barcast.plans.inputs import read_bars, read_pairs
from barcast.sources.tables import read_table
from barcast.sources.workspace import materialize, staged

ERROR_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged forecasts against actual closes, per model and symbol."""
    metric_exprs = metrics.regression_metrics(TARGET, "predicted")
    return (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name", "symbol")
        .agg(*metric_exprs)
    )


def rolling_forecast_error(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each model's error per day and over a trailing window of `days` calendar days."""
    daily = (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name", to_date("date").alias("bar_day"))
        .agg(*metrics.regression_metrics(TARGET, "predicted"))
    )
    model_window = Window.partitionBy("model_name").orderBy(unix_date("bar_day"))
    trailing_window = model_window.rangeBetween(1 - days, 0)
    trailing_rows = F.sum("n_rows").over(trailing_window)
    trailing_mse = F.sum(expr("mse * n_rows")).over(trailing_window) / trailing_rows
    return daily.withColumns(
        {"trailing_rows": trailing_rows, "trailing_rmse": sqrt(trailing_mse)}
    ).drop("mse", "r2")


def worst_forecasts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` forecasts with the largest absolute error per model and symbol."""
    group_cols = ["model_name", "symbol"]
    order = [desc("abs_error"), asc("date")]
    top_errors = top_per_group(
        _read_forecasts_with_actuals(spark, data_dir), order, n, group_cols
    )
    return top_errors.select(
        *group_cols, "place", "date", "predicted", TARGET, "abs_error"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each model's absolute error."""
    quantiles = percentile_approx("abs_error", list(ERROR_QUANTILES.values()), 10_000)
    return (
        _read_forecasts_with_actuals(spark, data_dir)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ERROR_QUANTILES)
            ),
            F.max("abs_error").alias("max_error"),
        )
    )


def backtest_forecast_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-bar trades per model and symbol: long on a predicted rise, short on a fall.

    Returns win and loss counts, P&L before costs, the always-long baseline P&L, and the maximum
    drawdown. Forecasts issued after their bar ended are excluded.
    """
    group_cols = ["model_name", "symbol"]
    gain = col("gain")
    forecasts = read_table(spark, data_dir, "forecasts")
    on_time = forecasts.filter(f"issued_at < date + INTERVAL {BAR_SECONDS} SECONDS")
    latest_forecasts = latest(on_time, [*group_cols, "date"], "forecast_id").filter(
        all_finite("predicted")
    )
    positions = latest_forecasts.join(
        read_pairs(spark, data_dir, [TARGET]), list(BAR_KEY)
    ).selectExpr(
        *group_cols,
        "date",
        "signum(predicted - lag_close) AS position",
        "close - lag_close AS change",
    )
    with staged(positions.selectExpr("*", "position * change AS gain")) as trades:
        cumulative = materialize(
            Series(trades, ["date"], group_cols).running_sum("running", gain)
        )
    drawdown = expr("greatest(peak, running, 0) - running")
    pnl_metrics = {
        "total_gain": F.sum(gain),
        "long_gain": F.sum("change"),
        "max_drawdown": F.max(drawdown),
    }
    return (
        Series(cumulative, ["date"], group_cols)
        .earlier_max("peak", col("running"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(position != 0) AS n_trades"),
            count_if(gain > 0).alias("n_wins"),
            count_if(gain < 0).alias("n_losses"),
            *(
                snap_to_zero(metric, 1e-6).alias(name)
                for name, metric in pnl_metrics.items()
            ),
        )
    )


def scaler_range_drift(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Measure monthly price drift outside each model's fitted scaler ranges."""
    bars = get_latest_bars(read_bars(spark, data_dir, PRICE_COLUMNS))
    monthly = bars.withColumn("month_start", period_start("date", "month"))
    unpivoted = melt(monthly, PRICE_COLUMNS, keep=["month_start", "bar_id"]).filter(
        "value IS NOT NULL"
    )
    ranges = read_table(
        spark, resolve_version_dir(spark, models or data_dir), RANGES
    ).filter("pos > 0")
    feature_ranges = ranges.withColumn(
        "pos", array_position(lit(list(PRICE_LAGS)), col("feature")).cast("int")
    )
    low, high = col("min_value"), col("max_value")
    scaled_value = (col("value") - low) / range_width(low, high)
    drift_metrics = {
        "n_values": count("*"),
        "n_below": count_if(col("value") < low),
        "n_above": count_if(col("value") > high),
        "min_scaled": F.min(scaled_value),
        "max_scaled": F.max(scaled_value),
    }
    return (
        join_lookup(unpivoted, feature_ranges, ["pos"], "bar_id")
        .groupBy("model_name", "pos", "month_start")
        .agg(*(metric.alias(name) for name, metric in drift_metrics.items()))
        .select(
            "model_name",
            column_name_at(PRICE_LAGS).alias("feature"),
            "month_start",
            *drift_metrics,
        )
    )


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "forecasts")
    return join_forecasts_to_actuals(forecasts, read_bars(spark, data_dir, [TARGET]))
