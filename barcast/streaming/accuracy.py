"""Daily error metrics from joining a forecast stream with a stream of actual bars.

Each feed is time-ordered, but either may run ahead of the other. A forecast stays in state until
the bar feed passes the end of its one-hour match window, and a bar until the forecast feed passes
its arrival time. State is therefore bounded by one hour of rows plus the lag between the feeds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, least

from barcast.functions.numeric import all_finite
from barcast.incremental.store import Store, Table, WriteFn, upsert
from barcast.operators.bars import filter_dated_bars
from barcast.operators.matching import match_first_bar_within
from barcast.runtime import run_concurrently
from barcast.sources.tables import SCHEMAS
from barcast.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    Feed,
    process_available_batches,
    replay,
)

MATCH_WINDOW_SECONDS = 3600

FORECAST_FEED = Feed("forecasts", arrival="issued_at")
CLOSE_FEED = Feed(
    "bars", "received_at", ("bar_id", "symbol", "date", "close", "received_at")
)

_SUM_COLUMNS = ("n_forecasts", "n_matched", "squared_error", "abs_error")

RECENT_FORECASTS = Table(
    "recent_forecasts",
    f"{SCHEMAS['forecasts']}, bar struct<bar_id: bigint, close: double>, is_settled boolean",
)
RECENT_BARS = Table(
    "recent_bars",
    "bar_id bigint, symbol string, date timestamp_ntz, close double, received_at timestamp_ntz",
)
DAILY_ERRORS = Table(
    "daily_errors",
    "model_name string, bar_day date, n_forecasts bigint, n_matched bigint, rmse double, "
    "mae double, settled struct<n_forecasts: bigint, n_matched: bigint, "
    "squared_error: double, abs_error: double>",
    upsert(["model_name", "bar_day"]),
)


class LiveAccuracy(Store):
    """Daily error metrics that combine the totals of settled forecasts with pending ones."""

    tables = (RECENT_FORECASTS, RECENT_BARS, DAILY_ERRORS)

    def daily_errors(self) -> DataFrame:
        return self.read(DAILY_ERRORS).drop("settled")

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        forecast_columns = RECENT_FORECASTS.columns[:-2]
        forecasts = (
            batch_df.filter("forecast_id IS NOT NULL")
            .select(*forecast_columns)
            .unionByName(
                self.read_last(RECENT_FORECASTS).filter("NOT is_settled"), True
            )
            .groupBy(*forecast_columns)
            .agg(F.min("bar").alias("earlier_bar"))
        )
        new_bars = batch_df.filter("bar_id IS NOT NULL").select(*RECENT_BARS.columns)
        bars = new_bars.unionByName(self.read_last(RECENT_BARS))
        max_issued_at = forecasts.select(F.max("issued_at")).scalar()
        max_received_at = bars.select(F.max("received_at")).scalar()

        window_end = expr(f"issued_at + INTERVAL {MATCH_WINDOW_SECONDS} SECONDS")
        # Keep each feed's latest rows in state: they track progress, and duplicates may follow.
        is_settled = (window_end < max_received_at) & (col("issued_at") < max_issued_at)
        is_expired = (col("received_at") < max_issued_at) & (
            col("received_at") < max_received_at
        )
        matches = match_first_bar_within(forecasts, bars, MATCH_WINDOW_SECONDS)
        matched_forecasts = forecasts.join(matches, "forecast_id").withColumns(
            {
                "bar": least("bar", "earlier_bar"),
                "is_settled": is_settled.eqNullSafe(True),
            }
        )
        recent_forecasts, _ = run_concurrently(
            self.spark,
            lambda: write(RECENT_FORECASTS, matched_forecasts),
            lambda: write(RECENT_BARS, bars.filter(~is_expired.eqNullSafe(True))),
        )
        write(DAILY_ERRORS, self._revised_days(recent_forecasts))

    def _revised_days(self, recent_forecasts: DataFrame) -> DataFrame:
        """Recompute the `DAILY_ERRORS` rows for each model and day with recent forecasts."""
        forecast_errors = recent_forecasts.selectExpr(
            "model_name",
            "to_date(date) AS bar_day",
            "is_settled",
            "true AS is_recent",
            "1L AS n_forecasts",
            "bigint(bar IS NOT NULL) AS n_matched",
            "pow(predicted - bar.close, 2) AS squared_error",
            "abs(predicted - bar.close) AS abs_error",
        )
        previous_totals = self.read(DAILY_ERRORS).selectExpr(
            "model_name",
            "bar_day",
            "true AS is_settled",
            "false AS is_recent",
            "settled.*",
        )
        settled_sums_sql = ", ".join(
            f"sum({name}) FILTER (WHERE is_settled) AS {name}" for name in _SUM_COLUMNS
        )
        return (
            forecast_errors.unionByName(previous_totals)
            .groupBy("model_name", "bar_day")
            .agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                expr(f"struct({settled_sums_sql}) AS settled"),
                bool_or("is_recent").alias("is_recent"),
            )
            .filter("is_recent")
            .selectExpr(
                "*",
                "sqrt(try_divide(squared_error, n_matched)) AS rmse",
                "try_divide(abs_error, n_matched) AS mae",
            )
        )


def follow_accuracy(spark: SparkSession, landing: str, output: str) -> LiveAccuracy:
    """Match new forecasts and bars and update the metrics. Each feed must be time-ordered."""
    forecasts = filter_dated_bars(FORECAST_FEED.stream(spark, landing)).filter(
        all_finite("predicted")
    )
    bars = filter_dated_bars(CLOSE_FEED.stream(spark, landing)).filter(
        all_finite("close")
    )
    combined_df = forecasts.unionByName(bars, allowMissingColumns=True)
    store = LiveAccuracy(spark, output)
    process_available_batches(combined_df, store)
    return store


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Compute daily errors, matching each forecast to the first bar received within an hour."""
    feeds = [FORECAST_FEED, CLOSE_FEED]
    return replay(
        spark, data_dir, feeds, follow_accuracy, output, batches
    ).daily_errors()
