"""Append-only streaming jobs that process only bars newer than their symbol's latest timestamp.

State is stored as one row per symbol and prepended to that symbol's series in each micro-batch.
Spark's per-key stateful operators would instead send all rows of a hot symbol to a single task.
"""

import hashlib
from functools import partial, update_wrapper

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, least, lit

from barcast.columns import BAR_KEY, LAG_PREFIX, PRICE_COLUMNS, double_columns_ddl
from barcast.functions.numeric import all_finite
from barcast.incremental.store import Store, Table, WriteFn, upsert
from barcast.ml.catalog import Forecaster, load_model
from barcast.ml.scoring import predict
from barcast.operators.bars import filter_dated_bars
from barcast.operators.indicators import EMA_PERIODS, seeded_average
from barcast.operators.recurrence import solve_recurrences
from barcast.operators.revisions import latest
from barcast.operators.series import Series
from barcast.runtime import run_concurrently
from barcast.sources.workspace import staged
from barcast.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    Feed,
    process_available_batches,
    replay,
)
from barcast.streaming.intake import PRICE_FEED

CANDLE_FEED = Feed(
    "candles", arrival="candle_id", columns=("candle_id", *BAR_KEY, "close")
)

_EMA_PERIOD_BY_COLUMN = {f"ema{period}": period for period in EMA_PERIODS}

FORECASTS = Table(
    "forecasts", "symbol string, as_of timestamp_ntz, bar_id bigint, predicted double"
)
LAST_DATES = Table(
    "last_dates", "symbol string, date timestamp_ntz", upsert(["symbol"], "date")
)
AVERAGES = Table(
    "averages",
    f"symbol string, date timestamp_ntz, close double, {double_columns_ddl(_EMA_PERIOD_BY_COLUMN)}",
)
AVERAGE_STATES = Table(
    "average_states",
    "symbol string, date timestamp_ntz, n_seen bigint, carried array<double>",
    upsert(["symbol"], "date"),
)


def filter_in_order_rows(
    batch_df: DataFrame, state_df: DataFrame, sequence_col: str
) -> DataFrame:
    """Keep rows whose `date` exceeds that of all prior rows of the symbol, by `sequence_col`.

    The result includes the `state_df` rows, whose `sequence_col` is null. Duplicates are removed.
    """
    combined_df = filter_dated_bars(batch_df).unionByName(
        state_df, allowMissingColumns=True
    )
    series = Series(combined_df, [sequence_col], ["symbol"], version=sequence_col)
    with_prior_max = series.earlier_max("_reached", col("date"))
    return with_prior_max.filter("_reached IS NULL OR date > _reached").drop("_reached")


class LiveForecasts(Store):
    """A forecast of the next close for each new bar whose prices are all finite."""

    tables = (FORECASTS, LAST_DATES)

    def __init__(self, spark: SparkSession, path: str, model: Forecaster):
        super().__init__(spark, path)
        self.model = model

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        new_bars = filter_in_order_rows(
            batch_df, self.read(LAST_DATES), "bar_id"
        ).filter(all_finite(*PRICE_COLUMNS))
        lag_exprs = (f"{name} AS {LAG_PREFIX}{name}" for name in PRICE_COLUMNS)
        features_df = new_bars.selectExpr(
            "symbol", "date AS as_of", "bar_id", *lag_exprs
        )
        last_dates = (
            filter_dated_bars(batch_df)
            .groupBy("symbol")
            .agg(F.max("date").alias("date"))
        )
        run_concurrently(
            self.spark,
            lambda: write(FORECASTS, predict(features_df, self.model)),
            lambda: write(LAST_DATES, last_dates),
        )


class LiveAverages(Store):
    """Exponential moving averages (EMAs) for each new candle with a finite close.

    The candle count in a symbol's state is capped once the longest EMA has warmed up.
    """

    tables = (AVERAGES, AVERAGE_STATES)

    def update(self, batch_df: DataFrame, write: WriteFn) -> None:
        valid_df = batch_df.filter(all_finite("close"))
        with (
            staged(
                filter_in_order_rows(valid_df, self.read(AVERAGE_STATES), "candle_id")
            ) as in_order_df,
            staged(_compute_incremental_emas(in_order_df)) as ema_df,
        ):
            ema_exprs = (
                f"if(n_seen >= {period}, {name}, NULL) AS {name}"
                for name, period in _EMA_PERIOD_BY_COLUMN.items()
            )
            write(AVERAGES, ema_df.selectExpr(*BAR_KEY, "close", *ema_exprs))
            state_df = ema_df.withColumn("carried", array(*_EMA_PERIOD_BY_COLUMN))
            write(AVERAGE_STATES, latest(state_df, ["symbol"], "date"))


def _compute_incremental_emas(in_order_df: DataFrame) -> DataFrame:
    """Compute EMAs for the candles in `in_order_df`, resuming from the state rows it contains."""
    max_period = max(EMA_PERIODS)
    series = Series(in_order_df, ["date"], ["symbol"], lookback=max_period)
    lookback_window = series.window.rowsBetween(-max_period, 0)
    n_seen = least(
        F.sum(coalesce("n_seen", lit(1))).over(lookback_window), lit(max_period + 1)
    )
    steps = {}
    for index, (name, period) in enumerate(_EMA_PERIOD_BY_COLUMN.items()):
        step = seeded_average(col("close"), col("n_seen"), period, 2 / (period + 1))
        steps[name] = step._replace(inflow=coalesce(col("carried")[index], step.inflow))
    ema_df = solve_recurrences(series, series.rows.withColumn("n_seen", n_seen), steps)
    return series.finish(ema_df).filter("candle_id IS NOT NULL")


def follow_next_close(
    spark: SparkSession, landing: str, output: str, model: Forecaster
) -> LiveForecasts:
    """Generate forecasts from new bars in `landing`, in `bar_id` order."""
    store = LiveForecasts(spark, output, model)
    process_available_batches(PRICE_FEED.stream(spark, landing), store)
    return store


def follow_averages(spark: SparkSession, landing: str, output: str) -> LiveAverages:
    """Update the EMAs with new candles in `landing`, in `candle_id` order."""
    store = LiveAverages(spark, output)
    process_available_batches(CANDLE_FEED.stream(spark, landing), store)
    return store


def stream_next_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    models: str | None = None,
) -> DataFrame:
    """Forecast the next close with the main model as each new bar arrives."""
    model = load_model(spark, models or data_dir)
    job_fn = update_wrapper(partial(follow_next_close, model=model), follow_next_close)
    model_fingerprint = {
        "weights": hashlib.sha256(model.network.parameters).hexdigest(),
        "ranges": model.scaler,
    }
    return replay(
        spark, data_dir, [PRICE_FEED], job_fn, output, batches, **model_fingerprint
    ).read(FORECASTS)


def stream_exponential_averages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally compute each symbol's exponential moving averages from a candle feed."""
    return replay(
        spark, data_dir, [CANDLE_FEED], follow_averages, output, batches
    ).read(AVERAGES)
