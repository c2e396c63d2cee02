"""Recursive multi-step forecasting: each prediction is fed back as the next bar."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    posexplode,
    row_number,
    when,
)

from barcast.columns import BAR_SECONDS, PRICE_LAGS, PRICE_COLUMNS
from barcast.functions.numeric import all_finite, double_array
from barcast.ml.catalog import Forecaster
from barcast.operators import cycles, indicators
from barcast.operators.bars import filter_dated_bars
from barcast.operators.reduction import as_arrays, as_matrix
from barcast.operators.selection import tail
from barcast.operators.series import Series
from barcast.runtime import ship_package

# Maximum number of preceding closes that any windowed indicator needs.
_MAX_LOOKBACK = max(
    *indicators.SMA_PERIODS,
    *indicators.TRIMA_PERIODS,
    *indicators.KAMA_PERIODS,
    indicators.BAND_PERIOD,
    cycles.LONGEST_CYCLE,
)


def forecast_ahead(bars: DataFrame, model: Forecaster, steps: int) -> DataFrame:
    """Forecast `steps` bars ahead for each symbol in the raw bars, from its latest bar (`as_of`).

    Indicators are updated using all of the symbol's finite closes, and the cycle is estimated from
    its full history. A forecast is null if the latest bar is incomplete or an indicator's lookback
    exceeds the available history. `date` advances in five-minute steps, ignoring trading hours.
    """
    spark = bars.sparkSession
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    is_valid = all_finite(*PRICE_COLUMNS) & col("date").isNotNull()
    latest_bars = tail(bars, ["date", "bar_id"], 1, by=["symbol"]).select(
        "symbol",
        col("date").alias("as_of"),
        col("close").alias("last_close"),
        when(is_valid, double_array(PRICE_COLUMNS)).alias("prices"),
    )

    @arrow_udf("array<double>")
    def forecast_closes(
        prices: pa.Array, closes: pa.Array, cycle: pa.Array
    ) -> pa.Array:
        latest = as_matrix(prices, len(PRICE_COLUMNS))
        history = as_matrix(closes, _MAX_LOOKBACK)
        forecasts = roll_forward(
            broadcast_model.value, latest, history, cycle.to_numpy()
        )
        return as_arrays(np.column_stack([next(forecasts) for _ in range(steps)]))

    cycle = coalesce("cycle", lit(cycles.SHORTEST_CYCLE))
    forecasts = forecast_closes(
        _left_pad_array("prices", len(PRICE_COLUMNS)),
        _left_pad_array("closes", _MAX_LOOKBACK),
        cycle,
    )
    return (
        latest_bars.join(_build_histories(bars), "symbol", "left")
        .select(
            "symbol",
            "as_of",
            "last_close",
            posexplode(forecasts).alias("index", "predicted"),
        )
        .selectExpr(
            "symbol",
            "as_of",
            "last_close",
            "index + 1 AS step",
            f"as_of + (index + 1) * INTERVAL {BAR_SECONDS} SECONDS AS date",
            "nanvl(predicted, NULL) AS predicted",
        )
    )


def _build_histories(bars: DataFrame) -> DataFrame:
    """Return each symbol's final `cycle` over all finite closes and its lookback `closes`."""
    series = Series(
        filter_dated_bars(bars).select("bar_id", "symbol", "date", "close"),
        ["date"],
        ["symbol"],
        version="bar_id",
        keep=all_finite("close"),
        lookback=cycles.STATE_ESTIMATION_BARS,
    )
    numbered_df = series.rows.withColumn("position", row_number().over(series.window))
    cycles_df = series.finish(
        cycles.with_cycles(series, numbered_df, "close", "position")
    )
    return (
        tail(cycles_df, ["date"], _MAX_LOOKBACK, by=["symbol"])
        .groupBy("symbol")
        .agg(
            max_by(cycles.CYCLE, "date").alias("cycle"),
            expr("sort_array(collect_list(struct(date, close))).close AS closes"),
        )
    )


def _left_pad_array(name: str, size: int) -> Column:
    """Left-pad an array column with nulls to `size` elements."""
    padded = f"concat(array_repeat(double(NULL), {size}), coalesce({name}, array()))"
    return expr(f"slice({padded}, -{size}, {size})")


def roll_forward(
    model: Forecaster, prices: np.ndarray, closes: np.ndarray, cycle: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield successive close forecasts for a batch of series indefinitely. Missing values are NaN.

    Each series has one row in `prices` (its latest bar) and in `closes` (history up to that bar).
    """
    while True:
        predicted = model.forecast(prices, PRICE_LAGS)
        yield predicted
        closes = np.column_stack([closes[:, -_MAX_LOOKBACK:], predicted])
        bar = build_next_bar(
            dict(zip(PRICE_COLUMNS, prices.T, strict=True)), closes, cycle
        )
        prices = np.column_stack([bar[name] for name in PRICE_COLUMNS])


def build_next_bar(
    previous: dict[str, np.ndarray], closes: np.ndarray, cycle: np.ndarray
) -> dict[str, np.ndarray]:
    """Build a synthetic bar that opens at the previous close and closes at the last of `closes`.

    Recursive moving averages are updated from the previous bar, and the cycle period is held fixed.
    """
    close = closes[:, -1]
    open_price = previous["close"]
    high = np.maximum(open_price, close)
    low = np.minimum(open_price, close)
    bar = {"close": close, "open": open_price, "high": high, "low": low}
    bar["typprice"] = (high + low + close) / 3
    for n in indicators.SMA_PERIODS:
        bar[f"sma{n}"] = closes[:, -n:].mean(axis=1)
    for n in indicators.TRIMA_PERIODS:
        bar[f"trima{n}"] = np.average(
            closes[:, -n:], 1, indicators.triangular_weights(n)
        )
    middle = bar[f"sma{indicators.BAND_PERIOD}"]
    half_width = indicators.BAND_DEVIATIONS * closes[:, -indicators.BAND_PERIOD :].std(
        axis=1
    )
    bar |= {
        "upperband": middle + half_width,
        "middleband": middle,
        "lowerband": middle - half_width,
    }

    smoothing_factors = {f"ema{n}": 2 / (n + 1) for n in indicators.EMA_PERIODS}
    fast = indicators.KAMA_FAST
    slow = indicators.KAMA_SLOW
    for n in indicators.KAMA_PERIODS:
        volatility = np.abs(np.diff(closes[:, -n - 1 :])).sum(axis=1)
        change = np.abs(close - closes[:, -n - 1])
        efficiency = np.divide(
            change, volatility, out=np.ones_like(volatility), where=volatility != 0
        )
        smoothing_factors[f"kama{n}"] = (efficiency * (fast - slow) + slow) ** 2
    for name, alpha in smoothing_factors.items():
        bar[name] = previous[name] + alpha * (close - previous[name])

    lagged_close = closes[np.arange(len(closes)), -1 - cycle]
    bar["ht_trendline"] = previous["ht_trendline"] + (close - lagged_close) / cycle
    return bar
