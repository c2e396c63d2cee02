"""Test jobs with no fixed expected output using properties and reference implementations."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from barcast.columns import PRICE_LAGS, PRICE_COLUMNS, OHLC_COLUMNS
from barcast.ml.catalog import load_model
from barcast.ml.rollout import build_next_bar
from barcast.operators import cycles
from barcast.operators import indicators as families
from barcast.plans import indicators, indicators_sql, scoring, scoring_sql
from barcast.sources.tables import read_table
from tests.support import (
    force_large_table_paths,
    assert_same_rows,
    to_pandas,
    minutes_after_start,
    read_rows,
    run_sql,
    settings,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def derived(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("derived"))
    return output_dir, scoring.candles_to_forecasts(spark, awkward_dir, output_dir)


@pytest.fixture(scope="module")
def long_series(make_dir):
    """Generate a long random walk with flat and linearly rising segments, plus two short series."""
    steps = np.random.default_rng(5).integers(-8, 9, 40_000) * 0.05
    steps[12_000:21_000] = 0
    steps[25_000:35_000] = 0.05
    closes = {
        "LONG": 900 + steps.cumsum(),
        "SHORT": 50 + steps[:70].cumsum(),
        "ONE": np.ones(1),
    }
    candles = [
        {
            "symbol": symbol,
            "date": minutes_after_start(5 * n),
            **dict.fromkeys(OHLC_COLUMNS, close),
        }
        for symbol, series in closes.items()
        for n, close in enumerate(series)
    ]
    return closes, [candle | {"candle_id": n} for n, candle in enumerate(candles)]


def reference_cycles(prices):
    """Estimate the dominant cycle period per bar with a sequential homodyne discriminator."""

    def hilbert(values):
        return 0.0962 * (values[-1] - values[-7]) + 0.5769 * (values[-3] - values[-5])

    smoothed = np.convolve(
        np.pad(prices, (9, 0), "edge"), [0.4, 0.3, 0.2, 0.1], "valid"
    ).tolist()
    detrended = [0.0] * 7
    signal = [0j] * 7
    periods = []
    phasor = 0j
    rotation = 0j
    period = 6.0
    smoothed_period = 6.0
    for n, price in enumerate(prices):
        gain = 0.075 * period + 0.54
        detrended.append(gain * hilbert(smoothed[n : n + 7]))
        signal.append(complex(detrended[-4], gain * hilbert(detrended)))
        previous = phasor
        phasor = 0.2 * (signal[-1] + 1j * gain * hilbert(signal)) + 0.8 * phasor
        rotation = 0.2 * previous * phasor.conjugate() + 0.8 * rotation
        has_signal = rotation.real and abs(rotation) > (1e-10 * price) ** 2
        angle = math.atan(rotation.imag / rotation.real) if has_signal else 0
        raw_period = max(math.tau / angle if angle > 1e-6 else 6, 0.67 * period, 6)
        period = 0.2 * min(raw_period, 1.5 * period, 50) + 0.8 * period
        smoothed_period = 0.33 * period + 0.67 * smoothed_period
        periods.append(int(smoothed_period + 0.5))
    return periods


def test_vectorized_dominant_cycle_matches_sequential_reference(long_series):
    for closes in long_series[0].values():
        assert list(cycles.dominant_cycle(closes)) == reference_cycles(closes)


@pytest.mark.parametrize("period", [10, 20, 33])
def test_trendline_detects_and_removes_cycle(period):
    time = np.arange(600)
    prices = 100 + 5 * np.sin(2 * np.pi * time / period)
    assert set(cycles.dominant_cycle(prices)[300:]) == {period}
    rising_prices = prices + 0.01 * time
    trendline = cycles.trendline(rising_prices, cycles.dominant_cycle(rising_prices))
    assert np.allclose(np.diff(trendline[300:]), 0.01)


def test_cycle_estimate_recovers_from_extreme_outlier():
    prices = 100 + 5 * np.sin(2 * np.pi * np.arange(3000) / 20)
    prices[100] = 1e308
    with np.errstate(all="ignore"):
        assert cycles.dominant_cycle(prices)[-1] == 20


@pytest.mark.parametrize(
    "bars_to_guess_from", [cycles.STATE_ESTIMATION_BARS, cycles.WARM_UP_BARS]
)
def test_segmented_trendline_matches_unsegmented(
    spark, long_series, make_dir, monkeypatch, bars_to_guess_from
):
    closes, candles = long_series
    family = replace(families.TRENDLINE, lookback=bars_to_guess_from)
    monkeypatch.setattr(families, "TRENDLINE", family)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}
    with force_large_table_paths(spark, 4000), settings(spark, small_batch_conf):
        rows = to_pandas(
            indicators.hilbert_trendline(spark, make_dir(candles=candles)), "date"
        )
    for symbol, series in closes.items():
        actual = rows.ht_trendline[rows.symbol == symbol]
        expected = cycles.trendline(series, cycles.dominant_cycle(series))
        expected[: cycles.WARM_UP_BARS] = np.nan
        np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_all_indicators_are_independent_of_segmentation(
    spark, long_series, awkward_dir, make_dir, tmp_path
):
    model_tables = {
        name: read_rows(awkward_dir, name) for name in ("model_layers", "scaler_ranges")
    }
    data_dir = make_dir(candles=long_series[1], **model_tables)
    scoring.candles_to_forecasts(spark, data_dir, f"{tmp_path}/whole")
    with force_large_table_paths(spark, 4000):
        scoring.candles_to_forecasts(spark, data_dir, f"{tmp_path}/cut")
    segmented_df, unsegmented_df = (
        read_table(spark, f"{tmp_path}/{name}", "bars") for name in ("cut", "whole")
    )
    assert_same_rows(segmented_df, unsegmented_df)


def test_derived_indicators_and_forecasts_match_sql(
    spark, awkward_dir, derived, make_dir
):
    output_dir, forecasts = derived
    bars = read_table(spark, output_dir, "bars")
    for sql in (
        indicators_sql.MOVING_AVERAGES,
        indicators_sql.OSCILLATORS,
        indicators_sql.EXPONENTIAL_AVERAGES,
        indicators_sql.ADAPTIVE_AVERAGES,
        indicators_sql.TREND_STRENGTH,
    ):
        expected = run_sql(awkward_dir, sql)
        assert_same_rows(bars.select(*expected.column_names), expected)
    model_tables = {
        name: read_rows(awkward_dir, name) for name in ("model_layers", "scaler_ranges")
    }
    input_dir = make_dir(bars=read_rows(output_dir, "bars"), **model_tables)
    assert forecasts.count() > 600
    assert_same_rows(forecasts, run_sql(input_dir, scoring_sql.BAR_FORECASTS))


def test_derived_bars_cannot_overwrite_input(spark, awkward_dir):
    with pytest.raises(ValueError, match="another output folder"):
        scoring.candles_to_forecasts(spark, awkward_dir, f"{awkward_dir}/")


def test_build_next_bar_matches_batch_averages(derived):
    bars = sql_to_pandas(
        derived[0], "SELECT * FROM bars WHERE symbol = 'HOT' ORDER BY date"
    )
    previous_bar = {name: bars[name].to_numpy()[-2:-1] for name in PRICE_COLUMNS}
    next_bar = build_next_bar(previous_bar, bars.close.to_numpy()[None], np.array([20]))
    for name in set(PRICE_COLUMNS) - {
        "open",
        "high",
        "low",
        "typprice",
        "ht_trendline",
    }:
        assert next_bar[name][0] == pytest.approx(bars[name].iloc[-1]), name


def test_multi_step_forecast_starts_from_one_step_forecast(spark, medium_dir):
    forecasts = to_pandas(
        scoring.multi_step_forecast(spark, medium_dir), "symbol", "step"
    )
    assert list(forecasts.step) == list(range(1, 13)) * forecasts.symbol.nunique()
    assert (
        (forecasts.date - forecasts.as_of).dt.total_seconds() == 300 * forecasts.step
    ).all()
    assert (abs(forecasts.predicted / forecasts.last_close - 1)).median() < 0.02

    one_step = (
        sql_to_pandas(medium_dir, scoring_sql.NEXT_CLOSES)
        .query("model_name == 'main'")
        .dropna()
    )
    joined = one_step.merge(forecasts[forecasts.step == 1], on=["symbol", "as_of"])
    assert len(joined) == len(one_step)
    assert np.allclose(joined.predicted_x, joined.predicted_y)


def reference_next_bar(previous_bar, closes, cycle):
    """Compute each indicator for the last value in `closes` directly from its definition."""
    close, open_price = closes[-1], closes[-2]
    high = max(open_price, close)
    low = min(open_price, close)
    stddev = np.std(closes[-20:])
    next_bar = {"close": close, "open": open_price, "high": high, "low": low}
    next_bar |= {
        "typprice": (high + low + close) / 3,
        "middleband": np.mean(closes[-20:]),
    }
    next_bar["upperband"], next_bar["lowerband"] = (
        next_bar["middleband"] + np.array([2, -2]) * stddev
    )
    next_bar["ht_trendline"] = previous_bar["ht_trendline"] + np.mean(
        np.diff(closes[-cycle - 1 :])
    )
    for n in (5, 10, 15, 20):
        next_bar[f"sma{n}"] = np.mean(closes[-n:])
        next_bar[f"ema{n}"] = (2 * close + (n - 1) * previous_bar[f"ema{n}"]) / (n + 1)
        means = pd.Series(closes).rolling(n // 2 + 1).mean()
        next_bar[f"trima{n}"] = means[-((n + 1) // 2) :].mean()
    for n in (10, 20, 30):
        deltas = np.diff(closes[-n - 1 :])
        alpha = (abs(deltas.sum()) / abs(deltas).sum() * (2 / 3 - 2 / 31) + 2 / 31) ** 2
        next_bar[f"kama{n}"] = alpha * close + (1 - alpha) * previous_bar[f"kama{n}"]
    return next_bar


@pytest.mark.parametrize("segment_rows", [50_000, 1200])
def test_multi_step_forecast_matches_full_history_reference(
    spark, small_dir, make_dir, segment_rows
):
    closes = (
        900
        + 4 * np.sin(np.arange(6000) / 5)
        + np.random.default_rng(1).normal(size=6000)
    )
    lengths = {"LONG": 6000, "YOUNG": 9, "TORN": 80}
    bars = [
        {
            "symbol": symbol,
            "date": minutes_after_start(5 * n),
            **dict.fromkeys(PRICE_COLUMNS, close),
        }
        for symbol, length in lengths.items()
        for n, close in enumerate(closes[:length])
    ]
    bars[5990]["sma5"] = bars[5995]["close"] = bars[-1]["kama30"] = None
    with_undated = [*bars, {"symbol": "?"}]
    data_dir = make_dir(
        bars=[bar | {"bar_id": n} for n, bar in enumerate(with_undated)]
    )
    with force_large_table_paths(spark, segment_rows):
        forecasts = to_pandas(
            scoring.multi_step_forecast(spark, data_dir, small_dir), "step"
        )
    by_symbol = forecasts.groupby("symbol")
    assert (
        set(by_symbol.size()) == {12}
        and by_symbol.as_of.max()["TORN"] == bars[-1]["date"]
    )
    assert by_symbol.predicted.count().to_dict() == {
        "LONG": 12,
        "YOUNG": 1,
        "TORN": 0,
        "?": 0,
    }

    history, bar, model = (
        np.delete(closes, 5995),
        bars[5999],
        load_model(spark, small_dir),
    )
    cycle = reference_cycles(history)[-1]
    for predicted in forecasts.predicted[forecasts.symbol == "LONG"]:
        expected = model.forecast(
            np.array([[bar[name] for name in PRICE_COLUMNS]]), PRICE_LAGS
        )
        assert predicted == pytest.approx(expected[0], rel=1e-11)
        history = np.append(history, expected)
        bar = reference_next_bar(bar, history, cycle)
