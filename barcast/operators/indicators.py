"""Compute the technical indicators used as forecast features from raw candles.

Any set of indicators is computed in one shuffle. Each is null until its series has enough candles.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import zip_longest
from operator import add, or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from barcast.functions.numeric import all_finite
from barcast.operators import cycles
from barcast.operators.bars import filter_dated_bars
from barcast.operators.recurrence import RecurrenceStep, solve_recurrences
from barcast.operators.series import Series

# Periods in bars, and the standard constants of each indicator.
SMA_PERIODS = EMA_PERIODS = (5, 10, 15, 20)
TRIMA_PERIODS = (5, 10, 20)
KAMA_PERIODS = (10, 20, 30)
KAMA_FAST, KAMA_SLOW = 2 / 3, 2 / 31
BAND_PERIOD, BAND_DEVIATIONS = 20, 2
OSCILLATOR_PERIOD = 5
CCI_SCALE = 0.015

POSITION_COL = "_position"
_FLAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndicatorFormulas:
    """The expressions for a family of indicators, evaluated in field order.

    `prepared` columns are added group by group and may use window functions. `stages` are
    recurrences over those columns, and `finished` columns are row-level expressions over both.
    """

    prepared: Sequence[Mapping[str, Column]] = ()
    stages: Sequence[Mapping[str, RecurrenceStep]] = ()
    finished: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class IndicatorFamily:
    """A group of related indicators and the lookback, in candles, that their formulas need."""

    formulas: Callable[[WindowSpec], IndicatorFormulas]
    lookback: int


def with_indicators(
    candles: DataFrame, families: Sequence[IndicatorFamily], version: str = "candle_id"
) -> DataFrame:
    """Deduplicate candles, keep those with a finite close, high and low, and add the indicators."""
    series = Series(
        filter_dated_bars(candles),
        ["date"],
        ["symbol"],
        version=version,
        keep=all_finite("close", "high", "low"),
        lookback=max(family.lookback for family in families),
    )
    formulas = [family.formulas(series.window) for family in families]
    df = series.rows.withColumn(POSITION_COL, row_number().over(series.window))
    for columns in _merge_formula_groups(formula.prepared for formula in formulas):
        df = df.withColumns(columns)
    # Drop the trailing-value columns, which are no longer needed, to avoid serializing to Python.
    df = df.drop(
        *(name for name in df.columns if name.startswith(("_close", "_typical")))
    )
    stages = _merge_formula_groups(formula.stages for formula in formulas)
    df = solve_recurrences(series, df, *stages, shared=[POSITION_COL])
    if TRENDLINE in families:
        df = cycles.with_cycles(series, df, "close", POSITION_COL)
    df = series.finish(df).withColumns(
        reduce(or_, (formula.finished for formula in formulas))
    )
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def _merge_formula_groups[T](
    families: Iterable[Sequence[Mapping[str, T]]],
) -> list[Mapping[str, T]]:
    """Merge the families' first groups of formulas, then their second groups, and so on."""
    return [reduce(or_, groups) for groups in zip_longest(*families, fillvalue={})]


def seeded_average(
    value: Column, count: Column, period: int, weight: float
) -> RecurrenceStep:
    """Build an exponential moving average seeded with the mean of the first `period` values.

    `weight` is the smoothing factor and `count` is the 1-based position of each value. Until the
    seed is complete, the result is the running sum divided by `period`.
    """
    is_seeded = count > period
    return RecurrenceStep(
        decay=when(is_seeded, 1 - weight).otherwise(1.0),
        inflow=when(is_seeded, value * weight)
        .when(count > 0, value / period)
        .otherwise(0.0),
    )


def triangular_weights(period: int) -> list[int]:
    """Return weights that increase by one toward the middle of the period."""
    return [min(position, period + 1 - position) for position in range(1, period + 1)]


def _null_before_position(number: int, value: Column) -> Column:
    return when(col(POSITION_COL) >= number, value)


def _last(window: WindowSpec, period: int) -> WindowSpec:
    return window.rowsBetween(1 - period, 0)


def _typical_price() -> Column:
    return expr("(high + low + close) / 3")


def _trailing_value_columns(
    window: WindowSpec, value: Column, prefix: str, count: int
) -> list[dict[str, Column]]:
    """Build the lag columns `<prefix>0`, `<prefix>1`, ... from a single window frame."""
    lag_exprs = {
        f"{prefix}{n}": expr(f"try_element_at({prefix}s, {-1 - n})")
        for n in range(count)
    }
    return [{f"{prefix}s": collect_list(value).over(_last(window, count))}, lag_exprs]


def _weighted_close(weights: Sequence[int]) -> Column:
    terms = (
        f"{weight} * _close{lag}".removeprefix("1 * ")
        for lag, weight in enumerate(weights)
    )
    return expr(f"({' + '.join(terms)}) / {sum(weights)}")


def _moving_averages(window: WindowSpec) -> IndicatorFormulas:
    averages = {f"sma{n}": _weighted_close([1] * n) for n in SMA_PERIODS}
    averages |= {
        f"trima{n}": _weighted_close(triangular_weights(n)) for n in TRIMA_PERIODS
    }
    sum_of_squares = (
        f"aggregate(_closes, 0D, (total, x) -> total + pow(x - sma{BAND_PERIOD}, 2))"
    )
    band_offset = {
        "_reach": expr(f"{BAND_DEVIATIONS} * sqrt({sum_of_squares} / {BAND_PERIOD})")
    }
    middle_band = col(f"sma{BAND_PERIOD}")
    return IndicatorFormulas(
        [
            *_trailing_value_columns(window, col("close"), "_close", max(SMA_PERIODS)),
            averages,
            band_offset,
        ],
        finished={
            "upperband": middle_band + col("_reach"),
            "middleband": middle_band,
            "lowerband": middle_band - col("_reach"),
            "typprice": _typical_price(),
        },
    )


def _oscillators(window: WindowSpec) -> IndicatorFormulas:
    """Build the formulas for rate of change (ROC) and Lambert's commodity channel index (CCI)."""
    period = OSCILLATOR_PERIOD
    price_array, lagged_prices = _trailing_value_columns(
        window, _typical_price(), "_typical", period
    )
    roc = 100 * (try_divide("close", F.lag("close", period).over(window)) - 1)
    mean = {"_typical_mean": reduce(add, map(col, lagged_prices)) / period}
    deviations = [col(name) - col("_typical_mean") for name in lagged_prices]
    raw_cci = try_divide(
        deviations[0], CCI_SCALE * reduce(add, map(F.abs, deviations)) / period
    )
    cci = {
        f"cci{period}": when(F.abs(deviations[0]) <= _FLAT_TOLERANCE, 0.0).otherwise(
            raw_cci
        )
    }
    return IndicatorFormulas(
        [{f"roc{period}": roc, **price_array}, lagged_prices, mean, cci]
    )


def _exponential_averages(window: WindowSpec) -> IndicatorFormulas:
    close = col("close")
    position = col(POSITION_COL)
    return IndicatorFormulas(
        stages=[
            {
                f"ema{n}": seeded_average(close, position, n, 2 / (n + 1))
                for n in EMA_PERIODS
            }
        ],
        finished={
            f"ema{n}": _null_before_position(n, col(f"ema{n}")) for n in EMA_PERIODS
        },
    )


def _adaptive_averages(window: WindowSpec) -> IndicatorFormulas:
    """Build Kaufman's adaptive moving averages (KAMA), which respond faster in a steady trend."""
    close = col("close")
    prev_close = col("_previous")
    position = col(POSITION_COL)
    window_exprs = {"_previous": F.lag(close).over(window)}
    steps, output_exprs = {}, {}
    for period in KAMA_PERIODS:
        name = f"kama{period}"
        volatility = F.sum(F.abs(close - F.lag(close).over(window))).over(
            _last(window, period)
        )
        change = F.abs(close - F.lag(close, period).over(window))
        window_exprs[f"_{name}_efficiency"] = coalesce(
            try_divide(change, volatility), lit(1.0)
        )
        alpha = (col(f"_{name}_efficiency") * (KAMA_FAST - KAMA_SLOW) + KAMA_SLOW) ** 2
        first_value = prev_close + alpha * (close - prev_close)
        steps[name] = RecurrenceStep(
            decay=1 - alpha,
            inflow=when(position > period + 1, alpha * close)
            .when(position == period + 1, first_value)
            .otherwise(0.0),
        )
        output_exprs[name] = _null_before_position(period + 1, col(name))
    return IndicatorFormulas([window_exprs], [steps], output_exprs)


def _trend_strength(window: WindowSpec) -> IndicatorFormulas:
    """Build the formulas for Wilder's average directional index (ADX)."""
    period = OSCILLATOR_PERIOD
    name = f"adx{OSCILLATOR_PERIOD}"
    up, down, plus_dm, minus_dm = map(col, ("_up", "_down", "_plus", "_minus"))

    def wilder_smooth(value: Column, offset: int) -> RecurrenceStep:
        return seeded_average(value, col(POSITION_COL) - offset, period, 1 / period)

    def directional_movement(move: Column, opposite_move: Column) -> Column:
        return when((move > opposite_move) & (move > 0), move).otherwise(0.0)

    dx = coalesce(
        100 * try_divide(F.abs(plus_dm - minus_dm), plus_dm + minus_dm), lit(0.0)
    )
    changes = {
        "_up": col("high") - F.lag("high").over(window),
        "_down": F.lag("low").over(window) - col("low"),
    }
    return IndicatorFormulas(
        [changes],
        [
            {
                "_plus": wilder_smooth(directional_movement(up, down), 1),
                "_minus": wilder_smooth(directional_movement(down, up), 1),
            },
            {name: wilder_smooth(dx, period)},
        ],
        {name: _null_before_position(2 * period, col(name))},
    )


def _trendline(window: WindowSpec) -> IndicatorFormulas:
    trend = _null_before_position(cycles.WARM_UP_BARS + 1, col(cycles.TREND))
    return IndicatorFormulas(finished={"ht_trendline": trend})


MOVING_AVERAGES = IndicatorFamily(_moving_averages, lookback=max(SMA_PERIODS))
OSCILLATORS = IndicatorFamily(_oscillators, lookback=OSCILLATOR_PERIOD)
EXPONENTIAL_AVERAGES = IndicatorFamily(_exponential_averages, lookback=max(EMA_PERIODS))
ADAPTIVE_AVERAGES = IndicatorFamily(_adaptive_averages, lookback=max(KAMA_PERIODS) + 1)
TREND_STRENGTH = IndicatorFamily(_trend_strength, lookback=2 * OSCILLATOR_PERIOD)
TRENDLINE = IndicatorFamily(_trendline, lookback=cycles.STATE_ESTIMATION_BARS)

ALL_FAMILIES = (
    MOVING_AVERAGES,
    OSCILLATORS,
    EXPONENTIAL_AVERAGES,
    ADAPTIVE_AVERAGES,
    TREND_STRENGTH,
    TRENDLINE,
)
