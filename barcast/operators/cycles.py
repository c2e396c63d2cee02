"""Estimate the dominant price cycle and the trend line obtained by averaging it out.

The method is the homodyne discriminator of Ehlers, "Rocket Science for Traders", 2001. Its filters
are tuned by the cycle measured one bar earlier, so unlike the moving averages it is nonlinear.
However, it almost always converges regardless of its initial state. A chunk of a series can
therefore start from an estimated state, and is recomputed only if the previous chunk ends in a
different one.

This is used at two levels. Within a task, series are split into short chunks, called *lanes*, that
advance in lockstep as NumPy vectors. Across tasks, each segment of a long series estimates its
start state from overlap rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, row_number, when

from barcast.operators.reduction import as_arrays
from barcast.operators.segments import OVERLAP_COL, SEGMENT_COL
from barcast.operators.series import Series
from barcast.runtime import cached, ship_package
from barcast.sources.workspace import materialize

SHORTEST_CYCLE, LONGEST_CYCLE = 6, 50
WARM_UP_BARS = 63
STATE_ESTIMATION_BARS = 1000

CYCLE, TREND = "_cycle", "_trend"

# Weights of the four-bar smoother, and the outer and inner taps of the Hilbert transformer.
_SMOOTHING_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
_OUTER_TAP, _INNER_TAP = 0.0962, 0.5769

# An amplitude below this fraction of the price, or a phase change below this angle, is treated
# as rounding noise.
_FAINTEST_CYCLE, _SLOWEST_TURN = 1e-10, 1e-6

# State vector layout: recent values of three signals (oldest first), two phasors, then the period.
_DETRENDED = slice(0, 10)
_QUADRATURE = slice(10, 17)
_SETTLED = slice(17, 20)
_PHASOR = slice(20, 22)
_TURN = slice(22, 24)
_PERIOD = 24
_INITIAL_STATE = np.zeros(_PERIOD + 1)
_INITIAL_STATE[_SETTLED] = _INITIAL_STATE[_PERIOD] = SHORTEST_CYCLE
_RELATIVE_TOLERANCE = 1e-10
_ABSOLUTE_TOLERANCE = 1e-30

_LANE_ROWS, _BATCHES_AT_ONCE = 256, 16
_KNOWN_STATE_COL = "_given_state"


def dominant_cycle(prices: np.ndarray) -> np.ndarray:
    """Return the dominant cycle period, in whole bars, at each bar of a single series."""
    return _track_cycles(prices, np.arange(len(prices)), {0: _INITIAL_STATE}).cycle


def trendline(
    prices: np.ndarray, cycle: np.ndarray, depth: np.ndarray | None = None
) -> np.ndarray:
    """Return the smoothed mean price over one cycle, valid after `WARM_UP_BARS` bars.

    For concatenated series, `depth` is the 0-based index of each bar within its own series.
    """
    depth = np.arange(len(prices)) if depth is None else depth
    totals = prices.copy()
    max_lags = np.minimum(cycle - 1, depth)
    for lag in range(1, max_lags.max() + 1):
        totals[lag:] += np.where(lag <= max_lags[lag:], prices[:-lag], 0.0)
    return _smooth(totals / cycle, depth)


def with_cycles(
    series: Series, df: DataFrame, price_col: str, position_col: str
) -> DataFrame:
    """Add `CYCLE`, the dominant cycle of `price_col` in whole bars, and `TREND`, its trend line.

    `df` derives from `series.rows`, and `position_col` is its 1-based row number over
    `series.window`.
    """
    ship_package(df.sparkSession)
    corrections = (
        _compute_state_corrections(series, price_col, position_col)
        if series.segments.cuts
        else None
    )

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, lanes, trend in _track_cycles_in_batches(
            batches, price_col, position_col
        ):
            table = table.drop_columns(_KNOWN_STATE_COL).append_column(
                CYCLE, [lanes.cycle]
            )
            yield from table.append_column(TREND, [trend]).to_batches()

    schema = df.withColumns(
        {CYCLE: expr("int(NULL)"), TREND: expr("double(NULL)")}
    ).schema
    return _with_known_states(series, df, position_col, corrections).mapInArrow(
        add_columns, schema
    )


def _with_known_states(
    series: Series, df: DataFrame, position_col: str, corrections: DataFrame | None
) -> DataFrame:
    """Add `_KNOWN_STATE_COL` and sort within partitions.

    The column is set only on the first non-overlap row of each corrected segment.
    """
    if corrections is None:
        with_states = df.withColumn(_KNOWN_STATE_COL, lit(None).cast("array<double>"))
    else:
        state = when(col(position_col) == col("_from"), col("_start")).alias(
            _KNOWN_STATE_COL
        )
        with_states = series.attach(df, corrections).select(*df.columns, state)
    return with_states.sortWithinPartitions(*series.piece, *series.order_by)


def _compute_state_corrections(
    series: Series, price_col: str, position_col: str
) -> DataFrame:
    """Return the correct `_start` state for each segment whose estimate was wrong.

    Usually the first pass finds no mismatches.
    """
    segment_key = list(series.piece)
    numbered = series.rows.filter(series.segments.is_cut).select(
        *segment_key,
        *series.order_by,
        OVERLAP_COL,
        price_col,
        row_number().over(series.window).alias(position_col),
    )
    null_state = lit(None).cast("array<double>")
    template = numbered.withColumns(
        {"_from": col(position_col), "_start": null_state, "_end": null_state}
    )
    schema = template.select(*segment_key, "_from", "_start", "_end").schema

    def compute_lane_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, lanes, _ in _track_cycles_in_batches(
            batches, price_col, position_col
        ):
            first_rows = table.take(lanes.firsts)
            columns = first_rows.select([*segment_key, position_col]).columns
            columns += as_arrays(lanes.starts), as_arrays(lanes.ends)
            is_non_overlap = ~first_rows[OVERLAP_COL].to_numpy()
            yield from pa.table(columns, schema.names).filter(
                is_non_overlap
            ).to_batches()

    def compute_segment_states(
        df: DataFrame, corrections: DataFrame | None
    ) -> DataFrame:
        lanes = _with_known_states(series, df, position_col, corrections).mapInArrow(
            compute_lane_states, schema
        )
        return lanes.groupBy(*segment_key).agg(
            F.min("_from").alias("_from"),
            min_by("_start", "_from").alias("_start"),
            max_by("_end", "_from").alias("_end"),
            lit(corrections is not None).alias("_corrected"),
        )

    tolerance = f"{_ABSOLUTE_TOLERANCE} + {_RELATIVE_TOLERANCE} * abs(b)"
    is_close = f"a = b OR nanvl(abs(a - b) - ({tolerance}), 1) <= 0"
    prev_end_state = F.lag("_end").over(
        Window.partitionBy(*series.by).orderBy(SEGMENT_COL)
    )
    with cached(numbered):
        states = materialize(compute_segment_states(numbered, None))
        while True:
            mismatched = materialize(
                states.withColumn("_handed", prev_end_state)
                .filter(
                    f"NOT array_min(zip_with(_handed, _start, (a, b) -> {is_close}))"
                )
                .select(*segment_key, "_from", col("_handed").alias("_start"))
            )
            if mismatched.isEmpty():
                return states.filter("_corrected").select(mismatched.columns)
            mismatch_flags = mismatched.select(*segment_key, lit(True).alias("_wrong"))
            to_recompute = (
                series.attach(numbered, mismatch_flags).filter("_wrong").drop("_wrong")
            )
            unchanged = (
                series.attach(states, mismatch_flags)
                .filter("_wrong IS NULL")
                .drop("_wrong")
            )
            states = materialize(
                unchanged.unionByName(compute_segment_states(to_recompute, mismatched))
            )


class _Lanes(NamedTuple):
    """The cycle period at each row, plus each lane's first row index, start state and end state."""

    cycle: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _track_cycles_in_batches(
    batches: Iterator[pa.RecordBatch], price_col: str, position_col: str
) -> Iterator[tuple[pa.Table, _Lanes, np.ndarray]]:
    """Yield the rows, lanes and trend line for each group of batches in a sorted partition."""
    history, state = np.empty(0), _INITIAL_STATE
    for table in map(
        pa.Table.from_batches, batched(filter(len, batches), _BATCHES_AT_ONCE)
    ):
        prices = np.concatenate([history, table[price_col].to_numpy()])
        depth = np.r_[np.arange(len(history)), table[position_col].to_numpy() - 1]
        state_by_row = {0: state} | dict.fromkeys(
            np.flatnonzero(depth[len(history) :] == 0), _INITIAL_STATE
        )
        corrected_rows = np.flatnonzero(table[_KNOWN_STATE_COL].is_valid())
        state_by_row |= zip(
            corrected_rows, table[_KNOWN_STATE_COL].drop_null().to_pylist(), strict=True
        )
        overlap_boundaries = 1 + np.flatnonzero(np.diff(table[OVERLAP_COL].to_numpy()))

        depth = np.minimum(depth, np.arange(len(depth)))
        known = {
            len(history) + row: start_state for row, start_state in state_by_row.items()
        }
        cycle, offsets, start_states, end_states = _track_cycles(
            prices, depth, known, len(history) + overlap_boundaries
        )
        trend = trendline(prices, cycle, depth)[len(history) :]
        yield table, _Lanes(
            cycle[len(history) :], offsets - len(history), start_states, end_states
        ), trend
        history, state = prices[-min(depth[-1] + 1, WARM_UP_BARS) :], end_states[-1]


@np.errstate(all="ignore")
def _track_cycles(
    prices: np.ndarray,
    depth: np.ndarray,
    known: Mapping[int, Sequence],
    breaks: Sequence[int] = (),
) -> _Lanes:
    """Estimate cycles from the first row with a `known` state. Lanes also start at `breaks`."""
    smoothed = _smooth(prices, depth)
    phase_shifted = _hilbert_transform(
        [_lag_values(smoothed, depth, lag) for lag in range(6, -1, -1)]
    )
    signals = np.stack([phase_shifted, np.square(prices * _FAINTEST_CYCLE)])
    offsets = np.unique([*known, *breaks, *range(min(known), len(prices), _LANE_ROWS)])
    sizes = np.diff(offsets, append=len(prices))
    is_known = np.isin(offsets, list(known))
    start_states = np.array([known.get(offset, _INITIAL_STATE) for offset in offsets])
    end_states = np.empty_like(start_states)
    smoothed_periods = np.full(len(prices), float(SHORTEST_CYCLE))

    pending = np.arange(len(offsets))
    while len(pending):
        pending = pending[np.argsort(-sizes[pending], kind="stable")]
        end_states[pending] = _advance_lanes(
            start_states[pending],
            offsets[pending],
            sizes[pending],
            signals,
            smoothed_periods,
        )
        prev_end_states = np.roll(end_states, 1, axis=0)
        is_close = np.isclose(
            prev_end_states,
            start_states,
            _RELATIVE_TOLERANCE,
            _ABSOLUTE_TOLERANCE,
            equal_nan=True,
        )
        pending = np.flatnonzero(~(is_known | is_close.all(axis=1)))
        start_states[pending] = prev_end_states[pending]

    # Trend smoothing needs the previous three periods, so restore them from each known state.
    for lag in range(1, 4):
        has_history = is_known & (depth[offsets] >= lag)
        smoothed_periods[offsets[has_history] - lag] = start_states[
            has_history, _SETTLED.stop - lag
        ]
    return _Lanes(
        (smoothed_periods + 0.5).astype(np.int32), offsets, start_states, end_states
    )


def _advance_lanes(
    start_states: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    signals: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """Measure each lane's phase change per bar and write the smoothed cycle periods to `out`.

    Lanes must be sorted longest first. Returns the end state of each lane.
    """
    states = start_states.T.copy()
    for step, n_lanes in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        state = states[:, :n_lanes]
        rows = offsets[:n_lanes] + step
        detrended = state[_DETRENDED]
        quadrature = state[_QUADRATURE]
        smoothed_periods = state[_SETTLED]
        phasor = state[_PHASOR]
        homodyne = state[_TURN]
        period = state[_PERIOD]
        state[: _SETTLED.stop - 1] = state[1 : _SETTLED.stop]
        phase_shifted, noise_floor = signals[:, rows]

        gain = 0.075 * period + 0.54
        detrended[-1] = gain * phase_shifted
        quadrature[-1] = gain * _hilbert_transform(detrended[3:])
        real, imaginary = 0.2 * phasor
        phasor *= 0.8
        phasor[0] += 0.2 * (detrended[-4] - gain * _hilbert_transform(quadrature))
        phasor[1] += 0.2 * (quadrature[-1] + gain * _hilbert_transform(detrended))
        homodyne *= 0.8
        homodyne[0] += real * phasor[0] + imaginary * phasor[1]
        homodyne[1] += imaginary * phasor[0] - real * phasor[1]

        power = np.hypot(*homodyne)
        state[_PHASOR.start : _TURN.stop, ~np.isfinite(power)] = 0
        phase_change = np.arctan(homodyne[1] / homodyne[0])
        has_cycle = (
            (power > noise_floor) & (homodyne[0] != 0) & (phase_change > _SLOWEST_TURN)
        )
        raw_period = np.maximum(
            np.where(has_cycle, 2 * np.pi / phase_change, 0), 0.67 * period
        )
        raw_period = np.minimum(np.maximum(raw_period, SHORTEST_CYCLE), 1.5 * period)
        period[:] = 0.2 * np.minimum(raw_period, LONGEST_CYCLE) + 0.8 * period
        out[rows] = smoothed_periods[-1] = 0.33 * period + 0.67 * smoothed_periods[-2]
    return states.T


def _hilbert_transform[T](values: Sequence[T]) -> T:
    """Return the Hilbert transform at the midpoint of the first seven values."""
    return _OUTER_TAP * (values[6] - values[0]) + _INNER_TAP * (values[4] - values[2])


def _lag_values(values: np.ndarray, depth: np.ndarray, lag: int) -> np.ndarray:
    """Shift values by `lag` rows within each series, padding with the series' first value."""
    return values[np.arange(len(values)) - np.minimum(depth, lag)]


def _smooth(values: np.ndarray, depth: np.ndarray) -> np.ndarray:
    return sum(
        weight * _lag_values(values, depth, lag)
        for lag, weight in enumerate(_SMOOTHING_WEIGHTS)
    )
