"""DuckDB reference queries for the indicator jobs. Recursive averages are computed row by row."""

from collections.abc import Mapping

from barcast.plans.shared_sql import deduplicate_bars, format_each, all_finite_sql

_CANDLES = f"""(
    SELECT *, (high + low + close) / 3 AS typical,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
    FROM {deduplicate_bars("candles", "candle_id")} WHERE {all_finite_sql(["close", "high", "low"])}
)"""
_SERIES_WINDOW = "WINDOW series AS (PARTITION BY symbol ORDER BY date)"


def _trailing_window(period: int) -> str:
    return f"OVER (series ROWS {period - 1} PRECEDING)"


def _with_recursive_columns(relation: str, formulas: Mapping[str, str]) -> str:
    """Add recursive columns, null on a series' first row. `earlier` aliases the previous row."""
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED {relation}, walk AS (
            SELECT *, {format_each("NULL::DOUBLE AS {0}", formulas)} FROM numbered WHERE n = 1
            UNION ALL
            SELECT this.*, {", ".join(formulas.values())}
            FROM walk AS earlier
            JOIN numbered AS this ON this.symbol = earlier.symbol AND this.n = earlier.n + 1
        ) SELECT * FROM walk
    )"""


def _trima_expr(period: int) -> str:
    weights = [min(k, period + 1 - k) for k in range(1, period + 1)]
    terms = (
        f"{weight} * lag(close, {k}) OVER series" for k, weight in enumerate(weights)
    )
    return f"({' + '.join(terms)}) / {sum(weights)} AS trima{period}"


_SMA_EXPRS = ", ".join(
    f"if(n >= {p}, avg(close) {_trailing_window(p)}, NULL) AS sma{p}"
    for p in (5, 10, 15, 20)
)

MOVING_AVERAGES = f"""
    SELECT symbol, date, {_SMA_EXPRS}, {", ".join(map(_trima_expr, (5, 10, 20)))},
        sma20 + 2 * stddev_pop(close) {_trailing_window(20)} AS upperband, sma20 AS middleband,
        sma20 - 2 * stddev_pop(close) {_trailing_window(20)} AS lowerband, typical AS typprice
    FROM {_CANDLES} {_SERIES_WINDOW}
"""

OSCILLATORS = f"""
    SELECT symbol, date, 100 * (close / nullif(earlier, 0) - 1) AS roc5,
        CASE WHEN n < 5 THEN NULL WHEN abs(typical - mean) <= 1e-9 THEN 0
            ELSE (typical - mean) / (0.015 * list_avg([abs(t - mean) FOR t IN recent]))
        END AS cci5
    FROM (
        SELECT *, lag(close, 5) OVER series AS earlier, avg(typical) {_trailing_window(5)} AS mean,
            list(typical) {_trailing_window(5)} AS recent
        FROM {_CANDLES} {_SERIES_WINDOW}
    )
"""


def with_exponential_averages(candles: str) -> str:
    formulas = {f"ema{p}": f"""if(
            this.n = {p}, this.sma{p}, earlier.ema{p} + (this.close - earlier.ema{p}) * 2 / {p + 1}
        )""" for p in (5, 10, 15, 20)}
    return _with_recursive_columns(
        f"(SELECT *, {_SMA_EXPRS} FROM {candles} {_SERIES_WINDOW})", formulas
    )


EXPONENTIAL_AVERAGES = f"""
    SELECT symbol, date, ema5, ema10, ema15, ema20 FROM {with_exponential_averages(_CANDLES)}
"""

_KAMA_SMOOTHING_EXPRS = ", ".join(f"""pow(
        coalesce(abs(close - lag(close, {p}) OVER series) / nullif(sum(step) {_trailing_window(p)}, 0), 1)
        * (2 / 3 - 2 / 31) + 2 / 31, 2
    ) AS speed{p}""" for p in (10, 20, 30))
_WITH_KAMA_SMOOTHING = f"""(
    SELECT *, {_KAMA_SMOOTHING_EXPRS}
    FROM (SELECT *, abs(close - lag(close) OVER series) AS step FROM {_CANDLES} {_SERIES_WINDOW}) {_SERIES_WINDOW}
)"""
_KAMA_STEP_TEMPLATE = """CASE
    WHEN this.n = {0} + 1 THEN earlier.close + this.speed{0} * (this.close - earlier.close)
    ELSE earlier.kama{0} + this.speed{0} * (this.close - earlier.kama{0})
END"""

ADAPTIVE_AVERAGES = f"""
    SELECT symbol, date, kama10, kama20, kama30
    FROM {_with_recursive_columns(_WITH_KAMA_SMOOTHING, {f"kama{p}": _KAMA_STEP_TEMPLATE.format(p) for p in (10, 20, 30)})}
"""


def _with_wilder_smoothing(relation: str, cols: list[str], seed_row: int) -> str:
    seed_exprs = format_each(f"avg({{0}}) {_trailing_window(5)} AS seed_{{0}}", cols)
    step_template = f"if(this.n = {seed_row}, this.seed_{{0}}, (4 * earlier.smooth_{{0}} + this.{{0}}) / 5)"
    formulas = {f"smooth_{col}": step_template.format(col) for col in cols}
    return _with_recursive_columns(
        f"(SELECT *, {seed_exprs} FROM {relation} {_SERIES_WINDOW})", formulas
    )


_DIRECTIONAL_MOVEMENT = f"""(
    SELECT *, if(up > down AND up > 0, up, 0) AS plus, if(down > up AND down > 0, down, 0) AS minus
    FROM (
        SELECT symbol, date, n,
            high - lag(high) OVER series AS up, lag(low) OVER series - low AS down
        FROM {_CANDLES} {_SERIES_WINDOW}
    )
)"""
_DIRECTIONAL_INDEX = f"""(
    SELECT symbol, date, n, if(
        smooth_plus + smooth_minus = 0, 0,
        100 * abs(smooth_plus - smooth_minus) / (smooth_plus + smooth_minus)
    ) AS dx
    FROM {_with_wilder_smoothing(_DIRECTIONAL_MOVEMENT, ["plus", "minus"], 6)}
)"""

TREND_STRENGTH = f"SELECT symbol, date, smooth_dx AS adx5 FROM {_with_wilder_smoothing(_DIRECTIONAL_INDEX, ['dx'], 10)}"
