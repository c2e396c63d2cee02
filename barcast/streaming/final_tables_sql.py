"""DuckDB reference queries for each stream's final output after all input has been processed."""

from barcast.columns import PRICE_COLUMNS
from barcast.plans.indicators_sql import with_exponential_averages
from barcast.plans.ingestion_sql import PARSED_LINES, tick_bars
from barcast.plans.scoring_sql import bars_as_lag_features
from barcast.plans.shared_sql import unpivot, price_forecasts, rmse

LOAD_LEDGER = f"""
    SELECT file_name, count(*) FILTER (reason IS NULL) AS n_accepted,
        count(*) FILTER (reason != 'header') AS n_rejected,
        min(date) FILTER (reason IS NULL) AS first_date,
        max(date) FILTER (reason IS NULL) AS last_date
    FROM {PARSED_LINES} GROUP BY 1
"""

TIMELY_TICK_BARS = tick_bars("received_at <= ts + INTERVAL 10 MINUTES")

RUNNING_RANGES = f"""
    SELECT symbol, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean
    FROM {unpivot("bars", PRICE_COLUMNS)} GROUP BY 1, 2
"""


def _in_order_rows_sql(relation: str, sequence_col: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
        FROM {relation} AS arrival
        WHERE date IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM {relation} AS other
            WHERE other.symbol = arrival.symbol AND other.date >= arrival.date
                AND other.{sequence_col} < arrival.{sequence_col}
        )
    )"""


LIVE_FORECASTS = f"""
    SELECT symbol, date AS as_of, bar_id, predicted
    FROM {price_forecasts(bars_as_lag_features(_in_order_rows_sql("bars", "bar_id")), "model_name = 'main'")}
    JOIN bars ON bar_id = id
"""

_ACCEPTED_CANDLES = _in_order_rows_sql(
    "(SELECT DISTINCT * FROM candles WHERE isfinite(close))", "candle_id"
)

LIVE_AVERAGES = f"""
    SELECT symbol, date, close, ema5, ema10, ema15, ema20
    FROM {with_exponential_averages(_ACCEPTED_CANDLES)}
"""

DAILY_ERRORS = f"""
    SELECT model_name, bar_day, count(*) AS n_forecasts, count(close) AS n_matched,
        {rmse("close", "predicted")} AS rmse, avg(abs(predicted - close)) AS mae
    FROM (
        SELECT forecast_id, model_name, issued.date::DATE AS bar_day, predicted,
            arg_min(close, bar_id) AS close
        FROM (SELECT * FROM forecasts WHERE date IS NOT NULL AND isfinite(predicted)) AS issued
        LEFT JOIN bars ON bars.symbol = issued.symbol AND bars.date = issued.date
            AND isfinite(close) AND received_at BETWEEN issued_at AND issued_at + INTERVAL 1 HOUR
        GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2
"""
