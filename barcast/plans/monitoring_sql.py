"""DuckDB reference queries for the monitoring jobs."""

from barcast.columns import PRICE_COLUMNS
from barcast.plans.shared_sql import LATEST_BARS, SCALER_RANGES, unpivot, errors, pairs

FORECASTS_WITH_ACTUALS = f"""(
    SELECT model_name, symbol, date, predicted, close, abs(predicted - close) AS abs_error
    FROM (
        SELECT * FROM forecasts QUALIFY
        row_number() OVER (PARTITION BY model_name, symbol, date ORDER BY forecast_id DESC) = 1
    ) JOIN {LATEST_BARS} USING (symbol, date)
    WHERE isfinite(predicted) AND isfinite(close)
)"""

FORECAST_SCORES = f"""
    SELECT model_name, symbol, {errors("close", "predicted")} FROM {FORECASTS_WITH_ACTUALS} GROUP BY 1, 2
"""

ROLLING_ERRORS = f"""
    SELECT model_name, bar_day, count(*) OVER one_day AS n_rows,
        sqrt(avg(abs_error * abs_error) OVER one_day) AS rmse, avg(abs_error) OVER one_day AS mae,
        count(*) OVER thirty_days AS trailing_rows,
        sqrt(avg(abs_error * abs_error) OVER thirty_days) AS trailing_rmse
    FROM (SELECT *, date::DATE AS bar_day FROM {FORECASTS_WITH_ACTUALS})
    WINDOW one_day AS (PARTITION BY model_name, bar_day),
        thirty_days AS (PARTITION BY model_name ORDER BY bar_day RANGE INTERVAL 29 DAYS PRECEDING)
    QUALIFY row_number() OVER one_day = 1
"""

LARGEST_ERRORS = f"""
    SELECT model_name, symbol, (row_number() OVER largest_first)::INT AS place,
        date, predicted, close, abs_error
    FROM {FORECASTS_WITH_ACTUALS}
    WINDOW largest_first AS (PARTITION BY model_name, symbol ORDER BY abs_error DESC, date)
    QUALIFY place <= 10
"""

TRADE_RESULTS = f"""
    WITH trades AS (
        SELECT model_name, symbol, date, sign(predicted - lag_close) AS side,
            close - lag_close AS change, side * change AS gain,
            sum(gain) OVER (PARTITION BY model_name, symbol ORDER BY date) AS running
        FROM (
            SELECT * FROM forecasts WHERE issued_at < date + INTERVAL 5 MINUTES QUALIFY
            row_number() OVER (PARTITION BY model_name, symbol, date ORDER BY forecast_id DESC) = 1
        ) JOIN {pairs(LATEST_BARS, ["close"])} USING (symbol, date)
        WHERE isfinite(predicted)
    )
    SELECT model_name, symbol, count(*) AS n_rows, count(*) FILTER (side != 0) AS n_trades,
        count(*) FILTER (gain > 0) AS n_wins, count(*) FILTER (gain < 0) AS n_losses,
        sum(gain) AS total_gain, sum(change) AS long_gain,
        max(greatest(peak, 0) - running) AS max_drawdown
    FROM (
        SELECT *, max(running) OVER (PARTITION BY model_name, symbol ORDER BY date) AS peak
        FROM trades
    ) GROUP BY 1, 2
"""

RANGE_DRIFT = f"""
    SELECT model_name, feature, date_trunc('month', date)::DATE AS month_start,
        count(*) AS n_values, count(*) FILTER (value < min_value) AS n_below,
        count(*) FILTER (value > max_value) AS n_above,
        min((value - min_value) / width) AS min_scaled,
        max((value - min_value) / width) AS max_scaled
    FROM {unpivot(LATEST_BARS, PRICE_COLUMNS)} JOIN {SCALER_RANGES} ON feature = 'lag_' || column_name
    WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""
