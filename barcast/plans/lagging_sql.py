"""DuckDB reference queries for the lagging jobs."""

from barcast.columns import MEASURE_COLUMNS, PRICE_LAGS
from barcast.plans.shared_sql import (
    LATEST_BARS,
    PRICE_PAIRS,
    deduplicate_bars,
    format_each,
    pairs,
)

_LAG_TEMPLATE = "lag({0}) OVER series AS lag_{0}"
_VALUE_COLUMNS = ["close", *PRICE_LAGS]

FILE_ORDER_LAGS = f"""
    SELECT bar_id, symbol, close, {format_each(_LAG_TEMPLATE, MEASURE_COLUMNS)}
    FROM bars WINDOW series AS (PARTITION BY symbol ORDER BY bar_id)
"""

PRICE_ORDER_LAGS = f"""
    SELECT bar_id, close, {format_each(_LAG_TEMPLATE, ["bar_id", "date", "volume", *MEASURE_COLUMNS])}
    FROM bars WINDOW series AS (ORDER BY close NULLS FIRST, bar_id)
"""

EVENT_LAGS = f"""
    SELECT row_number() OVER series AS row_no, event_id, ts, value, {format_each(_LAG_TEMPLATE, ["ts", "value"])}
    FROM events WINDOW series AS (ORDER BY ts NULLS FIRST, event_id, value NULLS FIRST)
"""

CLOSE_HISTORY = f"""
    SELECT symbol, date, close, {format_each("lag(close, {0}) OVER series AS lag{0}_close", range(1, 13))}
    FROM {LATEST_BARS} WINDOW series AS (PARTITION BY symbol ORDER BY date)
"""

FEATURES_AND_LABEL = f"""
    SELECT symbol, date, [{", ".join(PRICE_LAGS)}] AS features, close AS label, 23 AS n_features
    FROM {PRICE_PAIRS}
"""

LAGGED_TABLE = f"SELECT * FROM {PRICE_PAIRS}"

_ON_TIME_BARS = "(SELECT * FROM bars WHERE received_at <= date + INTERVAL 1 HOUR)"

LATE_CHANGES = f"""
    SELECT symbol, date,
        CASE WHEN before.close IS NULL THEN 'insert' WHEN after.close IS NULL THEN 'delete'
            ELSE 'update'
        END AS change_kind,
        {format_each("after.{0}", _VALUE_COLUMNS)}
    FROM {pairs(deduplicate_bars(_ON_TIME_BARS))} AS before FULL JOIN {PRICE_PAIRS} AS after USING (symbol, date)
    WHERE {format_each("before.{0} IS DISTINCT FROM after.{0}", _VALUE_COLUMNS, " OR ")}
"""
