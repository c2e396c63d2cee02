"""DuckDB reference queries for the exploration jobs."""

from barcast.columns import MEASURE_LAGS, MEASURE_COLUMNS
from barcast.plans.exploration import CHART_COLUMNS
from barcast.plans.screening_sql import pooled_screen
from barcast.plans.shared_sql import (
    LATEST_BARS,
    MEASURE_PAIRS,
    unpivot,
    format_each,
    names,
)
from barcast.sources.tables import SCHEMAS

LAG_SCREEN = pooled_screen(MEASURE_PAIRS, MEASURE_LAGS)

SERIES_HEAD_TAIL = """
    SELECT symbol, side,
        (row_number() OVER (PARTITION BY symbol, side ORDER BY bar_id))::INT AS place,
        bar_id, date, close, high, low, open, volume
    FROM (
        SELECT *, 'head' AS side FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_id) <= 5
        UNION ALL
        SELECT *, 'tail' FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_id DESC) <= 5
    )
"""

COMPLETE_ROWS = f"""
    SELECT bar_id, symbol, close, ht_trendline, typprice, roc5 FROM bars
    WHERE {format_each("NOT isnan({0})", ["close", "ht_trendline", "typprice", "roc5"], " AND ")}
"""


def _column_profile_sql(pos: int, name: str, data_type: str) -> str:
    numeric_expr = name if data_type == "double" else "0e0"
    return f"""
        SELECT '{name}' AS column_name, {pos} AS pos, '{data_type}' AS data_type,
            count(*) AS n_rows, {len(_FIELDS)} AS n_columns,
            count({name}) FILTER (NOT isnan({numeric_expr})) AS n_present,
            count(*) FILTER (isinf({numeric_expr})) AS n_infinite
        FROM bars
    """


_FIELDS = [field.split() for field in SCHEMAS["bars"].split(", ")]
COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(pos, *field) for pos, field in enumerate(_FIELDS, 1)
)

_STATISTICS = """
    count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value
"""

COLUMN_STATISTICS = f"""
    SELECT column_name, {_STATISTICS}
    FROM {names(MEASURE_COLUMNS)} LEFT JOIN {unpivot("bars", MEASURE_COLUMNS)} USING (column_name) GROUP BY 1
"""

SYMBOL_STATISTICS = f"""
    SELECT symbol, column_name, {_STATISTICS} FROM {unpivot(LATEST_BARS, MEASURE_COLUMNS)} GROUP BY 1, 2
"""

_NUMBERED_BARS = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i,
        count(*) OVER (PARTITION BY symbol) AS n
    FROM {LATEST_BARS}
)"""

CHART_BUCKETS = f"""
    SELECT symbol, column_name, (100 * i // n)::INT AS bucket, count(*) AS n_values,
        min(i) AS first_row, max(i) AS last_row, arg_min(value, i) AS start_value,
        arg_max(value, i) AS end_value, min(value) AS min_value, max(value) AS max_value
    FROM {unpivot(_NUMBERED_BARS, CHART_COLUMNS)} WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

GAPS = """
    SELECT *, date_diff('microsecond', gap_start, gap_end) // 300000000 - 1 AS missing_bars
    FROM (
        SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS gap_start,
            date AS gap_end
        FROM (SELECT DISTINCT symbol, date FROM bars WHERE date IS NOT NULL)
    ) WHERE gap_start::DATE = gap_end::DATE AND gap_end >= gap_start + INTERVAL 600 SECONDS
"""
