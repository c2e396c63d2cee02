"""DuckDB reference queries for the screening jobs."""

from collections.abc import Sequence

from barcast.columns import MEASURE_LAGS, lag_column_names
from barcast.plans.ingestion_sql import ACCEPTED_BARS, IS_DECIMAL, LINES
from barcast.plans.shared_sql import (
    LATEST_BARS,
    MEASURE_PAIRS,
    unpivot,
    names,
    pairs,
    pearson,
    rmse,
)

_CORRELATION_EXPR = pearson("value", "close")
_SELECTED_EXPR = "coalesce(r > 0.7, false) AS selected"
_UNPIVOTED_LAGS = unpivot(MEASURE_PAIRS, MEASURE_LAGS)


def pooled_screen(relation: str, cols: Sequence[str]) -> str:
    return f"""
        SELECT column_name AS feature, pos, count(value) AS n_rows, {_CORRELATION_EXPR} AS r, {_SELECTED_EXPR}
        FROM {names(cols)} LEFT JOIN {unpivot(relation, cols)} USING (column_name) GROUP BY 1, 2
    """


FILE_SCREEN = f"""
    WITH lagged_cells AS (
        SELECT *, try_cast(field AS DOUBLE) AS number, lag(number) OVER down AS value
        FROM (
            SELECT file_name, line_id, close, generate_subscripts(names, 1)::INT AS pos,
                lower(unnest(names)) AS name, unnest(fields) AS field
            FROM {LINES} JOIN ({ACCEPTED_BARS}) USING (line_id)
        ) WINDOW down AS (PARTITION BY file_name, pos ORDER BY line_id)
    ), candidates AS (
        SELECT file_name, name, pos FROM lagged_cells WHERE name NOT IN ('date', 'volume')
        GROUP BY 1, 2, 3
        QUALIFY pos = min(pos) OVER (PARTITION BY file_name, name) AND bool_or(isfinite(number))
            AND bool_and(field = '' OR {IS_DECIMAL.format("field")})
    ), complete AS (
        SELECT * FROM lagged_cells JOIN candidates USING (file_name, name, pos)
        QUALIFY bool_and(coalesce(isfinite(value) AND isfinite(close), false))
            OVER (PARTITION BY line_id)
    )
    SELECT file_name, 'lag_' || name AS feature, pos, count(value) AS n_rows, {_CORRELATION_EXPR} AS r, {_SELECTED_EXPR}
    FROM candidates LEFT JOIN complete USING (file_name, name, pos) GROUP BY 1, 2, 3
"""

SYMBOL_SCREEN = f"""
    SELECT symbol, column_name AS feature, count(*) AS n_rows, {_CORRELATION_EXPR} AS r, {_SELECTED_EXPR},
        coalesce(abs(r) > 0.7, false) AS selected_absolute
    FROM {_UNPIVOTED_LAGS} GROUP BY 1, 2
"""

_EVENT_COLUMNS = ("open", "high", "low", "close", "volume")
_EVENT_BARS = """(
    SELECT event_type AS symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS date,
        first(price ORDER BY ts, event_id, value) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY ts, event_id, value) AS close, count(*) AS volume
    FROM (
        SELECT *, (
            1000000 + sum(round(value * 100)::BIGINT // 10 * if(event_id % 2 = 0, 1, -1))
            OVER (PARTITION BY event_type ORDER BY ts, event_id, value)
        )::DOUBLE / 100 AS price
        FROM (SELECT DISTINCT event_id, event_type, ts, value FROM events)
        WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND abs(value) < 1e9
    ) GROUP BY 1, 2
)"""

EVENT_SCREEN = f"""
    SELECT * EXCLUDE (pos)
    FROM ({pooled_screen(pairs(_EVENT_BARS, _EVENT_COLUMNS), lag_column_names(_EVENT_COLUMNS))})
"""

MONTHLY_STABILITY = f"""
    SELECT symbol, feature, count(r) AS n_months, count(*) FILTER (r > 0.7) AS n_selected,
        min(r) AS min_r, max(r) AS max_r
    FROM (
        SELECT symbol, column_name AS feature, date_trunc('month', date), {_CORRELATION_EXPR} AS r
        FROM {_UNPIVOTED_LAGS} GROUP BY 1, 2, 3
    ) GROUP BY 1, 2
"""

LAG_DEPTH_CORRELATIONS = f"""
    WITH closes AS (
        SELECT symbol, if(isfinite(close), close, NULL) AS close,
            row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
        FROM {LATEST_BARS}
    )
    SELECT later.symbol, depth::INT AS depth, count(later.close + earlier.close) AS n_rows,
        {pearson("later.close", "earlier.close")} AS r, {_SELECTED_EXPR}
    FROM (SELECT *, unnest(range(1, 31)) AS depth FROM closes) AS later
    LEFT JOIN closes AS earlier ON earlier.symbol = later.symbol AND earlier.n = later.n - depth
    GROUP BY 1, 2
"""

CORRELATION_MATRIX = f"""
    WITH lags AS (
        SELECT symbol, date, column_name, pos, value
        FROM {names(MEASURE_LAGS)} LEFT JOIN {_UNPIVOTED_LAGS} USING (column_name)
    )
    SELECT a.column_name AS feature_a, b.column_name AS feature_b, count(a.value) AS n_rows,
        {pearson("a.value", "b.value")} AS r
    FROM lags AS a JOIN lags AS b ON a.pos < b.pos
        AND a.symbol IS NOT DISTINCT FROM b.symbol AND a.date IS NOT DISTINCT FROM b.date
    GROUP BY 1, 2
"""

LEAKAGE_AUDIT = f"""
    SELECT symbol, count(*) - 1 AS n_rows,
        {pearson("close", "earlier")} AS r_time, {pearson("close", "cheaper")} AS r_price,
        {rmse("close", "earlier")} AS rmse_time, {rmse("close", "cheaper")} AS rmse_price
    FROM (
        SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS earlier,
            lag(close) OVER (PARTITION BY symbol ORDER BY close) AS cheaper
        FROM {LATEST_BARS} WHERE isfinite(close)
    ) GROUP BY 1 HAVING count(*) > 1
"""
