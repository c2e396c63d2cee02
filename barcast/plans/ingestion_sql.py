"""DuckDB reference queries for the ingestion jobs."""

from barcast.columns import INDICATOR_COLUMNS, MEASURE_COLUMNS, OHLC_COLUMNS
from barcast.plans.shared_sql import LATEST_BARS, format_each, all_finite_sql

LINES = """(
    SELECT *, [trim(field, ' ') FOR field IN string_split(text, ',')] AS fields,
        [trim(field, ' ') FOR field IN string_split(header, ',')] AS names
    FROM (
        SELECT *, coalesce(line_text, '') AS text, first(text) OVER file AS header,
            row_number() OVER file = 1 AS is_header
        FROM bar_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    )
)"""

_IS_INTEGER = (
    r"(regexp_full_match({0}, '[+-]?\d+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
)
IS_DECIMAL = r"regexp_full_match({0}, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
_IS_TIMESTAMP = r"""(
    regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d([+-]([01]\d|2[0-3]):[0-5]\d)?')
    AND try_strptime({0}[:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

_FIELD_TEMPLATE = (
    "nullif(fields[list_position([lower(name) FOR name IN names], '{0}')], '') AS {0}"
)

PARSED_LINES = f"""(
    SELECT line_id, file_name, symbol, line_text,
        CASE WHEN is_header THEN 'header'
            WHEN trim(text, ' ') = '' THEN 'blank'
            WHEN text = header THEN 'repeated_header'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN NOT coalesce({_IS_TIMESTAMP.format("date")}, false) THEN 'bad_date'
            WHEN volume IS NOT NULL AND NOT {_IS_INTEGER.format("volume")}
                OR NOT ({format_each(IS_DECIMAL, MEASURE_COLUMNS, " AND ")}) THEN 'bad_number'
        END AS reason,
        try_strptime(date[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(coalesce(
            if(date[20] = '-', -1, 1)
            * (60 * try_cast(date[21:22] AS INT) + try_cast(date[24:25] AS INT)), 0
        )) AS date,
        {format_each("try_cast({0} AS DOUBLE) AS {0}", MEASURE_COLUMNS)}, try_cast(volume AS BIGINT) AS volume
    FROM (SELECT *, {format_each(_FIELD_TEMPLATE, ["date", "volume", *MEASURE_COLUMNS])} FROM {LINES})
)"""

ACCEPTED_BARS = f"""
    SELECT * EXCLUDE (file_name, line_text, reason) FROM {PARSED_LINES} WHERE reason IS NULL
"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, reason, line_text FROM {PARSED_LINES} WHERE reason != 'header'
"""

FILE_SCHEMAS = f"""
    SELECT file_name, pos::INT AS pos, column_name,
        CASE WHEN count(field) = 0 THEN 'string'
            WHEN count_if({_IS_INTEGER.format("field")}) = count(field) THEN 'bigint'
            WHEN count_if({IS_DECIMAL.format("field")}) = count(field) THEN 'double'
            WHEN count_if({_IS_TIMESTAMP.format("field")}) = count(field) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        count(field) AS n_values
    FROM (
        SELECT file_name, generate_subscripts(names, 1) AS pos, unnest(names) AS column_name,
            nullif(unnest(if(text = header, [], fields)), '') AS field
        FROM {LINES} WHERE len(fields) = len(names)
    ) GROUP BY file_name, pos, column_name
"""

_VALIDATION_RULES = {
    "missing_date": "date IS NULL",
    "missing_price": f"NOT {all_finite_sql(OHLC_COLUMNS)}",
    "nonpositive_price": format_each(
        "isfinite({0}) AND {0} <= 0", OHLC_COLUMNS, " OR "
    ),
    "bad_range": f"""{all_finite_sql(OHLC_COLUMNS)} AND (
        high != greatest(open, high, low, close) OR low != least(open, high, low, close)
    )""",
    "missing_indicator": f"NOT {all_finite_sql(INDICATOR_COLUMNS)}",
    "negative_volume": "volume < 0",
    "superseded": f"date IS NOT NULL AND bar_id NOT IN (SELECT bar_id FROM {LATEST_BARS})",
}
RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT bar_id, '{name}' AS rule_name, symbol, date FROM bars WHERE {condition}"
    for name, condition in _VALIDATION_RULES.items()
)

MERGED_BARS = f"SELECT symbol, date, * EXCLUDE (symbol, date) FROM {LATEST_BARS}"


def tick_bars(condition: str = "true") -> str:
    return f"""
        SELECT symbol, time_bucket(INTERVAL 5 MINUTES, ts) AS date,
            first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
            last(price ORDER BY ts, tick_id) AS close,
            coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS volume, count(*) AS n_ticks
        FROM (SELECT DISTINCT * FROM ticks)
        WHERE ts IS NOT NULL AND isfinite(price) AND price > 0 AND {condition} GROUP BY 1, 2
    """


TICK_BARS = tick_bars()
