"""DuckDB reference queries for the preparation jobs."""

from barcast.columns import MEASURE_COLUMNS, PRICE_LAGS
from barcast.plans.shared_sql import (
    LATEST_BARS,
    PRICE_PAIRS,
    SCALER_RANGES,
    unpivot,
    format_each,
    names,
    pairs,
)
from barcast.plans.splitting_sql import numbered

_VALUE_COLUMNS = ["close", *PRICE_LAGS]
_TRAIN_TEST_SPLIT_EXPR = "if(row_no <= 4 * n_rows // 5, 'train', 'test') AS split"
_MINMAX_SCALE_TEMPLATE = """
    coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0.5)
"""

_FINITE_CLOSE_BARS = f"(SELECT * FROM {LATEST_BARS} WHERE isfinite(close))"

PRICE_ORDER_FEATURES = f"""
    SELECT symbol, date, {_TRAIN_TEST_SPLIT_EXPR}, {_MINMAX_SCALE_TEMPLATE.format("close")} AS target_close,
        {format_each(_MINMAX_SCALE_TEMPLATE + " AS scaled_{0}", _VALUE_COLUMNS)}
    FROM {numbered(pairs(_FINITE_CLOSE_BARS, order="close, bar_id", keys="bar_id,"), "close, bar_id")}
"""

_TRAINING_SCALE_TEMPLATE = (
    "({0} - low_{0}) / if(high_{0} = low_{0}, 1, high_{0} - low_{0})"
)
_TRAINING_RANGE_TEMPLATE = """
    min({0}) FILTER (split = 'train') OVER () AS low_{0},
    max({0}) FILTER (split = 'train') OVER () AS high_{0}
"""

TIME_ORDER_FEATURES = f"""
    SELECT symbol, date, split, {_TRAINING_SCALE_TEMPLATE.format("close")} AS label,
        {format_each(_TRAINING_SCALE_TEMPLATE + " AS scaled_{0}", PRICE_LAGS)}
    FROM (
        SELECT *, {format_each(_TRAINING_RANGE_TEMPLATE, _VALUE_COLUMNS)}
        FROM (SELECT *, {_TRAIN_TEST_SPLIT_EXPR} FROM {numbered(PRICE_PAIRS, "date, symbol")})
    )
"""

SCALED_VECTORS = f"""
    SELECT symbol, date, [{format_each(_MINMAX_SCALE_TEMPLATE, PRICE_LAGS)}] AS features,
        {_MINMAX_SCALE_TEMPLATE.format("close")} AS label
    FROM {PRICE_PAIRS}
"""

FITTED_RANGES = f"""
    SELECT pos - 1 AS pos, column_name AS feature, min(value) AS min_value, max(value) AS max_value
    FROM {names(_VALUE_COLUMNS)} LEFT JOIN {unpivot(PRICE_PAIRS, _VALUE_COLUMNS)} USING (column_name) GROUP BY 1, 2
"""

_SYMBOL_SCALE_TEMPLATE = """
    ({0} - min({0}) OVER own) / coalesce(nullif(max({0}) OVER own - min({0}) OVER own, 0), 1)
    AS scaled_{0}
"""

SCALED_SERIES = f"""
    SELECT symbol, date, {format_each(_SYMBOL_SCALE_TEMPLATE, MEASURE_COLUMNS)}
    FROM (
        SELECT symbol, date, {format_each("if(isfinite({0}), {0}, NULL) AS {0}", MEASURE_COLUMNS)}
        FROM {LATEST_BARS}
    ) WINDOW own AS (PARTITION BY symbol)
"""

UNSCALED_ROWS = f"""
    SELECT row_id, model_name, {format_each("max(price) FILTER (feature = '{0}') AS {0}", _VALUE_COLUMNS)}
    FROM (
        SELECT *, if(pos = 0, label, features[pos]) AS scaled,
            if(isfinite(scaled), scaled * width + min_value, NULL) AS price
        FROM scaled_rows JOIN {SCALER_RANGES} USING (model_name) WHERE len(features) = 23
    ) GROUP BY 1, 2
"""
