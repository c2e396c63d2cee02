"""DuckDB reference queries for the scoring jobs."""

from barcast.columns import PRICE_COLUMNS
from barcast.plans.shared_sql import (
    LATEST_BARS,
    HAS_VALID_FEATURES,
    KEYED_PAIRS,
    format_each,
    all_finite_sql,
    network_outputs,
    price_forecasts,
)


def bars_as_lag_features(bars: str) -> str:
    """Build a subquery that selects bars with all-finite prices as the next bar's lag features."""
    lags = format_each("{0} AS lag_{0}", PRICE_COLUMNS)
    return f"(SELECT bar_id AS id, {lags} FROM {bars} WHERE {all_finite_sql(PRICE_COLUMNS)})"


BAR_FORECASTS = f"""
    SELECT symbol, date, close, predicted
    FROM {KEYED_PAIRS} JOIN {price_forecasts(KEYED_PAIRS, "model_name = 'main'")} USING (id)
"""

_LAST_BAR_PER_SYMBOL = (
    f"(SELECT * FROM {LATEST_BARS} QUALIFY date = max(date) OVER (PARTITION BY symbol))"
)

NEXT_CLOSES = f"""
    SELECT model_name, symbol, date AS as_of, close AS last_close, predicted
    FROM (
        SELECT *, bar_id AS id,
            unnest((SELECT list(DISTINCT model_name) FROM model_layers)) AS model_name
        FROM {_LAST_BAR_PER_SYMBOL}
    ) LEFT JOIN {price_forecasts(bars_as_lag_features(_LAST_BAR_PER_SYMBOL))} USING (id, model_name)
"""

_SCALED_ROWS = "(SELECT *, row_id AS id FROM scaled_rows)"

ROW_PREDICTIONS = f"""
    SELECT row_id, model_name, split, label, output AS prediction
    FROM {_SCALED_ROWS}
    LEFT JOIN {network_outputs(f"(SELECT * FROM {_SCALED_ROWS} WHERE {HAS_VALID_FEATURES})")}
    USING (id, model_name)
"""

NETWORK_UNITS = """
    SELECT model_name, layer, unit::INT AS unit, activation, bias[unit] AS bias,
        [inner_list[unit] FOR inner_list IN weights] AS weights,
        (sum(len(weights) + 1) OVER (PARTITION BY model_name))::BIGINT AS n_parameters,
        min_value AS target_min, max_value AS target_max
    FROM (SELECT *, generate_subscripts(bias, 1) AS unit FROM model_layers)
    JOIN scaler_ranges USING (model_name) WHERE pos = 0
"""
