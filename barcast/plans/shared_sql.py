"""DuckDB SQL fragments shared by the reference queries of several jobs."""

from collections.abc import Iterable, Sequence

from barcast.columns import MEASURE_COLUMNS, PRICE_COLUMNS, lag_column_names


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format `template` with each item and join the results."""
    return separator.join(template.format(item) for item in items)


def all_finite_sql(cols: Iterable[str]) -> str:
    return f"coalesce({format_each('isfinite({0})', cols, ' AND ')}, false)"


def deduplicate_bars(relation: str, version_col: str = "bar_id") -> str:
    """Build a subquery that keeps the latest version of each bar with a non-null date."""
    return f"""(
        SELECT * FROM {relation} WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {version_col} DESC) = 1
    )"""


def pairs(
    bars: str, cols: Sequence[str] = PRICE_COLUMNS, order: str = "date", keys: str = ""
) -> str:
    """Build a subquery pairing each close with the previous bar's `cols`, where all are finite."""
    return f"""(
        SELECT * FROM (
            SELECT symbol, date, {keys} close, {format_each("lag({0}) OVER series AS lag_{0}", cols)}
            FROM {bars} WINDOW series AS (PARTITION BY symbol ORDER BY {order})
        ) WHERE {all_finite_sql(["close", *lag_column_names(cols)])}
    )"""


def names(cols: Sequence[str]) -> str:
    """Build an inline table of each `column_name` and its 1-based position `pos`."""
    values_sql = ", ".join(
        f"('{name}', {pos})" for pos, name in enumerate(cols, start=1)
    )
    return f"(SELECT * FROM (VALUES {values_sql}) AS listed(column_name, pos))"


def unpivot(relation: str, cols: Sequence[str]) -> str:
    """Build a subquery that unpivots `cols` into `column_name` and `value` (null unless finite)."""
    return f"""(
        SELECT *, unnest([{format_each("'{0}'", cols)}]) AS column_name,
            unnest([{format_each("if(isfinite({0}), {0}::DOUBLE, NULL)", cols)}]) AS value
        FROM {relation}
    )"""


def pearson(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}"
    return f"if({has_variance}, corr({x}, {y}), NULL)"


def rmse(actual: str, predicted: str) -> str:
    return f"sqrt(avg(pow({predicted} - {actual}, 2)))"


def errors(actual: str, predicted: str) -> str:
    """Build the aggregate expressions for `n_rows`, `mse`, `rmse`, `mae` and `r2`."""
    return f"""
        count(*) AS n_rows, avg(pow({predicted} - {actual}, 2)) AS mse, sqrt(mse) AS rmse,
        avg(abs({predicted} - {actual})) AS mae,
        if(min({actual}) < max({actual}), 1 - mse / var_pop({actual}), NULL) AS r2
    """


def network_outputs(relation: str) -> str:
    """Build a forward-pass subquery mapping scaled `features` to `output` per `id` and `model_name`."""
    return f"""(
        WITH RECURSIVE units AS MATERIALIZED (
            SELECT model_name, layer, activation, unit, bias[unit] AS bias,
                [inner_list[unit] FOR inner_list IN weights] AS weights
            FROM (SELECT *, generate_subscripts(bias, 1) AS unit FROM model_layers)
        ), signals(id, model_name, depth, signal) AS (
            SELECT id, model_name, 0, features FROM {relation}
            UNION ALL
            SELECT id, model_name, layer,
                list(if(activation = 'relu', greatest(total, 0), total) ORDER BY unit)
            FROM (
                SELECT id, units.* EXCLUDE (weights),
                    bias + list_dot_product(signal, weights) AS total
                FROM signals JOIN units
                ON units.model_name = signals.model_name AND layer = depth + 1
            ) GROUP BY ALL
        )
        SELECT id, model_name, arg_max(signal[1], depth) AS output
        FROM signals WHERE depth > 0 GROUP BY ALL
    )"""


def price_forecasts(relation: str, model_filter: str = "true") -> str:
    """Build a subquery of `predicted` per `id` and `model_name` from finite, unscaled lag columns."""
    scaled = f"""(
        SELECT id, model_name, list((value - min_value) / width ORDER BY pos) AS features
        FROM {unpivot(relation, lag_column_names(PRICE_COLUMNS))} JOIN {SCALER_RANGES} ON feature = column_name
        WHERE {model_filter} GROUP BY ALL
    )"""
    return f"""(
        SELECT id, model_name, output * width + min_value AS predicted
        FROM {network_outputs(scaled)} JOIN {SCALER_RANGES} USING (model_name) WHERE pos = 0
    )"""


LATEST_BARS = deduplicate_bars("bars")
PRICE_PAIRS = pairs(LATEST_BARS)
MEASURE_PAIRS = pairs(LATEST_BARS, MEASURE_COLUMNS)
KEYED_PAIRS = f"(SELECT *, {{'symbol': symbol, 'date': date}} AS id FROM {PRICE_PAIRS})"
SCALER_RANGES = "(SELECT *, coalesce(nullif(max_value - min_value, 0), 1) AS width FROM scaler_ranges)"
HAS_VALID_FEATURES = (
    "len(features) = 23 AND len([x FOR x IN features IF isfinite(x)]) = 23"
)
VALID_ROWS = f"(SELECT *, row_id AS id FROM scaled_rows WHERE isfinite(label) AND {HAS_VALID_FEATURES})"
