"""DuckDB reference queries for the evaluation jobs."""

from barcast.plans.shared_sql import (
    LATEST_BARS,
    KEYED_PAIRS,
    SCALER_RANGES,
    VALID_ROWS,
    format_each,
    errors,
    network_outputs,
    pairs,
    price_forecasts,
    rmse,
)
from barcast.sources.tables import EPOCH_METRICS

_PREDICTIONS = f"{VALID_ROWS} JOIN {network_outputs(VALID_ROWS)} USING (id, model_name)"

TEST_SCORES = f"""
    SELECT model_name, n_rows, rmse, r2
    FROM (
        SELECT model_name, {errors("(label * width + min_value)", "(output * width + min_value)")}
        FROM {_PREDICTIONS} JOIN {SCALER_RANGES} USING (model_name)
        WHERE split = 'test' AND pos = 0 GROUP BY 1
    )
"""

SPLIT_SCORES = f"""
    SELECT model_name, split, n_rows, mse, mae, round_even(rmse, 4) AS rmse, round_even(r2, 4) AS r2
    FROM (
        SELECT model_name, split, {errors("label", "output")}
        FROM {_PREDICTIONS} WHERE split IN ('train', 'val', 'test') GROUP BY 1, 2
    )
"""

NAIVE_BASELINE_SCORES = f"""
    SELECT symbol, {errors("close", "lag_close")} FROM {pairs(LATEST_BARS, ["close"])} GROUP BY 1
"""

BASELINE_COMPARISON = f"""
    SELECT model_name, symbol, count(*) AS n_rows, {rmse("close", "predicted")} AS rmse,
        avg(abs(predicted - close)) AS mae, {rmse("close", "lag_close")} AS baseline_rmse,
        rmse < baseline_rmse AS beats_baseline
    FROM {KEYED_PAIRS} JOIN {price_forecasts(KEYED_PAIRS)} USING (id) GROUP BY 1, 2
"""

_ABLATED_ROWS = f"""(
    SELECT {{'row_id': row_id, 'pos': pos}} AS id, model_name, pos, label,
        [if(i = pos, mean, features[i]) FOR i IN range(1, 24)] AS features
    FROM (
        SELECT *, avg(features[pos]) OVER (PARTITION BY model_name, pos) AS mean
        FROM (SELECT *, unnest(range(24)) AS pos FROM {VALID_ROWS} WHERE split = 'test')
    )
)"""

ABLATION_ERRORS = f"""
    WITH scores AS (
        SELECT model_name, pos, count(*) AS n_rows, {rmse("label", "output")} AS rmse
        FROM {_ABLATED_ROWS} JOIN {network_outputs(_ABLATED_ROWS)} USING (id, model_name) GROUP BY 1, 2
    )
    SELECT model_name, pos::INT AS pos, feature, n_rows, base_rmse, rmse AS blanked_rmse
    FROM scores
    JOIN scaler_ranges USING (model_name, pos)
    JOIN (SELECT model_name, rmse AS base_rmse FROM scores WHERE pos = 0) USING (model_name)
    WHERE pos > 0
"""

_LATEST_LOGS = """(
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY log_id DESC) = 1
)"""

BEST_EPOCHS = f"""
    SELECT run_id, n_epochs, epoch AS best_epoch, val_rmse, val_mae, rmse
    FROM (SELECT run_id, count(*) AS n_epochs FROM {_LATEST_LOGS} GROUP BY 1)
    LEFT JOIN (
        SELECT * FROM {_LATEST_LOGS} WHERE isfinite(val_rmse)
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_rmse, epoch) = 1
    ) USING (run_id)
"""

LEARNING_CURVES = f"""
    SELECT layout, epoch, count(*) AS n_runs, count(*) FILTER (NOT isfinite(loss)) AS n_diverged,
        {format_each("avg({0}) FILTER (isfinite({0})) AS {0}", EPOCH_METRICS)}
    FROM {_LATEST_LOGS} GROUP BY 1, 2
"""
