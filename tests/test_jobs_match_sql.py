"""Compare each job expressible in SQL with its reference query on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from barcast.jobs import JOBS
from barcast.plans import (
    evaluation_sql,
    exploration_sql,
    indicators_sql,
    ingestion_sql,
    lagging_sql,
    monitoring_sql,
    preparation_sql,
    scoring_sql,
    screening_sql,
    splitting_sql,
)
from barcast.streaming import final_tables_sql
from tests.support import force_large_table_paths, assert_same_rows, run_sql, settings

STATEMENTS = {
    "ingest_bar_files": ingestion_sql.ACCEPTED_BARS,
    "quarantine_bar_lines": ingestion_sql.REJECTED_LINES,
    "infer_file_schemas": ingestion_sql.FILE_SCHEMAS,
    "validate_bars": ingestion_sql.RULE_VIOLATIONS,
    "upsert_bar_revisions": ingestion_sql.MERGED_BARS,
    "ticks_to_bars": ingestion_sql.TICK_BARS,
    "moving_averages_and_bands": indicators_sql.MOVING_AVERAGES,
    "price_oscillators": indicators_sql.OSCILLATORS,
    "exponential_averages": indicators_sql.EXPONENTIAL_AVERAGES,
    "adaptive_averages": indicators_sql.ADAPTIVE_AVERAGES,
    "trend_strength": indicators_sql.TREND_STRENGTH,
    "explore_bars_report": exploration_sql.LAG_SCREEN,
    "first_and_last_bars": exploration_sql.SERIES_HEAD_TAIL,
    "prune_and_drop_incomplete": exploration_sql.COMPLETE_ROWS,
    "profile_bar_columns": exploration_sql.COLUMN_PROFILE,
    "describe_bar_columns": exploration_sql.COLUMN_STATISTICS,
    "describe_by_symbol": exploration_sql.SYMBOL_STATISTICS,
    "series_overview": exploration_sql.CHART_BUCKETS,
    "find_bar_gaps": exploration_sql.GAPS,
    "lag_in_file_order": lagging_sql.FILE_ORDER_LAGS,
    "lag_by_price": lagging_sql.PRICE_ORDER_LAGS,
    "lag_single_series": lagging_sql.EVENT_LAGS,
    "lag_several_bars": lagging_sql.CLOSE_HISTORY,
    "assemble_features_and_label": lagging_sql.FEATURES_AND_LABEL,
    "export_lagged_table": lagging_sql.LAGGED_TABLE,
    "refresh_lagged_table": lagging_sql.LATE_CHANGES,
    "screen_lags_by_symbol": screening_sql.SYMBOL_SCREEN,
    "screen_file_columns": screening_sql.FILE_SCREEN,
    "screen_event_lags": screening_sql.EVENT_SCREEN,
    "monthly_screen_stability": screening_sql.MONTHLY_STABILITY,
    "correlation_by_lag_depth": screening_sql.LAG_DEPTH_CORRELATIONS,
    "feature_correlation_matrix": screening_sql.CORRELATION_MATRIX,
    "lag_order_leak_audit": screening_sql.LEAKAGE_AUDIT,
    "split_with_validation_holdout": splitting_sql.HOLDOUT_SPLIT,
    "split_each_series": splitting_sql.SERIES_SPLIT,
    "export_unscaled_splits": splitting_sql.UNSCALED_SPLITS,
    "read_stored_split": splitting_sql.UNPACKED_TEST_ROWS,
    "stored_split_shapes": splitting_sql.SPLIT_SHAPES,
    "prepare_features_price_order": preparation_sql.PRICE_ORDER_FEATURES,
    "prepare_features_time_order": preparation_sql.TIME_ORDER_FEATURES,
    "scale_with_ml_stages": preparation_sql.SCALED_VECTORS,
    "fit_and_store_ranges": preparation_sql.FITTED_RANGES,
    "scale_each_series": preparation_sql.SCALED_SERIES,
    "unscale_stored_rows": preparation_sql.UNSCALED_ROWS,
    "score_raw_bars": scoring_sql.BAR_FORECASTS,
    "forecast_next_close": scoring_sql.NEXT_CLOSES,
    "predict_stored_rows": scoring_sql.ROW_PREDICTIONS,
    "store_and_reload_networks": scoring_sql.NETWORK_UNITS,
    "evaluate_stored_networks": evaluation_sql.TEST_SCORES,
    "score_stored_splits": evaluation_sql.SPLIT_SCORES,
    "last_close_baseline": evaluation_sql.NAIVE_BASELINE_SCORES,
    "networks_against_baseline": evaluation_sql.BASELINE_COMPARISON,
    "feature_importance": evaluation_sql.ABLATION_ERRORS,
    "best_epoch_per_run": evaluation_sql.BEST_EPOCHS,
    "learning_curves": evaluation_sql.LEARNING_CURVES,
    "forecast_error_metrics": monitoring_sql.FORECAST_SCORES,
    "rolling_forecast_error": monitoring_sql.ROLLING_ERRORS,
    "worst_forecasts": monitoring_sql.LARGEST_ERRORS,
    "backtest_forecast_trades": monitoring_sql.TRADE_RESULTS,
    "scaler_range_drift": monitoring_sql.RANGE_DRIFT,
    "stream_ingest_bar_files": final_tables_sql.LOAD_LEDGER,
    "stream_ticks_to_bars": final_tables_sql.TIMELY_TICK_BARS,
    "stream_running_ranges": final_tables_sql.RUNNING_RANGES,
    "stream_next_close": final_tables_sql.LIVE_FORECASTS,
    "stream_exponential_averages": final_tables_sql.LIVE_AVERAGES,
    "stream_forecast_accuracy": final_tables_sql.DAILY_ERRORS,
    "stream_lagged_rows": lagging_sql.LAGGED_TABLE,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def runs(spark, request):
    """Run the selected jobs on one dataset, using a thread pool to overlap their wait times.

    The edge-case dataset uses the large-table code paths and a time zone with daylight saving.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_job(job):
        return JOBS[job](spark, data_dir).toArrow()

    with ExitStack() as stack:
        if request.param == "awkward_dir":
            stack.enter_context(force_large_table_paths(spark))
            stack.enter_context(
                settings(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        selected_jobs = {
            item.callspec.params.get("job") for item in _get_module_tests(request)
        }
        yield data_dir, {
            job: pool.submit(run_job, job) for job in STATEMENTS if job in selected_jobs
        }


def _get_module_tests(request):
    return (item for item in request.session.items if item.module is request.module)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    assert_same_rows(futures[job].result(), run_sql(data_dir, STATEMENTS[job]))
