"""Test training jobs on held-out accuracy, and against NumPy references where results are exact."""

import json
import math
from dataclasses import replace
from datetime import datetime
from functools import partial
from inspect import signature

import numpy as np
import pytest

from barcast.columns import MEASURE_COLUMNS, PRICE_LAGS, scaled_column_names
from barcast.jobs import JOBS
from barcast.ml.catalog import Catalog, load_model, resolve_version_dir
from barcast.ml.epochs import TrainingSettings
from barcast.ml.shards import Shards
from barcast.ml.training import RunDirectory
from barcast.plans import evaluation, forecasting, scoring, training
from barcast.plans.ingestion_sql import ACCEPTED_BARS
from barcast.plans.lagging_sql import LAGGED_TABLE
from barcast.plans.shared_sql import MEASURE_PAIRS, VALID_ROWS, deduplicate_bars, pairs
from tests.support import (
    force_large_table_paths,
    assert_same_rows,
    to_pandas,
    minutes_after_start,
    read_rows,
    run_sql,
    sql_to_pandas,
)

FAST_SETTINGS = TrainingSettings(hidden=(16,), epochs=4, learning_rate=0.01)


def r2(rows, prediction_col):
    return 1 - np.mean((rows[prediction_col] - rows.close) ** 2) / np.var(rows.close)


def expected_split_sizes(n):
    n_held_out = math.ceil(2 * n / 5)
    return n - n_held_out, n_held_out // 2, math.ceil(n_held_out / 2)


def load_ordered_lagged_rows(data_dir):
    return sql_to_pandas(data_dir, f"{LAGGED_TABLE} ORDER BY date, symbol")


def with_prices_doubled_from(data_dir, cutoff):
    return [
        (
            bar | {name: bar[name] and 2 * bar[name] for name in MEASURE_COLUMNS}
            if bar["date"] and bar["date"] >= cutoff
            else bar
        )
        for bar in read_rows(data_dir, "bars")
    ]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def index_dir(large_dir, make_dir):
    """Keep only the longest series, so that between-symbol variance cannot inflate R-squared."""
    longest_series_sql = (
        "SELECT * FROM bars WHERE symbol = (SELECT mode(symbol) FROM bars)"
    )
    return make_dir(bars=run_sql(large_dir, longest_series_sql).to_pylist())


@pytest.fixture(scope="module")
def trend_dir(make_dir):
    """Generate one upward-trending series, so that later prices lie far outside any fitted range."""
    closes = 100 + np.random.default_rng(0).normal(0.5, 0.4, 4000).cumsum()
    bars = (
        {"bar_id": n, "symbol": "UP", "date": minutes_after_start(100 * n)}
        | {
            name: closes[max(n - lookback, 0) : n + 1].mean()
            for lookback, name in enumerate(MEASURE_COLUMNS)
        }
        for n in range(len(closes))
    )
    return make_dir(bars=bars)


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("trained")
    return run_dir, to_pandas(
        training.train_close_network(spark, medium_dir, str(run_dir)), "epoch"
    )


def test_best_epoch_model_is_accurate_and_saved(spark, medium_dir, trained):
    run_dir, history = trained
    assert list(history.epoch) == list(range(1, 47))
    (best,) = history[history.is_best].itertuples()
    n_pairs = len(load_ordered_lagged_rows(medium_dir))
    assert (best.n_train, best.n_val, best.n_test) == expected_split_sizes(n_pairs)

    rows = to_pandas(spark.read.parquet(f"{run_dir}/splits"))
    assert best.val_rmse == history.val_rmse.min() < rows.label.std() / 50
    network = load_model(spark, f"{run_dir}/model").network
    errors = (
        network.predict(rows[list(scaled_column_names(PRICE_LAGS))].to_numpy())
        - rows.label
    )
    assert best.val_rmse == pytest.approx(
        np.sqrt(np.mean(errors[rows.split == "val"] ** 2))
    )
    assert best.mae == pytest.approx(np.mean(abs(errors[rows.split == "train"])))
    assert spark.read.parquet(f"{run_dir}/history").count() == 46


def test_trained_model_scores_raw_bars(spark, medium_dir, trained):
    forecasts_df = scoring.score_raw_bars(
        spark, medium_dir, models=f"{trained[0]}/model"
    )
    assert r2(to_pandas(forecasts_df), "predicted") > 0.999


def test_resumed_run_matches_uninterrupted_run(spark, medium_dir, trained, tmp_path):
    resumed = to_pandas(
        training.resume_training(spark, medium_dir, str(tmp_path)), "epoch"
    )
    assert list(resumed.attempt) == [1] * 23 + [2] * 23
    compared_cols = ["epoch", "n_train", "rmse", "val_rmse", "is_best"]
    assert resumed[compared_cols].equals(trained[1][compared_cols])

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = training.resume_training(spark, medium_dir, str(tmp_path))
    assert to_pandas(rerun_df, "epoch").equals(resumed)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(ValueError, match="other settings"):
        training.resume_training(spark, medium_dir, str(tmp_path), FAST_SETTINGS)


def test_synchronous_network_is_comparable_to_naive_baseline(
    spark, medium_dir, tmp_path
):
    scores = training.train_synchronous_network(
        spark, medium_dir, str(tmp_path)
    ).collect()
    rows = load_ordered_lagged_rows(medium_dir)
    model = load_model(spark, f"{tmp_path}/model")
    rows["predicted"] = model.forecast(rows[list(PRICE_LAGS)].to_numpy(), PRICE_LAGS)
    splits = {"train": rows[: 4 * len(rows) // 5], "test": rows[4 * len(rows) // 5 :]}
    assert sorted(score.split for score in scores) == sorted(splits)
    for score in scores:
        split = splits[score.split]
        assert score.n_rows == len(split)
        assert score.label_variance == pytest.approx(
            np.var(split.close) / np.ptp(rows.close) ** 2
        )
        assert (
            score.r2 == round(r2(split, "predicted"), 4) > r2(split, "lag_close") - 0.02
        )
    assert spark.read.parquet(f"{tmp_path}/history").dropna().count() == 25


def test_saves_layout_with_lowest_validation_error(spark, small_dir, tmp_path):
    rows = training.compare_network_layouts(spark, small_dir, str(tmp_path)).collect()
    assert [(row.layout, row.epochs) for row in rows] == [
        ("128-256-128", 46),
        ("256-256-128", 25),
    ]
    best, runner_up = sorted(rows, key=lambda row: row.val_rmse)
    assert (best.chosen, runner_up.chosen, runner_up.test_r2) == (True, False, None)

    held_out = load_ordered_lagged_rows(small_dir)[best.n_train :]
    val = held_out[: best.n_val]
    test = held_out[best.n_val :]
    model = load_model(spark, f"{tmp_path}/model")
    errors = model.forecast(val[list(PRICE_LAGS)].to_numpy(), PRICE_LAGS) - val.close
    assert best.val_rmse == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert best.test_r2 > r2(test, "lag_close") - 0.02


def test_layouts_share_data_passes_and_match_standalone_training(
    spark, trend_dir, monkeypatch
):
    layouts = [FAST_SETTINGS, replace(FAST_SETTINGS, hidden=(8, 8), epochs=2)]
    passes = []
    original_reduce = Shards.reduce

    def spy_reduce(*args):
        passes.append(1)
        return original_reduce(*args)

    monkeypatch.setattr(Shards, "reduce", spy_reduce)
    _, combined = training.compare_network_layouts(
        spark, trend_dir, layouts=layouts
    ).collect()
    assert len(passes) == FAST_SETTINGS.epochs + 1
    (standalone,) = training.compare_network_layouts(
        spark, trend_dir, layouts=layouts[1:]
    ).collect()
    assert (combined.best_epoch, combined.val_rmse) == (
        standalone.best_epoch,
        standalone.val_rmse,
    )


def test_most_per_symbol_networks_are_comparable_to_naive_baseline(
    spark, medium_dir, tmp_path
):
    rows = to_pandas(
        training.train_network_per_symbol(spark, medium_dir, str(tmp_path))
    )
    row_counts = load_ordered_lagged_rows(medium_dir).groupby("symbol").size()
    assert rows.groupby("symbol").size().equals(row_counts[row_counts >= 3])
    assert np.isfinite(rows.predicted).all() and rows.best_epoch.between(1, 46).all()
    test_sets = [
        group[group.split == "test"]
        for _, group in rows.groupby("symbol")
        if len(group) >= 200
    ]
    non_constant = [test for test in test_sets if test.close.nunique() > 1]
    assert (
        np.mean(
            [
                r2(test, "predicted") > r2(test, "lag_close") - 0.1
                for test in non_constant
            ]
        )
        > 0.8
    )
    assert spark.read.parquet(f"{tmp_path}/scores").count() == rows.symbol.nunique()


def test_symbols_train_independently_regardless_of_size(spark, awkward_dir, make_dir):
    symbols = ("HOT", "HOT ")
    subset_dir = make_dir(
        bars=[bar for bar in read_rows(awkward_dir, "bars") if bar["symbol"] in symbols]
    )
    with force_large_table_paths(spark, 30):
        full_df = training.train_network_per_symbol(
            spark, awkward_dir, settings=FAST_SETTINGS
        )
        subset_df = training.train_network_per_symbol(
            spark, subset_dir, settings=FAST_SETTINGS
        )
    assert_same_rows(
        full_df.where(full_df.symbol.isin(*symbols)), subset_df, tolerance=1e-12
    )


def test_distributed_training_of_sharded_symbol_matches_single_task(
    spark, trend_dir, tmp_path
):
    settings = replace(FAST_SETTINGS, workers=3, shard_rows=400)
    single_task_df = training.train_network_per_symbol(
        spark, trend_dir, str(tmp_path), settings
    )
    with force_large_table_paths(spark, 300):
        distributed_df = training.train_network_per_symbol(
            spark, trend_dir, settings=settings
        )
    assert settings.count_shards(single_task_df.where("split != 'test'").count()) == 9
    assert_same_rows(distributed_df, single_task_df, tolerance=0)
    assert json.loads((tmp_path / "settings.json").read_text())["shard_rows"] == 400


def test_large_symbols_train_without_collecting_to_driver(
    spark, trend_dir, collected_bytes, monkeypatch
):
    settings = replace(FAST_SETTINGS, epochs=2, workers=40)
    monkeypatch.setattr("barcast.ml.shards.FAN_IN", 3)
    with force_large_table_paths(spark, 300):
        distributed_df = training.train_network_per_symbol(
            spark, trend_dir, settings=settings
        )
    assert collected_bytes == []
    single_task_df = training.train_network_per_symbol(
        spark, trend_dir, settings=settings
    )
    assert_same_rows(distributed_df, single_task_df, tolerance=0)


@pytest.mark.parametrize("series", ["index_dir", "trend_dir"])
@pytest.mark.parametrize("job", ["forecast_in_time_order", "walk_forward_backtest"])
def test_single_series_forecasts_are_comparable_to_naive_baseline(
    spark, request, series, job
):
    rows = to_pandas(JOBS[job](spark, request.getfixturevalue(series)))
    assert rows.symbol.nunique() == 1 and not np.allclose(
        rows.predicted, rows.lag_close, 1e-9
    )
    assert r2(rows, "predicted") > r2(rows, "lag_close") - 0.02


@pytest.mark.parametrize("series", ["index_dir", "trend_dir"])
def test_best_layout_for_single_series_is_comparable_to_naive_baseline(
    spark, request, series
):
    data_dir = request.getfixturevalue(series)
    best = training.compare_network_layouts(spark, data_dir).where("chosen").first()
    test = load_ordered_lagged_rows(data_dir)[best.n_train + best.n_val :]
    assert best.test_r2 > r2(test, "lag_close") - 0.02


def test_run_directory_rejects_different_input_or_settings(
    spark, small_dir, trend_dir, tmp_path
):
    first_run_df = forecasting.forecast_in_time_order(
        spark, small_dir, str(tmp_path), FAST_SETTINGS
    )
    for data_dir, settings in (
        (trend_dir, FAST_SETTINGS),
        (small_dir, replace(FAST_SETTINGS, seed=1)),
    ):
        with pytest.raises(ValueError, match="other input or other settings"):
            forecasting.forecast_in_time_order(spark, data_dir, str(tmp_path), settings)
    rerun_df = forecasting.forecast_in_time_order(
        spark, f"{small_dir}/", str(tmp_path), FAST_SETTINGS
    )
    assert_same_rows(rerun_df, first_run_df, tolerance=0)


def test_promotes_retrained_network_only_if_strictly_better(
    spark, small_dir, trend_dir, tmp_path
):
    active_dir = f"{tmp_path}/model"
    settings = replace(FAST_SETTINGS, learning_rate=0.001)
    retrain = partial(training.retrain_and_promote, spark, trend_dir, str(tmp_path))
    new, old = retrain(small_dir, settings).collect()
    assert (new.candidate, new.promoted, old.promoted) == ("retrained", True, False)
    assert new.rmse < new.baseline_rmse < new.stored_rmse == old.rmse
    for model_dir, score in (
        (active_dir, new),
        (resolve_version_dir(spark, active_dir, back=1), old),
    ):
        rows = to_pandas(
            scoring.score_raw_bars(spark, trend_dir, models=model_dir), "date"
        )[-new.n_test :]
        assert np.sqrt(np.mean((rows.predicted - rows.close) ** 2)) == pytest.approx(
            score.rmse
        )

    new, old = retrain(active_dir, settings).collect()
    assert new.rmse == old.rmse and (new.promoted, old.promoted) == (False, True)


def test_stored_network_stays_active_on_empty_input(spark, empty_dir, tmp_path):
    rows = training.retrain_and_promote(spark, empty_dir, str(tmp_path)).collect()
    empty_metrics = (0, 0, 0, None, None, None)
    assert rows == [
        ("retrained", *empty_metrics, False),
        ("stored", *empty_metrics, True),
    ]
    assert (
        load_model(spark, f"{tmp_path}/model").scaler
        == load_model(spark, empty_dir).scaler
    )


def test_train_from_export_is_consistent_with_evaluation(spark, awkward_dir):
    ranges = to_pandas(
        training.train_from_export(spark, awkward_dir, settings=FAST_SETTINGS), "pos"
    )
    evaluated_df = evaluation.evaluate_trained_run(
        spark, awkward_dir, settings=FAST_SETTINGS
    )
    rows = to_pandas(evaluated_df, "date", "symbol")
    expected = load_ordered_lagged_rows(awkward_dir)
    assert list(ranges.feature) == ["close", *PRICE_LAGS]
    assert list(ranges.max_value) == list(expected[ranges.feature].max())
    assert np.allclose(
        rows[["close", "lag_close"]], expected[["close", "lag_close"]], 1e-12
    )

    val = rows[rows.split == "val"]
    assert len(val) == ranges.n_val[0] == expected_split_sizes(len(expected))[1]
    assert np.allclose(val.rmse, ranges.val_rmse[0] * np.ptp(expected.close))
    assert np.allclose(val.r2, r2(val, "predicted"))


def test_forecast_from_files_resumes_after_training_failure(
    spark, medium_dir, tmp_path, monkeypatch
):
    record_epoch = RunDirectory.record_epoch

    def fail_mid_training(run_dir, run):
        if run.state.epoch == 7:
            raise OSError("stopped for the test")
        record_epoch(run_dir, run)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(RunDirectory, "record_epoch", fail_mid_training)
        forecasting.forecast_from_files(spark, medium_dir, str(tmp_path))
    (scores,) = forecasting.forecast_from_files(
        spark, medium_dir, str(tmp_path)
    ).collect()

    valid_bars_sql = f"(SELECT * FROM {deduplicate_bars(f'({ACCEPTED_BARS})', 'line_id')} WHERE isfinite(close))"
    n_pairs = len(run_sql(medium_dir, pairs(valid_bars_sql, order="close, line_id")))
    assert scores[:4] == (
        len(run_sql(medium_dir, valid_bars_sql)),
        *expected_split_sizes(n_pairs),
    )
    history = to_pandas(spark.read.parquet(f"{tmp_path}/history"), "epoch")
    assert list(history.attempt) == [1] * 6 + [2] * 40
    assert scores.best_epoch == history.epoch[history.val_rmse.idxmin()]
    assert scores.r2 > 0.99


def test_time_order_forecast_is_comparable_to_naive_baseline(
    spark, small_dir, tmp_path
):
    forecasts_df = forecasting.forecast_in_time_order(spark, small_dir, str(tmp_path))
    rows = to_pandas(forecasts_df, "date", "symbol")
    expected = sql_to_pandas(
        small_dir, f"SELECT * FROM {MEASURE_PAIRS} ORDER BY date, symbol"
    )
    assert list(rows.close) == list(
        expected.close[-expected_split_sizes(len(expected))[2] :]
    )
    assert set(rows.n_features) == {23}
    scores = spark.read.parquet(f"{tmp_path}/scores").first()
    assert scores.r2 == pytest.approx(r2(rows, "predicted"))
    assert scores.r2 > r2(rows, "lag_close") - 0.02


@pytest.mark.parametrize("job", ["forecast_in_time_order", "walk_forward_backtest"])
def test_forecasts_on_edge_case_data_are_comparable_to_naive_baseline(
    spark, awkward_dir, job
):
    with force_large_table_paths(spark):
        rows = to_pandas(JOBS[job](spark, awkward_dir))
    assert np.isfinite(rows.predicted).all()
    assert r2(rows, "predicted") > r2(rows, "lag_close") - 0.02


def test_no_data_leakage_from_test_split(spark, small_dir, make_dir, tmp_path):
    modified_dir = make_dir(
        bars=with_prices_doubled_from(small_dir, datetime(2023, 12, 1))
    )
    models = []
    for i, data_dir in enumerate((small_dir, modified_dir)):
        forecasting.forecast_in_time_order(
            spark, data_dir, f"{tmp_path}/{i}", FAST_SETTINGS
        )
        models.append(load_model(spark, f"{tmp_path}/{i}/model"))
    assert models[0].scaler == models[1].scaler
    assert np.array_equal(models[0].network.parameters, models[1].network.parameters)


def test_predictions_are_null_when_no_features_are_selected(
    spark, awkward_dir, make_dir
):
    constant_dir = make_dir(
        bars=[bar for bar in read_rows(awkward_dir, "bars") if bar["symbol"] == "FLAT"]
    )
    forecasts_df = forecasting.forecast_in_time_order(spark, constant_dir)
    assert forecasts_df.select("n_features", "predicted").distinct().collect() == [
        (0, None)
    ]


def test_backtest_forecasts_each_quarter_from_prior_data(spark, small_dir, tmp_path):
    rows = to_pandas(forecasting.walk_forward_backtest(spark, small_dir, str(tmp_path)))
    quarter_counts = (
        load_ordered_lagged_rows(small_dir)
        .date.dt.to_period("Q")
        .value_counts()
        .sort_index()
    )
    history_counts = quarter_counts.cumsum() - quarter_counts
    expected = {
        (q.start_time.date(), n): quarter_counts[q]
        for q, n in history_counts.items()
        if n >= 100
    }
    assert rows.groupby(["quarter_start", "n_history"]).size().to_dict() == expected
    assert r2(rows, "predicted") > r2(rows, "lag_close") - 0.02

    mtimes_before = get_file_mtimes(tmp_path / "quarters")
    assert forecasting.walk_forward_backtest(
        spark, small_dir, str(tmp_path)
    ).count() == len(rows)
    assert get_file_mtimes(tmp_path / "quarters") == mtimes_before


def test_no_data_leakage_from_backtest_quarter(spark, small_dir, make_dir, tmp_path):
    modified_dir = make_dir(
        bars=with_prices_doubled_from(small_dir, datetime(2023, 10, 1))
    )
    models = []
    for i, data_dir in enumerate((small_dir, modified_dir)):
        forecasting.walk_forward_backtest(
            spark, data_dir, f"{tmp_path}/{i}", FAST_SETTINGS
        )
        models.append(load_model(spark, f"{tmp_path}/{i}/quarters/2023-10-01/model"))
    assert models[0].scaler == models[1].scaler
    assert np.array_equal(models[0].network.parameters, models[1].network.parameters)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_linear_baseline_matches_ridge_regression(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    values = load_ordered_lagged_rows(data_dir).iloc[:, 2:].to_numpy()
    n = 4 * len(values) // 5
    mins = values[:n].min(axis=0)
    ranges = np.ptp(values[:n], axis=0)
    scaled = (values - mins) / ranges
    design = np.column_stack([np.ones(len(scaled)), scaled[:, 1:]])
    penalty = math.sqrt(1e-6 * n) * np.eye(24)[1:]
    weights, *_ = np.linalg.lstsq(
        np.vstack([design[:n], penalty]), np.pad(scaled[:n, 0], (0, 23))
    )
    rows = to_pandas(
        training.linear_baseline(spark, data_dir, str(tmp_path)), "date", "symbol"
    )
    assert np.allclose(
        rows.predicted, design[n:] @ weights * ranges[0] + mins[0], rtol=1e-9
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert np.allclose(rows.predicted, saved_model.forecast(values[n:, 1:], PRICE_LAGS))


def reference_adam_losses(layers, train, val):
    """Yield train and validation MSE initially and after each of ten full-batch Adam steps."""
    params = [
        np.array(param)
        for layer in layers
        for param in (layer["weights"], layer["bias"])
    ]
    means, variances = ([np.zeros_like(param) for param in params] for _ in range(2))

    def forward(rows):
        activations = [np.stack(rows.features)]
        for i, layer in enumerate(layers):
            pre_activation = activations[-1] @ params[2 * i] + params[2 * i + 1]
            activations.append(
                pre_activation.clip(min=0)
                if layer["activation"] == "relu"
                else pre_activation
            )
        return activations, activations[-1] - rows[["label"]].to_numpy()

    for step in range(1, 12):
        activations, errors = forward(train)
        yield np.mean(errors**2), np.mean(forward(val)[1] ** 2)
        delta, gradients = 2 * errors / len(errors), []
        for i in reversed(range(len(layers))):
            if layers[i]["activation"] == "relu":
                delta = delta * (activations[i + 1] > 0)
            gradients[:0] = activations[i].T @ delta, delta.sum(axis=0)
            delta = delta @ params[2 * i].T
        for param, mean, variance, gradient in zip(
            params, means, variances, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            variance += 0.001 * (gradient**2 - variance)
            param -= (
                1e-5
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(variance / (1 - 0.999**step)) + 1e-7)
            )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_fine_tuning_matches_reference_full_batch_adam(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    with force_large_table_paths(spark):
        losses = to_pandas(
            training.fine_tune_stored_networks(spark, data_dir, str(tmp_path)), "step"
        )
    rows = sql_to_pandas(data_dir, VALID_ROWS)
    layers = sorted(
        read_rows(data_dir, "model_layers"), key=lambda layer: layer["layer"]
    )
    tuned_models = Catalog.read(spark, f"{tmp_path}/tuned", with_ranges=False).load()
    assert set(tuned_models) == set(rows.model_name) & {
        layer["model_name"] for layer in layers
    }
    for name, model in tuned_models.items():
        train, val = (
            rows[(rows.model_name == name) & (rows.split == s)]
            for s in ("train", "val")
        )
        model_layers = [layer for layer in layers if layer["model_name"] == name]
        actual = losses[losses.model_name == name]
        expected = list(reference_adam_losses(model_layers, train, val))
        assert np.allclose(actual[["loss", "val_loss"]], expected, rtol=1e-8, atol=0)
        errors = model.network.predict(np.stack(val.features)) - val.label
        assert np.mean(errors**2) == pytest.approx(actual.val_loss.min())
    forecasts_df = scoring.score_raw_bars(spark, data_dir, models=f"{tmp_path}/tuned")
    assert forecasts_df.dropna().count() == len(load_ordered_lagged_rows(data_dir))


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        ("train_close_network", 4),
        ("resume_training", 4),
        ("train_from_export", 24),
        ("evaluate_trained_run", 0),
        ("train_synchronous_network", 0),
        ("train_network_per_symbol", 0),
        ("forecast_from_files", 1),
        ("forecast_in_time_order", 0),
        ("walk_forward_backtest", 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, job, n_rows):
    assert len(JOBS[job](spark, empty_dir, settings=FAST_SETTINGS).collect()) == n_rows


@pytest.mark.parametrize("n_bars", [0, 2, 3])
@pytest.mark.parametrize(
    "job",
    [
        "linear_baseline",
        "compare_network_layouts",
        "forecast_in_time_order",
        "train_synchronous_network",
        "multi_step_forecast",
    ],
)
def test_jobs_handle_empty_splits(spark, awkward_dir, make_dir, job, n_bars):
    bars = [
        {
            "bar_id": n,
            "symbol": "S",
            "date": minutes_after_start(n),
            **dict.fromkeys(MEASURE_COLUMNS, 10.0 + n),
        }
        for n in range(n_bars)
    ]
    model_tables = {
        name: read_rows(awkward_dir, name) for name in ("model_layers", "scaler_ranges")
    }
    fast_options = {"settings": FAST_SETTINGS, "layouts": [FAST_SETTINGS]}
    options = {
        name: fast_options[name]
        for name in fast_options.keys() & signature(JOBS[job]).parameters
    }
    JOBS[job](spark, make_dir(bars=bars, **model_tables), **options).collect()
