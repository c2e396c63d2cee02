"""Tests for network numerics, model persistence and Spark ML pipeline integration."""

from dataclasses import replace
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.ml import Pipeline, PipelineModel

from barcast.ml import idle
from barcast.ml.baseline import Baseline
from barcast.ml.catalog import (
    Catalog,
    Forecaster,
    load_model,
    resolve_version_dir,
    save_model,
)
from barcast.ml.epochs import (
    Run,
    TrainingSettings,
    TrainingState,
    train_shard_epoch,
    train_epochs,
)
from barcast.ml.estimator import DenseRegressor
from barcast.ml.network import Adam, MomentDecay, Layer, Network
from barcast.ml.scoring import predict
from barcast.ml.shards import LocalShards, Shard, Shards
from barcast.ml.training import best_epoch, train_mlp
from barcast.operators.reduction import as_arrays, tree_reduce
from barcast.operators.scaling import ColumnRange
from barcast.plans import scoring
from barcast.sources.files import Location
from barcast.sources.tables import SchemaError
from tests.support import assert_same_rows, to_pandas, read_rows

FAST_SETTINGS = TrainingSettings(
    hidden=(16, 8), epochs=5, learning_rate=0.01, workers=3
)

FIXED_WEIGHT_NETWORK = Network.from_layers(
    [
        Layer(np.array([[1, -1], [0.5, 2]]), np.array([0, -1.0]), "relu"),
        Layer(np.array([[2], [-1.0]]), np.array([0.5]), "linear"),
    ]
)


@pytest.fixture(scope="module")
def examples(spark):
    features_df = spark.range(5000).selectExpr(
        "id", "abs(sin(id)) AS a", "abs(cos(3 * id)) AS b"
    )
    split_expr = (
        "elt(int(id % 5) + 1, 'train', 'train', 'train', 'val', 'test') AS split"
    )
    return features_df.selectExpr("*", "abs(a - b) AS y", split_expr)


def test_forward_pass_matches_manual_calculation():
    assert list(FIXED_WEIGHT_NETWORK.predict(np.array([[1, 2], [0, 0], [2, 0.5]]))) == [
        2.5,
        0.5,
        5,
    ]


def test_architectures_have_expected_parameter_counts():
    assert len(Network.untrained(23, (128, 256, 128), seed=0).parameters) == 69_121
    assert len(Network.untrained(24, (256, 256, 128), seed=0).parameters) == 105_217


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    template = Network.untrained(3, (5, 4), seed=0)
    network = template.with_parameters(rng.normal(size=len(template.parameters)))
    inputs = rng.normal(size=(20, 3))
    labels = rng.normal(size=20)
    gradients = network.with_parameters(np.empty_like(network.parameters))
    network.backpropagate(inputs, labels, gradients)

    def loss(delta):
        perturbed = network.with_parameters(network.parameters + delta)
        return np.mean((perturbed.predict(inputs) - labels) ** 2)

    deltas = 1e-6 * np.eye(len(network.parameters))
    assert np.allclose(
        gradients.parameters, [(loss(d) - loss(-d)) / 2e-6 for d in deltas], atol=1e-6
    )


def test_adam_matches_published_update_rule():
    rng = np.random.default_rng(0)
    parameters, expected, mean, variance = np.zeros((4, 9))
    optimizer = Adam.fresh(FIXED_WEIGHT_NETWORK)
    for step in range(1, 200):
        gradient = rng.normal(size=9) * np.logspace(-8, 0, 9)
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        expected -= (
            0.01
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.999**step)) + 1e-7)
        )
        optimizer.step(parameters, gradient, 0.01)
    assert np.allclose(parameters, expected, rtol=1e-9, atol=0)


def build_sparse_activation_case(n_rows, outliers):
    """Return a network and rows where only the `outliers` rows activate the last hidden layer."""
    network = Network.untrained(4, (16, 16), seed=0)
    network.layers[1].bias[:] = -0.5
    rows = np.random.default_rng(0).normal(0, 0.01, (n_rows, 5))
    rows[outliers] *= 1000
    return network, rows


@pytest.mark.parametrize("outliers", [[], [0, 9, 300, 1000, 9000], [40, 12_002]])
def test_inactive_batches_skip_backpropagation_and_match_standard_adam(
    outliers, monkeypatch
):
    network, rows = build_sparse_activation_case(12_003, outliers)
    shuffled = np.empty_like(rows)
    shuffled[np.random.default_rng([42, 0, 0]).permutation(len(rows))] = rows
    optimizer = Adam.fresh(network)
    calls = []
    backpropagate = Network.backpropagate

    def spy_backpropagate(*args):
        calls.append(1)
        return backpropagate(*args)

    monkeypatch.setattr(Network, "backpropagate", spy_backpropagate)
    shard = Shard(0, shuffled, rows[:0])
    trained = train_shard_epoch(
        TrainingState(0, network, optimizer), TrainingSettings(batch_size=8), shard
    )
    assert len(outliers) <= len(calls) <= 2 * len(outliers) + 1

    gradients = network.with_parameters(np.empty_like(network.parameters))
    for batch in np.split(rows.astype(np.float32), range(8, len(rows), 8)):
        network.backpropagate(batch[:, 1:], batch[:, 0], gradients)
        optimizer.step(network.parameters, gradients.parameters, 0.001)
    assert trained.optimizer.steps == optimizer.steps
    assert np.array_equal(trained.network.parameters, network.parameters)
    assert np.array_equal(trained.optimizer.sums, optimizer.sums)


def test_skipping_inactive_units_preserves_outputs():
    network, rows = build_sparse_activation_case(1000, [3, 700, 999])
    for model in (
        network,
        Network.untrained(4, (9, 7), seed=1),
        Network.untrained(4, (), seed=1),
    ):
        assert np.allclose(
            idle.outputs(model, rows[:, 1:]), model.predict(rows[:, 1:]), 1e-12, 1e-15
        )


def test_inactive_rows_skip_forward_pass_in_training_and_scoring(monkeypatch):
    network, rows = build_sparse_activation_case(40_000, [7])
    row_counts = []
    step_calls = []
    last_hidden = idle._last_hidden
    step = Adam.step

    def spy_last_hidden(network, inputs):
        row_counts.append(len(inputs))
        return last_hidden(network, inputs)

    def spy_step(*args):
        step_calls.append(1)
        return step(*args)

    monkeypatch.setattr(idle, "_last_hidden", spy_last_hidden)
    monkeypatch.setattr(Adam, "step", spy_step)
    idle.outputs(network, rows[:, 1:])
    assert sum(row_counts) == 1

    optimizer = Adam.fresh(network)
    idle.run_adam_steps(network, optimizer, rows.astype(np.float32), 8, 0.001)
    assert optimizer.steps == 5000
    assert len(step_calls) < 500 and sum(row_counts) < 4000


@pytest.mark.parametrize("hidden", [(6,), (16, 16), (8, 16, 8)])
@pytest.mark.parametrize("n_inputs", [1, 5])
def test_active_rows_are_never_treated_as_inactive(n_inputs, hidden):
    rng = np.random.default_rng(0)
    network = Network.untrained(n_inputs, hidden, seed=0)
    network.layers[-2].bias[:] = -0.01
    inputs = rng.normal(size=(20_000, n_inputs)) @ rng.normal(size=(n_inputs, n_inputs))
    inputs *= 10 ** rng.uniform(-5, 0, (len(inputs), 1))
    inputs[5], inputs[9] = np.nan, 0
    expected = network.predict(inputs)
    assert 0.1 < np.mean(expected == 0) < 0.9
    assert np.allclose(
        idle.outputs(network, inputs), expected, 1e-12, 1e-15, equal_nan=True
    )


@pytest.mark.parametrize("planned", [0, 2048, 9000])
def test_shared_moment_decay_matches_zero_gradient_steps(planned):
    rng = np.random.default_rng(0)
    initial = Adam((10 ** rng.uniform(-29, 0, (2, 500))).astype(np.float32), 37)
    moment_decay = MomentDecay(initial, planned)
    parameters = np.zeros(500, np.float32)
    for decay_lengths in ([700], [0, 3, 128, 64, 2500, 200], [130, 900]):
        actual, reference = (Adam(initial.sums.copy(), initial.steps) for _ in range(2))
        for n_steps in decay_lengths:
            moment_decay.decay(actual, n_steps)
            for _ in range(n_steps):
                reference.step(parameters, np.zeros_like(parameters), 0.001)
            assert actual.steps == reference.steps and np.array_equal(
                actual.sums, reference.sums
            )
            gradient = rng.normal(size=500) * (rng.random(500) < 0.1)
            for optimizer in (actual, reference):
                optimizer.step(parameters, gradient.astype(np.float32), 0.001)


def test_shards_decay_shared_moments_once_per_epoch(monkeypatch):
    network, rows = build_sparse_activation_case(64_000, [])
    examples = {
        "example_id": np.arange(len(rows)),
        "is_training": np.full(len(rows), True),
    }
    shards = LocalShards(pa.table(examples | {"values": as_arrays(rows)}), 8)
    run = Run(
        TrainingSettings(epochs=1, batch_size=8),
        TrainingState(0, network, Adam.fresh(network)),
        network,
    )
    update_counts, decay = [], Adam.decay

    def spy_decay(optimizer, n_steps):
        update_counts.append(optimizer.sums.size * n_steps)
        decay(optimizer, n_steps)

    monkeypatch.setattr(Adam, "decay", spy_decay)
    optimizer = dict(train_epochs(shards, {"main": run}))["main"].state.optimizer
    assert optimizer.steps == 1000
    assert sum(update_counts) < 3 * optimizer.steps * optimizer.sums.size


def test_most_batches_skip_forward_pass_while_small_momentum_decays(monkeypatch):
    network, rows = build_sparse_activation_case(4000, [])
    rows = rows.astype(np.float32)
    calls = []
    last_hidden = idle._last_hidden
    moments = np.repeat(np.float32([[0.003], [10]]), len(network.parameters), axis=1)
    reference = network.with_parameters(network.parameters.copy())
    optimizer = Adam(moments.copy(), 5000)

    def spy_last_hidden(*args):
        calls.append(1)
        return last_hidden(*args)

    monkeypatch.setattr(idle, "_last_hidden", spy_last_hidden)
    idle.run_adam_steps(network, Adam(moments, 5000), rows, 8, 0.001)
    assert len(calls) < 10

    gradients = reference.with_parameters(np.empty_like(reference.parameters))
    for batch in np.split(rows, 500):
        reference.backpropagate(batch[:, 1:], batch[:, 0], gradients)
        optimizer.step(reference.parameters, gradients.parameters, 0.001)
    assert np.array_equal(network.parameters, reference.parameters)


@pytest.mark.parametrize("margin", [1e-5, 5e-5, 8e-5])
def test_unit_reactivated_by_small_momentum_resumes_training(margin):
    network, rows = build_sparse_activation_case(4000, [])
    network.layers[1].weights[:, 0], network.layers[1].bias[0] = 0, -margin
    rows = rows.astype(np.float32)
    moments = Adam.fresh(network).sums
    for moment, value in zip(moments, (-0.01, 10), strict=True):
        network.with_parameters(moment).layers[1].bias[0] = value
    reference = network.with_parameters(network.parameters.copy())
    optimizer = Adam(moments.copy(), 5000)
    idle.run_adam_steps(network, Adam(moments, 5000), rows, 8, 0.001)

    gradients = reference.with_parameters(np.empty_like(reference.parameters))
    for batch in np.split(rows, 500):
        reference.backpropagate(batch[:, 1:], batch[:, 0], gradients)
        optimizer.step(reference.parameters, gradients.parameters, 0.001)
    assert reference.layers[1].weights[:, 0].any()
    assert np.array_equal(network.parameters, reference.parameters)


@pytest.mark.parametrize("scale", [1, 1e-13, 0])
def test_scalar_adam_steps_match_array_steps(scale):
    targets = np.random.default_rng(0).normal(size=1000).astype(np.float32)
    scalar_adam, array_adam = (Adam(np.float32([[1e-3], [2e-28]]), 5) for _ in range(2))
    parameters = np.float32([0.5])

    def compute_gradient(value, target):
        return (value - target) * scale

    value = scalar_adam.steps_of_one(parameters[0], compute_gradient, targets, 0.001)
    for target in targets:
        array_adam.step(parameters, compute_gradient(parameters, target), 0.001)
    assert (value, scalar_adam.steps) == (parameters[0], array_adam.steps)
    assert np.array_equal(scalar_adam.sums, array_adam.sums)


def test_predict_skips_weights_of_inactive_units(monkeypatch):
    network = Network.untrained(4, (128, 128), seed=0)
    multiply_counts = []
    matmul = np.matmul
    first, second, last = network.layers
    first.bias[10:] = -5
    inputs = np.random.default_rng(0).normal(size=(1280, 4))
    inputs[3], inputs[700] = 1000, np.nan
    hidden = np.maximum(
        np.maximum(inputs @ first.weights + first.bias, 0) @ second.weights, 0
    )

    def spy_matmul(activations, weights):
        multiply_counts.append(weights.size * len(activations))
        return matmul(activations, weights)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    expected = hidden @ last.weights[:, 0]
    assert np.allclose(network.predict(inputs), expected, 1e-12, 1e-15, equal_nan=True)
    assert 0 < sum(multiply_counts) < len(inputs) * len(network.parameters) / 3

    second.weights[-1] = np.nan
    assert np.isnan(network.predict(inputs)).all()


def test_sharded_training_converges_independently_of_partitioning_and_holdout_rows(
    examples,
):
    run = train_mlp(examples, "y", ["a", "b"], ["id"], FAST_SETTINGS)
    assert run.best_scores["val_rmse"] < 0.03 < run.history[0]["val_rmse"]

    val_pdf = to_pandas(examples.where("split = 'val'"))
    errors = run.best.predict(val_pdf[["a", "b"]].to_numpy()) - val_pdf.y
    assert run.best_scores["val_rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))

    modified_df = examples.selectExpr(
        "* EXCEPT (y)", "if(split = 'train', y, 99) AS y"
    ).repartition(13)
    rerun = train_mlp(modified_df, "y", ["a", "b"], ["id"], FAST_SETTINGS)
    assert np.array_equal(rerun.state.network.parameters, run.state.network.parameters)


def test_shard_cache_eviction_does_not_affect_training(spark, examples, monkeypatch):
    reference_run = train_mlp(examples, "y", ["a", "b"], ["id"], FAST_SETTINGS)
    reduce = Shards.reduce

    def clear_cache_and_reduce(*args):
        spark.catalog.clearCache()
        return reduce(*args)

    monkeypatch.setattr(Shards, "reduce", clear_cache_and_reduce)
    assert (
        train_mlp(examples, "y", ["a", "b"], ["id"], FAST_SETTINGS).history
        == reference_run.history
    )


def test_bytes_collected_per_epoch_do_not_grow_with_shard_count(
    examples, collected_bytes
):
    def measure_collected_bytes(workers):
        collected_bytes.clear()
        train_mlp(
            examples,
            "y",
            ["a", "b"],
            ["id"],
            replace(FAST_SETTINGS, epochs=1, workers=workers),
        )
        return sum(collected_bytes)

    assert 0 < measure_collected_bytes(12) < 1.1 * measure_collected_bytes(2)


def test_task_processes_multiple_shards_one_per_batch(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(1500 * 3 * n_cores).selectExpr(
        "'main' AS model_name",
        "id AS example_id",
        "true AS is_training",
        "array_repeat(double(id), 100) AS values",
    )

    def list_batches(blocks, _, *args, **kwargs):
        def describe_batch(batch):
            return [{"main": [(TaskContext.get().partitionId(), len(batch))]}]

        return tree_reduce(blocks, describe_batch, *args, **kwargs)

    monkeypatch.setattr("barcast.ml.shards.tree_reduce", list_batches)
    with Shards(df, {"main": 3 * n_cores}) as shards:
        batches = shards.reduce({"main": None}, None, add)["main"]
    assert sorted(batches) == [
        (partition_id, 1) for partition_id in range(n_cores) for _ in range(3)
    ]


def test_best_epoch_breaks_ties_by_earliest_epoch(spark):
    history = spark.createDataFrame(
        enumerate([0.3, 0.2, 0.25, 0.2], 1), ["epoch", "val_rmse"]
    )
    assert best_epoch(history).first() == (4, 2)


def test_pipeline_predictions_match_after_save_and_load(examples, tmp_path):
    df = examples.selectExpr("* EXCEPT (y)", "500 + 100 * y AS y")
    column_params = {
        "inputCols": ["a", "b"],
        "labelCol": "y",
        "keyCols": ["id"],
        "predictionCol": "p",
    }
    model = Pipeline(stages=[DenseRegressor(FAST_SETTINGS, **column_params)]).fit(df)
    model.save(f"{tmp_path}/model")
    predictions = model.transform(df)
    assert predictions.selectExpr("avg(abs(p - y))").first()[0] < 3
    assert_same_rows(
        PipelineModel.load(f"{tmp_path}/model").transform(df), predictions, 0
    )


def test_saved_model_resolves_features_by_name_and_predicts_null_for_incomplete_rows(
    spark, tmp_path
):
    scaler = (
        ColumnRange(0, "y", 100.0, 110.0),
        ColumnRange(1, "b", 0.0, 2.0),
        ColumnRange(2, "a", 1.0, 1.0),
    )
    save_model(spark, Forecaster(FIXED_WEIGHT_NETWORK, scaler), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    df = spark.createDataFrame(
        pa.table({"a": [3.0, None, np.inf], "b": [2.0, 2.0, 2.0]})
    )
    assert [row.predicted for row in predict(df, model).collect()] == [125, None, None]
    with pytest.raises(SchemaError, match=r"needs the features \['b'\]"):
        predict(df.drop("b"), model)
    with pytest.raises(LookupError, match="no network named 'other'"):
        load_model(spark, str(tmp_path), "other")


def test_save_model_replaces_previous_version_atomically(
    spark, small_dir, tmp_path, monkeypatch
):
    path = str(tmp_path)
    write_table = Location.write_table
    model = Forecaster(
        FIXED_WEIGHT_NETWORK,
        tuple(ColumnRange(n, name, 0.0, 1.0) for n, name in enumerate("yab")),
    )
    Catalog.read(spark, small_dir).write(path)

    def fail_on_layer_write(location, table):
        if "layer" in table.column_names:
            raise OSError("stopped for the test")
        write_table(location, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "write_table", fail_on_layer_write)
        save_model(spark, model, path)
    assert load_model(spark, path).scaler == load_model(spark, small_dir).scaler

    save_model(spark, model, path)
    assert load_model(spark, path).scaler == model.scaler
    assert list(Catalog.read(spark, path).load()) == ["main"]
    assert (
        len(Catalog.read(spark, resolve_version_dir(spark, path, back=1)).load()) == 4
    )


def test_shard_count_rounds_up_to_multiple_of_workers():
    settings = TrainingSettings(workers=4, shard_rows=100)
    assert list(map(settings.count_shards, (0, 3, 400, 401, 10**6))) == [
        4,
        4,
        4,
        8,
        10_000,
    ]


@pytest.mark.parametrize(
    "names", [("lag_roc5", "lag_close", "lag_low"), ("x", "lag_low", "y")]
)
def test_folded_network_adds_predicted_residual_to_previous_price(names):
    bounds = [(10.0, 90.0), (-5.0, 5.0), (12.0, 80.0), (3.0, 400.0)]
    scaler = tuple(
        ColumnRange(pos, name, *bounds[pos])
        for pos, name in enumerate(["close", *names])
    )
    baseline = Baseline.of(scaler, (6, 5))
    rng = np.random.default_rng(0)
    untrained = baseline.untrained((6, 5), seed=0)
    prices = rng.normal(0, 500, (50, 3))
    forecasts = Forecaster(baseline.fold(untrained), scaler).forecast(prices, names)
    assert np.allclose(forecasts, prices[:, 1])

    residual_network = untrained.with_parameters(
        rng.normal(size=len(untrained.parameters))
    )
    folded = baseline.fold(residual_network)
    rows = rng.normal(0, 3, (50, 4))
    residual_rows = baseline.moves(rows)
    assert folded.widths == (3, 6, 5, 1)
    errors = folded.predict(rows[:, 1:]) - rows[:, 0]
    assert np.allclose(
        errors, residual_network.predict(residual_rows[:, 1:]) - residual_rows[:, 0]
    )


def test_loading_rejects_incompatible_layer_shapes(spark, awkward_dir, make_dir):
    layers = read_rows(awkward_dir, "model_layers")
    next(row for row in layers if row["layer"] == 2)["weights"].pop()
    invalid_dir = make_dir(
        model_layers=layers, scaler_ranges=read_rows(awkward_dir, "scaler_ranges")
    )
    with pytest.raises(PythonException, match="layer 2 has shape"):
        scoring.store_and_reload_networks(spark, invalid_dir).collect()
