"""Synchronous data-parallel training, with one Spark job per epoch.

In each epoch, every shard starts from the global network and runs mini-batch Adam on its own rows.
The results are averaged, weighted by row count, into the next global network (McMahan et al., 2017).
Each training job also evaluates the previous epoch's network, so rows are read once per epoch.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from barcast.ml import idle
from barcast.ml.baseline import Baseline
from barcast.ml.network import Adam, MomentDecay, Network
from barcast.ml.shards import LocalShards, ResidentShards, Shard, Shards
from barcast.operators.scaling import Scaler


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `epochs` defaults to twice the number of inputs.

    Examples are partitioned into `workers` shards that train in parallel, or the smallest multiple
    of `workers` that keeps each shard within `shard_rows`. Like the seed, both affect the weights.
    """

    hidden: tuple[int, ...] = (128, 256, 128)
    epochs: int | None = None
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = 42
    workers: int = 8
    shard_rows: int = 65_536

    def count_epochs(self, n_inputs: int) -> int:
        return self.epochs or 2 * n_inputs

    def count_shards(self, n_examples: int) -> int:
        return self.workers * math.ceil(
            max(n_examples, 1) / (self.workers * self.shard_rows)
        )

    @property
    def layout(self) -> str:
        return "-".join(map(str, self.hidden))


DEFAULT_SETTINGS = TrainingSettings()
WIDE_SETTINGS = TrainingSettings(hidden=(256, 256, 128), epochs=25)


class TrainingState(NamedTuple):
    """The state needed to resume training after `epoch`."""

    epoch: int
    network: Network
    optimizer: Adam


@dataclass(frozen=True)
class Run:
    """A training run as of its last evaluated epoch.

    `best` is the network with the lowest validation RMSE, the earliest on ties. It falls back to
    `latest` until an epoch has a finite RMSE. Both take scaled inputs, whereas the network in
    `state` takes price changes if there is a `baseline`. `attempt` increments on each resume.
    """

    settings: TrainingSettings
    state: TrainingState
    best: Network
    baseline: Baseline | None = None
    history: tuple[dict, ...] = ()
    attempt: int = 1

    @classmethod
    def start(
        cls, n_inputs: int, settings: TrainingSettings, scaler: Scaler = ()
    ) -> "Run":
        """Initialize a run. If `scaler` was fitted on prices, the run trains on price changes."""
        if baseline := Baseline.of(scaler, settings.hidden):
            network = baseline.untrained(settings.hidden, settings.seed)
        else:
            network = Network.untrained(n_inputs, settings.hidden, settings.seed)
        settings = replace(settings, epochs=settings.count_epochs(n_inputs))
        return cls(
            settings, TrainingState(0, network, Adam.fresh(network)), network, baseline
        )

    @property
    def latest(self) -> Network:
        return (
            self.baseline.fold(self.state.network)
            if self.baseline
            else self.state.network
        )

    @property
    def best_scores(self) -> dict:
        """The history entry of the `best` network."""
        best_entry = min(self.history, key=validation_error)
        return (
            best_entry if validation_error(best_entry) < math.inf else self.history[-1]
        )

    def after(self, state: TrainingState, errors: np.ndarray) -> "Run":
        """Return the run with an epoch appended, given its training and validation `error_sums`."""
        train, val = (_mean_errors(*sums) for sums in errors.tolist())
        scores = {"epoch": state.epoch, "attempt": self.attempt, **train}
        scores |= {f"val_{name}": value for name, value in val.items()}
        run = replace(self, state=state, history=(*self.history, scores))
        return replace(run, best=run.latest) if run.best_scores is scores else run


def validation_error(scores: Mapping) -> float:
    """Return an epoch's validation RMSE, or infinity if it is None or NaN."""
    rmse = scores["val_rmse"]
    return math.inf if rmse is None or math.isnan(rmse) else rmse


def _mean_errors(
    n_rows: float, sum_sq: float, sum_abs: float
) -> dict[str, float | None]:
    if not n_rows:
        return dict.fromkeys(("loss", "rmse", "mae"))
    return {
        "loss": sum_sq / n_rows,
        "rmse": math.sqrt(sum_sq / n_rows),
        "mae": sum_abs / n_rows,
    }


def error_sums(
    predict: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Return the row count, the sum of squared errors and the sum of absolute errors."""
    errors = predict(rows[:, 1:]) - rows[:, 0]
    return np.array([len(rows), errors @ errors, np.abs(errors).sum()])


def train_shard_epoch(
    state: TrainingState,
    settings: TrainingSettings,
    shard: Shard,
    moment_decay: MomentDecay | None = None,
) -> TrainingState:
    """Run one epoch of mini-batch Adam on a shard's training rows, using a seeded shuffle."""
    network = state.network.with_parameters(state.network.parameters.copy())
    optimizer = Adam(state.optimizer.sums.copy(), state.optimizer.steps)
    rng = np.random.default_rng([settings.seed, state.epoch, shard.number])
    rows = shard.train.astype(np.float32).take(
        rng.permutation(len(shard.train)), axis=0
    )
    idle.run_adam_steps(
        network,
        optimizer,
        rows,
        settings.batch_size,
        settings.learning_rate,
        moment_decay,
    )
    return TrainingState(state.epoch + 1, network, optimizer)


class _Outcome(NamedTuple):
    """A partial aggregate over shards of the global network's errors and the training results.

    `learned * weight` is the sum of the shards' parameters and Adam moments, weighted by training
    row count; `steps` is the weighted sum of their step counts. Sums accumulate in float64 and are
    rounded once, so the average does not depend on how the shards were grouped into tasks.
    """

    errors: np.ndarray
    learned: np.ndarray | float = 0.0
    weight: int = 1
    steps: int = 0

    @property
    def total(self) -> np.ndarray:
        return self.learned * np.float64(self.weight)

    def merge(self, other: "_Outcome") -> "_Outcome":
        total = self.total + other.total
        return _Outcome(self.errors + other.errors, total, 1, self.steps + other.steps)

    def following(self, state: TrainingState) -> TrainingState:
        """Average the shard results into the global state for the next epoch."""
        n_rows = int(self.errors[0, 0])
        if not n_rows:
            return state._replace(epoch=state.epoch + 1)
        mean = (self.total / n_rows).astype(np.float32)
        optimizer = Adam(mean[1:], -(-self.steps // n_rows))
        return TrainingState(
            state.epoch + 1, state.network.with_parameters(mean[0]), optimizer
        )


@dataclass(frozen=True)
class _EpochTask:
    state: TrainingState
    settings: TrainingSettings
    baseline: Baseline | None

    @cached_property
    def fading(self) -> MomentDecay:
        """The Adam moment decay, shared by all shards that one worker trains on in this epoch."""
        return MomentDecay(
            self.state.optimizer, self.settings.shard_rows // self.settings.batch_size
        )


def _evaluate_and_train(task: _EpochTask, shard: Shard) -> _Outcome:
    state = task.state
    settings = task.settings
    baseline = task.baseline
    if baseline:
        shard = Shard(
            shard.number, baseline.moves(shard.train), baseline.moves(shard.val)
        )
    predict = partial(idle.outputs, state.network)
    errors = np.stack([error_sums(predict, rows) for rows in (shard.train, shard.val)])
    if state.epoch >= settings.epochs or not (n_rows := len(shard.train)):
        return _Outcome(errors)
    _, network, optimizer = train_shard_epoch(state, settings, shard, task.fading)
    params_and_moments = np.vstack([network.parameters, optimizer.sums])
    return _Outcome(errors, params_and_moments, n_rows, optimizer.steps * n_rows)


def train_epochs(
    shards: Shards | LocalShards, runs: Mapping[str, Run], stop_after: int | None = None
) -> Iterator[tuple[str, Run]]:
    """Train all runs in lockstep, yielding `(name, run)` each time a run completes an epoch."""
    runs = dict(runs)
    tasks = {
        name: task
        for name, run in runs.items()
        if (task := _build_first_task(run, stop_after))
    }
    while tasks:
        outcomes = shards.reduce(tasks, _evaluate_and_train, _Outcome.merge)
        for name in list(tasks):
            prev_run, task = runs[name], tasks.pop(name)
            outcome = outcomes.get(name) or _evaluate_and_train(
                task, _empty_shard(task.state.network)
            )
            runs[name], task = _advance_run(prev_run, task, outcome)
            if task:
                tasks[name] = task
            if runs[name] is not prev_run:
                yield name, runs[name]


def train_on_executors(
    shards: ResidentShards, create_run: Callable[[str], Run], n_epochs: int
) -> AbstractContextManager[DataFrame]:
    """Create each model's run and train it for `n_epochs`, without collecting it to the driver.

    The context manager yields a DataFrame of each `model_name` and its pickled run in `state`.
    """

    def init_state(name: str) -> tuple[Run, _EpochTask | None]:
        run = create_run(name)
        return run, _build_first_task(run)

    return shards.iterate(
        init_state, _evaluate_and_train, _Outcome.merge, _advance_run, n_epochs + 1
    )


def _build_first_task(run: Run, stop_after: int | None = None) -> _EpochTask | None:
    last_epoch = min(run.settings.epochs, stop_after or run.settings.epochs)
    if run.state.epoch >= last_epoch:
        return None
    return _EpochTask(run.state, replace(run.settings, epochs=last_epoch), run.baseline)


def _advance_run(
    run: Run, task: _EpochTask, outcome: _Outcome
) -> tuple[Run, _EpochTask | None]:
    """Return the run updated with the epoch that `task` evaluated, and the next task, if any."""
    state = task.state
    if state.epoch > run.state.epoch:
        run = run.after(state, outcome.errors)
    if state.epoch >= task.settings.epochs:
        return run, None
    return run, replace(task, state=outcome.following(state))


def _empty_shard(network: Network) -> Shard:
    empty_rows = np.empty((0, network.widths[0] + 1))
    return Shard(0, empty_rows, empty_rows)
