"""Train a single network on a DataFrame and save the run's artifacts."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from barcast.columns import BAR_KEY, double_columns_ddl, scaled_column_names
from barcast.functions.numeric import double_array, finite_or_null
from barcast.ml.catalog import DEFAULT_MODEL_NAME, Forecaster, save_model
from barcast.ml.checkpoints import resume_from_checkpoint, save_checkpoint
from barcast.ml.epochs import DEFAULT_SETTINGS, Run, TrainingSettings, train_epochs
from barcast.ml.shards import SharedShards, Shards, as_examples
from barcast.operators.scaling import Scaler, minmax_scale
from barcast.sources.tables import EPOCH_METRICS, arrow_table
from barcast.sources.workspace import Workspace

MODEL = "model"
HISTORY = "history"
CHECKPOINTS = "checkpoints"
SETTINGS = "settings.json"

_HISTORY_SCHEMA = (
    f"epoch int, attempt int, {double_columns_ddl(EPOCH_METRICS)}, is_best boolean"
)


class RunDirectory:
    """Output directory for a run's settings, best model (including `scaler`) and history.

    If `resumable`, the full run state is also checkpointed after each epoch, and a later run in
    the same directory resumes from that checkpoint.
    """

    def __init__(self, workspace: Workspace, scaler: Scaler, resumable: bool = False):
        self.workspace = workspace
        self.scaler = scaler
        self.resumable = resumable

    def restore(self, initial_run: Run) -> Run:
        return (
            resume_from_checkpoint(self.workspace.root / CHECKPOINTS, initial_run)
            if self.resumable
            else initial_run
        )

    def record_epoch(self, run: Run) -> None:
        if run.state.epoch == 1:
            save_settings(self.workspace, run.settings)
        if run.best_scores is run.history[-1]:
            model = Forecaster(run.best, self.scaler)
            save_model(self.workspace.spark, model, self.workspace.path(MODEL))
        (self.workspace.root / HISTORY).write_table(_history_table(run))
        if self.resumable:
            save_checkpoint(self.workspace.root / CHECKPOINTS, run)


def save_settings(workspace: Workspace, settings: TrainingSettings) -> None:
    """Save the settings that, together with the training data, fully determine a run's weights."""
    (workspace.root / SETTINGS).write_bytes(json.dumps(vars(settings)).encode())


def train_mlp(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    keys: Sequence[str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    run_dir: RunDirectory | None = None,
    stop_after: int | None = None,
    scaler: Scaler = (),
) -> Run:
    """Fit a dense network on the `train` split, evaluating each epoch on the `val` split.

    The label and features must be finite and already scaled, and `keys` must uniquely identify a
    row. `stop_after` ends the run early, after that epoch. Given the `scaler` that was applied to
    prices, the network learns the price change from the previous close.
    """
    with build_shards(df, label, features, keys, settings) as shards:
        initial_run = Run.start(len(features), settings, scaler)
        return train_on_shards(shards, [initial_run], [run_dir], stop_after)[0]


def train_on_pairs(
    df: DataFrame, settings: TrainingSettings, run_dir: RunDirectory
) -> Run:
    """Scale already-split pairs with `run_dir.scaler` and train on them."""
    label, *features = scaled_column_names(
        feature_range.feature for feature_range in run_dir.scaler
    )
    examples = minmax_scale(df, run_dir.scaler)
    return train_mlp(
        examples, label, features, BAR_KEY, settings, run_dir, scaler=run_dir.scaler
    )


def build_shards(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    keys: Sequence[str],
    settings: TrainingSettings,
) -> Shards:
    """Partition the training and validation rows into shards that several runs can share."""
    examples = as_examples(
        df, lit(DEFAULT_MODEL_NAME), keys, double_array([label, *features])
    )
    return Shards(
        examples, {DEFAULT_MODEL_NAME: settings.count_shards(examples.count())}
    )


def train_on_shards(
    shards: Shards,
    initial_runs: Sequence[Run],
    run_dirs: Sequence[RunDirectory | None],
    stop_after: int | None = None,
) -> list[Run]:
    """Train each run to its final epoch, either from scratch or from its directory's checkpoint.

    Each pass over the shards advances all runs by one epoch.
    """
    runs = {
        str(index): run_dir.restore(run) if run_dir else run
        for index, (run, run_dir) in enumerate(zip(initial_runs, run_dirs, strict=True))
    }
    # Write each epoch's artifacts in the background while the executors train the next epoch.
    with ThreadPoolExecutor(1) as writer:
        pending_writes = dict.fromkeys(runs, writer.submit(lambda: None))
        for name, run in train_epochs(
            SharedShards(shards, DEFAULT_MODEL_NAME), runs, stop_after
        ):
            runs[name] = run
            if run_dir := run_dirs[int(name)]:
                pending_writes[name].result()
                pending_writes[name] = writer.submit(run_dir.record_epoch, run)
        for future in pending_writes.values():
            future.result()
    return list(runs.values())


def training_history(spark: SparkSession, run: Run) -> DataFrame:
    """Return per-epoch training and validation errors, with the best epoch flagged `is_best`."""
    return spark.createDataFrame(_history_table(run))


def _history_table(run: Run) -> pa.Table:
    rows = ({**scores, "is_best": scores is run.best_scores} for scores in run.history)
    return arrow_table(rows, _HISTORY_SCHEMA)


def best_epoch(
    history: DataFrame,
    monitor: str = "val_rmse",
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each run's `n_epochs`, its `best_epoch` and that epoch's `keep` columns.

    The best epoch is the earliest one with the lowest finite `monitor` value.
    """
    score = finite_or_null(monitor)
    candidate = struct(score.alias("_score"), col("epoch").alias("best_epoch"), *keep)
    return (
        history.groupBy(*by)
        .agg(
            count("*").alias("n_epochs"),
            F.min(when(score.isNotNull(), candidate)).alias("best"),
        )
        .select(*by, "n_epochs", "best.*")
        .drop("_score")
    )
