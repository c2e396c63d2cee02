"""Jobs that train models to forecast the next close."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, count, expr, lit, var_pop

from barcast.columns import BAR_KEY, PRICE_LAGS, TARGET, TIME_ORDER, scaled_column_names
from barcast.functions import metrics
from barcast.functions.numeric import all_finite, double_array, is_finite_array, quoted
from barcast.ml.catalog import (
    LAYERS,
    RANGES,
    Catalog,
    Forecaster,
    to_layer_rows,
    load_model,
    new_save,
    resolve_version_dir,
    save_model,
)
from barcast.ml.epochs import (
    DEFAULT_SETTINGS,
    WIDE_SETTINGS,
    Run,
    TrainingSettings,
    validation_error,
)
from barcast.ml.estimator import train_mlp_synchronous
from barcast.ml.fine_tuning import fine_tune
from barcast.ml.linear import fit_ridge
from barcast.ml.per_series import train_each_series
from barcast.ml.scoring import compare_to_naive_forecast, predict, predict_by_name
from barcast.ml.shards import as_examples
from barcast.ml.training import (
    HISTORY,
    MODEL,
    RunDirectory,
    build_shards,
    save_settings,
    train_mlp,
    train_on_pairs,
    train_on_shards,
    training_history,
)
from barcast.operators import splits
from barcast.operators.joins import join_lookup
from barcast.operators.scaling import Scaler, minmax_scale
from barcast.operators.series import Series
from barcast.plans.inputs import read_pairs
from barcast.plans.preparation import (
    PAIR_VALUE_COLUMNS,
    SPLITS_DIR,
    build_training_splits,
    store_random_splits,
    fit_training_scaler,
)
from barcast.runtime import run_concurrently
from barcast.sources.csv import read_export_columns, read_export, write_csv
from barcast.sources.files import Location
from barcast.sources.scalers import (
    FEATURE_SCALER,
    TARGET_SCALER,
    load_scaler,
    read_ranges,
)
from barcast.sources.splits import read_split
from barcast.sources.tables import EPOCH_METRICS, SchemaError, read_table, table_path
from barcast.sources.workspace import Workspace, materialize, staged, write_table

# Minimum number of pairs needed for each of the three splits to get one row.
_MIN_SERIES_PAIRS = 3


def train_on_stored_splits(
    workspace: Workspace,
    settings: TrainingSettings,
    resumable: bool,
    stop_after: int | None = None,
) -> Run:
    """Train on a workspace's splits and scalers, and write the run's artifacts to it."""
    spark = workspace.spark
    scaler = load_scaler(
        spark, workspace.path(TARGET_SCALER), workspace.path(FEATURE_SCALER)
    )
    split_df = read_split(spark, workspace.path(SPLITS_DIR), splits.TRAIN, splits.VAL)
    feature_cols = scaled_column_names(
        feature_range.feature for feature_range in scaler[1:]
    )
    run_dir = RunDirectory(workspace, scaler, resumable)
    return train_mlp(
        split_df, "label", feature_cols, BAR_KEY, settings, run_dir, stop_after, scaler
    )


def stored_split_sizes(workspace: Workspace) -> dict[str, int]:
    """Return the row counts `n_train`, `n_val` and `n_test` of a workspace's splits."""
    return splits.count_splits(
        read_split(workspace.spark, workspace.path(SPLITS_DIR), *splits.SPLITS)
    )


def train_close_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scale and randomly split the pairs, train the dense network, and keep its best epoch.

    Writes `splits`, both scalers, `model` and `history`, and returns the history in scaled units.
    """
    workspace = Workspace(spark, output)
    build_training_splits(spark, data_dir, workspace.root.path, settings.seed)
    run = train_on_stored_splits(workspace, settings, resumable=False)
    size_exprs = (
        f"{n_rows}L AS {name}" for name, n_rows in stored_split_sizes(workspace).items()
    )
    return training_history(spark, run).selectExpr(
        "epoch", *size_exprs, *EPOCH_METRICS, "is_best"
    )


def split_export(workspace: Workspace, export_dir: str, seed: int) -> None:
    """Scale and split the finite rows of a CSV export, inferring its features from the header."""
    cols = read_export_columns(workspace.spark, export_dir)
    feature_cols = [name for name in cols if name not in (*BAR_KEY, TARGET)]
    if len(cols) - len(feature_cols) != len(BAR_KEY) + 1 or not feature_cols:
        raise SchemaError(
            f"{export_dir} needs symbol, date, close and a feature, but has {cols}"
        )
    key_types = {"symbol": "string", "date": "timestamp_ntz"}
    schema = ", ".join(
        f"{quoted(name)} {key_types.get(name, 'double')}" for name in cols
    )
    export_df = read_export(workspace.spark, export_dir, schema)
    with staged(export_df.filter(all_finite(TARGET, *feature_cols))) as pairs:
        store_random_splits(workspace, pairs, seed, [TARGET, *feature_cols])


def train_on_csv(
    spark: SparkSession,
    export_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on a CSV export, using every column except symbol, date and close as a feature.

    Writes the same outputs as `train_close_network`. Returns each column's range with the run summary.
    """
    workspace = Workspace(spark, output)
    split_export(workspace, export_dir, settings.seed)
    run = train_on_stored_splits(workspace, settings, resumable=False)
    split_sizes = stored_split_sizes(workspace)
    return read_ranges(
        spark, workspace.path(TARGET_SCALER), workspace.path(FEATURE_SCALER)
    ).select(
        "*",
        *(
            lit(n_rows).cast("bigint").alias(name)
            for name, n_rows in split_sizes.items()
        ),
        lit(run.settings.epochs).alias("epochs"),
        lit(run.best_scores["epoch"]).alias("best_epoch"),
        lit(run.best_scores["val_rmse"]).cast("double").alias("val_rmse"),
    )


def train_from_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the pairs to the CSV directory `pairs` and run `train_on_csv` on that export only."""
    workspace = Workspace(spark, output)
    write_csv(read_pairs(spark, data_dir), workspace.path("pairs"))
    return train_on_csv(spark, workspace.path("pairs"), workspace.root.path, settings)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain on a chronological split and promote the new model if it outperforms the stored one.

    Both are scored by RMSE on the most recent 20% of the pairs, and ties go to the stored model.
    Writes the new run as `retrained`, the best model as `model`, and the `comparison`. Until the best
    model is published, `model` resolves to the earlier one, which is then kept as the previous version.
    """
    workspace = Workspace(spark, output)
    stored_model = load_model(spark, models or data_dir)
    candidates, test_rmse = {"stored": stored_model}, {}
    with staged(read_pairs(spark, data_dir)) as pairs:
        split_df, split_sizes = splits.split_with_counts(
            pairs, TIME_ORDER, splits.three_way()
        )
        if sum(split_sizes.values()) >= _MIN_SERIES_PAIRS:
            run_dir = RunDirectory(
                workspace.folder("retrained"), fit_training_scaler(split_df)
            )
            run = train_on_pairs(split_df, settings, run_dir)
            candidates["retrained"] = Forecaster(run.best, run_dir.scaler)
            test_df = split_df.filter("split = 'test'")
            for name, model in candidates.items():
                test_df = predict(test_df, model, name)
            rmse_exprs = (
                metrics.rmse(TARGET, name).alias(name)
                for name in (*candidates, "lag_close")
            )
            test_rmse = test_df.select(*rmse_exprs).first().asDict()

    best_name = min(candidates, key=test_rmse.get)
    if best_name == "stored" or resolve_version_dir(
        spark, workspace.path(MODEL)
    ) == workspace.path(MODEL):
        save_model(spark, stored_model, workspace.path(MODEL))
    if best_name != "stored":
        save_model(spark, candidates[best_name], workspace.path(MODEL))
    common_fields = split_sizes | {
        "stored_rmse": test_rmse.get("stored"),
        "baseline_rmse": test_rmse.get("lag_close"),
    }
    report_rows = (
        common_fields
        | {
            "candidate": name,
            "rmse": test_rmse.get(name),
            "promoted": name == best_name,
        }
        for name in ("retrained", "stored")
    )
    schema = (
        "candidate string, n_train bigint, n_val bigint, n_test bigint, "
        "rmse double, stored_rmse double, baseline_rmse double, promoted boolean"
    )
    return workspace.write_report("comparison", report_rows, schema)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    stop_after: int = 23,
) -> DataFrame:
    """Train in two attempts, with the second resuming solely from the first one's checkpoint.

    The result matches `train_close_network`. Rerunning on the directory of a run interrupted at any
    point resumes from its last checkpointed epoch; rerunning on a completed run is a no-op.
    """
    workspace = Workspace(spark, output)
    workspace.claim("resume_training", data_dir, ["bars"], **vars(settings))
    prepare = partial(
        build_training_splits, spark, data_dir, workspace.root.path, settings.seed
    )
    workspace.stage("prepare", prepare)
    train_on_stored_splits(workspace, settings, resumable=True, stop_after=stop_after)
    run = train_on_stored_splits(workspace, settings, resumable=True)
    n_train_expr = f"{stored_split_sizes(workspace)['n_train']}L AS n_train"
    history = training_history(spark, run)
    return history.selectExpr(
        "epoch", "attempt", n_train_expr, "rmse", "val_rmse", "is_best"
    )


def train_synchronous_network(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = WIDE_SETTINGS,
) -> DataFrame:
    """Fit the wide network as a Spark ML model and evaluate it on an 80/20 chronological split.

    Writes `model`, `history` and `scores`. Scores are in scaled units, and validation rows are
    counted as training rows.
    """
    workspace = Workspace(spark, output)
    with staged(read_pairs(spark, data_dir)) as pairs:
        split_df = splits.validation_holdout(pairs, TIME_ORDER, train=0.8)
        model = train_mlp_synchronous(split_df, settings)
        model.write().overwrite().save(workspace.path(MODEL))
        workspace.write(HISTORY, model.history.coalesce(1))

        target_range = model.forecaster.scaler[0]
        scored = minmax_scale(
            model.transform(split_df),
            (target_range, target_range._replace(feature="predicted")),
        )
        label_col, prediction_col = scaled_column_names([TARGET, "predicted"])
        scores = scored.groupBy(
            expr("if(split = 'test', 'test', 'train') AS split")
        ).agg(
            count("*").alias("n_rows"),
            var_pop(label_col).alias("label_variance"),
            bround(metrics.rmse(label_col, prediction_col), 4).alias("rmse"),
            bround(metrics.r2(label_col, prediction_col), 4).alias("r2"),
        )
        return workspace.write("scores", scores)


def compare_network_layouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layouts: Sequence[TrainingSettings] = (DEFAULT_SETTINGS, WIDE_SETTINGS),
) -> DataFrame:
    """Train each architecture on the same chronological split and select the best by validation error.

    Writes a directory per architecture, the best model as `model`, and the `comparison`. Only the
    best model is evaluated on the test set, so test data does not influence model selection.
    """
    workspace = Workspace(spark, output)
    with staged(read_pairs(spark, data_dir)) as pairs:
        split_df, split_sizes = splits.split_with_counts(
            pairs, TIME_ORDER, splits.three_way()
        )
        scaler = fit_training_scaler(split_df)
        runs = _train_architectures(workspace, split_df, scaler, layouts)
        best_run = min(runs, key=lambda run: validation_error(run.best_scores))
        model = Forecaster(best_run.best, scaler)
        save_model(spark, model, workspace.path(MODEL))
        test_r2 = (
            compare_to_naive_forecast(predict(split_df.filter("split = 'test'"), model))
            .first()
            .r2
        )

    def build_report_row(run: Run) -> dict:
        val_rmse = run.best_scores["val_rmse"]
        return split_sizes | {
            "layout": run.settings.layout,
            "epochs": run.settings.epochs,
            "best_epoch": run.best_scores["epoch"],
            "val_rmse": None if val_rmse is None else val_rmse * scaler[0].width,
            "chosen": run is best_run,
            "test_r2": test_r2 if run is best_run else None,
        }

    schema = (
        "layout string, epochs int, n_train bigint, n_val bigint, best_epoch int, "
        "val_rmse double, chosen boolean, test_r2 double"
    )
    return workspace.write_report("comparison", map(build_report_row, runs), schema)


def _train_architectures(
    workspace: Workspace,
    split_df: DataFrame,
    scaler: Scaler,
    layouts: Sequence[TrainingSettings],
) -> list[Run]:
    """Train all architectures concurrently on a single cached copy of the data."""
    if len({(settings.workers, settings.shard_rows) for settings in layouts}) > 1:
        raise ValueError(
            "layouts share their shards, and must agree in workers and shard_rows"
        )
    label_col, *feature_cols = scaled_column_names(PAIR_VALUE_COLUMNS)
    initial_runs = [
        Run.start(len(feature_cols), settings, scaler) for settings in layouts
    ]
    run_dirs = [
        RunDirectory(workspace.folder(settings.layout), scaler) for settings in layouts
    ]
    with build_shards(
        minmax_scale(split_df, scaler), label_col, feature_cols, BAR_KEY, layouts[0]
    ) as shards:
        return train_on_shards(shards, initial_runs, run_dirs)


def train_network_per_symbol(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scale, split and train independently for each symbol, then forecast all of its pairs.

    Writes `models` (each named after its symbol), `forecasts` and test `scores`.
    """
    workspace = Workspace(spark, output)
    output_cols = [*BAR_KEY, TARGET, "lag_close", "split"]
    save_settings(workspace, settings)
    with (
        staged(read_pairs(spark, data_dir)) as pairs,
        staged(_split_each_symbol(pairs, settings.seed)) as split_df,
    ):
        catalog, best_epochs = train_each_series(
            split_df,
            "symbol",
            "date",
            PAIR_VALUE_COLUMNS,
            settings,
            workspace.path("models"),
        )
        inputs = split_df.select(
            *output_cols, double_array(PRICE_LAGS).alias("features")
        )
        model_inputs = inputs.withColumn("model_name", col("symbol"))
        predictions = predict_by_name(
            model_inputs, catalog, "date", "predicted", PRICE_LAGS
        )
        joined = join_lookup(predictions, best_epochs, ["model_name"], "date")
        forecasts = workspace.write(
            "forecasts", joined.select(*output_cols, "best_epoch", "predicted")
        )
    workspace.write(
        "scores",
        compare_to_naive_forecast(forecasts.filter("split = 'test'"), by=["symbol"]),
    )
    return forecasts


def _split_each_symbol(pairs: DataFrame, seed: int) -> DataFrame:
    randomized = pairs.withColumn("draw", splits.hash_uniform(BAR_KEY, seed))
    df = splits.split_with_row_numbers(
        Series(randomized, ["draw", "date"], ["symbol"]), splits.three_way()
    )
    return df.filter(col("n_rows") >= _MIN_SERIES_PAIRS).drop(
        "draw", "row_no", "n_rows"
    )


def fine_tune_stored_networks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 10,
    learning_rate: float = 1e-5,
) -> DataFrame:
    """Fine-tune each stored model on its own rows with full-batch steps, and write the `losses`.

    The weights from each model's best step are saved to `tuned` for use by scoring jobs, along with
    its scaler ranges if the input has them. The original models are left unchanged.
    """
    workspace = Workspace(spark, output)
    scaled_df = read_table(spark, data_dir, "scaled_rows")
    valid_df = scaled_df.filter(
        all_finite("label") & is_finite_array("features", len(PRICE_LAGS))
    )
    values_expr = expr("concat(array(label), features)")
    examples = as_examples(valid_df, col("model_name"), ["row_id"], values_expr)
    source_dir = resolve_version_dir(spark, data_dir)
    catalog = Catalog.read(
        spark, source_dir, Location(spark, table_path(source_dir, RANGES)).exists()
    )

    losses = []
    with new_save(spark, workspace.path("tuned")) as version_dir:
        write_table(catalog.layers.limit(0), table_path(version_dir, LAYERS))
        for models in Catalog(catalog.layers).in_groups():
            tuned, group_losses = fine_tune(examples, models, steps, learning_rate)
            if tuned:
                layers = pa.concat_tables(
                    to_layer_rows(name, tuned[name].network) for name in tuned
                )
                spark.createDataFrame(layers).write.parquet(
                    table_path(version_dir, LAYERS), "append"
                )
            losses += group_losses
        if catalog.ranges is not None:
            ranges = catalog.ranges.join(
                read_table(spark, version_dir, LAYERS), "model_name", "semi"
            )
            write_table(ranges, table_path(version_dir, RANGES))
    schema = "model_name string, step int, loss double, val_loss double"
    return workspace.write_report("losses", losses, schema)


def linear_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression on the earliest 80% of the pairs and forecast the rest.

    The weights are saved as `model`, along with the feature order and scaler ranges.
    """
    split_df = splits.ordered_split(
        materialize(read_pairs(spark, data_dir)), TIME_ORDER
    )
    test_df = split_df.filter("split = 'test'")
    model = fit_ridge(split_df.filter("split = 'train'"), TARGET, PRICE_LAGS)
    if model is None:
        return test_df.selectExpr(*BAR_KEY, TARGET, "double(NULL) AS predicted")
    save_model(spark, model, Workspace(spark, output).path(MODEL))
    return predict(test_df, model).select(*BAR_KEY, TARGET, "predicted")
