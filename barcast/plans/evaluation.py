"""Jobs that evaluate saved networks and past training runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    xxhash64,
)

from barcast.columns import BAR_KEY, PRICE_LAGS, TARGET, scaled_column_names
from barcast.functions import metrics
from barcast.functions.numeric import (
    all_finite,
    double_array,
    finite_or_null,
    snap_to_zero,
)
from barcast.ml import scoring
from barcast.ml.catalog import DEFAULT_MODEL_NAME, Catalog
from barcast.ml.epochs import DEFAULT_SETTINGS, TrainingSettings
from barcast.ml.training import MODEL, best_epoch
from barcast.operators import splits
from barcast.operators.revisions import latest
from barcast.operators.scaling import minmax_inverse
from barcast.operators.vectors import select_features_and_label
from barcast.plans.inputs import read_pairs
from barcast.plans.preparation import SPLITS_DIR
from barcast.plans.training import train_close_network
from barcast.sources.scalers import FEATURE_SCALER, TARGET_SCALER, load_scaler
from barcast.sources.splits import read_split
from barcast.sources.tables import EPOCH_METRICS, read_table
from barcast.sources.workspace import Workspace


def evaluate_stored_networks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write each network's test RMSE and R-squared, in price units, to `scores`.

    Reads the `scaled_rows` table. For a training job's output directory, use `evaluate_run`.
    """
    catalog = Catalog.read(spark, models or data_dir)
    scores = scoring.evaluate_holdout(
        read_table(spark, data_dir, "scaled_rows"), catalog
    )
    return Workspace(spark, output).write("scores", scores)


def evaluate_run(
    spark: SparkSession, run_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate a training run's network on the splits saved in `run_dir`, in price units.

    Writes `forecasts` and per-split `scores`, and returns every forecast joined with its split's
    RMSE and R-squared. `lag_close` is null if it is not among the run's features.
    """
    run_workspace = Workspace(spark, run_dir)
    workspace = Workspace(spark, output)
    scaler = load_scaler(
        spark, run_workspace.path(TARGET_SCALER), run_workspace.path(FEATURE_SCALER)
    )
    features = [feature_range.feature for feature_range in scaler[1:]]
    lag_close_col = "lag_close" if "lag_close" in features else None
    inputs = read_split(spark, run_workspace.path(SPLITS_DIR), *splits.SPLITS).select(
        *BAR_KEY,
        "split",
        col("label").alias(TARGET),
        expr("scaled_lag_close" if lag_close_col else "double(NULL)").alias(
            "lag_close"
        ),
        lit(DEFAULT_MODEL_NAME).alias("model_name"),
        double_array(scaled_column_names(features)).alias("features"),
    )
    catalog = Catalog.read(spark, run_workspace.path(MODEL))
    predictions = scoring.predict_by_name(inputs, catalog, "date", "predicted").drop(
        "model_name"
    )
    range_by_col = {
        TARGET: TARGET,
        "lag_close": lag_close_col or TARGET,
        "predicted": TARGET,
    }
    snapped_cols = {
        name: snap_to_zero(col(name), 1e-9) for name in (TARGET, "lag_close")
    }
    prices = minmax_inverse(predictions, scaler, range_by_col).withColumns(snapped_cols)

    forecasts = workspace.write("forecasts", prices)
    scores = workspace.write(
        "scores", scoring.compare_to_naive_forecast(forecasts, by=["split"])
    )
    split_scores = broadcast(scores.select("split", "rmse", "r2"))
    return forecasts.join(split_scores, "split").select(
        *forecasts.columns, "rmse", "r2"
    )


def evaluate_trained_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run `train_close_network` in the `run` directory, then `evaluate_run` on only that output."""
    workspace = Workspace(spark, output)
    train_close_network(spark, data_dir, workspace.path("run"), settings)
    return evaluate_run(spark, workspace.path("run"), workspace.root.path)


def score_stored_splits(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Evaluate each network on its training, validation and test splits to detect overfitting."""
    catalog = Catalog.read(spark, models or data_dir, with_ranges=False)
    scores = scoring.score_splits(read_table(spark, data_dir, "scaled_rows"), catalog)
    rounded = (bround(name, 4).alias(name) for name in ("rmse", "r2"))
    return scores.select("model_name", "split", "n_rows", "mse", "mae", *rounded)


def last_close_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive previous-close forecast, the baseline that a network must outperform."""
    pairs = read_pairs(spark, data_dir, [TARGET])
    return pairs.groupBy("symbol").agg(*metrics.regression_metrics(TARGET, "lag_close"))


def networks_against_baseline(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Compare every network with the previous-close baseline, per symbol."""
    pairs = read_pairs(spark, data_dir).withColumn("pair_id", xxhash64(*BAR_KEY))
    inputs = select_features_and_label(
        pairs, TARGET, ["pair_id", "symbol", "lag_close"], PRICE_LAGS
    )
    catalog = Catalog.read(spark, models or data_dir)
    return (
        scoring.predict_with_all_models(inputs, catalog, "pair_id", PRICE_LAGS)
        .groupBy("model_name", "symbol")
        .agg(
            count("*").alias("n_rows"),
            metrics.rmse("label", "predicted").alias("rmse"),
            metrics.mae("label", "predicted").alias("mae"),
            metrics.rmse("label", "lag_close").alias("baseline_rmse"),
        )
        .selectExpr("*", "rmse < baseline_rmse AS beats_baseline")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each network's test error changes when one feature is replaced by its mean."""
    test_rows = read_table(spark, data_dir, "scaled_rows").filter("split = 'test'")
    catalog = Catalog.read(spark, data_dir)
    base_rmse = first("rmse").over(Window.partitionBy("model_name").orderBy("pos"))
    return (
        scoring.compute_ablation_errors(test_rows, catalog, len(PRICE_LAGS))
        .withColumn("base_rmse", base_rmse)
        .join(catalog.ranges.filter("pos > 0"), ["model_name", "pos"])
        .selectExpr(
            "model_name",
            "pos",
            "feature",
            "n_rows",
            "base_rmse",
            "rmse AS blanked_rmse",
        )
    )


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch with the lowest validation RMSE for each logged run."""
    logs = _read_latest_logs(spark, data_dir)
    return best_epoch(logs, by=["run_id"], keep=["val_rmse", "val_mae", "rmse"])


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged runs into one learning curve per network layout."""
    has_diverged = col("loss").isNotNull() & ~all_finite("loss")
    return (
        _read_latest_logs(spark, data_dir)
        .groupBy("layout", "epoch")
        .agg(
            count("*").alias("n_runs"),
            count_if(has_diverged).alias("n_diverged"),
            *(avg(finite_or_null(name)).alias(name) for name in EPOCH_METRICS),
        )
    )


def _read_latest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest entry per run and epoch, so a restarted run supersedes its earlier logs."""
    return latest(
        read_table(spark, data_dir, "epoch_logs"), ["run_id", "epoch"], "log_id"
    )
