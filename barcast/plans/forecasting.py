"""End-to-end jobs that turn bars into evaluated forecasts.

Each job writes a completion marker per stage to its output directory, and resumes when rerun on
that directory. A rerun with different input or settings is rejected and needs a new directory.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barcast.columns import BAR_KEY, MEASURE_LAGS, MEASURE_COLUMNS, TARGET, TIME_ORDER
from barcast.functions.times import period_start
from barcast.incremental import file_loads
from barcast.ml.catalog import Catalog, Forecaster, load_model
from barcast.ml.epochs import DEFAULT_SETTINGS, TrainingSettings
from barcast.ml.scoring import compare_to_naive_forecast, evaluate_holdout, predict
from barcast.ml.training import HISTORY, MODEL, RunDirectory, train_on_pairs
from barcast.operators import splits
from barcast.operators.bars import build_price_ordered_pairs, get_finite_close_bars
from barcast.operators.correlation import correlated_features
from barcast.operators.scaling import fit_minmax
from barcast.operators.vectors import select_features_and_label
from barcast.plans.inputs import read_pairs
from barcast.plans.preparation import PAIR_VALUE_COLUMNS, SPLITS_DIR
from barcast.plans.training import (
    split_export,
    stored_split_sizes,
    train_on_stored_splits,
)
from barcast.runtime import run_concurrently
from barcast.sources.csv import write_csv
from barcast.sources.scalers import (
    FEATURE_SCALER,
    TARGET_SCALER,
    load_scaler,
    save_scalers,
)
from barcast.sources.splits import read_split
from barcast.sources.tables import local_table, read_table
from barcast.sources.workspace import Workspace

_MIN_HISTORY = 100

_BACKTEST_SCHEMA = (
    "symbol string, date timestamp_ntz, quarter_start date, n_history bigint, "
    "close double, lag_close double, predicted double"
)


def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse raw CSV files, lag in price order, train, and evaluate the test split in price units.

    Each stage reads only the saved output of earlier stages. Price order leaks the target, so the
    scores are overly optimistic; use `forecast_in_time_order` for leakage-free scores.
    """
    workspace = Workspace(spark, output)
    workspace.claim("forecast_from_files", data_dir, ["bar_lines"], **vars(settings))
    loads = file_loads.FileLoads(spark, workspace.path("loads"))
    export_path = workspace.path("pairs")

    def export_pairs() -> None:
        pairs = build_price_ordered_pairs(loads.read(file_loads.BARS), "line_id")
        write_csv(pairs.drop("line_id"), export_path)

    def evaluate() -> None:
        test_split = read_split(spark, workspace.path(SPLITS_DIR), splits.TEST)
        test_rows = select_features_and_label(test_split, "label", [*BAR_KEY, "split"])
        catalog = Catalog.read(spark, workspace.path(MODEL))
        scores, best_epoch_row, split_sizes, n_bars = run_concurrently(
            spark,
            lambda: evaluate_holdout(test_rows, catalog, "date").first(),
            lambda: workspace.read(HISTORY).filter("is_best").first(),
            lambda: stored_split_sizes(workspace),
            lambda: get_finite_close_bars(
                loads.read(file_loads.BARS), "line_id"
            ).count(),
        )
        report = {"n_bars": n_bars, **split_sizes, "best_epoch": best_epoch_row.epoch}
        report |= scores.asDict() if scores else {}
        schema = (
            "n_bars bigint, n_train bigint, n_val bigint, n_test bigint, "
            "best_epoch int, rmse double, r2 double"
        )
        workspace.write_report("scores", [report], schema)

    workspace.stage(
        "ingest", lambda: loads.commit(read_table(spark, data_dir, "bar_lines"))
    )
    workspace.stage("export", export_pairs)
    workspace.stage(
        "split", lambda: split_export(workspace, export_path, settings.seed)
    )
    workspace.stage(
        "train", lambda: train_on_stored_splits(workspace, settings, resumable=True)
    )
    workspace.stage("evaluate", evaluate)
    return workspace.read("scores")


def forecast_in_time_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the last 20% of the pairs, with features, scalers and weights fit on earlier data.

    Writes `pairs`, both scalers, `model`, `history`, `forecasts`, and `scores`, which includes the
    previous-close baseline. Returns the forecasts.
    """
    workspace = Workspace(spark, output)
    workspace.claim("forecast_in_time_order", data_dir, ["bars"], **vars(settings))
    workspace.stage(
        "lag",
        lambda: workspace.write("pairs", read_pairs(spark, data_dir, MEASURE_COLUMNS)),
    )
    split_pairs = splits.ordered_three_way_split(workspace.read("pairs"), TIME_ORDER)

    def select_features() -> None:
        train_rows = split_pairs.filter("split = 'train'")
        features = correlated_features(train_rows, TARGET, MEASURE_LAGS)
        save_scalers(workspace, fit_minmax(train_rows, [TARGET, *features]))

    workspace.stage("select", select_features)
    scaler = load_scaler(
        spark, workspace.path(TARGET_SCALER), workspace.path(FEATURE_SCALER)
    )
    n_features = len(scaler) - 1

    def forecast() -> None:
        test_rows = split_pairs.filter("split = 'test'").withColumn(
            "n_features", lit(n_features)
        )
        if n_features:
            test_rows = predict(test_rows, load_model(spark, workspace.path(MODEL)))
        else:
            test_rows = test_rows.withColumn("predicted", lit(None).cast("double"))
        forecasts = test_rows.select(
            *BAR_KEY, TARGET, "lag_close", "n_features", "predicted"
        )
        workspace.write(
            "scores", compare_to_naive_forecast(workspace.write("forecasts", forecasts))
        )

    if n_features:
        run_dir = RunDirectory(workspace, scaler, resumable=True)
        workspace.stage("train", lambda: train_on_pairs(split_pairs, settings, run_dir))
    workspace.stage("forecast", forecast)
    return workspace.read("forecasts")


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each calendar quarter with a network trained on all earlier pairs.

    Quarters run concurrently, each writing `model`, `history` and `forecasts` to its own directory.
    `scores` compares each quarter's errors with the previous-close baseline.
    """
    workspace = Workspace(spark, output)
    workspace.claim("walk_forward_backtest", data_dir, ["bars"], **vars(settings))
    quarter = period_start("date", "quarter")

    def write_pairs() -> None:
        workspace.write(
            "pairs", read_pairs(spark, data_dir).withColumn("quarter_start", quarter)
        )

    workspace.stage("lag", write_pairs)
    pairs = workspace.read("pairs")
    empty_df = local_table(spark, [], _BACKTEST_SCHEMA)

    def backtest_quarter(quarter_start: date, n_history: int) -> DataFrame:
        quarter_workspace = workspace.folder(f"quarters/{quarter_start}")

        def train_and_forecast() -> None:
            history = pairs.filter(col("quarter_start") < quarter_start)
            scaler = fit_minmax(history, PAIR_VALUE_COLUMNS)
            split_pairs = splits.validation_holdout(history, TIME_ORDER)
            run = train_on_pairs(
                split_pairs, settings, RunDirectory(quarter_workspace, scaler)
            )
            test_rows = pairs.filter(col("quarter_start") == quarter_start)
            predictions = predict(test_rows, Forecaster(run.best, scaler))
            with_history_count = predictions.withColumn(
                "n_history", lit(n_history).cast("bigint")
            )
            quarter_workspace.write(
                "forecasts", with_history_count.select(*empty_df.columns)
            )

        quarter_workspace.stage("forecast", train_and_forecast)
        return quarter_workspace.read("forecasts")

    backtests, n_prior_pairs = [], 0
    for quarter_start, n_pairs in sorted(
        pairs.groupBy("quarter_start").count().collect()
    ):
        if n_prior_pairs >= _MIN_HISTORY:
            backtests.append(partial(backtest_quarter, quarter_start, n_prior_pairs))
        n_prior_pairs += n_pairs
    forecasts = reduce(
        DataFrame.unionByName, run_concurrently(spark, *backtests), empty_df
    )
    workspace.write(
        "scores", compare_to_naive_forecast(forecasts, by=["quarter_start"])
    )
    return forecasts
