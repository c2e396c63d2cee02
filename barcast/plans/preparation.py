"""Jobs that scale lagged pairs for training and inverse-transform scaled rows to prices."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from barcast.columns import (
    BAR_KEY,
    MEASURE_COLUMNS,
    PRICE_LAGS,
    PRICE_COLUMNS,
    TARGET,
    TIME_ORDER,
    scaled_column_names,
)
from barcast.functions.numeric import quoted
from barcast.operators import splits
from barcast.operators.bars import get_latest_bars, build_price_ordered_pairs
from barcast.operators.scaling import (
    Scaler,
    fit_minmax,
    group_ranges,
    minmax_scale,
    scale_by_group,
    unscale_by_model,
)
from barcast.operators.vectors import (
    assemble_vector,
    select_features_and_label,
    build_scaling_pipeline,
    unpack_vector,
)
from barcast.plans.inputs import read_bars, read_pairs
from barcast.runtime import run_concurrently
from barcast.sources.csv import write_csv
from barcast.sources.scalers import (
    FEATURE_SCALER,
    TARGET_SCALER,
    read_ranges,
    save_scalers,
)
from barcast.sources.splits import write_splits
from barcast.sources.tables import read_table
from barcast.sources.workspace import Workspace, materialize, staged

PAIR_VALUE_COLUMNS = (TARGET, *PRICE_LAGS)
SPLITS_DIR = "splits"


def store_scaled_splits(
    workspace: Workspace, split_df: DataFrame, scaler: Scaler
) -> DataFrame:
    """Save the feature and target scalers, and write the splits with scaled `label` and lags."""
    save_scalers(workspace, scaler)
    label, *features = scaled_column_names(col_range.feature for col_range in scaler)
    columns = (*BAR_KEY, "split", f"{label} AS label", *map(quoted, features))
    return write_splits(
        minmax_scale(split_df, scaler).selectExpr(*columns), workspace.path(SPLITS_DIR)
    )


def store_random_splits(
    workspace: Workspace,
    pairs: DataFrame,
    seed: int,
    cols: Sequence[str] = PAIR_VALUE_COLUMNS,
) -> DataFrame:
    """Scale materialized pairs by their global ranges and write a random 60/20/20 split."""
    split_df, scaler = run_concurrently(
        workspace.spark,
        lambda: splits.random_split(pairs, BAR_KEY, seed=seed),
        lambda: fit_minmax(pairs, cols),
    )
    return store_scaled_splits(workspace, split_df, scaler)


def fit_training_scaler(
    split_df: DataFrame, cols: Sequence[str] = PAIR_VALUE_COLUMNS
) -> Scaler:
    """Fit a min-max scaler on the training split only, to avoid data leakage from later rows."""
    return fit_minmax(split_df.filter(col("split") == splits.TRAIN), cols)


def build_training_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = splits.SEED,
) -> DataFrame:
    """Scale the pairs, split them 60/20/20 at random, and save the splits and both scalers."""
    with staged(read_pairs(spark, data_dir)) as pairs:
        return store_random_splits(Workspace(spark, output), pairs, seed)


def prepare_features_time_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a chronological 80/20 split, scaled by the training ranges to avoid data leakage."""
    with staged(read_pairs(spark, data_dir)) as pairs:
        split_df = splits.ordered_split(pairs, TIME_ORDER)
        return store_scaled_splits(
            Workspace(spark, output), split_df, fit_training_scaler(split_df)
        )


def prepare_features_price_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Lag, scale and split 80/20 in price order, including close as a feature.

    Both choices leak the target; use `prepare_features_time_order` for unbiased metrics. Writes
    CSV files to `pairs`, ML vectors to `splits`, and split sizes and feature count to `summary`.
    """
    workspace = Workspace(spark, output)
    scaled_cols = scaled_column_names(PAIR_VALUE_COLUMNS)
    with staged(
        build_price_ordered_pairs(read_bars(spark, data_dir, PRICE_COLUMNS))
    ) as pairs:
        (split_df, split_counts), scaler, _ = run_concurrently(
            spark,
            lambda: splits.split_with_counts(
                pairs, [TARGET, "bar_id"], splits.two_way()
            ),
            lambda: fit_minmax(pairs, PAIR_VALUE_COLUMNS),
            lambda: write_csv(pairs.drop("bar_id"), workspace.path("pairs")),
        )
        split_df = assemble_vector(
            minmax_scale(split_df, scaler, constant=0.5), scaled_cols, "scaled_features"
        )
        target = col(scaled_cols[0]).alias("target_close")
        vectors = split_df.select(*BAR_KEY, "split", target, "scaled_features")
        saved_splits = write_splits(vectors, workspace.path(SPLITS_DIR))
    summary = [{**split_counts, "n_features": len(scaled_cols)}]
    schema = "n_train bigint, n_test bigint, n_features int"
    workspace.write_report("summary", summary, schema)
    return unpack_vector(saved_splits, "scaled_features", scaled_cols).drop(
        "scaled_features"
    )


def scale_with_ml_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale the pairs with a Spark ML pipeline, and save the fitted model to `stages` for reuse."""
    pairs = materialize(read_pairs(spark, data_dir))
    if pairs.isEmpty():
        return select_features_and_label(pairs, TARGET, BAR_KEY)
    pipeline_model = build_scaling_pipeline(PRICE_LAGS, TARGET).fit(pairs)
    pipeline_model.write().overwrite().save(Workspace(spark, output).path("stages"))
    return pipeline_model.transform(pairs).select(
        *BAR_KEY,
        vector_to_array("scaled_features").alias("features"),
        vector_to_array("scaled_target")[0].alias("label"),
    )


def fit_and_store_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the target and feature scalers, then return their reloaded ranges."""
    workspace = Workspace(spark, output)
    save_scalers(workspace, fit_minmax(read_pairs(spark, data_dir), PAIR_VALUE_COLUMNS))
    return read_ranges(
        spark, workspace.path(TARGET_SCALER), workspace.path(FEATURE_SCALER)
    )


def scale_each_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale every measure per symbol, and write the fitted ranges to `ranges`."""
    bars = materialize(get_latest_bars(read_bars(spark, data_dir, MEASURE_COLUMNS)))
    fitted_ranges = group_ranges(bars, MEASURE_COLUMNS, ["symbol"]).withColumn(
        "columns", lit(list(MEASURE_COLUMNS))
    )
    ranges = Workspace(spark, output).write("ranges", fitted_ranges).drop("columns")
    scaled_df = scale_by_group(
        bars, ranges, MEASURE_COLUMNS, ["symbol"], spread_by="date"
    )
    return scaled_df.selectExpr(*BAR_KEY, *scaled_column_names(MEASURE_COLUMNS))


def unscale_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-transform stored labels and features to price columns using each model's ranges."""
    scaled_df = (
        read_table(spark, data_dir, "scaled_rows")
        .filter(array_size("features") == len(PRICE_LAGS))
        .selectExpr("row_id", "model_name", "concat(array(label), features) AS stored")
    )
    ranges = read_table(spark, data_dir, "scaler_ranges")
    return unscale_by_model(
        scaled_df, ranges, "stored", PAIR_VALUE_COLUMNS, spread_by="row_id"
    )
