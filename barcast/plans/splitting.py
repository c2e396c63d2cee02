"""Jobs that split bars into training, validation and test sets and manage stored splits."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barcast.columns import BAR_KEY, PRICE_LAGS, TARGET, TIME_ORDER
from barcast.functions.numeric import all_finite, is_finite_array
from barcast.operators import splits
from barcast.operators.bars import filter_dated_bars
from barcast.operators.series import Series
from barcast.operators.vectors import feature_dimension, unpack_vector
from barcast.plans.inputs import read_pairs
from barcast.runtime import run_concurrently
from barcast.sources.csv import export_csv
from barcast.sources.splits import read_split, write_splits
from barcast.sources.tables import read_table
from barcast.sources.workspace import Workspace, staged


def split_with_validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all bars 80/20 chronologically, holding out the last 10% of training rows for validation."""
    series = Series(_read_bar_keys(spark, data_dir), TIME_ORDER, version="date")
    return splits.split_with_row_numbers(series, splits.with_holdout()).drop("n_rows")


def split_each_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's bars 60/20/20 chronologically."""
    series = Series(
        _read_bar_keys(spark, data_dir), ["date"], ["symbol"], version="date"
    )
    return splits.split_with_row_numbers(series, splits.three_way())


def random_split_each_series(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Randomly split each symbol's bars in exact 60/20/20 proportions."""
    randomized = _read_bar_keys(spark, data_dir).withColumn(
        "draw", splits.hash_uniform(BAR_KEY, seed)
    )
    series = Series(randomized, ["draw", "date"], ["symbol"], version="date")
    return splits.split_with_row_numbers(series, splits.three_way()).drop(
        "draw", "row_no"
    )


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all bars roughly 60/20/20 at two date quantiles, without ranking the rows."""
    return splits.quantile_split(_read_bar_keys(spark, data_dir).distinct(), "date")


def approx_random_split(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Split bars roughly 60/20/20 by key hash, so assignments stay stable as the table grows."""
    return splits.hashed_split(
        _read_bar_keys(spark, data_dir).distinct(), BAR_KEY, seed=seed
    )


def export_unscaled_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the lagged table 60/20/20 chronologically into CSV directories `train`, `val` and `test`."""
    workspace = Workspace(spark, output)
    with staged(read_pairs(spark, data_dir)) as pairs:
        split_df = splits.ordered_three_way_split(pairs, TIME_ORDER)
        export_df = split_df.selectExpr(*BAR_KEY, "split", TARGET, *PRICE_LAGS)
        export_actions = (
            partial(
                export_csv,
                export_df.filter(col("split") == split),
                workspace.path(split),
            )
            for split in splits.SPLITS
        )
        return reduce(DataFrame.unionByName, run_concurrently(spark, *export_actions))


def read_stored_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: str = splits.TEST,
) -> DataFrame:
    """Write the scaled rows by split, read one split back, and unpack its features into columns."""
    path = Workspace(spark, output).path("splits")
    write_splits(read_table(spark, data_dir, "scaled_rows"), path)
    feature_cols = [f"x{i}" for i in range(1, len(PRICE_LAGS) + 1)]
    unpacked = unpack_vector(
        feature_dimension(read_split(spark, path, split)), "features", feature_cols
    )
    return unpacked.drop("split", "features")


def stored_split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, feature dimension and valid row count of each stored split."""
    is_valid = all_finite("label") & is_finite_array("features", len(PRICE_LAGS))
    model_row_count = F.sum(count("*")).over(Window.partitionBy("model_name"))
    return (
        feature_dimension(read_table(spark, data_dir, "scaled_rows"))
        .groupBy("model_name", "split")
        .agg(
            count("*").alias("n_rows"),
            (count("*") / model_row_count).alias("share"),
            F.min("n_features").alias("min_width"),
            F.max("n_features").alias("max_width"),
            count_if(is_valid).alias("n_usable"),
        )
    )


def _read_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each dated bar's symbol and date. Duplicates are identical, so callers may keep any one."""
    return filter_dated_bars(read_table(spark, data_dir, "bars", BAR_KEY))
