"""Jobs that run batch inference with saved models.

Models are loaded from the input directory unless `models` points to another, such as the output
of a training job.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import BAR_KEY, MEASURE_COLUMNS, PRICE_LAGS, PRICE_COLUMNS, TARGET
from barcast.functions.numeric import double_array
from barcast.incremental.store import Store, Table, WriteFn, upsert
from barcast.ml.catalog import Catalog, load_model
from barcast.ml.rollout import forecast_ahead
from barcast.ml.scoring import predict, predict_by_name, predict_with_all_models
from barcast.operators.bars import filter_dated_bars
from barcast.operators.indicators import ALL_FAMILIES, with_indicators
from barcast.operators.selection import tail
from barcast.plans.inputs import read_bars, read_pairs
from barcast.sources.files import Location
from barcast.sources.tables import read_table, table_path
from barcast.sources.workspace import Workspace, materialize, write_table

PUBLISHED_FORECASTS = Table(
    "forecasts",
    "model_name string, symbol string, as_of timestamp_ntz, last_close double, predicted double",
    upsert(["model_name", "symbol", "as_of"]),
)


class PublishedForecasts(Store):
    """Store of the latest forecast per model, symbol and bar. Upserts skip unchanged rows."""

    tables = (PUBLISHED_FORECASTS,)

    def update(self, batch: DataFrame, write: WriteFn) -> None:
        write(
            PUBLISHED_FORECASTS,
            batch.subtract(self.read(PUBLISHED_FORECASTS)) if self.n_commits else batch,
        )


def score_raw_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Forecast each bar's close from the previous bar, and write the result to `forecasts`."""
    forecasts = predict(
        read_pairs(spark, data_dir), load_model(spark, models or data_dir)
    )
    output_df = forecasts.select(*BAR_KEY, TARGET, "predicted")
    return Workspace(spark, output).write("forecasts", output_df)


def forecast_next_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Publish and return every model's forecast from each symbol's latest bar."""
    last_bars = tail(
        filter_dated_bars(read_bars(spark, data_dir, PRICE_COLUMNS)),
        ["date", "bar_id"],
        1,
        by=["symbol"],
    )
    inputs = last_bars.withColumn("features", double_array(PRICE_COLUMNS)).selectExpr(
        "symbol", "date AS as_of", "close AS last_close", "features"
    )
    catalog = Catalog.read(spark, models or data_dir)
    forecasts = predict_with_all_models(inputs, catalog, "symbol", PRICE_LAGS)
    output_df = materialize(forecasts.select(*PUBLISHED_FORECASTS.columns))
    PublishedForecasts(spark, Workspace(spark, output).root.path).commit(output_df)
    return output_df


def multi_step_forecast(
    spark: SparkSession, data_dir: str, models: str | None = None, steps: int = 12
) -> DataFrame:
    """Recursively forecast each symbol `steps` bars ahead (one hour by default).

    Indicators are updated with each predicted close.
    """
    bars = read_bars(spark, data_dir, PRICE_COLUMNS)
    return forecast_ahead(bars, load_model(spark, models or data_dir), steps)


def candles_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Compute all indicators for raw candles, write them as bars, and forecast their closes.

    The resulting `bars` table in the output directory can be used as input to any other job. A
    symbol's forecasts begin after the longest indicator warm-up period.
    """
    output_dir = Workspace(spark, output).root.path
    if Location(spark, output_dir).uri == Location(spark, data_dir).uri:
        raise ValueError(
            "choose another output folder, or the input's own bars would be replaced"
        )
    candles = with_indicators(read_table(spark, data_dir, "candles"), ALL_FAMILIES)
    bars = candles.selectExpr(
        "candle_id AS bar_id", *BAR_KEY, *MEASURE_COLUMNS, "volume", "received_at"
    )
    write_table(bars, table_path(output_dir, "bars"))
    return score_raw_bars(spark, output_dir, output_dir, models or data_dir)


def predict_stored_rows(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Score each stored row with the model given by its `model_name`, in scaled units."""
    catalog = Catalog.read(spark, models or data_dir, with_ranges=False)
    return predict_by_name(
        read_table(spark, data_dir, "scaled_rows"), catalog, "row_id"
    )


def store_and_reload_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the networks and their scalers to `models`, reload them, and return one row per unit."""
    path = Workspace(spark, output).path("models")
    Catalog.read(spark, data_dir).write(path)
    return Catalog.read(spark, path).units()
